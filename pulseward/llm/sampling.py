"""Size-limited samples of labelled rows for training the classifiers."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseward.llm.frames import prepare_skew_join, materialize
from pulseward.llm.texts import sanitized_text


@dataclass(frozen=True)
class SampleLimits:
    """Limits on a sample's ``rows`` and ``total_bytes``. Texts over ``text_bytes`` are skipped, not truncated."""

    rows: int = 6000
    total_bytes: int = 12 * 2**20
    text_bytes: int = 2**18


def balanced_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows by hash, roughly balanced by ``label`` where row counts allow.

    Adds a ``turn`` column as the sampling order. The rows up to any ``turn`` value are balanced in the same way.
    """
    distinct = materialize(df.filter(F.col("label").isNotNull()).distinct(), "labelled")
    uniform_hash = F.shiftrightunsigned(F.xxhash64(*df.columns), 11) / 2**53
    # ``turn`` is a row's expected rank within its label, computed without a sort.
    with_counts = distinct.join(
        prepare_skew_join(distinct.groupBy("label").count()), "label"
    )
    ranked = with_counts.select(
        *df.columns, (uniform_hash * F.col("count")).alias("turn")
    )
    return ranked.filter(F.col("turn") < 2 * max_rows).orderBy("turn").limit(max_rows)


def sample_texts(docs: DataFrame, labels: DataFrame, limits: SampleLimits) -> pa.Table:
    """Sample distinct (``text``, ``label``) pairs, joining labels on ``doc_id``. Only sampled texts are shuffled."""
    matched_labels = labels.select("doc_id", "label").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = F.broadcast(balanced_sample(matched_labels, limits.rows))
    texts = (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .withColumn("text", sanitized_text())
    )
    n_bytes = F.octet_length("text")
    valid_texts = texts.filter(n_bytes.between(1, limits.text_bytes))
    distinct = valid_texts.groupBy("text", "label").agg(F.min("turn").alias("turn"))
    with_running_total = distinct.withColumn(
        "so_far", F.sum(n_bytes).over(Window.orderBy("turn", "label", "text"))
    )
    return (
        with_running_total.filter(F.col("so_far") <= limits.total_bytes)
        .select("text", "label")
        .toArrow()
    )
