"""Queries that apply each operator to a full table in a data directory, using production settings."""

import math
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseward.llm import (
    bpe,
    exact_search,
    hamming_search,
    language_id,
    mixing,
    near_duplicates,
    personal_data,
    secret_scan,
    sharding,
    spans,
    toxicity,
)
from pulseward.llm.frames import ensure_parallelism
from pulseward.sources.storage import literal_path

NEIGHBOURS = 20
# Vectors whose id is a multiple of this value are used as queries.
QUERY_ID_STEP = 20
QUANTISATION_STEPS = 64
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(literal_path(f"{data_dir}/{name}.parquet"))


def multilingual_ranks(tokenizer_dir: str | None = None) -> dict[bytes, int]:
    """Load the multilingual vocabulary from ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    return bpe.read_ranks(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def exact_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top integer inner products for every twentieth embedding, with components floored to 1/64 steps."""
    quantised = F.transform(
        F.col("embedding").cast("array<double>"),
        lambda x: F.when(F.abs(x) < math.inf, F.floor(x * QUANTISATION_STEPS)),
    )
    vectors = read_table(spark, sf_dir, "embeddings").withColumn("embedding", quantised)
    neighbours = exact_search.top_inner_products(
        _select_query_vectors(vectors), vectors, NEIGHBOURS
    )
    return neighbours.withColumn("score", F.col("score").try_cast("long"))


def approximate_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find approximate nearest neighbours by inner product for every twentieth embedding, using binary codes."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return hamming_search.build_index(vectors).search(
        _select_query_vectors(vectors), NEIGHBOURS
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Plan each document's word allocation in a corpus-sized mix, with source weights cycling through 1, 2 and 3."""
    docs = read_table(spark, sf_dir, "documents")
    return mixing.plan_mix(docs, mixing.cyclic_source_weights(docs))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a shard of at most 16 MiB of text."""
    return sharding.assign_shards(read_table(spark, sf_dir, "documents"))


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs = ensure_parallelism(read_table(spark, sf_dir, "documents"))
    return bpe.with_tokens(docs, multilingual_ranks(), ["packed", "decoded"]).select(
        "doc_id",
        (F.length("tokens.packed") / bpe.ID_TYPE.itemsize)
        .cast("long")
        .alias("n_tokens"),
        F.sha2("tokens.packed", 256).alias("ids_sha256"),
        F.sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language. One third of the documents is excluded from training, marked ``held_out``."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _in_fold(1, 3)
    predictions = language_id.with_language(
        ensure_parallelism(docs), language_id.fit_language_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def toxicity_model(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> toxicity.ToxicityModel:
    """Train a toxicity model on the document labels in ``sf_dir``, holding out one fifth."""
    return toxicity.fit_toxicity_model(
        docs, read_table(spark, sf_dir, "labels").filter(~_in_fold(0, 5))
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether its label was ``held_out`` from training."""
    docs = read_table(spark, sf_dir, "documents")
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int")
    scored = toxicity.with_toxicity(
        ensure_parallelism(docs), toxicity_model(spark, docs, sf_dir)
    )
    return scored.select(
        "doc_id",
        _in_fold(0, 5).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-document counts and a digest of rule matches, plus all spans including model detections."""
    docs = read_table(spark, sf_dir, "documents")
    model = secret_scan.fit_secret_model(secret_scan.rule_labelled_findings(docs))
    return _span_summary(secret_scan.with_secrets(docs, model), secret_scan.RULE_KINDS)


def personal_data_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-document counts and a digest of the seeds, plus all spans including discovered identifiers."""
    docs = read_table(spark, sf_dir, "documents")
    return _span_summary(
        personal_data.with_personal_data(docs), personal_data.SEED_KINDS
    )


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the smallest id in its class of exact and near duplicates."""
    return near_duplicates.duplicate_classes(read_table(spark, sf_dir, "documents"))


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` modulo ``n_folds`` equals ``fold``. A null id is in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _span_summary(docs: DataFrame, rule_kinds: tuple[str, ...]) -> DataFrame:
    spans_col = F.col("spans")
    counts = (
        F.size(spans.filter_by_kind(spans_col, kind)).cast("long").alias(f"n_{kind}")
        for kind in rule_kinds
    )
    digest = F.sha2(
        spans.format_spans(spans.filter_by_kind(spans_col, *rule_kinds)), 256
    )
    return docs.select(
        "doc_id",
        *counts,
        digest.alias("base_sha256"),
        spans.format_spans(spans_col).alias("spans"),
    )


def _select_query_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.filter(F.col("vec_id") % QUERY_ID_STEP == 0)
