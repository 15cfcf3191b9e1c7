"""Mix data sources according to target weights, using only built-in DataFrame functions.

Each document gets a hash-based random key. A source whose word budget exceeds its size is repeated for whole
epochs. To fill the remaining budget, its keys are sorted within ranges, a prefix sum of word counts is computed,
and the source is truncated at the exact word where the budget runs out. Only keys and counts are shuffled:
documents are selected by comparing their key with their source's cutoff.

Null is treated as a regular source. Sources without a positive weight and null or empty texts contribute nothing.
Duplicate rows (same id, source and text) share a key; if it is the cutoff key, the remaining words are split evenly
among them, rounded down. The result depends on the seed and the data, but not on row order or partitioning.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseward.llm.frames import (
    unique_column_name,
    join_lookup,
    with_row_number,
    materialize,
    with_prefix_sum,
)
from pulseward.session import get_partition_count

WORD = r"[^\x20\x09-\x0D]+"
# Zero-width match at the end of each word.
WORD_END = r"(?<=[^\x20\x09-\x0D])(?![^\x20\x09-\x0D])"
KEY_BITS = 63
RANGES_PER_TASK = 4


@dataclass(frozen=True)
class MixSettings:
    """Mix settings. ``share`` is the output-to-corpus word ratio, and ``max_epochs`` caps the passes over each source."""

    share: float = 1.0
    max_epochs: int = 3
    seed: int = 0


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace."""
    return F.zeroifnull(F.regexp_count("text", F.lit(WORD))).cast("long")


def cyclic_source_weights(
    docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin in code point order with nulls last."""
    sources = with_row_number(
        docs.select("source").distinct().orderBy(F.asc_nulls_last("source"))
    )
    weights = F.array(*(F.lit(float(weight)) for weight in cycle))
    return sources.select(
        "source", weights[F.col("row_no") % len(cycle)].alias("weight")
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Return the per-document mix plan: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``source``.

    ``weights`` has the columns ``source`` and ``weight``. ``target`` is the word budget of the document's
    source, and ``taken`` is the number of words the document contributes, including repeats.
    """
    sizes = _document_sizes(docs, settings)
    joined, cutoff = join_lookup(
        sizes, _source_cutoffs(sizes, weights, settings), source=F.col("source")
    )
    words_taken = cutoff["epochs"] * F.col("size") + _last_epoch_words(
        cutoff, F.col("key"), F.col("size")
    )
    source_totals = [cutoff[name].alias(name) for name in ("source_size", "target")]
    return joined.select(
        "doc_id", "size", *source_totals, words_taken.alias("taken"), "source"
    )


def mix_documents(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Return the mixed dataset, with one row per document for each epoch that includes it. All columns are kept.

    In the final partial epoch, the document at a source's cutoff is truncated to fit the remaining word budget.
    """
    joined, cutoff = join_lookup(
        docs,
        _source_cutoffs(_document_sizes(docs, settings), weights, settings),
        source=F.col("source"),
    )
    key = _random_key(settings)
    epoch_col = unique_column_name(joined, "epoch")
    word_limit = _last_epoch_words(cutoff, key, word_count())
    in_last_epoch = F.when(key == cutoff["key"], word_limit > 0).otherwise(
        key < cutoff["key"]
    )
    n_epochs = (cutoff["epochs"] + in_last_epoch.cast("int")).cast("int")
    truncated_text = F.array_join(
        F.slice(F.split("text", WORD_END), 1, word_limit.cast("int")), ""
    )
    should_truncate = (F.col(epoch_col) == cutoff["epochs"]) & (key == cutoff["key"])
    return (
        joined.filter(F.col("text").rlike(WORD))
        .withColumn(
            epoch_col,
            F.explode(F.when(n_epochs > 0, F.sequence(F.lit(0), n_epochs - 1))),
        )
        .withColumn(
            "text", F.when(should_truncate, truncated_text).otherwise(F.col("text"))
        )
        .drop(cutoff, epoch_col)
    )


def _random_key(settings: MixSettings) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(settings.seed), "doc_id", "text"), 64 - KEY_BITS
    )


def _document_sizes(docs: DataFrame, settings: MixSettings) -> DataFrame:
    columns = (
        "doc_id",
        "source",
        word_count().alias("size"),
        _random_key(settings).alias("key"),
    )
    return materialize(docs.select(*columns), "mix-sizes")


def _source_targets(
    sizes: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Compute each source's ``source_size`` and ``target``, split into full ``epochs`` and remaining words (``left``)."""
    zero = F.lit(0)
    sizes_and_weights = sizes.select(
        "source", "size", zero.alias("weight")
    ).unionByName(
        weights.select(
            "source", zero.alias("size"), F.greatest("weight", zero).alias("weight")
        )
    )
    agg_exprs = F.sum("size").alias("source_size"), F.max("weight").cast(
        "double"
    ).alias("weight")
    sources = materialize(
        sizes_and_weights.groupBy("source").agg(*agg_exprs), "mix-sources"
    )
    max_words = F.col("source_size") * settings.max_epochs
    target = F.least(
        max_words.cast("double"),
        F.col("weight") * _words_per_weight(sources, max_words, settings.share),
    )
    budget = F.round(target).cast("long")
    epoch_words = F.greatest("source_size", F.lit(1))
    epochs = F.call_function("div", budget, epoch_words)
    return sources.select(
        "source",
        "source_size",
        target.alias("target"),
        epochs.alias("epochs"),
        (budget % epoch_words).alias("left"),
    )


def _words_per_weight(sources: DataFrame, max_words: Column, share: float) -> float:
    """Compute the words per unit of weight by water-filling: redistribute the excess until no source exceeds its cap."""
    rate, n_capped = 0.0, -1
    while True:
        is_capped = max_words <= F.col("weight") * rate
        stats = sources.agg(
            F.count_if(is_capped).alias("n_full"),
            (
                F.sum("source_size") * share
                - F.zeroifnull(F.sum(F.when(is_capped, max_words)))
            ).alias("words"),
            F.sum(F.when(~is_capped, F.col("weight"))).alias("weight"),
        ).first()
        if stats.n_full <= n_capped or not stats.weight:
            return rate
        rate = stats.words / stats.weight
        n_capped = stats.n_full


def _source_cutoffs(
    sizes: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Return each source's target, the cutoff ``key`` of its last epoch, and that key's size and words taken."""
    targets = _source_targets(sizes, weights, settings)
    range_bits = (
        RANGES_PER_TASK * get_partition_count(sizes.sparkSession)
    ).bit_length()
    # Wrap the source in a struct to make the join key null-safe.
    key_sizes = sizes.groupBy(F.struct("source").alias("group"), "key").agg(
        F.sum("size").alias("key_size")
    )
    bucketed = key_sizes.withColumn(
        "range_no", F.shiftright("key", KEY_BITS - range_bits)
    )
    prefix_sums = with_prefix_sum(bucketed, ["group"], "key", F.col("key_size"))
    joined, source_target = join_lookup(
        prefix_sums, targets, source=F.col("group.source")
    )
    remaining_words = source_target["left"] - F.col("before")
    within_budget = joined.filter(remaining_words >= 0).groupBy(
        source_target.alias("totals")
    )
    cutoffs = within_budget.agg(
        F.max(F.struct("key", "key_size", remaining_words.alias("key_words"))).alias(
            "cut"
        )
    )
    return materialize(cutoffs.select("totals.*", "cut.*"), "mix-cuts")


def _last_epoch_words(cutoff: Column, key: Column, size: Column) -> Column:
    """Return the number of words a document contributes to the final partial epoch."""
    n_copies = F.call_function("div", cutoff["key_size"], size)
    words_per_copy = F.call_function("div", cutoff["key_words"], n_copies)
    return (
        F.when(key < cutoff["key"], size)
        .when((key == cutoff["key"]) & (size > 0), words_per_copy)
        .otherwise(0)
    )
