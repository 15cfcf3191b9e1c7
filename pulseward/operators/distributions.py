"""Exact rank statistics over a few very large groups, such as all patients for a given hour.

Rows are pre-aggregated by value and cumulative counts are computed in blocks of values, so no task
sorts a whole group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseward.domain import LABEL_COLUMN
from pulseward.functions.numeric import integer_divide
from pulseward.operators.ordered import (
    BLOCK,
    sum_before,
    value_block,
    with_running_aggregates,
)


def compute_weighted_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight: Column,
    percentiles: Sequence[int],
) -> DataFrame:
    """Return, per key and ``pct`` (1 to 100), the lowest value whose cumulative weight reaches that percentage.

    Block totals locate the block containing each quantile, and only that block is sorted. The result
    also includes each key's ``total_weight``. Values must be finite and weights must be positive integers.
    """
    bins = (
        df.groupBy(*keys, value_col)
        .agg(F.sum(weight).alias("weight"))
        .withColumn(BLOCK, value_block(value_col))
    )
    block_window = Window.partitionBy(*keys).orderBy(BLOCK)
    block_totals = (
        bins.groupBy(*keys, BLOCK)
        .agg(F.sum("weight").alias("block_weight"))
        .withColumn(
            "below", F.sum("block_weight").over(block_window) - F.col("block_weight")
        )
        .withColumn(
            "total_weight", F.sum("block_weight").over(Window.partitionBy(*keys))
        )
    )
    rank = integer_divide(
        F.col("total_weight").cast("decimal(19,0)") * F.col("pct") + 99, 100
    )
    target_blocks = (
        block_totals.withColumn("pct", F.explode(F.lit(list(percentiles))))
        .withColumn("rank_in_block", rank - F.col("below"))
        .filter(F.col("rank_in_block").between(1, F.col("block_weight")))
    )
    value_window = Window.partitionBy(*keys, "pct").orderBy(value_col)
    return (
        bins.join(target_blocks.hint("shuffle_hash"), [*keys, BLOCK])
        .withColumn("reached", F.sum("weight").over(value_window))
        .filter(F.col("reached") >= F.col("rank_in_block"))
        .groupBy(*keys, "pct", "total_weight")
        .agg(F.min(value_col).alias(value_col))
    )


def compute_score_metrics(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Evaluate ``survival`` against the label per key, returning ``n_patients``, ``n_died``, ``auc`` and ``brier``.

    ``auc`` is the exact fraction of (deceased, survivor) pairs in which the deceased patient scores lower,
    with ties counting half, or null if there are no such pairs. It is computed from ranks, without a cross join.
    """
    return compute_score_metrics_with_error(scores, keys).drop("auc_error")


def compute_score_metrics_with_error(
    scores: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``compute_score_metrics`` columns plus ``auc_error``, the standard error of the AUC.

    The error follows DeLong, DeLong and Clarke-Pearson (1988) and is null unless each outcome occurs at least twice.
    """
    error = 1 - F.col("survival") - F.col(LABEL_COLUMN)
    counts = scores.groupBy(*keys, "survival").agg(
        F.sum(LABEL_COLUMN).alias("died"),
        F.sum(1 - F.col(LABEL_COLUMN)).alias("lived"),
        F.sum(error * error).alias("loss"),
    )
    running_counts = {
        "died_below": sum_before("died"),
        "lived_below": sum_before("lived"),
    }
    ranked = with_running_aggregates(
        counts, keys, ["survival"], value_block("survival"), **running_counts
    )

    def placement_sum(outcome: str, other: str, power: int = 1) -> Column:
        """Sum ``placement ** power`` over ``outcome`` patients; a placement counts lower-scoring ``other`` patients."""
        return F.sum(
            F.col(outcome) * (F.col(f"{other}_below") + F.col(other) / 2) ** power
        )

    def variance_term(outcome: str, other: str) -> Column:
        scaled_sum_squares = (
            F.sum(outcome) * placement_sum(outcome, other, 2)
            - placement_sum(outcome, other) ** 2
        )
        return F.try_divide(
            F.greatest(scaled_sum_squares, F.lit(0.0)), F.sum(outcome) - 1
        )

    n_patients = F.sum(F.col("died") + F.col("lived"))
    n_pairs = F.sum("died").cast("double") * F.sum("lived")
    return ranked.groupBy(*keys).agg(
        n_patients.alias("n_patients"),
        F.sum("died").alias("n_died"),
        F.try_divide(placement_sum("lived", "died"), n_pairs).alias("auc"),
        F.try_divide(
            F.sqrt(variance_term("lived", "died") + variance_term("died", "lived")),
            n_pairs,
        ).alias("auc_error"),
        (F.sum("loss") / n_patients).alias("brier"),
    )
