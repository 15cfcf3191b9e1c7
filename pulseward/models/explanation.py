"""Explain patient scores with per-feature Shapley values relative to a baseline stay.

Seven features give only 128 coalitions of row and baseline values. The forest scores all of them, so the Shapley
values are exact. Coalition rows are aggregated in the task that generates them and are never shuffled.
"""

import math
from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseward.domain import FEATURES
from pulseward.models.forest import score_rows
from pulseward.operators.distributions import compute_weighted_quantiles
from pulseward.session import repartition_by_keys

CONTRIBUTION_COLUMNS = tuple(f"c_{name.removeprefix('f_')}" for name in FEATURES)
# Each coalition is a bitmask: if bit i is set, feature i takes the row's value instead of the baseline's.
COALITIONS = range(2 ** len(FEATURES))


def compute_baseline_features(stays: DataFrame) -> dict[str, float]:
    """Return each feature's lower median over rows with finite features, or an empty dict if there are no rows."""
    values = stays.unpivot([], list(FEATURES), "feature", "value")
    return dict(
        compute_weighted_quantiles(values, ["feature"], "value", F.lit(1), [50])
        .select("feature", "value")
        .collect()
    )


def explain_survival(
    model: PipelineModel | None, df: DataFrame, baseline: Mapping[str, float]
) -> DataFrame:
    """Add ``survival``, the baseline's ``base_survival``, and ``CONTRIBUTION_COLUMNS`` that sum to their difference.

    Input rows must be distinct and have finite features. The result is empty if ``model`` is None.
    """
    coalition = F.col("mixture")
    survival = F.col("survival")
    row_values, base_values = (
        [getter(name) for name in FEATURES]
        for getter in (F.col("own").getField, baseline.get)
    )
    masked_features = (
        F.when(F.bit_get(coalition, F.lit(i)) == 1, row_values[i])
        .otherwise(base_values[i])
        .alias(name)
        for i, name in enumerate(FEATURES)
    )
    bitmasks = F.explode(F.sequence(F.lit(COALITIONS[0]), F.lit(COALITIONS[-1]))).alias(
        "mixture"
    )
    coalition_df = (
        repartition_by_keys(df, *df.columns)
        .select(F.struct("*").alias("own"), bitmasks)
        .select("*", *masked_features)
    )
    contributions = (
        F.sum(
            F.when(row_values[i] == base_values[i], 0.0).otherwise(
                _weights(i)[coalition] * survival
            )
        ).alias(name)
        for i, name in enumerate(CONTRIBUTION_COLUMNS)
    )
    survival_aggs = F.max_by(survival, coalition).alias("survival"), F.min_by(
        survival, coalition
    ).alias("base_survival")
    explained = (
        score_rows(model, coalition_df)
        .groupBy("own")
        .agg(*survival_aggs, *contributions)
    )
    return explained.select("own.*", "survival", "base_survival", *CONTRIBUTION_COLUMNS)


def _weights(feature_idx: int) -> Column:
    """Return an array column with each coalition's signed weight in the given feature's Shapley value."""
    n, weights = len(FEATURES), []
    for coalition in COALITIONS:
        is_member = coalition >> feature_idx & 1
        weights.append(
            (1 if is_member else -1)
            / (n * math.comb(n - 1, coalition.bit_count() - is_member))
        )
    return F.expr(f"array({', '.join(f'{weight}D' for weight in weights)})")
