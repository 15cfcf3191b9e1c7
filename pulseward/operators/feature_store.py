"""Filtering, auditing and profiling of typed feature rows, keyed by patient and hour."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseward.domain import (
    FEATURES,
    HOUR_COLUMNS,
    HOURS,
    LABEL_COLUMN,
    PATIENT_KEY,
    WHOLE_STAY,
)
from pulseward.functions.features import (
    has_finite_features,
    is_scored_hour,
    is_labelled,
    is_unfilled,
)
from pulseward.functions.numeric import finite_or_null
from pulseward.operators.distributions import compute_weighted_quantiles
from pulseward.operators.ordered import (
    group_sum,
    sum_before,
    value_block,
    with_running_aggregates,
)

FEATURE_KEY = ("patient_id", "hour_no")


def deduplicate_rows(features: DataFrame) -> DataFrame:
    """Deduplicate by patient and hour. Rows with the same key are assumed to be identical."""
    return features.dropDuplicates(list(FEATURE_KEY))


def get_training_rows(features: DataFrame) -> DataFrame:
    """Return the labelled whole-stay rows with finite features, deduplicated."""
    return deduplicate_rows(
        features.filter(
            (F.col("hour_no") == WHOLE_STAY) & has_finite_features() & is_labelled()
        )
    )


def is_scorable() -> Column:
    """Return whether a row should be scored: an early hour of a non-placeholder patient."""
    return is_scored_hour() & (F.col("patient_id") > 0)


def get_measured_rows(features: DataFrame) -> DataFrame:
    """Return the deduplicated rows backed by recorded signal: features are finite and not all -1."""
    return deduplicate_rows(features.filter(has_finite_features() & ~is_unfilled()))


def pivot_hours(df: DataFrame, keys: list[str | Column], value: Column) -> DataFrame:
    """Pivot to one row per key with hourly values in ``h1`` to ``h12``; missing hours are null."""
    hour_aggs = [F.max(F.when(F.col("hour_no") == hour, value)) for hour in HOURS]
    return df.groupBy(*keys).agg(
        *(agg.alias(name) for agg, name in zip(hour_aggs, HOUR_COLUMNS))
    )


def pivot_features(features: DataFrame) -> DataFrame:
    """Pivot to one row per patient and feature with a column per hour; non-finite values become null."""
    keys = [F.col("patient_id").alias("id"), "feature"]
    return pivot_hours(
        _unpivot_features(features.filter(is_scorable())), keys, finite_or_null("value")
    )


def audit_hours(features: DataFrame) -> DataFrame:
    """Check per patient that all twelve hours are present, finite and consistent with an expanding window.

    A later hour cannot have a higher minimum or a lower maximum, or be filled after an unfilled hour.
    """
    is_invalid = ~has_finite_features()
    is_short = ~is_invalid & is_unfilled()
    preceding_hours = (
        Window.partitionBy(*PATIENT_KEY)
        .orderBy("hour_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    valid_stats = F.when(
        ~is_invalid, F.struct(is_short.alias("is_short"), "f_min", "f_max")
    )
    prev = F.col("before")
    is_out_of_order = (
        prev["is_short"]
        | (prev["f_min"] < F.col("f_min"))
        | (prev["f_max"] > F.col("f_max"))
    )
    counts = (
        deduplicate_rows(features.filter(is_scored_hour()))
        .withColumn(
            "before", F.last(valid_stats, ignorenulls=True).over(preceding_hours)
        )
        .groupBy(*PATIENT_KEY)
        .agg(
            F.count("*").alias("n_hours"),
            F.count_if(is_invalid).alias("n_broken"),
            F.count_if(is_short).alias("n_short"),
            F.count_if(~is_invalid & ~is_short & is_out_of_order).alias(
                "n_out_of_order"
            ),
        )
    )
    is_ok = (
        (F.col("n_hours") == len(HOURS))
        & (F.col("n_broken") == 0)
        & (F.col("n_out_of_order") == 0)
    )
    return counts.withColumn("is_ok", is_ok)


def profile_by_outcome(features: DataFrame) -> DataFrame:
    """Compute the range, mean, exact median and standard deviation of each feature per hour and outcome."""
    keys = ["hour_no", LABEL_COLUMN, "feature"]
    values = _unpivot_features(get_measured_rows(features.filter(is_labelled())))
    medians = compute_weighted_quantiles(values, keys, "value", F.lit(1), [50])
    stats = values.groupBy(*keys).agg(
        F.count("*").alias("n_rows"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
        F.stddev_samp("value").alias("std_value"),
    )
    return stats.join(medians.withColumnRenamed("value", "median_value"), keys).select(
        *keys,
        "n_rows",
        "min_value",
        "max_value",
        "mean_value",
        "median_value",
        "std_value",
    )


def compute_feature_drift(features: DataFrame) -> DataFrame:
    """Compute each feature's exact Kolmogorov-Smirnov distance between each early hour and whole stays.

    All thirteen empirical CDFs of a feature are computed in a single pass over its values.
    """
    hours = (WHOLE_STAY, *HOURS)
    values = _unpivot_features(
        get_measured_rows(features.filter(F.col("hour_no").isin(*hours)))
    )
    counts = values.groupBy("feature", "value").agg(
        *(F.count_if(F.col("hour_no") == hour).alias(f"at_{hour}") for hour in hours)
    )
    cumulative_counts = with_running_aggregates(
        counts,
        ["feature"],
        ["value"],
        value_block("value"),
        **{f"below_{hour}": sum_before(f"at_{hour}") for hour in hours},
        **{f"all_{hour}": group_sum(f"at_{hour}") for hour in hours},
    )

    def ecdf(hour: int) -> Column:
        return F.try_divide(
            F.col(f"below_{hour}") + F.col(f"at_{hour}"), F.col(f"all_{hour}")
        )

    def build_ks_struct(hour: int) -> Column:
        return F.struct(
            F.lit(hour).alias("hour_no"),
            F.max(f"all_{WHOLE_STAY}").alias("n_train"),
            F.max(f"all_{hour}").alias("n_hour"),
            F.max(F.abs(ecdf(hour) - ecdf(WHOLE_STAY))).alias("ks_distance"),
        )

    drift = cumulative_counts.groupBy("feature").agg(
        F.array(*map(build_ks_struct, HOURS)).alias("hours")
    )
    return drift.select("feature", F.inline("hours")).filter(
        F.col("ks_distance").isNotNull()
    )


def compute_correlations(df: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations of the features and label; null if either column is constant."""

    def build_corr_struct(a: str, b: str) -> Column:
        stddev_product = F.stddev_pop(a) * F.stddev_pop(b)
        both_vary = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
        return F.struct(
            F.lit(a).alias("column_a"),
            F.lit(b).alias("column_b"),
            F.count("*").alias("n_rows"),
            F.when(both_vary, F.try_divide(F.covar_pop(a, b), stddev_product)).alias(
                "correlation"
            ),
        )

    pairs = F.array(
        *(
            build_corr_struct(a, b)
            for a, b in combinations((*FEATURES, LABEL_COLUMN), 2)
        )
    )
    return df.agg(pairs.alias("pairs")).select(F.inline("pairs"))


def _unpivot_features(df: DataFrame) -> DataFrame:
    """Unpivot the seven feature columns into rows of ``feature`` name and ``value``."""
    return df.unpivot([*FEATURE_KEY, LABEL_COLUMN], list(FEATURES), "feature", "value")
