"""Compute the seven heart-rate features over whole stays and over the first hours of each stay.

Heart rate is constant between beats, so a series is run-length encoded: each *run* is ``run_len`` samples at
the rate ``hr``. Before any sort, runs are aggregated into a *histogram* with one row per distinct rate. Rates
are 32-bit floats derived from integer beat intervals, so the histogram stays small regardless of stay length,
and all seven features can be computed from it exactly.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseward.domain import FEATURES, HOUR_SAMPLES, HOURS, MIN_SAMPLES, UNFILLED_VALUE
from pulseward.functions.numeric import round_to_hundredths


def build_rate_histogram(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum run lengths per key and heart rate."""
    return runs.groupBy(*keys, "hr").agg(F.sum("run_len").alias("run_len"))


def describe_histogram(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``n_samples`` and the seven unrounded features per key.

    Uses the lower median, the lowest mode on ties, the sample standard deviation and the population excess
    kurtosis (0 for a constant series).
    """
    ordered_window = Window.partitionBy(*keys).orderBy("hr")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rate = F.col("hr").cast("double")
    weight = F.col("run_len")
    bins = histogram.withColumns(
        {
            "total": F.sum(weight).over(full_window),
            "mean": F.sum(weight * rate).over(full_window)
            / F.sum(weight).over(full_window),
            "heaviest": F.max(weight).over(full_window),
            "reached": F.sum(weight).over(
                ordered_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        }
    )
    squared_dev = (rate - F.col("mean")) * (rate - F.col("mean"))
    n_samples = F.sum(weight)
    m2_sum = F.sum(weight * squared_dev)
    m4_sum = F.sum(weight * squared_dev * squared_dev)
    has_variance = F.min(rate) < F.max(rate)
    return bins.groupBy(*keys).agg(
        n_samples.alias("n_samples"),
        F.min(rate).alias("f_min"),
        F.max(rate).alias("f_max"),
        F.max("mean").alias("f_mean"),
        F.min(F.when(F.col("reached") * 2 >= F.col("total"), rate)).alias("f_median"),
        F.min(F.when(weight == F.col("heaviest"), rate)).alias("f_mode"),
        F.when(has_variance, F.sqrt(m2_sum / (n_samples - 1)))
        .otherwise(0.0)
        .alias("f_std"),
        F.when(has_variance, n_samples * m4_sum / (m2_sum * m2_sum) - 3)
        .otherwise(0.0)
        .alias("f_kurtosis"),
    )


def compute_stay_features(
    runs: DataFrame, keys: Sequence[str], min_samples: int = MIN_SAMPLES
) -> DataFrame:
    """Compute ``n_samples`` and the seven features for each series longer than ``min_samples``."""
    stats = describe_histogram(build_rate_histogram(runs, keys), keys)
    return stats.filter(F.col("n_samples") > min_samples).withColumns(_round_features())


def compute_stay_medians(
    runs: DataFrame, keys: Sequence[str], min_samples: int = MIN_SAMPLES
) -> DataFrame:
    """Compute ``n_samples`` and the unrounded ``median_hr`` for each series longer than ``min_samples``."""
    stats = describe_histogram(build_rate_histogram(runs, keys), keys).filter(
        F.col("n_samples") > min_samples
    )
    return stats.select(*keys, "n_samples", F.col("f_median").alias("median_hr"))


def compute_hourly_features(
    positioned_runs: DataFrame,
    keys: Sequence[str],
    hour_samples: int = HOUR_SAMPLES,
    min_samples: int = MIN_SAMPLES,
) -> DataFrame:
    """Compute features over the first 1, 2, ... 12 hours of each series longer than ``min_samples``, one row per hour.

    A *positioned* run also has ``series_i`` (its start offset in the series) and ``series_len`` (the total
    series length). Runs after the twelfth hour may be omitted. All features of an hour are -1 unless the
    series extends strictly past the end of that hour.
    """
    eligible_runs = positioned_runs.filter(F.col("series_len") > min_samples)
    features = [
        F.when(F.col("is_filled"), value).otherwise(UNFILLED_VALUE).alias(name)
        for name, value in _round_features().items()
    ]
    return _describe_hours(eligible_runs, keys, hour_samples).select(
        *keys, "hour_no", *features
    )


def compute_filled_hourly_features(
    positioned_runs: DataFrame, keys: Sequence[str], hour_samples: int = HOUR_SAMPLES
) -> DataFrame:
    """Like ``compute_hourly_features``, but omit hours that the series does not extend past."""
    filled_hours = _describe_hours(positioned_runs, keys, hour_samples).filter(
        "is_filled"
    )
    return filled_hours.withColumns(_round_features()).select(
        *keys, "hour_no", *FEATURES
    )


def compute_hourly_medians(
    positioned_runs: DataFrame, keys: Sequence[str], hour_samples: int = HOUR_SAMPLES
) -> DataFrame:
    """Compute the unrounded ``median_hr`` over the first 1, 2, ... 12 hours, for hours the series extends past."""
    filled_hours = _describe_hours(positioned_runs, keys, hour_samples).filter(
        "is_filled"
    )
    return filled_hours.select(*keys, "hour_no", F.col("f_median").alias("median_hr"))


def _round_features() -> dict[str, Column]:
    """Round all features except kurtosis to two decimals, as the model expects."""
    return {
        name: F.col(name) if name == "f_kurtosis" else round_to_hundredths(name)
        for name in FEATURES
    }


def _describe_hours(
    positioned_runs: DataFrame, keys: Sequence[str], hour_samples: int
) -> DataFrame:
    """Compute statistics and an ``is_filled`` flag for the twelve expanding windows of each series.

    A single aggregation builds all twelve histograms in wide format, so runs are never duplicated per hour.
    """
    if hour_samples < 1:
        raise ValueError("an hour must have at least one sample")
    start = F.col("series_i")
    weights = [
        F.sum(F.greatest(F.least("run_len", hour * hour_samples - start), F.lit(0)))
        for hour in HOURS
    ]
    wide_histograms = (
        positioned_runs.filter(start < HOURS[-1] * hour_samples)
        .groupBy(*keys, "series_len", "hr")
        .agg(
            F.array(*weights).alias("weights"),
            (F.min(start) == 0).alias("opens_series"),
        )
        .repartition(*keys)
    )
    hour_no = F.col("hour_index") + 1
    is_filled = F.col("series_len") > hour_no.cast("bigint") * hour_samples
    # Keep one bin for each unfilled hour so that it still produces an output row.
    histograms = (
        wide_histograms.select(
            "*", F.posexplode("weights").alias("hour_index", "run_len")
        )
        .filter((is_filled & (F.col("run_len") > 0)) | F.col("opens_series"))
        .select(
            *keys,
            hour_no.alias("hour_no"),
            is_filled.alias("is_filled"),
            "hr",
            "run_len"
        )
    )
    return describe_histogram(histograms, [*keys, "hour_no", "is_filled"])
