"""Aggregations over the run-length encoded heart-rate feed from patient monitors."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseward.domain import HOUR_SAMPLES, HOURS, LABEL_COLUMN, MIN_SAMPLES, PATIENT_KEY
from pulseward.functions.numeric import finite_or_zero, integer_divide, sum_if
from pulseward.operators.distributions import compute_weighted_quantiles
from pulseward.operators.labels import get_outcomes
from pulseward.operators.ordered import (
    BLOCK,
    RUN_BLOCK_BITS,
    group_sum,
    last_before,
    position_block,
    sum_before,
    add_block_overlap,
    with_running_aggregates,
    drop_block_overlap,
)
from pulseward.operators.statistics import build_rate_histogram

RUN_KEY = ("patient_id", "start_i")
RUN_COLUMNS = (*RUN_KEY, "run_len", "hr")
RATE_PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def get_valid_runs(feed: DataFrame) -> DataFrame:
    """Return runs of positive length, filling missing rates with 0. Does not deduplicate."""
    return feed.filter(F.col("run_len") > 0).withColumn(
        "hr", finite_or_zero("hr", "float")
    )


def deduplicate_runs(feed: DataFrame) -> DataFrame:
    """Return distinct valid runs without their timestamp columns."""
    return get_valid_runs(feed).select(*RUN_COLUMNS).distinct()


def position_runs(runs: DataFrame, until: int | None = None) -> DataFrame:
    """Concatenate each patient's runs without gaps, adding the start offset ``series_i`` and ``series_len``.

    If ``until`` is set, runs starting after that offset count toward ``series_len`` but are not returned.
    """
    aggregates = {"series_i": sum_before("run_len"), "series_len": group_sum("run_len")}
    if until is None:
        return with_running_aggregates(
            runs, PATIENT_KEY, ["start_i"], _run_block(), **aggregates
        )
    in_range = F.zeroifnull("series_i") <= until
    return with_running_aggregates(
        runs, PATIENT_KEY, ["start_i"], _run_block(), only_blocks=in_range, **aggregates
    ).filter(in_range)


def get_scoring_runs(runs: DataFrame, hour_samples: int = HOUR_SAMPLES) -> DataFrame:
    """Return positioned runs in the scoring period.

    A run starting exactly at the end is included, since it shows that the series extends past the period.
    """
    return position_runs(runs, until=HOURS[-1] * hour_samples)


def rank_rates(runs: DataFrame) -> DataFrame:
    """Rank each patient's heart rates by total duration. Rank 1 is the mode; ties go to the lower rate."""
    rank_window = Window.partitionBy(*PATIENT_KEY).orderBy(F.desc("run_len"), "hr")
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return build_rate_histogram(runs, PATIENT_KEY).select(
        *PATIENT_KEY,
        F.row_number().over(rank_window).cast("bigint").alias("rate_rank"),
        "hr",
        F.col("run_len").alias("n_samples"),
        (F.col("run_len") / F.sum("run_len").over(full_window)).alias("share"),
    )


def signal_aggregates() -> list[Column]:
    """Return aggregates over runs: total and missing sample counts, and min, max and sum of non-missing samples."""
    rate = F.when(F.col("hr") != 0, F.col("hr").cast("double"))
    return [
        F.sum("run_len").alias("n_samples"),
        sum_if(rate.isNull(), "run_len").alias("n_missing"),
        F.min(rate).alias("min_hr"),
        F.max(rate).alias("max_hr"),
        F.sum(rate * F.col("run_len")).alias("sum_hr"),
    ]


def with_mean_rate(totals: DataFrame) -> DataFrame:
    """Replace ``sum_hr`` with ``mean_hr``, which is null if all samples are missing."""
    mean = F.try_divide("sum_hr", F.col("n_samples") - F.col("n_missing"))
    return totals.withColumn("mean_hr", mean).drop("sum_hr")


def summarize_by_hour(
    positioned_runs: DataFrame, hour_samples: int = HOUR_SAMPLES
) -> DataFrame:
    """Compute sample counts and min, max and mean rate for each hour of a stay, plus the previous hour's mean."""
    start = F.col("series_i")
    end = F.col("series_i") + F.col("run_len")
    spanned_hours = F.sequence(
        integer_divide(start, hour_samples) + 1,
        integer_divide(end - 1, hour_samples) + 1,
    )
    hour_end = F.col("hour_no") * hour_samples
    hourly_stats = (
        positioned_runs.withColumn("hour_no", F.explode(spanned_hours))
        .withColumn(
            "run_len",
            F.least(end, hour_end) - F.greatest(start, hour_end - hour_samples),
        )
        .groupBy(*PATIENT_KEY, "hour_no")
        .agg(*signal_aggregates())
        .transform(with_mean_rate)
    )
    previous_mean = F.lag("mean_hr").over(
        Window.partitionBy(*PATIENT_KEY, BLOCK).orderBy("hour_no")
    )
    return drop_block_overlap(
        add_block_overlap(hourly_stats, "hour_no", 1).withColumn(
            "previous_mean_hr", previous_mean
        ),
        "hour_no",
    )


def compute_coverage(runs: DataFrame, hour_samples: int = HOUR_SAMPLES) -> DataFrame:
    """Count each patient's recorded samples, missing samples, samples lost between runs and scorable hours."""
    previous_end = last_before(F.col("start_i") + F.col("run_len"), "start_i")
    lagged_runs = with_running_aggregates(
        runs, PATIENT_KEY, ["start_i"], _run_block(), previous_end=previous_end
    )
    n_samples = F.sum("run_len")
    return lagged_runs.groupBy(*PATIENT_KEY).agg(
        F.count("*").alias("n_runs"),
        n_samples.alias("n_samples"),
        sum_if(F.col("hr") == 0, "run_len").alias("n_missing"),
        F.sum(F.greatest(F.col("start_i") - F.col("previous_end"), F.lit(0))).alias(
            "n_lost"
        ),
        F.least(integer_divide(n_samples - 1, hour_samples), F.lit(HOURS[-1]))
        .cast("int")
        .alias("hours_available"),
        (n_samples > MIN_SAMPLES).alias("long_enough"),
    )


def compute_rate_percentiles(
    runs: DataFrame, patients: DataFrame, percentiles: Sequence[int] = RATE_PERCENTILES
) -> DataFrame:
    """Compute heart-rate percentiles over all measured samples, grouped by patient outcome.

    Outcomes are joined to histograms rather than runs so that long stays do not skew the join.
    """
    labelled_histogram = build_rate_histogram(
        runs.filter(F.col("hr") > 0), PATIENT_KEY
    ).join(get_outcomes(patients), "patient_id")
    quantiles = compute_weighted_quantiles(
        labelled_histogram, [LABEL_COLUMN], "hr", F.col("run_len"), percentiles
    )
    return quantiles.select(
        LABEL_COLUMN,
        "pct",
        F.col("total_weight").alias("n_samples"),
        F.col("hr").cast("double"),
    )


def aggregate_sliding_windows(
    runs: DataFrame,
    window_duration: str = "60 minutes",
    slide_duration: str = "30 minutes",
) -> DataFrame:
    """Compute signal totals over sliding event-time windows, assigning each whole run by its start time."""
    windows = runs.groupBy(
        *PATIENT_KEY,
        F.window("measured_at", window_duration, slide_duration).alias("window_start"),
    )
    totals = windows.agg(F.count("*").alias("n_runs"), *signal_aggregates())
    return totals.withColumn("window_start", F.col("window_start.start"))


def _run_block() -> Column:
    return position_block("start_i", RUN_BLOCK_BITS)
