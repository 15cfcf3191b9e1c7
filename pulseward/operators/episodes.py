"""Sessionization of runs into episodes: time intervals with a missing or out-of-range heart rate."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseward.domain import PATIENT_KEY, SAMPLES_PER_SECOND
from pulseward.functions.clock import (
    timestamp_after_samples,
    epoch_seconds,
    seconds_interval,
)
from pulseward.functions.numeric import integer_divide

EPISODE_GAP_SECONDS = 60
# Typical adult alarm thresholds, in beats per minute, and how long a rate must stay outside them.
SLOW_LIMIT, FAST_LIMIT = 50, 120
SUSTAINED_SECONDS = 300


def runs_to_episodes(runs: DataFrame, keys: Sequence[str] = PATIENT_KEY) -> DataFrame:
    """Convert each run to a single-run episode."""
    return runs.select(
        *keys,
        F.col("measured_at").alias("started_at"),
        timestamp_after_samples("measured_at", "run_len").alias("ended_at"),
        F.lit(1).cast("bigint").alias("n_runs"),
        F.col("run_len").alias("n_samples"),
    )


def merge_episodes(
    episodes: DataFrame,
    keys: Sequence[str] = PATIENT_KEY,
    gap_seconds: int = EPISODE_GAP_SECONDS,
) -> DataFrame:
    """Merge episodes with the same key that overlap or are at most ``gap_seconds`` apart.

    Merging incrementally gives the same result as merging all episodes at once.
    Episodes starting in the same ``gap_seconds`` time bucket always merge, so they are pre-aggregated. With the
    default gap, the window then processes at most one row per minute of a stay, regardless of the number of runs.
    """

    def aggregate_by(df: DataFrame, group: Column) -> DataFrame:
        aggregated = df.groupBy(*keys, group.alias("group")).agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("n_runs").alias("n_runs"),
            F.sum("n_samples").alias("n_samples"),
        )
        return aggregated.drop("group")

    buckets = aggregate_by(
        episodes, integer_divide(epoch_seconds("started_at"), gap_seconds)
    )
    window = Window.partitionBy(*keys).orderBy("started_at")
    cutoff = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    ) + seconds_interval(gap_seconds)
    flagged = buckets.withColumn("opens", F.col("started_at") > cutoff)
    return aggregate_by(
        flagged.withColumn("episode_no", F.count_if("opens").over(window)),
        F.col("episode_no"),
    )


def filter_nearby_episodes(
    episodes: DataFrame, reference: DataFrame, gap_seconds: int = EPISODE_GAP_SECONDS
) -> DataFrame:
    """Return the episodes within ``gap_seconds`` of the time range of the same patient's ``reference`` episodes."""
    time_ranges = reference.groupBy(*PATIENT_KEY).agg(
        (F.min("started_at") - seconds_interval(gap_seconds)).alias("reach_from"),
        (F.max("ended_at") + seconds_interval(gap_seconds)).alias("reach_until"),
    )
    overlaps_range = (F.col("ended_at") >= F.col("reach_from")) & (
        F.col("started_at") <= F.col("reach_until")
    )
    return (
        episodes.join(time_ranges, list(PATIENT_KEY))
        .filter(overlaps_range)
        .select(*episodes.columns)
    )


def detect_alarm_episodes(
    runs: DataFrame,
    low_bpm: float = SLOW_LIMIT,
    high_bpm: float = FAST_LIMIT,
    min_seconds: int = SUSTAINED_SECONDS,
) -> DataFrame:
    """Detect bradycardia and tachycardia episodes with at least ``min_seconds`` of out-of-range samples.

    Expects valid runs, which may contain duplicates. Runs within the thresholds are dropped before any shuffle.
    """
    rate, keys = F.col("hr"), [*PATIENT_KEY, "alarm"]
    alarm = F.when((rate > 0) & (rate < low_bpm), "bradycardia").when(
        rate > high_bpm, "tachycardia"
    )
    classified = runs.select(
        *PATIENT_KEY, alarm.alias("alarm"), "start_i", "run_len", "measured_at"
    )
    episodes = merge_episodes(
        runs_to_episodes(
            classified.filter(F.col("alarm").isNotNull()).distinct(), keys
        ),
        keys,
    )
    return episodes.filter(F.col("n_samples") >= min_seconds * SAMPLES_PER_SECOND)
