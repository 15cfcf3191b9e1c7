"""Concatenate each patient's segments into one series using only the segment lengths."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseward.domain import (
    HOUR_SAMPLES,
    HOURS,
    MIN_SAMPLES,
    PATIENT_KEY,
    READ_LIMIT_HOURS,
    SEGMENT_KEY,
)
from pulseward.functions.numeric import is_finite, integer_divide, sum_if
from pulseward.operators.ordered import (
    group_sum,
    record_block,
    sum_before,
    with_running_aggregates,
)
from pulseward.session import fits_broadcast


def get_eligible_segments(segments: DataFrame) -> DataFrame:
    """Return segments that meet the minimum length and have a valid sampling rate. Only these form a series."""
    is_eligible = (
        (F.col("sig_len") >= MIN_SAMPLES) & (F.col("fs") > 0) & is_finite("fs")
    )
    return segments.filter(is_eligible).select(*SEGMENT_KEY, "fs", "sig_len")


def position_segments(
    segments: DataFrame, keys: Sequence[str] = PATIENT_KEY
) -> DataFrame:
    """Compute segment offsets per key, ordered by record name.

    Adds ``n_before`` (the number of preceding segments), ``segment_start`` (their total length) and ``series_len``.
    """
    return with_running_aggregates(
        segments,
        keys,
        ["record_name"],
        record_block("record_name"),
        n_before=sum_before(F.lit(1)),
        segment_start=sum_before("sig_len"),
        series_len=group_sum("sig_len"),
    )


def get_scoring_segments(
    positioned_segments: DataFrame, hour_samples: int = HOUR_SAMPLES
) -> DataFrame:
    """Return positioned segments that start within the scoring period. Later segments need not be read."""
    return positioned_segments.filter(
        F.col("segment_start") < HOURS[-1] * hour_samples
    ).drop("n_before")


def get_scoring_beats(
    beats: DataFrame, scoring_segments: DataFrame, hour_samples: int = HOUR_SAMPLES
) -> DataFrame:
    """Drop beats after the scoring period as they are read, which removes most beats of a multi-day stay.

    The anti-join broadcasts one row per long stay. If that table is too large to broadcast, all beats are
    returned, and the later join to the scoring segments drops the out-of-range ones.
    """
    end_i = HOURS[-1] * hour_samples - F.col("segment_start")
    cutoffs = scoring_segments.filter(end_i <= F.col("sig_len")).select(
        F.col("patient_id").alias("stay"),
        F.col("record_name").alias("last_record"),
        end_i.alias("end_i"),
    )
    if not fits_broadcast(cutoffs):
        return beats
    record = F.col("record_name")
    last_record = F.col("last_record")
    is_past_cutoff = (record > last_record) | (
        (record == last_record) & (F.col("beat_i") >= F.col("end_i"))
    )
    return beats.join(
        F.broadcast(cutoffs),
        (F.col("patient_id") == F.col("stay")) & is_past_cutoff,
        "left_anti",
    )


def compute_segment_spans(
    positioned_segments: DataFrame, hour_samples: int = HOUR_SAMPLES
) -> DataFrame:
    """Compute each segment's start and end within the patient's series, in samples and in hours."""
    start = F.col("segment_start")
    end = F.col("segment_start") + F.col("sig_len")
    return positioned_segments.select(
        *SEGMENT_KEY,
        (F.col("n_before") + 1).alias("segment_no"),
        start.alias("start_i"),
        end.alias("end_i"),
        (integer_divide(start, hour_samples) + 1).alias("first_hour"),
        (integer_divide(end - 1, hour_samples) + 1).alias("last_hour"),
    )


def build_read_plan(
    positioned_segments: DataFrame, limit: int = READ_LIMIT_HOURS * HOUR_SAMPLES
) -> DataFrame:
    """Count the segments and samples read and skipped per patient if reading stops once ``limit`` is exceeded."""
    is_read = F.col("segment_start") <= limit
    return positioned_segments.groupBy(*PATIENT_KEY).agg(
        F.count_if(is_read).alias("n_read"),
        F.count_if(~is_read).alias("n_skipped"),
        sum_if(is_read, "sig_len").alias("samples_read"),
        sum_if(~is_read, "sig_len").alias("samples_skipped"),
        F.max(F.when(is_read, F.col("record_name"))).alias("last_record"),
    )
