"""Arithmetic on ``timestamp_ntz`` columns, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulseward.domain import SAMPLES_PER_SECOND
from pulseward.functions.numeric import as_column


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a timestamp literal without a time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def seconds_interval(seconds: float) -> Column:
    """Return an interval literal of the given number of seconds."""
    return F.expr(f"INTERVAL '{seconds}' SECOND")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the time from ``start`` to ``end``, truncated to whole seconds."""
    return (as_column(end) - as_column(start)).cast("bigint")


def epoch_seconds(timestamp_col: str) -> Column:
    """Convert a timestamp to whole seconds since year 1, so the result is never negative."""
    return seconds_between(timestamp_literal(datetime.min), timestamp_col)


def timestamp_after_samples(start_col: str, n_samples_col: str) -> Column:
    """Return the start timestamp plus the duration of the samples at the standard sampling rate."""
    return F.col(start_col) + seconds_interval(1 / SAMPLES_PER_SECOND) * F.col(
        n_samples_col
    )
