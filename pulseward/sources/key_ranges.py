"""Bounded-size key range filters for predicate pushdown.

A semi-join drops non-matching rows only after they are read. A few ranges covering the keys can be pushed down to
Parquet to skip files, row groups and pages. The join is still needed, because the ranges may include other keys.
"""

from collections.abc import Iterable
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_RANGES = 64
NUM_BUCKETS = 4096


def compute_covering_ranges(df: DataFrame, key: Column) -> list[tuple[int, int]]:
    """Return up to ``MAX_RANGES`` inclusive ranges covering all values of an integer key, skipping the widest gaps."""
    min_max_aggs = F.min(key), F.max(key)
    min_key, max_key = df.agg(*min_max_aggs).first()
    if min_key is None:
        return []
    bucket = F.floor(
        (key.cast("double") - float(min_key)) * (NUM_BUCKETS / (max_key - min_key + 1))
    )
    bucket_ranges = sorted(
        row[1:]
        for row in df.filter(key.isNotNull())
        .groupBy(bucket)
        .agg(*min_max_aggs)
        .collect()
    )
    gaps = [
        (end, start)
        for (_, end), (start, _) in pairwise(bucket_ranges)
        if start - end > 1
    ]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_RANGES - 1]
    )
    bounds = [min_key, *(bound for gap in widest_gaps for bound in gap), max_key]
    return list(zip(bounds[::2], bounds[1::2]))


def in_ranges(
    column: str, ranges: Iterable[tuple[int, int] | tuple[str, str]]
) -> Column:
    """Build a predicate matching any of the inclusive ranges. Bounds must be numbers or strings without quotes."""
    return F.expr(
        " OR ".join(f"{column} BETWEEN {low!r} AND {high!r}" for low, high in ranges)
        or "false"
    )
