"""Derive heart rate and beat-to-beat variability from beat positions.

Both are computed from *linked beats*: rows with the segment's columns, ``beat_i``, and the positions ``previous_i``
and ``next_i`` of the adjacent beats in the segment (null at its boundaries). A segment without beats has one row
in which all three are null.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from pulseward.domain import PATIENT_KEY, SEGMENT_KEY
from pulseward.operators.ordered import BLOCK, position_block
from pulseward.session import broadcast_if_small
from pulseward.sources.storage import materialize

# Intervals outside this range, in milliseconds, come from missed or extra beats.
PLAUSIBLE_INTERVAL_MS = (300, 2000)
# Beats are about 100 samples apart, so a block of 2**20 samples holds about 10,000 beats.
BEAT_BLOCK_BITS = 20
# A beat takes a few bytes on disk, but about 140 in the sort Spark uses to aggregate a task's beats by block.
MARKS_PER_TASK = 2**20


def link_marked_beats(
    beats: DataFrame, segments: DataFrame, selected_from: DataFrame | None = None
) -> DataFrame:
    """Link monitor-annotated beats in the given segments, ignoring duplicate, unmatched and out-of-range beats.

    Rows are counted first, because a task can read far more rows than it can sort. If any input partition is too
    large, the rows are repartitioned into smaller tasks. If ``selected_from`` gives the beats' source table, that
    table is counted instead, which avoids reading beat positions and recomputing the selection.
    """
    source_df = beats if selected_from is None else selected_from
    partition_counts = source_df.groupBy(F.spark_partition_id()).count()
    n_rows, max_partition_rows = partition_counts.agg(
        F.sum("count"), F.zeroifnull(F.max("count"))
    ).first()
    # After repartitioning, a task may get a large segment on top of its target size, so it only helps above twice that.
    if max_partition_rows <= 2 * MARKS_PER_TASK:
        blocks = _collect_blocks_locally(beats, segments)
    else:
        blocks = _collect_blocks_by_size(
            beats,
            segments,
            source_df,
            _choose_sort_partitions(beats.sparkSession, n_rows, max_partition_rows),
        )
    bounded_cols = {
        name: F.when(F.col(name) < F.col("sig_len"), F.col(name))
        for name in ("beat_i", "next_i")
    }
    return (
        link_beats(blocks)
        .withColumns(bounded_cols)
        .filter(F.col("beat_i").isNotNull() | F.col("previous_i").isNull())
    )


def _collect_blocks_by_size(
    beats: DataFrame, segments: DataFrame, source_df: DataFrame, n_partitions: int
) -> DataFrame:
    """Build the input for ``link_beats``. Segments with too many source rows for one task are scanned separately."""
    oversized = materialize(
        source_df.groupBy(*SEGMENT_KEY)
        .count()
        .filter(F.col("count") > MARKS_PER_TASK)
        .drop("count")
    )
    if oversized.isEmpty():
        return _collect_blocks_with_shuffle(beats, segments, n_partitions)
    skewed_keys = broadcast_if_small(oversized)
    regular_beats, regular_segments = (
        df.join(skewed_keys, list(SEGMENT_KEY), "left_anti") for df in (beats, segments)
    )
    skewed_beats, skewed_segments = (
        df.join(skewed_keys, list(SEGMENT_KEY), "left_semi") for df in (beats, segments)
    )
    # Partition by block to split long segments, and salt with the input partition id to spread duplicates across tasks.
    salted_beats = skewed_beats.repartition(
        n_partitions, position_block("beat_i", BEAT_BLOCK_BITS), F.spark_partition_id()
    )
    return _collect_blocks_with_shuffle(
        regular_beats, regular_segments, n_partitions
    ).unionByName(_collect_blocks_locally(salted_beats, skewed_segments))


def _collect_blocks_locally(beats: DataFrame, segments: DataFrame) -> DataFrame:
    """Build the input for ``link_beats`` with map-side aggregation, which supports segments of any size.

    Only the first and last beat of each block go through the segment-wide window.
    """
    beat_sets = _group_by_block(beats).agg(F.collect_set("beat_i").alias("beats"))
    blocks = beat_sets.withColumn("beats", F.sort_array("beats"))
    block_bounds = beat_sets.select(
        *SEGMENT_KEY,
        BLOCK,
        F.array_min("beats").alias("first_i"),
        F.array_max("beats").alias("last_i"),
    )
    adjacent_beats = _with_adjacent_beats(
        segments, block_bounds, F.col("first_i"), F.col("last_i")
    ).drop("first_i", "last_i")
    return adjacent_beats.join(
        blocks.hint("merge"), [*SEGMENT_KEY, BLOCK], "left"
    ).drop(BLOCK)


def _collect_blocks_with_shuffle(
    beats: DataFrame, segments: DataFrame, n_partitions: int
) -> DataFrame:
    """Build the input for ``link_beats`` after a shuffle by segment, so the scan tasks do no sorting."""
    sorted_beats = F.sort_array(F.array_distinct(F.collect_list("beat_i")))
    blocks = _group_by_block(beats.repartition(n_partitions, *SEGMENT_KEY)).agg(
        sorted_beats.alias("beats")
    )
    return _with_adjacent_beats(
        segments, blocks, F.array_min("beats"), F.array_max("beats")
    ).drop(BLOCK)


def _group_by_block(beats: DataFrame) -> GroupedData:
    return beats.filter(F.col("beat_i") >= 0).groupBy(
        *SEGMENT_KEY, position_block("beat_i", BEAT_BLOCK_BITS).alias(BLOCK)
    )


def _with_adjacent_beats(
    segments: DataFrame, blocks: DataFrame, first_i: Column, last_i: Column
) -> DataFrame:
    """Left join segments to their blocks and add each block's adjacent beats, ``before_i`` and ``after_i``."""
    segment_window = Window.partitionBy(*SEGMENT_KEY).orderBy(BLOCK)
    return segments.join(blocks.hint("merge"), list(SEGMENT_KEY), "left").withColumns(
        {
            "before_i": F.lag(last_i).over(segment_window),
            "after_i": F.lead(first_i).over(segment_window),
        }
    )


def _choose_sort_partitions(
    spark: SparkSession, n_rows: int, max_partition_rows: int
) -> int:
    """Choose one partition per ``MARKS_PER_TASK`` rows, unless fewer partitions would lower peak task memory.

    Up to the bypass merge threshold, Spark streams rows into the shuffle. With more partitions it buffers a whole
    input split, at about half the bytes per row that the sort needs.
    """
    n_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(n_rows / MARKS_PER_TASK)
    )
    bypass_threshold = int(
        spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    return (
        min(n_partitions, bypass_threshold)
        if n_rows <= bypass_threshold * max_partition_rows / 2
        else n_partitions
    )


def link_beats(blocks: DataFrame) -> DataFrame:
    """Explode ascending ``beats`` arrays into linked beats, using ``before_i`` and ``after_i`` at block boundaries."""
    padded_beats = F.concat(F.array("before_i"), F.col("beats"), F.array("after_i"))
    links = F.arrays_zip(
        F.slice(padded_beats, 1, F.size("beats")).alias("previous_i"),
        F.col("beats").alias("beat_i"),
        F.slice(padded_beats, 3, F.size("beats")).alias("next_i"),
    )
    segment_columns = blocks.drop("before_i", "beats", "after_i").columns
    return blocks.select(*segment_columns, F.inline_outer(links))


def beat_rate() -> Column:
    """Return a linked beat's instantaneous heart rate in beats per minute, or null for a segment's first beat."""
    return (60 * F.col("fs") / (F.col("beat_i") - F.col("previous_i"))).cast("float")


def build_rate_runs(linked_beats: DataFrame) -> DataFrame:
    """Run-length encode each segment's heart rate as ``run_len`` samples of ``hr`` starting at ``run_start``.

    Each rate is forward-filled to the next beat or the end of the segment. The rate is 0 until the second beat.
    """
    start = F.when(F.col("previous_i").isNull(), 0).otherwise(F.col("beat_i"))
    return linked_beats.withColumns(
        {
            "run_start": start,
            "run_len": F.coalesce("next_i", "sig_len") - start,
            "hr": F.coalesce(beat_rate(), F.lit(0).cast("float")),
        }
    ).drop("previous_i", "beat_i", "next_i")


def build_positioned_rate_runs(linked_beats: DataFrame) -> DataFrame:
    """Build rate runs and add ``series_i``, each run's start in the patient's series. Requires ``segment_start``."""
    return build_rate_runs(linked_beats).withColumn(
        "series_i", F.col("segment_start") + F.col("run_start")
    )


def plausible_interval(earlier: str, later: str) -> Column:
    """Return the milliseconds between two beat position columns, or null if physiologically implausible."""
    interval = (F.col(later) - F.col(earlier)) * 1000.0 / F.col("fs")
    return F.when(interval.between(*PLAUSIBLE_INTERVAL_MS), interval)


def compute_interval_variability(
    linked_beats: DataFrame, keys: Sequence[str] = PATIENT_KEY
) -> DataFrame:
    """Compute the mean, standard deviation (SDNN) and RMS successive difference (RMSSD) of plausible beat intervals."""
    intervals = linked_beats.select(
        *keys,
        plausible_interval("previous_i", "beat_i").alias("interval"),
        plausible_interval("beat_i", "next_i").alias("next_interval"),
    )
    successive_diff = F.col("next_interval") - F.col("interval")
    metrics = intervals.groupBy(*keys).agg(
        F.count("interval").alias("n_intervals"),
        F.avg("interval").alias("mean_ms"),
        F.stddev_samp("interval").alias("sdnn_ms"),
        F.count(successive_diff).alias("n_pairs"),
        F.sqrt(F.avg(successive_diff * successive_diff)).alias("rmssd_ms"),
    )
    return metrics.filter(F.col("n_intervals") > 0)
