"""Skew-resistant window operations for groups that are too large for one task.

A standard window processes a whole group in one task, and one long stay can account for a third of a table.
This module splits each group into *blocks* of consecutive rows and partitions windows by block. Cross-block
state comes from one summary row per block (``with_running_aggregates``) or from replicating rows near block
boundaries (``add_block_overlap``).
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseward.functions.clock import epoch_seconds
from pulseward.functions.numeric import as_column, integer_divide

BLOCK = "_block"

# Blocks hold 2**bits positions: about 9 minutes of samples or beats, and about 9 hours of rate runs.
SAMPLE_BLOCK_BITS = 16
RUN_BLOCK_BITS = 22


def position_block(position: Column | str, bits: int = SAMPLE_BLOCK_BITS) -> Column:
    """Return the block id for a sample position."""
    return _coalesce_block(F.shiftright(position, bits), 0)


def record_block(record_name_col: str) -> Column:
    """Return the block id for a record name: the first six of its eleven digits. The last five are the offset."""
    return _coalesce_block(F.substring(record_name_col, 1, 6), "")


def time_block(timestamp_col: str) -> Column:
    """Return the block id for a timestamp, with one block per clock hour."""
    return _coalesce_block(integer_divide(epoch_seconds(timestamp_col), 3600), 0)


def value_block(value_col: str) -> Column:
    """Return the log-scale block id for a finite number. Each block spans about 0.1% of its values' magnitude."""
    return _coalesce_block(
        F.floor(F.signum(value_col) * F.log1p(F.abs(value_col)) * 1024), 0
    )


def _coalesce_block(block: Column, default: int | str) -> Column:
    """Make the block id non-nullable. Otherwise the optimizer pushes a null filter into the row branch but
    not the summary branch, which prevents them from sharing one scan and one shuffle.
    """
    return F.coalesce(block, F.lit(default))


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over a group's preceding rows, or the whole group, that can be merged from per-block results.

    ``summary`` aggregates one block. ``fold`` is the window function applied to both values and summaries.
    ``combine`` merges the within-block result with that of the preceding blocks; ``None`` for whole-group aggregates.
    """

    value: Column
    summary: Column
    fold: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column] | None = None


def sum_before(value: Column | str) -> RunningAggregate:
    """Define a running sum over the preceding rows; 0 for the first row."""
    return RunningAggregate(
        as_column(value),
        F.sum(value),
        F.sum,
        lambda a, b: F.zeroifnull(a) + F.zeroifnull(b),
    )


def max_before(value: Column | str) -> RunningAggregate:
    """Define a running maximum over the preceding rows; null if none has a value."""
    return RunningAggregate(as_column(value), F.max(value), F.max, F.greatest)


def last_before(value: Column | str, order: str) -> RunningAggregate:
    """Define the last non-null value over the preceding rows. ``order`` must be unique among non-null rows."""
    value = as_column(value)
    summary = F.max_by(value, F.when(value.isNotNull(), F.col(order)))
    return RunningAggregate(
        value, summary, partial(F.last, ignorenulls=True), F.coalesce
    )


def group_sum(value: Column | str) -> RunningAggregate:
    """Define a sum over the whole group."""
    return RunningAggregate(as_column(value), F.sum(value), F.sum)


def group_min(value: Column | str) -> RunningAggregate:
    """Define a minimum over the whole group."""
    return RunningAggregate(as_column(value), F.min(value), F.min)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    only_blocks: Column | None = None,
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per key, like a window function, without processing a whole group in one task.

    ``block`` must be non-decreasing in ``order``. Keys and blocks must not be null, and the added columns
    must not already exist. ``only_blocks`` is a predicate on the added columns' values at the start of each
    block (null for the first); blocks that fail it are pruned before their rows are sorted.
    """
    block_rows = rows.withColumn(BLOCK, block)
    preceding_rows = (
        Window.partitionBy(*keys, BLOCK)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_window = Window.partitionBy(*keys).orderBy(BLOCK)
    preceding_blocks = block_window.rowsBetween(Window.unboundedPreceding, -1)
    all_blocks = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    summary_cols = []
    cross_block_cols = {}
    local_cols = {}
    combined_cols = {}
    for name, aggregate in columns.items():
        summary_cols.append(aggregate.summary.alias(name))
        cross_block_cols[name] = aggregate.fold(F.col(name)).over(
            preceding_blocks if aggregate.combine else all_blocks
        )
        if aggregate.combine:
            local_cols[f"_local_{name}"] = aggregate.fold(aggregate.value).over(
                preceding_rows
            )
            combined_cols[name] = aggregate.combine(
                F.col(f"_local_{name}"), F.col(name)
            )

    summaries = (
        block_rows.groupBy(*keys, BLOCK)
        .agg(*summary_cols)
        .withColumns(cross_block_cols)
    )
    if only_blocks is None:
        # The window leaves the rows partitioned and sorted by block, so a sort-merge join shuffles only the summaries.
        joined = block_rows.withColumns(local_cols).join(
            summaries.hint("merge"), [*keys, BLOCK]
        )
    else:
        joined = block_rows.join(
            summaries.filter(only_blocks).hint("shuffle_hash"), [*keys, BLOCK]
        ).withColumns(local_cols)
    return joined.withColumns(combined_cols).select(*rows.columns, *columns)


def add_block_overlap(
    rows: DataFrame, position_col: str, lookback: int, lookahead: int = 0
) -> DataFrame:
    """Assign each row to its block and replicate it to an adjacent block whose window frames include it.

    A window partitioned by ``BLOCK`` can then cover ``lookback`` preceding and ``lookahead`` following
    positions. Remove the replicated rows afterwards with ``drop_block_overlap``.
    """
    if lookback + lookahead > 2**SAMPLE_BLOCK_BITS:
        raise ValueError(
            f"the margins must not be wider than a block of {2**SAMPLE_BLOCK_BITS} positions"
        )
    min_block = position_block(F.col(position_col) - lookahead)
    max_block = position_block(F.col(position_col) + lookback)
    blocks = F.when(min_block == max_block, F.array(min_block)).otherwise(
        F.array(min_block, max_block)
    )
    return rows.withColumn(BLOCK, F.explode(blocks))


def drop_block_overlap(rows: DataFrame, position_col: str) -> DataFrame:
    """Remove the duplicate rows and the block column added by ``add_block_overlap``."""
    return rows.filter(F.col(BLOCK) == position_block(position_col)).drop(BLOCK)
