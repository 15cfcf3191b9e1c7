"""DataFrame utilities shared across operators."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseward.session import broadcast_if_small
from pulseward.sources.storage import new_scratch_path, materialize_parquet


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize the DataFrame as Parquet in shared scratch storage, so that it survives executor loss.

    Unlike a checkpoint, Parquet is compressed and supports column pruning in later steps.
    """
    return materialize_parquet(df, new_scratch_path(df.sparkSession, purpose))


def prepare_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Prepare an aggregate with one row per key to be joined back to data with skewed keys.

    The aggregate is broadcast if it is small enough. Otherwise adaptive query execution splits the skewed join
    partitions, which is only possible because this side is materialized rather than read directly from the aggregation.
    """
    return broadcast_if_small(materialize(aggregated_df, "totals"))


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a materialized DataFrame to the default parallelism if it has fewer partitions than that."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if df.rdd.getNumPartitions() < n_cores else df


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, **join_keys: Column
) -> tuple[DataFrame, Column]:
    """Null-safe left join a materialized lookup table, where ``join_keys`` maps its columns to expressions on ``df``.

    Returns the joined DataFrame and the added column: the matching lookup row as a struct, or null if unmatched.
    The struct prevents column name collisions. The lookup table is broadcast if its measured size is small enough.
    """
    entry_col = unique_column_name(df, "entry")
    entries = broadcast_if_small(lookup_df.select(F.struct("*").alias(entry_col)))
    join_condition = reduce(
        and_,
        (expr.eqNullSafe(F.col(entry_col)[key]) for key, expr in join_keys.items()),
    )
    return df.join(entries, join_condition, "left"), F.col(entry_col)


def with_prefix_sum(
    df: DataFrame, group_cols: Sequence[str], order_col: str, value: Column
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``value`` within each group.

    Requires a ``range_no`` column that is non-decreasing in ``order_col``, and no nulls in ``group_cols``.
    Each range is sorted and summed independently, then offset by the totals of the preceding ranges.
    """
    range_keys = [*group_cols, "range_no"]
    preceding_rows = (
        Window.partitionBy(*range_keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    range_totals = df.groupBy(*range_keys).agg(F.sum(value).alias("total"))
    offsets = range_totals.select(
        *range_keys, _preceding_ranges_total(group_cols).alias("range_start")
    )
    prefix_sum = F.col("range_start") + F.zeroifnull(F.sum(value).over(preceding_rows))
    return (
        df.join(offsets, range_keys)
        .withColumn("before", prefix_sum)
        .drop("range_start")
    )


def with_row_number(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Add a zero-based ``row_no`` per group, or globally in the current order. Rows are numbered without repartitioning."""
    sorted_df = df.sortWithinPartitions(*group_cols) if group_cols else df
    position_cols = {
        "range_no": F.spark_partition_id(),
        "row_no": F.monotonically_increasing_id(),
    }
    indexed = materialize(sorted_df.withColumns(position_cols), "numbered")
    range_keys = [*group_cols, "range_no"]
    stats = indexed.groupBy(*range_keys).agg(
        F.count("*").alias("total"), F.min("row_no").alias("first")
    )
    offsets = materialize(
        stats.select(
            *range_keys,
            (_preceding_ranges_total(group_cols) - F.col("first")).alias("shift")
        ),
        "shifts",
    )
    numbered = indexed.join(broadcast_if_small(offsets), range_keys).withColumn(
        "row_no", F.col("row_no") + F.col("shift")
    )
    return numbered.drop("range_no", "shift")


def _preceding_ranges_total(group_cols: Sequence[str]) -> Column:
    preceding_ranges = (
        Window.partitionBy(*group_cols)
        .orderBy("range_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.zeroifnull(F.sum("total").over(preceding_ranges))
