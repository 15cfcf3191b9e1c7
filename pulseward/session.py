"""Utilities for creating a Spark session and working with a caller-provided one."""

import math
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

T = TypeVar("T")

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Packed words, arrays and histogram bins encode many samples, so even small partitions justify a core.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Streams checkpoint every micro-batch, so checkpoints would otherwise accumulate for the life of the stream.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing each expression's call site would more than double the calls needed to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Let multi-step jobs and streaming micro-batches reuse compiled code from the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # A task that writes a few partitions keeps a file open for each, instead of first sorting all its rows.
    OPEN_FILES_SETTING: "12",
    # There is one directory per patient, and partition discovery would otherwise use a task for each, up to 10,000.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "256",
}
MAX_CONCURRENT_ACTIONS = 24
BYTES_PER_TASK = 2**28
# DataFrames that grow with the input are broadcast up to this size and shuffled above it.
MAX_BROADCAST_BYTES = 2**28
# Upper bounds on the per-row and per-field size in a join's hash table, excluding variable-length data.
_ROW_BYTES, _FIELD_BYTES = 96, 16


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The library also works with any other session."""
    builder = SparkSession.builder.appName("pulseward").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, with all tasks in the driver process."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def apply_default_settings(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply the SQL settings that are not already set on the session.

    They are never reverted, since a job in another thread may have been planned with them.
    """
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Build a small DataFrame from literals in the plan. Unlike ``createDataFrame``, this starts no Python worker."""
    structs = F.array(*(F.struct(*map(F.lit, row)) for row in rows)).cast(
        ArrayType(StructType.fromDDL(schema))
    )
    df = spark.range(0, 1, numPartitions=1).select(F.inline(structs))
    return df if rows else df.limit(0)


def get_partition_count(spark: SparkSession, n_bytes: int = 0) -> int:
    """Return a partition count that uses every core and allots at most ``BYTES_PER_TASK`` to each task.

    On a cluster, executors may still be starting, so ``spark.sql.shuffle.partitions`` is also a lower bound.
    """
    shuffle_partitions = (
        0 if is_local(spark) else int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return max(
        spark.sparkContext.defaultParallelism,
        shuffle_partitions,
        math.ceil(n_bytes / BYTES_PER_TASK),
    )


def repartition_by_keys(rows: DataFrame, *keys: str, n_bytes: int = 0) -> DataFrame:
    """Repartition by key with an explicit partition count, for rows that are small but expensive to process.

    Adaptive query execution sizes partitions by shuffle bytes and would coalesce such rows into too few tasks.
    ``n_bytes`` is the size of the data the rows represent, if known.
    """
    return rows.repartition(get_partition_count(rows.sparkSession, n_bytes), *keys)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes. The driver heap must fit several copies of a broadcast table."""
    return min(
        MAX_BROADCAST_BYTES,
        getattr(spark._jvm, "java.lang.Runtime").getRuntime().maxMemory() // 8,
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Scan the DataFrame to check whether it is small enough to broadcast. Nested columns are sized as JSON."""
    string_or_binary_cols = [
        F.col(name) for name, dtype in rows.dtypes if dtype in ("string", "binary")
    ]
    json_cols = [
        F.to_json(name)
        for name, dtype in rows.dtypes
        if dtype.startswith(("array", "map", "struct"))
    ]
    byte_lengths = [
        F.zeroifnull(F.octet_length(column))
        for column in string_or_binary_cols + json_cols
    ]
    row_bytes = sum(byte_lengths, F.lit(_ROW_BYTES + _FIELD_BYTES * len(rows.columns)))
    return rows.agg(F.zeroifnull(F.sum(row_bytes))).first()[
        0
    ] <= get_broadcast_threshold(rows.sparkSession)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame's measured size is within the threshold; otherwise return it unchanged."""
    return F.broadcast(rows) if fits_broadcast(rows) else rows


def filter_by_keys(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join the rows with ``keys_df``. A small key set is broadcast, so rows are filtered without a shuffle."""
    return rows.join(
        broadcast_if_small(keys_df.distinct()), keys_df.columns, "left_semi"
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so that small ones do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
