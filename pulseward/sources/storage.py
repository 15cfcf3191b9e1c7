"""Storage utilities for any file system that Spark is configured to use.

This module never deletes data. Replaced output is moved to a ``_superseded`` directory under the output root,
which Spark's readers skip because of the leading underscore.
"""

import logging
import posixpath
import re
import tempfile
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from pulseward.session import (
    DEFAULT_SETTINGS,
    OPEN_FILES_SETTING,
    apply_default_settings,
    is_local,
    create_literal_df,
)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
STAGING = "_staging"
SUPERSEDED = "_superseded"
REPORTS = "reports"
# Each open file buffers a row group in memory, and a task keeps one file open per output partition.
PARTITIONED_OPTIONS = {"parquet.block.size": str(2**24)}

log = logging.getLogger(__name__)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory for intermediate data, which must be accessible from every node.

    This is the session's ``spark.checkpoint.dir``, which may be left unset only in local mode.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local(spark):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="pulseward-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame to the shared directory, so it is computed once and survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def read_parquet(spark: SparkSession, schema: str, *paths: str) -> DataFrame:
    """Read Parquet files or directories, returning an empty DataFrame if no paths are given."""
    if not paths:
        return create_literal_df(spark, [], schema)
    return spark.read.schema(schema).parquet(*map(literal_path, paths))


def materialize_parquet(
    rows: DataFrame, path: str, partition_by: str | None = None, **options: str
) -> DataFrame:
    """Write the DataFrame as a new Parquet table with the given writer options, and read it back.

    Rows are written without a sort, unless there are so many partitions that ``write_requires_sort`` is true.
    """
    if partition_by:
        apply_default_settings(
            rows.sparkSession,
            {OPEN_FILES_SETTING: DEFAULT_SETTINGS[OPEN_FILES_SETTING]},
        )
        options = PARTITIONED_OPTIONS | options
    rows.write.options(**options).parquet(path, partitionBy=partition_by)
    return (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(literal_path(path))
        .select(*rows.columns)
    )


def write_requires_sort(spark: SparkSession, n_partitions: int) -> bool:
    """Return whether a task writing this many partitions hits the concurrent writer limit and falls back to sorting."""
    return n_partitions >= int(
        spark.conf.get(OPEN_FILES_SETTING, DEFAULT_SETTINGS[OPEN_FILES_SETTING])
    )


def to_absolute_uri(spark: SparkSession, path: str) -> str:
    """Convert the path to a fully qualified, percent-encoded URI for use in tasks."""
    filesystem, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toUri().toASCIIString().rstrip("/")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    filesystem, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing directory."""
    filesystem, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    return (
        filesystem.exists(hadoop_path)
        and filesystem.getFileStatus(hadoop_path).isDirectory()
    )


def child_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names of a small directory, or an empty list if it does not exist."""
    filesystem, hadoop_path = _get_hadoop_fs_and_path(spark, directory)
    if not filesystem.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not exist."""
    filesystem, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    filesystem.createNewFile(hadoop_path)


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing to a temporary path and renaming it."""
    temp_path = f"{posixpath.dirname(path)}/_{uuid4().hex}"
    filesystem, hadoop_path = _get_hadoop_fs_and_path(spark, temp_path)
    with closing(filesystem.create(hadoop_path)) as file:
        file.write(text.encode())
    move(spark, temp_path, path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    filesystem, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    with closing(filesystem.open(hadoop_path)) as file:
        return file.readAllBytes().decode()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. The target must not already exist."""
    filesystem, source_path = _get_hadoop_fs_and_path(spark, source)
    _, target_path = _get_hadoop_fs_and_path(spark, target)
    filesystem.mkdirs(target_path.getParent())
    if filesystem.exists(target_path) or not filesystem.rename(
        source_path, target_path
    ):
        raise OSError(f"could not move {source} to {target}")


def create_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    filesystem, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    filesystem.mkdirs(hadoop_path)


def new_backup_path() -> str:
    """Return a unique backup path for replaced output, relative to the output root."""
    return f"{SUPERSEDED}/{uuid4().hex}"


@contextmanager
def replacing(spark: SparkSession, root: str, subpaths: Iterable[str]) -> Iterator[str]:
    """Yield a staging directory. On success, replace ``subpaths`` under the root with their staged versions.

    A subpath that was not written becomes an empty directory.
    """
    staging_dir = f"{root}/{STAGING}/{uuid4().hex}"
    backup_dir = f"{root}/{new_backup_path()}"
    yield staging_dir
    for subpath in subpaths:
        if exists(spark, f"{root}/{subpath}"):
            move(spark, f"{root}/{subpath}", f"{backup_dir}/{subpath}")
        if exists(spark, f"{staging_dir}/{subpath}"):
            move(spark, f"{staging_dir}/{subpath}", f"{root}/{subpath}")
        else:
            create_folder(spark, f"{root}/{subpath}")


def write_report(
    report_df: DataFrame, root: str, name: str, batches: Iterable[int] | None = None
) -> None:
    """Write rows that need review to the Parquet table ``<root>/reports/<name>``.

    With ``batches``, the table is partitioned by batch and only those partitions are replaced.
    """
    table_path = f"{REPORTS}/{name}"
    subpaths = (
        [table_path]
        if batches is None
        else [f"{table_path}/batch={batch}" for batch in batches]
    )
    with replacing(report_df.sparkSession, root, subpaths) as staging_dir:
        report_df.write.parquet(
            f"{staging_dir}/{table_path}",
            partitionBy=None if batches is None else "batch",
        )
    log.info("wrote the report %s/%s", root, table_path)


def _get_hadoop_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` through the JVM, since PySpark has no API for them."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
