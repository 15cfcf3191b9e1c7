"""Read and write the waveform archive, stored as a directory tree, an object table or a packed table.

All layouts are read into ``object_key``, ``modified_at``, ``size_bytes`` and ``body`` columns. For a tree, only
segment headers have ``body`` populated. Other files are loaded lazily from the row's ``root_uri`` by the
task that decodes them, so their bytes are never shuffled and unused files are never read. A packed
table also stores the segment's ``header_body`` on each row, so headers can be read without the signals, and
signals can be decoded without a join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseward.functions.keys import (
    ARCHIVE_VERSION,
    HEADER,
    SEGMENT_FILE_PATTERN,
    batch_folder,
    in_batches,
)
from pulseward.sources.files import list_files, load_file_contents, write_files
from pulseward.sources.storage import (
    to_absolute_uri,
    child_names,
    exists,
    materialize,
    read_parquet,
)
from pulseward.sources.tables import TABLE_SCHEMAS

PACKED_MARKER = "_packed"


def read_archive(
    spark: SparkSession, source: DataFrame | str, batches: Sequence[int] | None = None
) -> DataFrame:
    """Read the archive objects, optionally filtered to the given batches.

    ``source`` is a DataFrame, the path of a Parquet table, or the root of a tree (the directory containing
    ``1.0``).
    """
    if isinstance(source, str):
        if exists(spark, f"{source}/{ARCHIVE_VERSION}"):
            return _read_tree(spark, source, batches)
        header_field = (
            ", header_body BINARY" if exists(spark, f"{source}/{PACKED_MARKER}") else ""
        )
        source = read_parquet(spark, TABLE_SCHEMAS["wave_files"] + header_field, source)
    return (
        source
        if batches is None
        else source.filter(in_batches(F.col("object_key"), batches))
    )


def is_tree(objects_df: DataFrame) -> bool:
    """Return whether the objects were listed from a directory tree, so their bodies may not be loaded yet."""
    return "root_uri" in objects_df.columns


def is_packed(objects_df: DataFrame) -> bool:
    """Return whether each object row includes its segment's header."""
    return "header_body" in objects_df.columns


def load_bodies(objects_df: DataFrame, total_bytes: int = 0) -> DataFrame:
    """Return the objects with the ``body`` column populated."""
    return (
        load_file_contents(objects_df, "object_key", "body", total_bytes)
        if is_tree(objects_df)
        else objects_df
    )


def write_tree(objects_df: DataFrame, root: str) -> None:
    """Write each object to a file at ``<root>/<object_key>``."""
    files_df = load_bodies(objects_df).select(
        F.col("object_key").alias("path"), F.col("body").alias("content")
    )
    write_files(files_df, root)


def _read_tree(
    spark: SparkSession, root: str, batches: Sequence[int] | None
) -> DataFrame:
    """List a tree and load its headers. The listing is checkpointed so all steps see the same files during uploads."""
    objects_df = materialize(_list_tree(spark, root, batches))
    key = F.col("object_key")
    is_header = key.rlike(SEGMENT_FILE_PATTERN) & key.endswith(HEADER)
    return (
        load_bodies(objects_df.filter(is_header))
        .filter(is_header)
        .unionByName(objects_df.filter(~is_header))
    )


def _list_tree(
    spark: SparkSession, root: str, batches: Sequence[int] | None
) -> DataFrame:
    """List the objects in a directory tree, leaving ``body`` null."""
    if batches is None:
        batch_dirs = [
            f"{ARCHIVE_VERSION}/{name}"
            for name in child_names(spark, f"{root}/{ARCHIVE_VERSION}")
        ]
    else:
        batch_dirs = sorted({batch_folder(batch) for batch in batches})
    return list_files(spark, root, batch_dirs).select(
        F.col("path").alias("object_key"),
        "modified_at",
        "size_bytes",
        F.lit(None).cast("binary").alias("body"),
        F.lit(to_absolute_uri(spark, root)).alias("root_uri"),
    )
