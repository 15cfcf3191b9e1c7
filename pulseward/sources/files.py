"""Distributed listing, reading and writing of directory trees with many small files.

Spark's built-in file sources do not suit the archive layout: they keep the full listing on the driver, skip
empty files, and give no control over output file names. Tasks access the files through
``pyarrow.fs``, so executors need credentials that PyArrow can find.
"""

import posixpath
import re
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from itertools import islice
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseward.session import create_literal_df, repartition_by_keys
from pulseward.sources.storage import to_absolute_uri

LISTING_SCHEMA = (
    "path STRING, is_folder BOOLEAN, size_bytes BIGINT, modified_at TIMESTAMP_NTZ"
)
LISTING_BATCH_ROWS = 10_000
CONTENT_BATCH_BYTES = 32 * 2**20


def open_root(root_uri: str) -> arrow_fs.FileSystem:
    """Return a file system that resolves paths relative to ``root_uri``."""
    filesystem, root = arrow_fs.FileSystem.from_uri(
        re.sub(r"\As3[an]:", "s3:", root_uri)
    )
    return arrow_fs.SubTreeFileSystem(root, filesystem)


def list_files(
    spark: SparkSession, root: str, subdirs: Sequence[str] = ("",)
) -> DataFrame:
    """List ``path``, ``size_bytes`` and ``modified_at`` for all files under the root or the given subdirectories.

    Their immediate children are distributed across the cluster, and each is then listed recursively.
    """
    root_uri = to_absolute_uri(spark, root)

    def expand_dirs(entries_df: DataFrame, recursive: bool) -> DataFrame:
        def list_dirs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filesystem = open_root(root_uri)
            for batch in batches:
                yield batch.filter(pc.invert(batch["is_folder"]))
                child_entries = (
                    _to_listing_entry(info)
                    for directory in batch["path"]
                    .filter(batch["is_folder"])
                    .to_pylist()
                    for info in filesystem.get_file_info(
                        arrow_fs.FileSelector(directory, True, recursive)
                    )
                )
                while rows := list(islice(child_entries, LISTING_BATCH_ROWS)):
                    yield pa.RecordBatch.from_pylist(rows, batch.schema)

        return repartition_by_keys(entries_df, "path").mapInArrow(
            list_dirs, LISTING_SCHEMA
        )

    subdirs_df = create_literal_df(
        spark, [(subdir, True, None, None) for subdir in subdirs], LISTING_SCHEMA
    )
    return (
        expand_dirs(expand_dirs(subdirs_df, False), True)
        .filter(~F.col("is_folder"))
        .drop("is_folder")
    )


def load_file_contents(
    files_df: DataFrame, path_col: str, content_col: str, total_bytes: int = 0
) -> DataFrame:
    """Fill nulls in the binary column ``content_col`` from the file at each row's ``root_uri`` and ``path_col``.

    ``total_bytes``, if known, scales the partition count so that task size stays bounded.
    """

    def read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_file = make_file_opener()
        for batch in batches:
            rows, n_bytes = [], 0
            for row in batch.to_pylist():
                if row[content_col] is None:
                    with open_file(row["root_uri"], row[path_col]) as file:
                        row[content_col] = file.read()
                rows.append(row)
                n_bytes += len(row[content_col])
                if n_bytes >= CONTENT_BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, batch.schema)
                    rows, n_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, batch.schema)

    return repartition_by_keys(files_df, path_col, n_bytes=total_bytes).mapInArrow(
        read_contents, files_df.schema
    )


def make_file_opener() -> Callable[[str, str], pa.NativeFile]:
    """Return a function that opens a file by root URI and relative path, caching one file system per root."""
    get_filesystem = cache(open_root)
    return lambda root_uri, path: get_filesystem(root_uri).open_input_file(path)


def write_files(files_df: DataFrame, root: str) -> None:
    """Write each row's binary ``content`` to its ``path`` under the root.

    Each file is written to a temporary path and renamed when complete, so task failures and retries are safe.
    """

    def write_file(filesystem: arrow_fs.FileSystem, row: dict) -> None:
        parent_dir, name = posixpath.split(_validate_relative_path(row["path"]))
        temp_path = posixpath.join(parent_dir, f".{uuid4().hex}")
        if parent_dir:
            filesystem.create_dir(parent_dir)
        with filesystem.open_output_stream(temp_path, compression=None) as file:
            file.write(row["content"])
        filesystem.move(temp_path, posixpath.join(parent_dir, name))

    _for_each_file(files_df.select("path", "content"), root, write_file)


def move_files(moves_df: DataFrame, root: str) -> None:
    """Move each row's file from ``path`` to ``new_path``, both relative to the root. Idempotent."""

    def move_file(filesystem: arrow_fs.FileSystem, row: dict) -> None:
        if filesystem.get_file_info(_validate_relative_path(row["path"])).is_file:
            filesystem.create_dir(
                posixpath.dirname(_validate_relative_path(row["new_path"]))
            )
            filesystem.move(row["path"], row["new_path"])

    _for_each_file(moves_df.select("path", "new_path"), root, move_file)


def _to_listing_entry(info: arrow_fs.FileInfo) -> dict:
    is_folder = info.type == arrow_fs.FileType.Directory
    return {
        "path": info.path,
        "is_folder": is_folder,
        "size_bytes": info.size,
        "modified_at": info.mtime,
    }


def _validate_relative_path(path: str) -> str:
    if not {"", ".", ".."}.isdisjoint(path.split("/")):
        raise ValueError(f"not a plain relative path: {path!r}")
    return path


def _for_each_file(
    files_df: DataFrame, root: str, action: Callable[[arrow_fs.FileSystem, dict], None]
) -> None:
    root_uri = to_absolute_uri(files_df.sparkSession, root)

    def apply_action(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem = open_root(root_uri)
        for batch in batches:
            for row in batch.to_pylist():
                action(filesystem, row)
            yield batch.select(["path"])

    repartition_by_keys(files_df, "path").mapInArrow(
        apply_action, "path STRING"
    ).write.format("noop").mode("append").save()
