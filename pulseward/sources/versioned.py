"""Versioned Parquet tables that are updated incrementally, one batch of changes per version.

Each batch is written to a new folder named after its *version*, and is committed once that version's
manifest lists it. A failed write therefore leaves the table unchanged, rewriting a version is idempotent,
and write cost scales with the size of the changes rather than the table. Every 16 versions are compacted
into one folder, as are every 16 of those, so readers open few folders and write amplification stays low.
Files are sorted by an integer column, usually the patient ID, to enable data skipping when filtering on
that column. A table supports only one writer at a time.
"""

import re
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pulseward.session import filter_by_keys
from pulseward.sources.key_ranges import compute_covering_ranges, in_ranges
from pulseward.sources.manifests import read_latest_manifest, commit_manifest
from pulseward.sources.storage import child_names, read_parquet

FOLDERS_PER_MERGE = 16
MANIFESTS = "_manifests"
_FOLDER_NAME = re.compile(r"([0-9]{12})-([0-9]{12})-[0-9a-f]{32}")


class _VersionFolder(NamedTuple):
    first_version: int
    last_version: int
    name: str


class VersionedTable:
    """Base class that manages a table's version folders. Subclasses define the write API and merge logic."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, order: str = "patient_id"
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.order = order
        self.columns = StructType.fromDDL(schema).names

    def read(
        self, before: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest snapshot, or the snapshot preceding version ``before``.

        ``among`` holds a subset of the key columns. Rows are filtered to its values before they are merged.
        """
        folders = self._current_folders(before)
        changes = self._changes(folders)
        if among is not None and folders:
            if self.order in among.columns:
                changes = changes.filter(
                    in_ranges(
                        self.order, compute_covering_ranges(among, F.col(self.order))
                    )
                )
            changes = filter_by_keys(changes, among)
        return self._rows(self._merge(changes) if len(folders) > 1 else changes)

    def next_version(self) -> int:
        """Return the latest version plus one, or 0 if the table has no commits."""
        return max(
            (folder.last_version + 1 for folder in self._current_folders()), default=0
        )

    def superseded_folders(self) -> list[str]:
        """List the folders that the latest two versions no longer reference, for cleanup by a retention job."""
        latest_version = self.next_version() - 1
        referenced = {
            *self._current_folders(),
            *self._current_folders(before=latest_version),
        }
        folders = _parse_folders(child_names(self.spark, self.path))
        return [
            f"{self.path}/{f.name}"
            for f in folders
            if f not in referenced and f.last_version < latest_version
        ]

    def _merge(self, changes: DataFrame) -> DataFrame:
        """Reduce change records, which include ``_version`` and ``_deleted`` columns, to their net effect."""
        return changes

    def _commit(
        self, rows: DataFrame, version: int | None, deleted: DataFrame | None = None
    ) -> DataFrame:
        version = self.next_version() if version is None else version
        changes = rows.select(*self.columns, F.lit(False).alias("_deleted"))
        if deleted is not None:
            changes = changes.unionByName(
                deleted.withColumn("_deleted", F.lit(True)), allowMissingColumns=True
            )
        new_folder = self._write(changes, version, version)
        folders = self._compacted(
            [new_folder, *self._current_folders(before=version)], version
        )
        commit_manifest(
            self.spark,
            f"{self.path}/{MANIFESTS}",
            version,
            [folder.name for folder in folders],
        )
        return self._rows(self._changes([new_folder]))

    def _compacted(
        self, folders: list[_VersionFolder], version: int
    ) -> list[_VersionFolder]:
        """Compact the latest folders if ``version`` completes a compaction group, and return the active folders."""
        group_size = 1
        while (version + 1) % (group_size * FOLDERS_PER_MERGE) == 0:
            group_size *= FOLDERS_PER_MERGE
        if group_size == 1:
            return folders
        first_version = version + 1 - group_size
        merged = self._merge(
            self._changes([f for f in folders if f.first_version >= first_version])
        )
        if self.order in self.columns:
            # Salt with a row hash so that a skewed key, such as a long stay, can span several files.
            merged = merged.repartitionByRange(self.order, F.xxhash64(*self.columns))
        return [
            self._write(merged, first_version, version),
            *(f for f in folders if f.first_version < first_version),
        ]

    def _write(
        self, changes: DataFrame, first_version: int, last_version: int
    ) -> _VersionFolder:
        folder = _VersionFolder(
            first_version,
            last_version,
            f"{first_version:012d}-{last_version:012d}-{uuid4().hex}",
        )
        sorted_df = (
            changes.sortWithinPartitions(self.order)
            if self.order in self.columns
            else changes
        )
        sorted_df.withColumn(
            "_version", F.lit(last_version).cast("bigint")
        ).write.parquet(f"{self.path}/{folder.name}")
        return folder

    def _changes(self, folders: Sequence[_VersionFolder]) -> DataFrame:
        schema = f"{self.schema}, _deleted BOOLEAN, _version BIGINT"
        return read_parquet(
            self.spark, schema, *(f"{self.path}/{folder.name}" for folder in folders)
        )

    def _rows(self, changes: DataFrame) -> DataFrame:
        return changes.filter(~F.col("_deleted")).select(*self.columns)

    def _current_folders(self, before: int | None = None) -> list[_VersionFolder]:
        """Return the snapshot's folders, which together cover each version exactly once."""
        return _parse_folders(
            read_latest_manifest(self.spark, f"{self.path}/{MANIFESTS}", before)
        )


def _parse_folders(names: Sequence[str]) -> list[_VersionFolder]:
    return [
        _VersionFolder(int(m[1]), int(m[2]), m[0])
        for m in filter(None, map(_FOLDER_NAME.fullmatch, names))
    ]


class AppendTable(VersionedTable):
    """An append-only table."""

    def append(self, rows: DataFrame, version: int | None = None) -> None:
        """Append ``rows`` to the table."""
        self._commit(rows, version)


class UpsertTable(VersionedTable):
    """A table that keeps the latest row for each key."""

    def __init__(self, spark: SparkSession, path: str, schema: str, key: Sequence[str]):
        super().__init__(spark, path, schema)
        self.key = key

    def upsert(
        self,
        rows: DataFrame,
        version: int | None = None,
        deleted: DataFrame | None = None,
    ) -> DataFrame:
        """Atomically delete the keys in ``deleted`` and upsert ``rows`` (one per key). Return the written rows."""
        return self._commit(
            rows, version, None if deleted is None else deleted.select(*self.key)
        )

    def _merge(self, changes: DataFrame) -> DataFrame:
        precedence = F.col("_version") * 2 - F.col("_deleted").cast("int")
        value_columns = [
            name for name in (*self.columns, "_deleted") if name not in self.key
        ]
        return changes.groupBy(*self.key).agg(
            *(F.max_by(name, precedence).alias(name) for name in value_columns)
        )


class AggregateTable(VersionedTable):
    """A table of running aggregates. ``totals`` maps each value column to its aggregate function
    (sum, min or max), and the remaining columns form the grouping key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        totals: Mapping[str, Callable[[str], Column]],
    ):
        super().__init__(spark, path, schema)
        self.totals = totals

    def add(self, rows: DataFrame, version: int | None = None) -> DataFrame:
        """Add ``rows`` (one per key) to the running aggregates and return the written rows."""
        return self._commit(rows, version)

    def _merge(self, changes: DataFrame) -> DataFrame:
        key_columns = [name for name in self.columns if name not in self.totals]
        agg_exprs = [
            agg_func(name).alias(name) for name, agg_func in self.totals.items()
        ]
        return changes.groupBy(*key_columns).agg(
            *agg_exprs, F.lit(False).alias("_deleted")
        )
