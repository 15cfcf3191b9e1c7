"""Manifests listing the directories that make up each version of a stored table.

Manifests are immutable. Each path encodes its version with two digits per directory level, so finding the
latest takes only a few small listings, regardless of the number of versions.
"""

from collections.abc import Sequence
from textwrap import wrap

from pyspark.sql import SparkSession

from pulseward.sources.storage import (
    child_names,
    write_text_atomically,
    exists,
    read_text,
)

VERSION_DIGITS = 10


def commit_manifest(
    spark: SparkSession, root: str, version: int, data_dirs: Sequence[str]
) -> None:
    """Write a manifest listing the version's data directories, unless the version is already committed."""
    path = "/".join([root, *_version_to_path_parts(version)])
    if not exists(spark, path):
        write_text_atomically(spark, path, "\n".join(data_dirs))


def read_latest_manifest(
    spark: SparkSession, root: str, before: int | None = None
) -> list[str]:
    """Return the directories of the latest version (earlier than ``before``, if given), or ``[]`` if there is none."""
    if before == 0:
        return []
    max_parts = _version_to_path_parts((before or 10**VERSION_DIGITS) - 1)
    parts = (
        max_parts
        if exists(spark, "/".join([root, *max_parts]))
        else _find_latest_manifest_parts(spark, root, [], max_parts)
    )
    return read_text(spark, "/".join([root, *parts])).split() if parts else []


def _version_to_path_parts(version: int) -> list[str]:
    return wrap(f"{version:0{VERSION_DIGITS}d}", 2)


def _find_latest_manifest_parts(
    spark: SparkSession, root: str, start: list[str], max_parts: list[str]
) -> list[str] | None:
    """Return the path parts of the latest manifest with the prefix ``start``, up to and including ``max_parts``."""
    if len(start) == len(max_parts):
        return start
    for name in reversed(child_names(spark, "/".join([root, *start]))):
        prefix = [*start, name]
        if (
            name.isdigit()
            and prefix <= max_parts
            and (parts := _find_latest_manifest_parts(spark, root, prefix, max_parts))
        ):
            return parts
    return None
