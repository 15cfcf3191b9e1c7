"""Helpers for waveform archive object keys: ``1.0/p<batch>/p<patient>/<record name>.<hea or dat>``."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulseward.domain import PREDICT_BATCHES, TRAIN_BATCHES

ARCHIVE_VERSION = "1.0"
HEADER, SIGNAL = "hea", "dat"
PATIENT_FOLDER_PATTERN = r"\A1\.0/p[0-9]{2}/p[0-9]{6}/"
SEGMENT_FILE_PATTERN = PATIENT_FOLDER_PATTERN + r"[0-9]{7}_[0-9]{4}\.(?:hea|dat)\z"
_IDS_PER_BATCH = 10**6


def batch_folder(batch: int) -> str:
    """Return a batch's folder path relative to the archive root."""
    return f"{ARCHIVE_VERSION}/p{batch:02d}"


def in_batches(key: Column, batches: Iterable[int]) -> Column:
    """Check whether a key is in any of the batches, using prefix filters that push down to the Parquet scan."""
    return reduce(
        or_,
        (key.startswith(f"{batch_folder(batch)}/") for batch in batches),
        F.lit(False),
    )


def folder_rank() -> Column:
    """Combine ``batch`` and ``patient_id`` into a numeric sort key that matches object key order."""
    return F.col("batch") * _IDS_PER_BATCH + F.col("patient_id")


def key_range(first_rank: int, last_rank: int) -> tuple[str, str]:
    """Return lower and upper bounds for the segment file keys in an inclusive range of folder ranks."""
    first_prefix, last_prefix = (
        f"{batch_folder(rank // _IDS_PER_BATCH)}/p{rank % _IDS_PER_BATCH:06d}/"
        for rank in (first_rank, last_rank)
    )
    return first_prefix, f"{last_prefix}~"


def folder_fields(key: Column) -> dict[str, Column]:
    """Extract the batch and patient id from a key under a patient folder."""
    return {
        "batch": key.substr(6, 2).try_cast("int"),
        "patient_id": key.substr(10, 6).try_cast("bigint"),
    }


def segment_fields(key: Column) -> dict[str, Column]:
    """Extract the batch, patient id, record name and file extension (``kind``) from a segment file's key."""
    return {
        **folder_fields(key),
        "record_name": key.substr(17, 12),
        "kind": key.substr(30, 3),
    }


def batch_role(batch: Column) -> Column:
    """Map a batch to its dataset split: ``train``, ``predict`` or ``unused``."""
    return (
        F.when(batch.isin(*TRAIN_BATCHES), "train")
        .when(batch.isin(*PREDICT_BATCHES), "predict")
        .otherwise("unused")
    )
