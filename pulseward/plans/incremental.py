"""Incrementally update the training feature table as files are uploaded to the archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseward.domain import (
    FOLDER_KEY,
    LABEL_COLUMN,
    TRAIN_BATCHES,
    TRAINING_KEY,
    TRAINING_SCHEMA,
)
from pulseward.functions.keys import folder_rank, key_range
from pulseward.operators.catalog import build_segment_catalog, get_segment_files
from pulseward.operators.labels import get_label_rows
from pulseward.plans.extraction import ExtractionSettings, training_features
from pulseward.session import broadcast_if_small
from pulseward.sources.archive import read_archive
from pulseward.sources.key_ranges import compute_covering_ranges, in_ranges
from pulseward.sources.patients import read_patients
from pulseward.sources.storage import materialize
from pulseward.sources.versioned import UpsertTable

FOLDER_STATE_SCHEMA = "batch INT, patient_id BIGINT, n_files BIGINT, n_bytes BIGINT, seen_until TIMESTAMP_NTZ, label_digest BIGINT"


def training_feature_table(spark: SparkSession, output_root: str) -> UpsertTable:
    """Return the training feature table. ``last_run`` is the number of the run that computed each row."""
    return UpsertTable(
        spark,
        f"{output_root}/features",
        f"{TRAINING_SCHEMA}, last_run INT",
        TRAINING_KEY,
    )


def update_training_features(
    spark: SparkSession,
    archive: DataFrame | str,
    patients: DataFrame | str,
    output_root: str,
    settings: ExtractionSettings = ExtractionSettings(),
) -> int:
    """Reprocess folders whose segment files or labels changed since the last run, and return their count.

    File changes are detected per folder by file count, total size and latest upload time. A global watermark
    would miss a slow upload that arrives after newer ones. Each changed folder is recomputed from all its files
    and its rows are replaced. State is committed last, so if a run fails before then, the next repeats its work.
    If the archive table is sorted by key, signals are read only from key ranges covering the changed folders.
    """
    feature_table = training_feature_table(spark, output_root)
    state_table = UpsertTable(
        spark, f"{output_root}/seen", FOLDER_STATE_SCHEMA, FOLDER_KEY
    )
    run_no = state_table.next_version() + 1
    files = get_segment_files(read_archive(spark, archive, TRAIN_BATCHES))
    patients = read_patients(spark, patients)
    changed_states = materialize(
        _compute_folder_states(files, patients).join(
            state_table.read(), state_table.columns, "left_anti"
        )
    )
    n_changed = changed_states.count()
    if n_changed == 0 and run_no > 1:
        return 0

    changed_folders = broadcast_if_small(changed_states.select(*FOLDER_KEY))
    if run_no > 1:
        key_ranges = [
            key_range(*rank_range)
            for rank_range in compute_covering_ranges(changed_states, folder_rank())
        ]
        files = files.filter(in_ranges("object_key", key_ranges)).join(
            changed_folders, list(FOLDER_KEY), "left_semi"
        )
    new_rows = training_features(
        materialize(build_segment_catalog(files)), files, patients, settings
    )
    stale_rows = feature_table.read().join(
        changed_folders, list(FOLDER_KEY), "left_semi"
    )
    feature_table.upsert(
        new_rows.withColumn("last_run", F.lit(run_no)), deleted=stale_rows
    )
    state_table.upsert(changed_states)
    return n_changed


def _compute_folder_states(files: DataFrame, patients: DataFrame) -> DataFrame:
    """Compute per-folder state for change detection. Labels are included because outcomes arrive after the stay."""
    file_stats = files.groupBy(*FOLDER_KEY).agg(
        F.count("*").alias("n_files"),
        F.sum("size_bytes").alias("n_bytes"),
        F.max("modified_at").alias("seen_until"),
    )
    digest = F.bit_xor(F.xxhash64("row_id", LABEL_COLUMN)).alias("label_digest")
    label_digests = get_label_rows(patients).groupBy("patient_id").agg(digest)
    return file_stats.join(label_digests, "patient_id", "left").fillna(
        {"label_digest": 0}
    )
