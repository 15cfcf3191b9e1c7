"""Upsert incoming data into the label, feature and result tables.

Each merge writes only the changed rows, as one new table version. Merges are atomic and idempotent: a failed
merge leaves the previous version intact, and rerunning a merge changes no values.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseward.domain import FEATURES, LABEL_COLUMN, WHOLE_STAY
from pulseward.operators.feature_store import FEATURE_KEY, deduplicate_rows
from pulseward.operators.labels import (
    parse_delivered_records,
    find_missing_columns,
    get_outcomes,
)
from pulseward.operators.results import get_latest_records
from pulseward.session import run_concurrently
from pulseward.sources.storage import materialize, write_report
from pulseward.sources.tables import TABLE_SCHEMAS
from pulseward.sources.versioned import UpsertTable

LABEL_SCHEMA = (
    "subject_id BIGINT, expire_flag INT, starting_flag INT, "
    "received_at TIMESTAMP_NTZ, file_name STRING, record_no BIGINT"
)
# Sort key for delivered records; later records take precedence.
_RECORD_ORDER = ("received_at", "file_name", "record_no")


def label_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the label table: one label per subject, with its initial flag and the record that last updated it."""
    return UpsertTable(spark, path, LABEL_SCHEMA, ["subject_id"])


def init_labels(table: UpsertTable, patients: DataFrame) -> None:
    """Initialize the label table with the outcomes from the patient table."""
    flag = F.col(LABEL_COLUMN)
    initial_labels = get_outcomes(patients).select(
        F.col("patient_id").alias("subject_id"),
        flag.alias("expire_flag"),
        flag.alias("starting_flag"),
    )
    table.upsert(
        initial_labels.unionByName(table.read().limit(0), allowMissingColumns=True)
    )


def read_deliveries(files: DataFrame, output_root: str) -> DataFrame:
    """The records of delivered patient files. Faulty headers go to ``reports/files_lacking_columns``."""
    write_report(find_missing_columns(files), output_root, "files_lacking_columns")
    return parse_delivered_records(files).drop("received_at")


def merge_labels(table: UpsertTable, files: DataFrame, output_root: str) -> None:
    """Give each subject the flag of their last valid record. The rest go to ``reports/invalid_records``."""
    records = materialize(parse_delivered_records(files))
    latest_records = (
        records.filter("is_valid")
        .groupBy("subject_id")
        .agg(F.max(F.struct(*_RECORD_ORDER, "expire_flag")).alias("record"))
        .select("subject_id", "record.*")
    )
    sort_key = F.struct(*_RECORD_ORDER)
    existing = table.read().select(
        "subject_id", "starting_flag", sort_key.alias("stored_rank")
    )
    # Initial rows have null sort key fields, so they sort before any delivered record.
    is_newer = F.col("stored_rank").isNull() | (sort_key > F.col("stored_rank"))
    updates = latest_records.join(existing, "subject_id", "left").filter(is_newer)
    run_concurrently(
        table.spark,
        [
            lambda: write_report(
                records.filter(~F.col("is_valid")), output_root, "invalid_records"
            ),
            lambda: table.upsert(updates),
        ],
    )


def get_current_labels(table: UpsertTable) -> DataFrame:
    """Return each subject's current label, its source file and the merge action relative to the initial label."""
    action = (
        F.when(F.col("file_name").isNull(), "kept")
        .when(F.col("starting_flag").isNull(), "inserted")
        .when(F.col("starting_flag") == F.col("expire_flag"), "confirmed")
        .otherwise("changed")
    )
    source_file = F.col("file_name").alias("source_file")
    return table.read().select(
        "subject_id", "expire_flag", source_file, action.alias("action")
    )


def feature_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the feature table: one row per patient and hour, with its latest merge ``action``."""
    return UpsertTable(
        spark, path, f"{TABLE_SCHEMAS['feature_store']}, action STRING", FEATURE_KEY
    )


def init_features(table: UpsertTable, feature_store: DataFrame) -> None:
    """Initialize the feature table with deduplicated, typed feature rows."""
    table.upsert(deduplicate_rows(feature_store).withColumn("action", F.lit("kept")))


def merge_features(
    table: UpsertTable, training_lines: DataFrame, hourly_features: DataFrame
) -> None:
    """Upsert training lines and hourly prediction features, keeping only each patient's last training line."""
    last_line = F.max_by(
        F.struct(*FEATURES, LABEL_COLUMN), F.struct("file_path", "line_no")
    )
    stay_features = (
        training_lines.groupBy("patient_id")
        .agg(last_line.alias("line"))
        .select("patient_id", F.lit(WHOLE_STAY).alias("hour_no"), "line.*")
    )
    existing = table.read().select(*FEATURE_KEY, F.lit("replaced").alias("action"))
    table.upsert(
        stay_features.unionByName(hourly_features)
        .join(existing, list(FEATURE_KEY), "left")
        .fillna({"action": "inserted"})
    )


def record_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table holding each patient's current result row."""
    return UpsertTable(spark, path, TABLE_SCHEMAS["patient_records"], ["id"])


def merge_records(table: UpsertTable, incoming: DataFrame) -> None:
    """Upsert the latest incoming result rows that are new or have a later ``loaded_at`` than the existing row."""
    existing = table.read().select("id", F.col("loaded_at").alias("stored_at"))
    joined = get_latest_records(incoming).join(existing, "id", "left")
    table.upsert(
        joined.filter(
            F.col("stored_at").isNull() | (F.col("loaded_at") > F.col("stored_at"))
        )
    )
