"""Outcome labels from the patient sheet, which may have missing or duplicate patients, and later CSV deliveries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseward.domain import LABEL_COLUMN
from pulseward.functions.csv_text import (
    csv_fields,
    csv_records,
    csv_value,
    parse_flag,
    parse_id,
)
from pulseward.functions.features import is_labelled

# Required columns in the header of a delivered file.
SUBJECT_COLUMN = "SUBJECT_ID"
FLAG_COLUMN = "EXPIRE_FLAG"


def get_label_rows(patients: DataFrame) -> DataFrame:
    """Return ``patient_id``, ``row_id`` and the label for each labelled row of the patient sheet."""
    return patients.filter(is_labelled("expire_flag")).select(
        F.col("subject_id").alias("patient_id"),
        "row_id",
        F.col("expire_flag").alias(LABEL_COLUMN),
    )


def get_outcomes(patients: DataFrame) -> DataFrame:
    """Return one label per labelled patient; a recorded death takes precedence over other rows."""
    return (
        get_label_rows(patients)
        .groupBy("patient_id")
        .agg(F.max(LABEL_COLUMN).alias(LABEL_COLUMN))
    )


def count_labels(patients: DataFrame) -> DataFrame:
    """Return the row count, label count, and minimum and maximum label for each patient in the sheet."""
    flag = F.when(is_labelled("expire_flag"), F.col("expire_flag"))
    return patients.groupBy(F.col("subject_id").alias("patient_id")).agg(
        F.count("*").alias("n_rows"),
        F.count(flag).alias("n_labels"),
        F.min(flag).alias("lowest_flag"),
        F.max(flag).alias("highest_flag"),
    )


def get_single_labels(patients: DataFrame) -> DataFrame:
    """Return the label of each patient with exactly one labelled row."""
    return (
        count_labels(patients)
        .filter("n_labels = 1")
        .select("patient_id", F.col("highest_flag").alias(LABEL_COLUMN))
    )


def audit_labels(folders: DataFrame, patients: DataFrame) -> DataFrame:
    """Classify each folder's patient label as ``absent``, ``no_flag``, ``repeated``, ``conflict`` or ``ok``."""
    labels_match = F.col("lowest_flag") == F.col("highest_flag")
    status = (
        F.when(F.col("n_rows").isNull(), "absent")
        .when(F.col("n_labels") == 0, "no_flag")
        .when(F.col("n_labels") == 1, "ok")
        .when(labels_match, "repeated")
        .otherwise("conflict")
    )
    return folders.join(count_labels(patients), "patient_id", "left").select(
        *folders.columns,
        F.zeroifnull("n_rows").alias("n_rows"),
        F.zeroifnull("n_labels").alias("n_labels"),
        status.alias("status"),
        F.when(labels_match, F.col("highest_flag")).alias(LABEL_COLUMN),
    )


def parse_delivered_records(files: DataFrame) -> DataFrame:
    """Parse delivered CSV files into typed records, each with its ``record_no`` in the file.

    The subject and flag positions are resolved from each file's header. A record ``is_valid`` if both parse.
    """

    def get_field(position_col: str) -> Column:
        return csv_value(F.get("fields", F.col(position_col) - 1))

    records = (
        _with_column_positions(files)
        .select("*", F.posexplode("records").alias("record_no", "record"))
        .filter(F.col("record_no") > 0)
        .withColumn("fields", csv_fields(F.col("record")))
    )
    values = F.struct(
        parse_id(get_field("subject_place")).alias("subject_id"),
        parse_flag(get_field("flag_place")).alias("expire_flag"),
    )
    # Use a generator (inline) so the values are parsed once instead of being re-evaluated for each filter.
    parsed = records.select(
        "file_name",
        "received_at",
        F.col("record_no").cast("bigint"),
        F.inline(F.array(values)),
    )
    return parsed.withColumn(
        "is_valid", F.col("subject_id").isNotNull() & F.col("expire_flag").isNotNull()
    )


def find_missing_columns(files: DataFrame) -> DataFrame:
    """Return one row per delivered file and required column missing from its header."""
    positions = F.create_map(
        F.lit(SUBJECT_COLUMN), "subject_place", F.lit(FLAG_COLUMN), "flag_place"
    )
    columns = _with_column_positions(files).select(
        "file_name", F.explode(positions).alias("lacking_column", "place")
    )
    return columns.filter(F.col("place") == 0).drop("place")


def _with_column_positions(files: DataFrame) -> DataFrame:
    """Return each file's ``records`` and the 1-based positions of the required columns; 0 if missing."""
    column_names = F.transform(csv_fields(F.get("records", 0)), csv_value)
    return (
        files.withColumn("records", csv_records(F.col("csv_text")))
        .withColumn("names", column_names)
        .select(
            "file_name",
            "received_at",
            "records",
            F.zeroifnull(F.array_position("names", SUBJECT_COLUMN))
            .cast("int")
            .alias("subject_place"),
            F.zeroifnull(F.array_position("names", FLAG_COLUMN))
            .cast("int")
            .alias("flag_place"),
        )
    )
