"""Parsing and validation of headerless feature CSV files: seven features, the label and the patient id, in order.

Training files are stored in ``TrainFeatures/<batch>/``, with one line per stay. Prediction files are stored in
``PredictFeatures/<patient id>/``, where the hour can only be inferred from file and line order.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseward.domain import FEATURES, HOURS, LABEL_COLUMN, PATIENT_KEY
from pulseward.functions.csv_text import parse_flag, parse_id
from pulseward.functions.numeric import is_finite, integer_divide
from pulseward.operators.ordered import (
    group_sum,
    position_block,
    sum_before,
    with_running_aggregates,
)

TRAIN_FOLDER = "TrainFeatures"
PREDICT_FOLDER = "PredictFeatures"
LINE_FIELDS = (*FEATURES, LABEL_COLUMN, "patient_id")

_PATH_PATTERN = rf"\A(?:{TRAIN_FOLDER}|{PREDICT_FOLDER})/([0-9]{{1,18}})/[^/]+\.csv\z"
_NUMBER_PATTERN = r"-?[0-9]++(?:\.[0-9]++)?+(?:[eE][-+]?[0-9]++)?+"


def in_folder(folder: str) -> Column:
    """Return whether a line's file is under the given top-level folder (training or prediction)."""
    return F.col("file_path").startswith(f"{folder}/")


def parse_folder_number(path: Column | str = "file_path") -> Column:
    """Extract the batch number or patient id from a file's folder name; null for an unexpected path."""
    return F.regexp_extract(path, _PATH_PATTERN, 1).try_cast("bigint")


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add each line's typed fields and its first rejection ``reason``, if any.

    If the ``folder_no`` column is missing, it is derived from the file path.
    """
    if "folder_no" not in lines.columns:
        lines = lines.withColumn("folder_no", parse_folder_number())
    fields = F.col("fields")
    features = [
        F.get(fields, index).try_cast("double").alias(name)
        for index, name in enumerate(FEATURES)
    ]
    values = F.struct(
        F.size(fields).alias("n_fields"),
        F.col("line_text")
        .rlike(rf"\A(?:{_NUMBER_PATTERN},){{{len(FEATURES)}}}")
        .alias("has_numbers"),
        *features,
        parse_flag(F.get(fields, LINE_FIELDS.index(LABEL_COLUMN))).alias(LABEL_COLUMN),
        parse_id(F.get(fields, LINE_FIELDS.index("patient_id"))).alias("patient_id"),
    )
    # Use a generator (inline) so the values are parsed once instead of being re-evaluated for each filter.
    parsed = lines.withColumn("fields", _fields()).select(
        *lines.columns, F.inline(F.array(values))
    )
    reason = (
        F.when(F.col("folder_no").isNull(), "path")
        .when(F.col("n_fields") != len(LINE_FIELDS), "field_count")
        .when(~reduce(and_, map(is_finite, FEATURES), F.col("has_numbers")), "feature")
        .when(F.col(LABEL_COLUMN).isNull(), "flag")
        .when(F.col("patient_id").isNull(), "id")
        .when(F.col("patient_id") == 0, "placeholder")
        .when(
            in_folder(PREDICT_FOLDER) & (F.col("patient_id") != F.col("folder_no")),
            "foreign",
        )
    )
    return parsed.withColumn("reason", reason).drop("n_fields", "has_numbers")


def get_rejected_lines(validated: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with their raw text and rejection reason."""
    return validated.filter(F.col("reason").isNotNull()).select(
        "file_path", "line_no", "reason", "line_text"
    )


def get_training_lines(validated: DataFrame) -> DataFrame:
    """Return the accepted training lines with named columns. Patients are not deduplicated."""
    return _get_accepted_lines(validated, TRAIN_FOLDER)


def get_prediction_hours(validated: DataFrame) -> DataFrame:
    """Return twelve hourly rows for each patient whose accepted line count is a multiple of twelve.

    The ordered lines are split into twelve equal chunks, and each hour takes the first line of its chunk. This
    also handles folders in which every line was written several times.
    """
    numbered = with_running_aggregates(
        _get_accepted_lines(validated, PREDICT_FOLDER),
        PATIENT_KEY,
        ["file_path", "line_no"],
        F.struct("file_path", position_block("line_no")),
        n_before=sum_before(F.lit(1)),
        n_lines=group_sum(F.lit(1)),
    )
    scaled_index = F.col("n_before") * len(HOURS)
    n_lines = F.col("n_lines")
    first_lines = numbered.filter(
        (n_lines % len(HOURS) == 0) & (scaled_index % n_lines == 0)
    )
    hour_no = (integer_divide(scaled_index, n_lines) + 1).cast("int")
    return first_lines.select(
        *PATIENT_KEY, hour_no.alias("hour_no"), *FEATURES, LABEL_COLUMN
    )


def find_patients_without_hours(validated: DataFrame) -> DataFrame:
    """Return the prediction folders whose hours cannot be inferred, with their accepted line counts."""
    counts = (
        validated.filter(in_folder(PREDICT_FOLDER) & (F.col("folder_no") > 0))
        .groupBy(F.col("folder_no").alias("patient_id"))
        .agg(F.count_if(F.col("reason").isNull()).alias("n_lines"))
    )
    return counts.filter((F.col("n_lines") == 0) | (F.col("n_lines") % len(HOURS) != 0))


def infer_field_types(lines: DataFrame) -> DataFrame:
    """Count the values of each kind per top-level folder and field, and infer the field's data type."""
    value = F.col("value")
    kinds = ("empty", "integer", "decimal", "text")
    kind = (
        F.when(value == "", "empty")
        .when(value.rlike(r"\A-?[0-9]{1,18}\z"), "integer")
        .when(value.rlike(rf"\A(?:{_NUMBER_PATTERN}|NaN)\z"), "decimal")
        .otherwise("text")
    )
    inferred_type = (
        F.when(
            (F.col("n_text") > 0) | (F.col("n_integer") + F.col("n_decimal") == 0),
            "string",
        )
        .when(F.col("n_decimal") > 0, "double")
        .otherwise("integer")
    )
    return (
        lines.select(
            F.substring_index("file_path", "/", 1).alias("dataset"),
            _fields().alias("fields"),
        )
        .filter(F.size("fields") == len(LINE_FIELDS))
        .select("dataset", F.posexplode("fields").alias("place", "value"))
        .select("dataset", (F.col("place") + 1).alias("field_no"), kind.alias("kind"))
        .groupBy("dataset", "field_no")
        .agg(*(F.count_if(F.col("kind") == name).alias(f"n_{name}") for name in kinds))
        .withColumn("inferred_type", inferred_type)
    )


def _fields() -> Column:
    """Split a line into fields. Extra fields remain in one trailing element, which is enough to reject the line."""
    return F.split("line_text", ",", len(LINE_FIELDS) + 1)


def _get_accepted_lines(validated: DataFrame, folder: str) -> DataFrame:
    accepted = validated.filter(in_folder(folder) & F.col("reason").isNull())
    return accepted.select("file_path", "line_no", *LINE_FIELDS)
