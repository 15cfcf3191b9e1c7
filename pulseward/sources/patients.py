"""Read patient information from a CSV file with a header or from a table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseward.functions.csv_text import parse_flag, parse_id
from pulseward.sources.storage import literal_path, read_parquet
from pulseward.sources.tables import TABLE_SCHEMAS


def read_patients(spark: SparkSession, source: DataFrame | str) -> DataFrame:
    """Read ``row_id``, ``subject_id`` and ``expire_flag`` for each patient row.

    ``source`` is a DataFrame, a path ending in ``.csv`` or ``.csv.gz``, or the path of a Parquet table.
    CSV columns are resolved by name, and only ``SUBJECT_ID`` and ``EXPIRE_FLAG`` are required. For CSV input,
    flags other than 0 or 1 become null, and rows without a valid subject ID are dropped.
    """
    if isinstance(source, str):
        is_csv = source.lower().endswith((".csv", ".csv.gz"))
        source = (
            _read_patients_csv(spark, source)
            if is_csv
            else read_parquet(spark, TABLE_SCHEMAS["patients"], source)
        )
    if "row_id" not in map(str.lower, source.columns):
        source = _with_row_ids(source)
    return source.select("row_id", "subject_id", "expire_flag")


def _read_patients_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV, enabling ``multiLine`` only if a quoted field spans lines, since it makes the file unsplittable."""
    has_unbalanced_quotes = F.regexp_count("value", F.lit('"')) % 2 == 1
    is_multiline = (
        not spark.read.text(literal_path(path)).filter(has_unbalanced_quotes).isEmpty()
    )
    raw_df = spark.read.csv(
        literal_path(path), header=True, multiLine=is_multiline, escape='"'
    )
    parsers = {"subject_id": parse_id, "expire_flag": parse_flag}
    if "row_id" in map(str.lower, raw_df.columns):
        parsers["row_id"] = parse_id
    parsed_df = raw_df.select(
        *(parse(F.trim(name)).alias(name) for name, parse in parsers.items())
    )
    return parsed_df.filter(F.col("subject_id").isNotNull())


def _with_row_ids(patients_df: DataFrame) -> DataFrame:
    """Add a surrogate ``row_id`` that distinguishes a subject's rows and is stable when rows are reordered or added."""
    counts_df = patients_df.groupBy("subject_id", "expire_flag").count()
    numbered_df = counts_df.withColumn(
        "copy_no", F.explode(F.sequence(F.lit(1), "count"))
    )
    return numbered_df.withColumn(
        "row_id", F.xxhash64("subject_id", "copy_no", "expire_flag")
    )
