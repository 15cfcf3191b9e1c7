"""Patient subgroups by gender and age, for evaluating model performance across demographics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "unknown"
# Maps each band's minimum age, in completed years, to its label.
AGE_BANDS = {0: "under 45", 45: "45 to 64", 65: "65 to 79", 80: "80 and over"}


def explode_subgroups(records: DataFrame, patients: DataFrame) -> DataFrame:
    """Explode each record with a match in ``patients`` into one row per ``trait``, with the patient's ``subgroup``.

    The traits are ``gender`` and ``age`` at load time. If a patient has several rows, the first non-null value is used.
    """
    demographics = patients.groupBy(F.col("subject_id").alias("id")).agg(
        _first_non_null(F.nullif(F.upper(F.trim("gender")), F.lit(""))).alias("gender"),
        _first_non_null(F.col("dob")).alias("dob"),
    )
    age = (_date_to_int("loaded_at") - _date_to_int("dob")) / 10_000
    bands = [
        F.when(age >= min_age, label) for min_age, label in reversed(AGE_BANDS.items())
    ]
    subgroups = F.create_map(
        F.lit("gender"),
        F.coalesce("gender", F.lit(UNKNOWN)),
        F.lit("age"),
        F.coalesce(*bands, F.lit(UNKNOWN)),
    )
    return records.join(demographics, "id").select(
        *records.columns, F.explode(subgroups).alias("trait", "subgroup")
    )


def _first_non_null(value: Column) -> Column:
    return F.min_by(value, F.when(value.isNotNull(), F.col("row_id")))


def _date_to_int(date_column: str) -> Column:
    """Encode a date as a YYYYMMDD integer, so each birthday is a multiple of 10,000 after the date of birth."""
    return (
        F.year(date_column).cast("bigint") * 10_000
        + F.month(date_column) * 100
        + F.dayofmonth(date_column)
    )
