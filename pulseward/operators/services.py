"""Results grouped by the hospital service responsible for the patient."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseward.domain import HOUR_COLUMNS, HOURS, LABEL_COLUMN
from pulseward.operators.ordered import last_before, time_block, with_running_aggregates
from pulseward.operators.results import valid_score, get_valid_scores

UNKNOWN_SERVICE = "UNKNOWN"


def with_service_as_of_load(records: DataFrame, transfers: DataFrame) -> DataFrame:
    """Set ``services`` on deduplicated records to the patient's service at ``loaded_at`` (an as-of join).

    Unions records and transfers into one timeline and forward-fills the service, which avoids joining each
    record to all of the patient's transfers. Timestamp ties go to the alphabetically first service name.
    """
    service_name = F.upper(F.trim("service_name"))
    changes = (
        transfers.filter((service_name != "") & F.col("changed_at").isNotNull())
        .groupBy(
            F.col("patient_id").alias("id"), F.col("changed_at").alias("loaded_at")
        )
        .agg(F.min(service_name).alias("new_service"))
    )
    timeline = records.unionByName(changes, allowMissingColumns=True)
    forward_filled = with_running_aggregates(
        timeline.withColumn("is_record", F.col("new_service").isNull()),
        ["id"],
        ["loaded_at", "is_record"],
        time_block("loaded_at"),
        in_charge=last_before("new_service", "loaded_at"),
    )
    service = F.coalesce("in_charge", F.lit(UNKNOWN_SERVICE))
    return (
        forward_filled.filter("is_record")
        .withColumn("services", service)
        .select(*records.columns)
    )


def compute_expected_deaths(labelled_records: DataFrame) -> DataFrame:
    """Compute expected deaths (from the scores) and observed deaths per service and hour."""
    return (
        get_valid_scores(labelled_records)
        .groupBy(F.col("services").alias("service_name"), "hour_no")
        .agg(
            F.count("*").alias("n_patients"),
            F.avg("survival").alias("mean_survival"),
            F.sum(1 - F.col("survival")).alias("expected_deaths"),
            F.sum(LABEL_COLUMN).alias("observed_deaths"),
        )
    )


def get_highest_risk_patients(records: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` patients per service whose latest valid survival score is lowest.

    Spark pushes the rank limit below the shuffle, so each task sends only its local top N per service.
    """
    scores_latest_first = [
        F.when(
            valid_score(name).isNotNull(),
            F.struct(F.lit(hour).alias("hour_no"), F.col(name).alias("survival")),
        )
        for hour, name in zip(reversed(HOURS), reversed(HOUR_COLUMNS))
    ]
    latest_scores = records.select(
        "services", "id", F.inline(F.array(F.coalesce(*scores_latest_first)))
    )
    rank = F.row_number().over(Window.partitionBy("services").orderBy("survival", "id"))
    return (
        latest_scores.filter(F.col("survival").isNotNull())
        .select(
            F.col("services").alias("service_name"),
            rank.alias("risk_rank"),
            "id",
            "hour_no",
            "survival",
        )
        .filter(F.col("risk_rank") <= top_n)
    )
