"""Build and query the result table: one row per patient and load, with hourly survival probabilities."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseward.domain import HOUR_COLUMNS, HOURS, LABEL_COLUMN, PLACEHOLDER_SERVICE
from pulseward.functions.features import is_unfilled
from pulseward.functions.numeric import round_to_hundredths
from pulseward.operators.feature_store import pivot_hours
from pulseward.operators.labels import get_outcomes
from pulseward.operators.ordered import last_before, time_block, with_running_aggregates
from pulseward.session import create_literal_df

ALARM_CUTOFFS_PCT = tuple(range(5, 100, 5))
N_BANDS = 10


@dataclass(frozen=True)
class ResultOptions:
    """Options for building result rows.

    ``score`` is ``survival`` or ``mortality``. An hour is unfilled if the recording does not extend past it.
    Unfilled hours are scored from their sentinel features (-1), or set to null if ``score_unfilled`` is False.
    """

    score: str = "survival"
    service: str = PLACEHOLDER_SERVICE
    score_unfilled: bool = True


def build_result_rows(
    scored_hours: DataFrame,
    keys: Sequence[str] = (),
    options: ResultOptions = ResultOptions(),
) -> DataFrame:
    """Pivot scored hours into result rows: ``keys``, ``id``, hourly scores rounded to two decimals and the service."""
    score = (
        F.col(options.score)
        if options.score_unfilled
        else F.when(~is_unfilled(), F.col(options.score))
    )
    rounded = scored_hours.withColumn("score", round_to_hundredths(score))
    pivoted = pivot_hours(
        rounded, [*keys, F.col("patient_id").alias("id")], F.col("score")
    )
    return pivoted.withColumn("services", F.lit(options.service))


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return the latest record for each patient. Assumes rows with the same patient and load are identical."""
    value_columns = [name for name in records.columns if name != "id"]
    return records.groupBy("id").agg(
        *(F.max_by(name, "loaded_at").alias(name) for name in value_columns)
    )


def valid_score(name: str) -> Column:
    """Return the stored score if it is in [0, 1], or null for invalid values such as -1 and NaN."""
    return F.when(F.col(name).between(0, 1), F.col(name))


def unpivot_hourly_scores(records: DataFrame) -> DataFrame:
    """Unpivot each record into twelve rows of ``hour_no`` and ``survival``. Invalid scores become null."""
    passthrough_columns = [name for name in records.columns if name not in HOUR_COLUMNS]
    hour_structs = [
        F.struct(F.lit(hour).alias("hour_no"), valid_score(name).alias("survival"))
        for hour, name in zip(HOURS, HOUR_COLUMNS)
    ]
    return records.select(*passthrough_columns, F.inline(F.array(*hour_structs)))


def get_valid_scores(records: DataFrame) -> DataFrame:
    """Return one row per valid hourly score."""
    return unpivot_hourly_scores(records).filter(F.col("survival").isNotNull())


def find_most_reloaded_patient(records: DataFrame) -> int | None:
    """Return the patient id with the most loads (the smallest id on ties), or None if there are no records."""
    load_counts = records.groupBy("id").agg(
        F.count_distinct("loaded_at").alias("n_loads")
    )
    top_row = load_counts.orderBy(F.desc("n_loads"), "id").first()
    return top_row["id"] if top_row else None


def get_patient_hours(records: DataFrame, patient_id: int | None) -> DataFrame:
    """Return one patient's hourly ``survival`` and ``mortality``. The filter is pushed down to the source."""
    patient_records = records.filter(F.col("id") == F.lit(patient_id))
    return unpivot_hourly_scores(patient_records).withColumn(
        "mortality", 1 - F.col("survival")
    )


def get_patient_history(records: DataFrame, patient_id: int | None) -> DataFrame:
    """Return one patient's hourly scores for every load, flagging the most recent load with ``is_latest``."""
    loads = records.filter(F.col("id") == F.lit(patient_id)).select(
        "id", "loaded_at", *HOUR_COLUMNS
    )
    latest_load = loads.groupBy("id").agg(
        F.max("loaded_at").alias("loaded_at"), F.lit(True).alias("is_latest")
    )
    hourly_scores = get_patient_hours(
        loads.dropDuplicates(["id", "loaded_at"]), patient_id
    )
    return hourly_scores.join(latest_load, ["id", "loaded_at"], "left").fillna(
        {"is_latest": False}
    )


def compute_score_trends(records: DataFrame) -> DataFrame:
    """Compute the previous score, highest prior score and number of consecutive declines over valid hours.
    Expects one record per patient."""
    ordered_window = Window.partitionBy("id").orderBy("hour_no")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    trends = get_valid_scores(records).select(
        "id",
        "hour_no",
        "survival",
        F.lag("survival").over(ordered_window).alias("previous_survival"),
        F.max("survival").over(preceding_window).alias("best_before"),
        F.row_number().over(ordered_window).alias("step"),
    )
    reset_step = F.when(F.col("survival") < F.col("previous_survival"), None).otherwise(
        F.col("step")
    )
    return trends.withColumn(
        "falling_streak", F.col("step") - F.max(reset_step).over(ordered_window)
    ).drop("step")


def summarize_score_revisions(records: DataFrame) -> DataFrame:
    """Summarize score changes between each patient's consecutive loads, by load month and scored hour.

    Expects deduplicated records. ``n_reversed`` counts the scores that crossed the 0.5 threshold.
    """
    scores = F.array(*map(valid_score, HOUR_COLUMNS))
    lagged_records = with_running_aggregates(
        records,
        ["id"],
        ["loaded_at"],
        time_block("loaded_at"),
        earlier=last_before(scores, "loaded_at"),
    )
    new_score = F.col("survival")
    old_score = F.get("earlier", F.col("hour_no") - 1)
    return (
        get_valid_scores(lagged_records)
        .filter(old_score.isNotNull())
        .groupBy(
            F.trunc(F.col("loaded_at").cast("date"), "month").alias("load_month"),
            "hour_no",
        )
        .agg(
            F.count("*").alias("n_scores"),
            F.avg(new_score - old_score).alias("mean_change"),
            F.avg(F.abs(new_score - old_score)).alias("mean_distance"),
            F.count_if((new_score < 0.5) != (old_score < 0.5)).alias("n_reversed"),
        )
    )


def with_outcome(records: DataFrame, patients: DataFrame) -> DataFrame:
    """Join the outcome label to each record, dropping patients with no known outcome."""
    return records.join(
        get_outcomes(patients).withColumnRenamed("patient_id", "id"), "id"
    )


def compute_calibration(labelled_records: DataFrame) -> DataFrame:
    """Compare predicted and observed survival per hour in ten equal-width score bins."""
    band = F.least(F.floor(N_BANDS * F.col("survival")), F.lit(N_BANDS - 1)).cast("int")
    return (
        get_valid_scores(labelled_records)
        .groupBy("hour_no", band.alias("band"))
        .agg(
            F.count("*").alias("n_patients"),
            F.avg("survival").alias("mean_survival"),
            F.avg(1 - F.col(LABEL_COLUMN)).alias("observed_survival"),
        )
    )


def count_alarms(
    labelled_records: DataFrame, cutoffs_pct: Sequence[int] = ALARM_CUTOFFS_PCT
) -> DataFrame:
    """Compute the confusion matrix of alarms against outcomes for each cutoff and hour.

    A patient is flagged once their running minimum score is at or below the cutoff. Pre-aggregating by the
    lowest cutoff that flags each patient reduces the data to a few hundred rows.
    """

    def lowest_triggered_cutoff(score: Column) -> Column:
        return F.coalesce(
            *(F.when(score <= pct / 100, pct) for pct in sorted(cutoffs_pct))
        )

    scores = [valid_score(name) for name in HOUR_COLUMNS]
    running_mins = {
        name: F.array_min(F.array(*scores[:hour]))
        for hour, name in zip(HOURS, HOUR_COLUMNS)
    }
    counts = (
        unpivot_hourly_scores(labelled_records.withColumns(running_mins))
        .groupBy(
            "hour_no",
            LABEL_COLUMN,
            lowest_triggered_cutoff(F.col("survival")).alias("flagged_from"),
        )
        .count()
    )
    all_hours = create_literal_df(
        labelled_records.sparkSession, [(hour,) for hour in HOURS], "hour_no INT"
    )
    is_flagged = F.coalesce(F.col("flagged_from") <= F.col("cutoff_pct"), F.lit(False))

    def count_patients(label: int, condition: Column) -> Column:
        return F.sum(
            F.when(
                (F.col(LABEL_COLUMN) == label) & condition, F.col("count")
            ).otherwise(0)
        )

    return (
        counts.unionByName(all_hours, allowMissingColumns=True)
        .withColumn("cutoff_pct", F.explode(F.lit(list(cutoffs_pct))))
        .groupBy("cutoff_pct", "hour_no")
        .agg(
            count_patients(1, is_flagged).alias("died_flagged"),
            count_patients(1, ~is_flagged).alias("died_unflagged"),
            count_patients(0, is_flagged).alias("lived_flagged"),
            count_patients(0, ~is_flagged).alias("lived_unflagged"),
        )
    )
