"""Streaming jobs for the monitors' heart-rate feed, which can contain duplicate and arbitrarily late rows."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from pulseward.domain import FEATURE_FIELDS, HOUR_SAMPLES, HOURS, PATIENT_KEY
from pulseward.functions.clock import timestamp_after_samples, seconds_interval
from pulseward.operators import rates
from pulseward.operators.episodes import (
    filter_nearby_episodes,
    merge_episodes,
    runs_to_episodes,
)
from pulseward.operators.feature_store import FEATURE_KEY
from pulseward.operators.statistics import (
    compute_filled_hourly_features,
    build_rate_histogram,
    compute_stay_features,
)
from pulseward.session import run_concurrently
from pulseward.sources.storage import materialize
from pulseward.sources.tables import TABLE_SCHEMAS
from pulseward.sources.versioned import AppendTable, UpsertTable, AggregateTable
from pulseward.streaming.job import StreamJob
from pulseward.streaming.ledger import LEDGER_SCHEMA, RECEIPT_FIELD, deduplicate_runs

LATE_AFTER_SECONDS = 600

_LANDED_SCHEMA = f"{TABLE_SCHEMAS['hr_runs']}, is_late BOOLEAN, {RECEIPT_FIELD}"
_RUN_SCHEMA = "patient_id BIGINT, start_i BIGINT, run_len BIGINT, hr FLOAT"
_HISTOGRAM_SCHEMA = "patient_id BIGINT, hr FLOAT, run_len BIGINT"
_STAY_SCHEMA = f"patient_id BIGINT, n_samples BIGINT, {FEATURE_FIELDS}"
_HOUR_SCHEMA = f"patient_id BIGINT, hour_no INT, {FEATURE_FIELDS}"
_WINDOW_SCHEMA = (
    "patient_id BIGINT, window_start TIMESTAMP_NTZ, n_runs BIGINT, n_samples BIGINT, n_missing BIGINT, "
    "min_hr DOUBLE, max_hr DOUBLE, sum_hr DOUBLE"
)
_EPISODE_SCHEMA = "patient_id BIGINT, started_at TIMESTAMP_NTZ, ended_at TIMESTAMP_NTZ, n_runs BIGINT, n_samples BIGINT"


class RateIngest(StreamJob):
    """Ingests deduplicated runs, flagging those received more than ten minutes after they ended as late."""

    input_table = "hr_runs"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.runs = AppendTable(
            spark, f"{folder}/runs", _LANDED_SCHEMA, order="receipt_second"
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return rates.get_valid_runs(stream).writeStream.foreachBatch(self.take_delivery)

    def take_delivery(self, runs: DataFrame, batch_id: int) -> None:
        """Append new runs, using the target table itself as the deduplication ledger."""
        late_cutoff = timestamp_after_samples(
            "measured_at", "run_len"
        ) + seconds_interval(LATE_AFTER_SECONDS)
        new_runs = deduplicate_runs(runs, self.runs, batch_id)
        self.runs.append(
            new_runs.withColumn("is_late", F.col("received_at") > late_cutoff), batch_id
        )

    def result(self) -> DataFrame:
        return self.runs.read().drop("receipt_second")


class DeduplicatedRunsJob(StreamJob):
    """Base class for jobs that process each valid run exactly once, however late it arrives."""

    input_table = "hr_runs"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.ledger = AppendTable(
            spark, f"{folder}/seen_runs", LEDGER_SCHEMA, order="receipt_second"
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return rates.get_valid_runs(stream).writeStream.foreachBatch(self.take_delivery)

    def take_delivery(self, runs: DataFrame, batch_id: int) -> None:
        """Deduplicate the micro-batch, record the new runs in the ledger and pass them to ``add_runs``."""
        new_runs = materialize(deduplicate_runs(runs, self.ledger, batch_id))
        run_concurrently(
            self.spark,
            [
                lambda: self.ledger.append(new_runs, batch_id),
                lambda: self.add_runs(new_runs, batch_id),
            ],
        )

    @abstractmethod
    def add_runs(self, runs: DataFrame, batch_id: int) -> None:
        """Process the deduplicated runs of one micro-batch."""


class StayStatistics(DeduplicatedRunsJob):
    """Incrementally updates each patient's whole-stay features from a persisted heart-rate histogram."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.histograms = AggregateTable(
            spark, f"{folder}/histograms", _HISTOGRAM_SCHEMA, {"run_len": F.sum}
        )
        self.features = UpsertTable(
            spark, f"{folder}/features", _STAY_SCHEMA, PATIENT_KEY
        )

    def add_runs(self, runs: DataFrame, batch_id: int) -> None:
        def update_features() -> None:
            existing = self.histograms.read(
                before=batch_id, among=runs.select(*PATIENT_KEY)
            )
            self.features.upsert(
                compute_stay_features(
                    existing.unionByName(runs.select(existing.columns)), PATIENT_KEY
                ),
                batch_id,
            )

        batch_histograms = build_rate_histogram(runs, PATIENT_KEY)
        run_concurrently(
            self.spark,
            [update_features, lambda: self.histograms.add(batch_histograms, batch_id)],
        )

    def result(self) -> DataFrame:
        return self.features.read()


class RateWindows(DeduplicatedRunsJob):
    """Aggregates heart rate per patient in 1-hour windows sliding by 30 minutes. Late runs update their windows."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        sum_aggs = dict.fromkeys(("n_runs", "n_samples", "n_missing", "sum_hr"), F.sum)
        aggregations = {**sum_aggs, "min_hr": F.min, "max_hr": F.max}
        self.windows = AggregateTable(
            spark, f"{folder}/windows", _WINDOW_SCHEMA, aggregations
        )

    def add_runs(self, runs: DataFrame, batch_id: int) -> None:
        self.windows.add(rates.aggregate_sliding_windows(runs), batch_id)

    def result(self) -> DataFrame:
        return rates.with_mean_rate(self.windows.read())


class SignalLoss(DeduplicatedRunsJob):
    """Tracks episodes in which a monitor reported no heart rate. A late run can merge two episodes."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.episodes = UpsertTable(
            spark, f"{folder}/episodes", _EPISODE_SCHEMA, [*PATIENT_KEY, "started_at"]
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return super().writer(rates.get_valid_runs(stream).filter(F.col("hr") == 0))

    def add_runs(self, runs: DataFrame, batch_id: int) -> None:
        new_episodes = runs_to_episodes(runs)
        nearby = filter_nearby_episodes(
            self.episodes.read(before=batch_id, among=runs.select(*PATIENT_KEY)),
            new_episodes,
        )
        self.episodes.upsert(
            merge_episodes(new_episodes.unionByName(nearby)), batch_id, deleted=nearby
        )

    def result(self) -> DataFrame:
        return self.episodes.read()


class PrefixStatistics(StreamJob):
    """Publishes features for each scoring hour once it is complete, and recomputes them when late runs arrive.

    A late run can only shift other runs later in the series, so runs past the twelfth hour never affect the
    result. Only runs up to that point are stored, and they are also used for deduplication.
    """

    input_table = "hr_runs"

    def __init__(
        self, spark: SparkSession, folder: str, hour_samples: int = HOUR_SAMPLES
    ):
        super().__init__(spark, folder)
        self.hour_samples = hour_samples
        self.early_runs = AppendTable(spark, f"{folder}/early_runs", _RUN_SCHEMA)
        self.features = UpsertTable(
            spark, f"{folder}/features", _HOUR_SCHEMA, FEATURE_KEY
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            rates.get_valid_runs(stream)
            .select(*rates.RUN_COLUMNS)
            .writeStream.foreachBatch(self.take_delivery)
        )

    def take_delivery(self, runs: DataFrame, batch_id: int) -> None:
        """Recompute hourly features for patients with incoming runs inside the scoring horizon."""
        horizon_samples = HOURS[-1] * self.hour_samples
        stored_runs = self.early_runs.read(
            before=batch_id, among=runs.select(*PATIENT_KEY)
        )
        horizons = stored_runs.groupBy(*PATIENT_KEY).agg(
            F.when(F.sum("run_len") > horizon_samples, F.max("start_i")).alias(
                "horizon_i"
            )
        )
        within_horizon = F.col("horizon_i").isNull() | (
            F.col("start_i") < F.col("horizon_i")
        )
        incoming_runs = (
            runs.join(horizons, list(PATIENT_KEY), "left")
            .filter(within_horizon)
            .drop("horizon_i")
        )
        existing_runs = stored_runs.join(
            incoming_runs.select(*PATIENT_KEY).distinct(),
            list(PATIENT_KEY),
            "left_semi",
        )
        merged_runs = (
            incoming_runs.withColumn("is_new", F.lit(True))
            .unionByName(existing_runs.withColumn("is_new", F.lit(False)))
            .groupBy(*rates.RUN_COLUMNS)
            .agg(F.bool_and("is_new").alias("is_new"))
        )
        scoring_runs = materialize(
            rates.get_scoring_runs(materialize(merged_runs), self.hour_samples)
        )
        run_concurrently(
            self.spark,
            [
                lambda: self.early_runs.append(scoring_runs.filter("is_new"), batch_id),
                lambda: self.publish(
                    compute_filled_hourly_features(
                        scoring_runs, PATIENT_KEY, self.hour_samples
                    ),
                    batch_id,
                ),
            ],
        )

    def publish(self, hourly_features: DataFrame, batch_id: int) -> None:
        """Upsert the new and recomputed hourly features."""
        self.features.upsert(hourly_features, batch_id)

    def result(self) -> DataFrame:
        return self.features.read()
