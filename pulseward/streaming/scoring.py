"""Streaming jobs that compute hourly patient risk scores from features or directly from the heart-rate feed."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from pulseward.domain import HOUR_COLUMNS, HOUR_SAMPLES, RESULT_SCHEMA
from pulseward.functions.features import has_finite_features
from pulseward.models.forest import score_rows
from pulseward.operators.feature_store import is_scorable
from pulseward.operators.results import build_result_rows
from pulseward.sources.versioned import UpsertTable, AggregateTable
from pulseward.streaming.job import StreamJob
from pulseward.streaming.rate_feed import PrefixStatistics


class RiskScores(StreamJob):
    """Adds hourly scores to each patient's result row, using a saved model that is reloaded on every start.

    Duplicate rows get identical scores, so the table deduplicates them by keeping the maximum score for
    each hour, and the stream stays stateless.
    """

    input_table = "feature_store"

    def __init__(self, spark: SparkSession, folder: str, model_path: str):
        super().__init__(spark, folder)
        self.model_path = model_path
        self.records = AggregateTable(
            spark,
            f"{folder}/records",
            RESULT_SCHEMA,
            dict.fromkeys(HOUR_COLUMNS, F.max),
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        scored = score_rows(
            PipelineModel.load(self.model_path),
            stream.filter(is_scorable() & has_finite_features()),
        )
        return scored.writeStream.foreachBatch(
            lambda df, batch_id: self.records.add(build_result_rows(df), batch_id)
        )

    def result(self) -> DataFrame:
        return self.records.read()


class FeedScores(PrefixStatistics):
    """Scores each of the first twelve hours as soon as it is complete, and rescores it if a late run changes it."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model_path: str,
        hour_samples: int = HOUR_SAMPLES,
    ):
        super().__init__(spark, folder, hour_samples)
        self.model = PipelineModel.load(model_path)
        self.records = UpsertTable(spark, f"{folder}/records", RESULT_SCHEMA, ["id"])

    def publish(self, hourly_features: DataFrame, batch_id: int) -> None:
        """Upsert features and replace whole result rows, since a patient's complete hours are recomputed together."""
        stored_features = self.features.upsert(hourly_features, batch_id)
        self.records.upsert(
            build_result_rows(score_rows(self.model, stored_features)), batch_id
        )

    def result(self) -> DataFrame:
        return self.records.read()
