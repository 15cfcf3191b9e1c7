"""Streaming jobs replayed over the stored tables in several micro-batches, with a restart midway."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseward.domain import RESULT_SCHEMA
from pulseward.functions.clock import epoch_seconds
from pulseward.plans.prediction import train_and_save
from pulseward.session import create_literal_df
from pulseward.sources.storage import new_scratch_path
from pulseward.sources.tables import read_table
from pulseward.streaming import rate_feed, scoring, uploads
from pulseward.streaming.job import StreamJob
from pulseward.streaming.replay import replay


def stream_segment_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Emit each segment once both of its files have been uploaded."""
    job = uploads.SegmentPairs(spark, new_scratch_path(spark, "segment-pairs"))
    return replay(
        job, read_table(spark, sf_dir, "wave_files"), epoch_seconds("modified_at")
    )


def stream_train_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally update the labelled whole-stay features as files are uploaded."""
    job = uploads.TrainingFeatures(
        spark,
        new_scratch_path(spark, "features"),
        read_table(spark, sf_dir, "patients"),
    )
    return replay(
        job, read_table(spark, sf_dir, "wave_files"), epoch_seconds("modified_at")
    )


def stream_rate_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the heart-rate feed exactly once, flagging late-arriving rows."""
    return _replay_feed(
        rate_feed.RateIngest(spark, new_scratch_path(spark, "rate-ingest")), sf_dir
    )


def stream_stay_statistics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally update each patient's whole-stay features from the heart-rate feed."""
    return _replay_feed(
        rate_feed.StayStatistics(spark, new_scratch_path(spark, "stay-statistics")),
        sf_dir,
    )


def stream_prefix_statistics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute features for each completed early hour of a stay, updating them when a late run arrives."""
    return _replay_feed(
        rate_feed.PrefixStatistics(spark, new_scratch_path(spark, "prefix-statistics")),
        sf_dir,
    )


def stream_rate_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate each patient's heart rate over one-hour windows sliding every 30 minutes."""
    return _replay_feed(
        rate_feed.RateWindows(spark, new_scratch_path(spark, "rate-windows")), sf_dir
    )


def stream_signal_loss(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect episodes in which a patient's monitor reported no heart rate."""
    return _replay_feed(
        rate_feed.SignalLoss(spark, new_scratch_path(spark, "signal-loss")), sf_dir
    )


def stream_risk_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update each patient's result row with risk scores as hourly features arrive."""
    features_df = read_table(spark, sf_dir, "feature_store")
    scratch_dir = new_scratch_path(spark, "risk-scores")
    model_path = train_and_save(features_df, scratch_dir)
    if model_path is None:
        return create_literal_df(spark, [], RESULT_SCHEMA)
    return replay(
        scoring.RiskScores(spark, scratch_dir, model_path),
        features_df,
        F.col("hour_no"),
    )


def stream_feed_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update each patient's result row with hourly risk scores computed directly from the heart-rate feed."""
    scratch_dir = new_scratch_path(spark, "feed-scores")
    model_path = train_and_save(read_table(spark, sf_dir, "feature_store"), scratch_dir)
    if model_path is None:
        return create_literal_df(spark, [], RESULT_SCHEMA)
    return _replay_feed(scoring.FeedScores(spark, scratch_dir, model_path), sf_dir)


def _replay_feed(job: StreamJob, sf_dir: str) -> DataFrame:
    return replay(
        job, read_table(job.spark, sf_dir, "hr_runs"), epoch_seconds("received_at")
    )
