"""Queries that validate and profile the typed feature table."""

from pyspark.sql import DataFrame, SparkSession

from pulseward.operators import feature_store
from pulseward.sources.tables import read_table


def audit_hourly_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check that each patient has twelve valid hourly rows that form a consistent cumulative sequence."""
    return feature_store.audit_hours(read_table(spark, sf_dir, "feature_store"))


def feature_profile_by_outcome(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile each feature's distribution by mortality outcome, for whole stays and for each hour."""
    return feature_store.profile_by_outcome(read_table(spark, sf_dir, "feature_store"))


def feature_shift_by_hour(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure each hour's feature drift from the whole-stay features used to train the random forest."""
    return feature_store.compute_feature_drift(
        read_table(spark, sf_dir, "feature_store")
    )


def feature_correlations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute pairwise correlations among the features and the outcome over the training rows."""
    return feature_store.compute_correlations(
        feature_store.get_training_rows(read_table(spark, sf_dir, "feature_store"))
    )


def pivot_hourly_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pivot to one row per patient and feature, with a column per hour."""
    return feature_store.pivot_features(read_table(spark, sf_dir, "feature_store"))
