"""Queries on delivered patient files and on feature CSV files."""

from pyspark.sql import DataFrame, SparkSession

from pulseward.domain import FEATURES, LABEL_COLUMN
from pulseward.operators.feature_lines import infer_field_types
from pulseward.operators.feature_store import FEATURE_KEY
from pulseward.plans import feature_files, merges
from pulseward.session import run_concurrently
from pulseward.sources.feature_csv import read_written_features
from pulseward.sources.storage import new_scratch_path
from pulseward.sources.tables import read_table


def read_patient_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the subject ID and mortality flag of each delivered record, reporting files with invalid headers."""
    return merges.read_deliveries(
        read_table(spark, sf_dir, "patient_files"),
        new_scratch_path(spark, "deliveries"),
    )


def merge_patient_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert delivered labels into those from the patients table and return one current label per subject."""
    output_dir = new_scratch_path(spark, "labels")
    table = merges.label_table(spark, f"{output_dir}/labels")
    merges.init_labels(table, read_table(spark, sf_dir, "patients"))
    merges.merge_labels(table, read_table(spark, sf_dir, "patient_files"), output_dir)
    return merges.get_current_labels(table)


def read_train_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse valid training lines into named, typed columns and report rejected lines."""
    lines = read_table(spark, sf_dir, "feature_lines")
    return feature_files.load_training_lines(
        spark, lines, new_scratch_path(spark, "feature-lines")
    )


def read_predict_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load twelve hourly rows per prediction folder and report patients whose hours cannot be determined."""
    lines = read_table(spark, sf_dir, "feature_lines")
    return feature_files.load_prediction_hours(
        spark, lines, new_scratch_path(spark, "feature-lines")
    )


def quarantine_feature_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return invalid feature lines with their rejection reasons and store accepted lines separately."""
    lines = read_table(spark, sf_dir, "feature_lines")
    return feature_files.separate_lines(lines, new_scratch_path(spark, "feature-lines"))


def infer_feature_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer the type of each field in the feature files, with the supporting value counts."""
    return infer_field_types(read_table(spark, sf_dir, "feature_lines"))


def export_feature_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the feature table's complete rows to CSV folders and read them back."""
    output_dir = new_scratch_path(spark, "export")
    feature_files.export_features(
        read_table(spark, sf_dir, "feature_store"), output_dir
    )
    return read_written_features(spark, output_dir).select(
        *FEATURE_KEY, *FEATURES, LABEL_COLUMN
    )


def merge_feature_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert rows from the feature files into the feature table and return the merged table."""
    output_dir = new_scratch_path(spark, "feature-store")
    lines = read_table(spark, sf_dir, "feature_lines")
    table = merges.feature_table(spark, f"{output_dir}/features")
    _, training_lines, prediction_hours = run_concurrently(
        spark,
        [
            lambda: merges.init_features(
                table, read_table(spark, sf_dir, "feature_store")
            ),
            lambda: feature_files.load_training_lines(spark, lines, output_dir),
            lambda: feature_files.load_prediction_hours(spark, lines, output_dir),
        ],
    )
    merges.merge_features(table, training_lines, prediction_hours)
    return table.read()
