"""Queries on the stored heart-rate feed. All statistics are weighted by sample count, not row count."""

from pyspark.sql import DataFrame, SparkSession

from pulseward.domain import PATIENT_KEY
from pulseward.operators import census, clipping, episodes, rates, statistics
from pulseward.sources.storage import new_scratch_path, materialize_parquet
from pulseward.sources.tables import read_table


def stay_statistics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the seven features over each patient's whole stay."""
    return statistics.compute_stay_features(_read_runs(spark, sf_dir), PATIENT_KEY)


def hourly_prefix_statistics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the seven features over each patient's first 1 to 12 hours; -1 unless the stay extends past the hour."""
    return statistics.compute_hourly_features(
        rates.get_scoring_runs(_read_runs(spark, sf_dir)), PATIENT_KEY
    )


def rate_frequency_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank each patient's heart rates by time spent at each rate, most frequent first."""
    return rates.rank_rates(_read_runs(spark, sf_dir))


def hourly_block_statistics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each patient's heart rate for every hour of the stay."""
    return rates.summarize_by_hour(rates.position_runs(_read_runs(spark, sf_dir)))


def recording_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each patient's recorded, missing and lost samples, and the hours available for scoring."""
    return rates.compute_coverage(_read_runs(spark, sf_dir))


def approx_stay_median(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each patient's median rate from a histogram, which is as compact as a sketch and has no rank error."""
    return statistics.compute_stay_medians(_read_runs(spark, sf_dir), PATIENT_KEY)


def approx_prefix_medians(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the exact median heart rate over each patient's first 1 to 12 hours."""
    return statistics.compute_hourly_medians(
        rates.get_scoring_runs(_read_runs(spark, sf_dir)), PATIENT_KEY
    )


def approx_rate_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute heart-rate percentiles by mortality outcome."""
    return rates.compute_rate_percentiles(
        _read_runs(spark, sf_dir), read_table(spark, sf_dir, "patients")
    )


def approx_monitored_patients(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct patient counts per day, per month and overall from stored daily sketches."""
    sketches = census.build_daily_sketches(read_table(spark, sf_dir, "hr_runs"))
    return census.estimate_patients_by_period(
        materialize_parquet(sketches, new_scratch_path(spark, "daily-sketches"))
    )


def clipped_baseline_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each patient's baseline heart rate after sigma clipping outliers, such as doubled or halved beats."""
    return clipping.compute_clipped_baseline(_read_runs(spark, sf_dir))


def rate_alarm_episodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect episodes with a heart rate below 50 or above 120 bpm for at least five minutes."""
    return episodes.detect_alarm_episodes(
        rates.get_valid_runs(read_table(spark, sf_dir, "hr_runs"))
    )


def _read_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    return rates.deduplicate_runs(read_table(spark, sf_dir, "hr_runs"))
