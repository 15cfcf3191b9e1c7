"""Queries on decoded samples, and on the beats and segments recorded by bedside monitors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseward.domain import FEATURES, LABEL_COLUMN, PATIENT_KEY, SEGMENT_KEY
from pulseward.operators import beats, labels, samples, segments, spectrum, statistics
from pulseward.sources.storage import materialize
from pulseward.sources.tables import read_table


def clean_samples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate samples, drop short segments and fill missing values with 0."""
    return samples.cleaned_samples(read_table(spark, sf_dir, "wave_samples"))


def signal_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find every contiguous range of missing samples."""
    return samples.find_signal_gaps(read_table(spark, sf_dir, "wave_samples"))


def beat_energy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the signal slope and its rolling energy, which reveal beats even on inverted or drifting leads."""
    return samples.compute_slope_energy(read_table(spark, sf_dir, "wave_samples"))


def detect_beats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect beats as local peaks in each segment's samples."""
    return samples.detect_numbered_beats(read_table(spark, sf_dir, "wave_samples"))


def samples_to_heart_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a heart-rate series for each patient, with one value per sample."""
    return samples.compute_heart_rate_series(read_table(spark, sf_dir, "wave_samples"))


def segment_offsets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each segment's offset in its patient's series and the hours it spans."""
    return segments.compute_segment_spans(
        segments.position_segments(_read_valid_segments(spark, sf_dir))
    )


def select_early_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the segments read and skipped per patient when reading is limited to the first 15 hours."""
    return segments.build_read_plan(
        segments.position_segments(_read_valid_segments(spark, sf_dir))
    )


def beats_to_rate_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert each patient's beats into a run-length encoded heart-rate series."""
    positioned_segments = segments.position_segments(
        _read_valid_segments(spark, sf_dir)
    )
    runs = beats.build_positioned_rate_runs(
        beats.link_marked_beats(read_table(spark, sf_dir, "beats"), positioned_segments)
    )
    return runs.select(
        *SEGMENT_KEY, F.col("series_i").alias("start_i"), "run_len", "hr"
    )


def beat_variability(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute standard heart-rate variability (HRV) metrics for each patient."""
    linked_beats = beats.link_marked_beats(
        read_table(spark, sf_dir, "beats"), _read_valid_segments(spark, sf_dir)
    )
    return beats.compute_interval_variability(linked_beats)


def beat_spectrum(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each patient's HRV power in the standard low- and high-frequency bands."""
    return spectrum.compute_band_powers(
        beats.link_marked_beats(
            read_table(spark, sf_dir, "beats"), _read_valid_segments(spark, sf_dir)
        )
    )


def stay_features_from_beats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute whole-stay training features from beat annotations, one row per labelled row of the patients table."""
    linked_beats = beats.link_marked_beats(
        read_table(spark, sf_dir, "beats"), _read_valid_segments(spark, sf_dir)
    )
    features = statistics.compute_stay_features(
        beats.build_rate_runs(linked_beats), PATIENT_KEY
    )
    labelled_features = features.join(
        labels.get_label_rows(read_table(spark, sf_dir, "patients")), "patient_id"
    )
    return labelled_features.select(*PATIENT_KEY, "row_id", *FEATURES, LABEL_COLUMN)


def hourly_features_from_beats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute features over each patient's first 1 to 12 hours from beat annotations."""
    scoring_segments = materialize(
        segments.get_scoring_segments(
            segments.position_segments(_read_valid_segments(spark, sf_dir))
        )
    )
    raw_beats = read_table(spark, sf_dir, "beats")
    linked_beats = beats.link_marked_beats(
        segments.get_scoring_beats(raw_beats, scoring_segments),
        scoring_segments,
        selected_from=raw_beats,
    )
    return statistics.compute_hourly_features(
        beats.build_positioned_rate_runs(linked_beats), PATIENT_KEY
    )


def _read_valid_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    return segments.get_eligible_segments(read_table(spark, sf_dir, "segments"))
