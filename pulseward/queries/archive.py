"""Queries on the waveform archive, from file listing to feature extraction."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseward.domain import FOLDER_KEY, PREDICT_BATCHES, TRAIN_BATCHES
from pulseward.functions.clock import timestamp_literal
from pulseward.functions.qrs import adaptive_beats
from pulseward.functions.signals import threshold_beats
from pulseward.operators import catalog, labels, waveforms
from pulseward.plans import archive_tables, extraction, incremental
from pulseward.plans.extraction import ExtractionResult, ExtractionSettings
from pulseward.sources.storage import new_scratch_path
from pulseward.sources.tables import read_table

# The archived recordings last seconds rather than days, so these queries use a shortened "hour".
SHORT_HOUR_SETTINGS = ExtractionSettings(hour_samples=450)
# Cutoff for two-step queries: the first step covers data before this time.
MIDYEAR = datetime(2024, 7, 1)


def list_patient_folders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List every patient folder with its size and role (training or prediction)."""
    return catalog.summarize_patient_folders(read_table(spark, sf_dir, "wave_files"))


def pair_segment_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each segment's header and signal keys, including unpaired files."""
    return catalog.segment_pairs(read_table(spark, sf_dir, "wave_files"))


def parse_segment_headers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse all well-formed headers into typed channel rows."""
    return catalog.parse_header_channels(read_table(spark, sf_dir, "wave_files"))


def validate_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every segment's validation status and write the unusable ones to a quarantine table."""
    objects = read_table(spark, sf_dir, "wave_files")
    return archive_tables.quarantine_segments(
        objects, new_scratch_path(spark, "validation")
    )


def decode_first_channel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode channel 0 of every usable segment to physical units and write it partitioned by batch."""
    return archive_tables.store_samples(
        read_table(spark, sf_dir, "wave_files"), new_scratch_path(spark, "samples")
    )


def channel_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the range, gaps and flatness of each channel in every usable segment."""
    return waveforms.summarize_channels(
        archive_tables.get_usable_signals(read_table(spark, sf_dir, "wave_files"))
    )


def extract_beats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect beats in every usable segment with the standard detector and write them partitioned by batch."""
    return archive_tables.store_beats(
        read_table(spark, sf_dir, "wave_files"), new_scratch_path(spark, "beats")
    )


def detect_beats_adaptive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect QRS complexes in every usable segment, including on weak, noisy and inverted leads."""
    signals = archive_tables.get_usable_signals(read_table(spark, sf_dir, "wave_files"))
    return waveforms.build_beat_table(
        waveforms.detect_linked_beats(signals, adaptive_beats)
    )


def compare_beat_detectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the standard detector's missed and extra beats per usable segment, relative to the adaptive detector."""
    signals = archive_tables.get_usable_signals(read_table(spark, sf_dir, "wave_files"))
    return waveforms.compare_detectors(signals, threshold_beats, adaptive_beats)


def label_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check every patient folder for missing, duplicate or conflicting labels."""
    folders = (
        catalog.get_folder_objects(read_table(spark, sf_dir, "wave_files"))
        .select(*FOLDER_KEY)
        .distinct()
    )
    return labels.audit_labels(folders, read_table(spark, sf_dir, "patients"))


def cohort_funnel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the folders per batch that pass each inclusion rule, from the archive to a labelled feature row."""
    return catalog.compute_cohort_funnel(
        read_table(spark, sf_dir, "wave_files"), read_table(spark, sf_dir, "patients")
    )


def extract_train_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return labelled whole-stay features for the training batches and write them as CSV."""
    return _extract(spark, sf_dir, TRAIN_BATCHES, ExtractionSettings()).stays


def extract_adaptive_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract training features with the adaptive detector, which also handles weak and inverted leads."""
    return _extract(
        spark, sf_dir, TRAIN_BATCHES, ExtractionSettings(detector=adaptive_beats)
    ).stays


def extract_ecg_lead_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract training features from each segment's ECG lead, even when channel 0 is a pulse or pressure signal."""
    return _extract(
        spark, sf_dir, TRAIN_BATCHES, ExtractionSettings(prefer_ecg=True)
    ).stays


def extract_packed_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack the archive, then extract training features from it without having to join headers to signals."""
    output_root = new_scratch_path(spark, "packed")
    patients = read_table(spark, sf_dir, "patients")
    archive_tables.pack_archive(
        spark, read_table(spark, sf_dir, "wave_files"), f"{output_root}/archive"
    )
    return extraction.extract_batches(
        spark, f"{output_root}/archive", patients, output_root, TRAIN_BATCHES
    ).stays


def extract_predict_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return features over the first 1 to 12 hours for the prediction batches and write them as CSV."""
    return _extract(spark, sf_dir, PREDICT_BATCHES, SHORT_HOUR_SETTINGS).hours


def extract_features_restart(
    spark: SparkSession, sf_dir: str, interrupted_batch: int = 3
) -> DataFrame:
    """Simulate restarting an extraction that left a batch partially written, and return control totals per batch.

    The first run completes the earlier batches. For the interrupted batch it processes only files uploaded
    before ``MIDYEAR`` and writes no completion marker. The second run must overwrite that partial output.
    """
    objects = read_table(spark, sf_dir, "wave_files")
    patients = read_table(spark, sf_dir, "patients")
    output_root = new_scratch_path(spark, "features")
    batches = extraction.ALL_BATCHES
    earlier_batches = batches[:interrupted_batch]
    early_uploads = objects.filter(F.col("modified_at") < timestamp_literal(MIDYEAR))
    extraction.extract_features(
        spark, objects, patients, output_root, earlier_batches, SHORT_HOUR_SETTINGS
    )
    extraction.extract_batches(
        spark,
        early_uploads,
        patients,
        output_root,
        [interrupted_batch],
        SHORT_HOUR_SETTINGS,
    )
    extraction.extract_features(
        spark,
        objects,
        patients,
        output_root,
        batches,
        SHORT_HOUR_SETTINGS,
        batches_per_pass=len(batches),
    )
    return extraction.summarize_output(spark, output_root)


def extract_features_incremental(
    spark: SparkSession, sf_dir: str, first_run_at: datetime = MIDYEAR
) -> DataFrame:
    """Return the stored training features after an initial load as of ``first_run_at`` and an incremental update."""
    objects = read_table(spark, sf_dir, "wave_files")
    patients = read_table(spark, sf_dir, "patients")
    output_root = new_scratch_path(spark, "features")
    for snapshot in (
        objects.filter(F.col("modified_at") < timestamp_literal(first_run_at)),
        objects,
    ):
        incremental.update_training_features(spark, snapshot, patients, output_root)
    return incremental.training_feature_table(spark, output_root).read()


def _extract(
    spark: SparkSession,
    sf_dir: str,
    batches: Sequence[int],
    settings: ExtractionSettings,
) -> ExtractionResult:
    objects = read_table(spark, sf_dir, "wave_files")
    patients = read_table(spark, sf_dir, "patients")
    return extraction.extract_batches(
        spark, objects, patients, new_scratch_path(spark, "features"), batches, settings
    )
