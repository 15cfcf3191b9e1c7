"""Extract features from the waveform archive and the patient table, and write them as CSV.

Output root layout::

    TrainFeatures/<batch>/*.csv                  one line per labelled whole stay
    PredictFeatures/<patient>/batch-<batch>.csv  twelve lines, for hours 1 to 12
    reports/unusable_segments, reports/label_problems
    _complete/<batch>                            marker created once the batch is fully written
    _settings/<settings>                         marker naming the settings used for the completed batches
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseward.domain import (
    FEATURES,
    FOLDER_KEY,
    HOUR_SAMPLES,
    LABEL_COLUMN,
    PREDICT_BATCHES,
    TRAIN_BATCHES,
    TRAINING_KEY,
)
from pulseward.functions.features import is_unfilled
from pulseward.functions.keys import batch_role
from pulseward.functions.numeric import sum_if
from pulseward.functions.signals import Detector, threshold_beats
from pulseward.operators.beats import build_positioned_rate_runs, build_rate_runs
from pulseward.operators.catalog import (
    build_segment_catalog,
    unusable_segments,
    get_usable_segments,
)
from pulseward.operators.labels import audit_labels, get_label_rows, get_single_labels
from pulseward.operators.segments import position_segments, get_scoring_segments
from pulseward.operators.statistics import (
    compute_hourly_features,
    compute_stay_features,
)
from pulseward.operators.waveforms import (
    detect_linked_beats,
    get_usable_signals,
    with_ecg_lead,
    with_signals,
)
from pulseward.session import create_literal_df, run_concurrently
from pulseward.sources.archive import read_archive
from pulseward.sources.feature_csv import (
    read_written_features,
    replace_prediction_batches,
    replace_training_batches,
    written_batch,
)
from pulseward.sources.patients import read_patients
from pulseward.sources.storage import (
    child_names,
    create_marker,
    materialize,
    write_report,
)

ALL_BATCHES = (*TRAIN_BATCHES, *PREDICT_BATCHES)
BATCHES_PER_PASS = 4
COMPLETE, SETTINGS = "_complete", "_settings"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExtractionSettings:
    """Configuration for extracting features from signals.

    Beats are detected in channel 0 regardless of signal type, or in the first ECG lead if ``prefer_ecg`` is set.
    Prediction patients without exactly one label are reported, or fail the job if ``require_labels`` is set.
    """

    hour_samples: int = HOUR_SAMPLES
    detector: Detector = threshold_beats
    prefer_ecg: bool = False
    require_labels: bool = False

    def describe(self) -> str:
        """Return a file name that encodes the settings affecting feature values."""
        detector_name = getattr(self.detector, "__name__", "unnamed")
        return f"hour-{self.hour_samples}.{detector_name}.{'ecg-lead' if self.prefer_ecg else 'channel-0'}"

    def find_beats(self, signals: DataFrame) -> DataFrame:
        """Detect linked beats in segments already joined to their signals."""
        return detect_linked_beats(
            with_ecg_lead(signals) if self.prefer_ecg else signals, self.detector
        )


@dataclass(frozen=True)
class ExtractionResult:
    """Training (``stays``) and prediction (``hours``) rows written by a pass; None if it had no such batches."""

    stays: DataFrame | None
    hours: DataFrame | None


def build_labelled_stays(rate_runs: DataFrame, patients: DataFrame) -> DataFrame:
    """Build training rows from per-folder rate runs: one per folder and labelled row of the patient table."""
    labelled = compute_stay_features(rate_runs, FOLDER_KEY).join(
        get_label_rows(patients), "patient_id"
    )
    return labelled.filter(F.col("patient_id") > 0).select(
        *TRAINING_KEY, *FEATURES, LABEL_COLUMN
    )


def training_features(
    catalog: DataFrame,
    objects: DataFrame,
    patients: DataFrame,
    settings: ExtractionSettings = ExtractionSettings(),
) -> DataFrame:
    """Compute labelled whole-stay features for the folders in ``objects``."""
    return build_labelled_stays(
        build_rate_runs(settings.find_beats(get_usable_signals(objects, catalog))),
        patients,
    )


def prediction_features(
    catalog: DataFrame,
    objects: DataFrame,
    patients: DataFrame,
    settings: ExtractionSettings = ExtractionSettings(),
) -> DataFrame:
    """Compute twelve hourly feature rows for each catalog folder whose patient has exactly one label.

    Segment positions come from the headers, so segments after the twelfth hour are skipped without decoding.
    """
    positioned = position_segments(
        get_usable_segments(catalog).filter(F.col("patient_id") > 0), FOLDER_KEY
    )
    beats = settings.find_beats(
        with_signals(
            materialize(get_scoring_segments(positioned, settings.hour_samples)),
            objects,
        )
    )
    hourly_features = compute_hourly_features(
        build_positioned_rate_runs(beats), FOLDER_KEY, settings.hour_samples
    )
    return hourly_features.join(get_single_labels(patients), "patient_id").select(
        *FOLDER_KEY, "hour_no", *FEATURES, LABEL_COLUMN
    )


def extract_batches(
    spark: SparkSession,
    archive: DataFrame | str,
    patients: DataFrame | str,
    output_root: str,
    batches: Sequence[int] = ALL_BATCHES,
    settings: ExtractionSettings = ExtractionSettings(),
) -> ExtractionResult:
    """Extract the batches in one pass, overwriting any existing output for them.

    Unusable segments and patients without exactly one label are reported.
    """
    _check_batches(batches)
    objects, patients = read_archive(spark, archive, batches), read_patients(
        spark, patients
    )
    catalog = materialize(build_segment_catalog(objects))
    label_audit = audit_labels(catalog.select(*FOLDER_KEY).distinct(), patients)
    if settings.require_labels:
        _check_prediction_labels(label_audit)

    def extract_and_write(
        role_batches: Sequence[int],
        feature_fn: Callable[..., DataFrame],
        write_fn: Callable,
    ) -> DataFrame | None:
        selected_batches = [batch for batch in role_batches if batch in batches]
        if not selected_batches:
            return None
        segments = catalog.filter(F.col("batch").isin(selected_batches))
        files = read_archive(spark, objects, selected_batches)
        features = materialize(feature_fn(segments, files, patients, settings))
        write_fn(features, output_root, selected_batches)
        return features

    def write_quality_reports() -> None:
        write_report(
            unusable_segments(catalog), output_root, "unusable_segments", batches
        )
        write_report(
            label_audit.filter("n_rows != 1 OR n_labels != 1"),
            output_root,
            "label_problems",
            batches,
        )

    stay_features, hourly_features, _ = run_concurrently(
        spark,
        [
            lambda: extract_and_write(
                TRAIN_BATCHES, training_features, replace_training_batches
            ),
            lambda: extract_and_write(
                PREDICT_BATCHES, prediction_features, replace_prediction_batches
            ),
            write_quality_reports,
        ],
    )
    return ExtractionResult(stay_features, hourly_features)


def extract_features(
    spark: SparkSession,
    archive: DataFrame | str,
    patients: DataFrame | str,
    output_root: str,
    batches: Sequence[int] = ALL_BATCHES,
    settings: ExtractionSettings = ExtractionSettings(),
    batches_per_pass: int = BATCHES_PER_PASS,
    on_complete: Callable[[int], None] | None = None,
) -> list[int]:
    """Extract the batches not yet marked complete under the output root, and return their numbers.

    To resume after a failure, call again with the same arguments: completed batches are skipped and partial
    output is overwritten. A lower ``batches_per_pass`` loses less work on failure; a higher one makes better
    use of a large cluster. ``on_complete`` is called with each batch as soon as it is marked complete.
    """
    _check_batches(batches)
    if conflicting_settings := set(child_names(spark, f"{output_root}/{SETTINGS}")) - {
        settings.describe()
    }:
        raise ValueError(
            f"{output_root} holds features made with {conflicting_settings.pop()}, not {settings.describe()}"
        )
    pending = sorted(set(batches) - set(get_completed_batches(spark, output_root)))
    for start in range(0, len(pending), batches_per_pass):
        pass_batches = pending[start : start + batches_per_pass]
        extract_batches(spark, archive, patients, output_root, pass_batches, settings)
        create_marker(spark, f"{output_root}/{SETTINGS}/{settings.describe()}")
        for batch in pass_batches:
            create_marker(spark, f"{output_root}/{COMPLETE}/{batch}")
            log.info("batch %d is complete in %s", batch, output_root)
            if on_complete:
                on_complete(batch)
    return pending


def get_completed_batches(spark: SparkSession, output_root: str) -> list[int]:
    """Return the batches that have a completion marker under the output root."""
    return sorted(
        int(name)
        for name in child_names(spark, f"{output_root}/{COMPLETE}")
        if name.isdigit()
    )


def summarize_output(
    spark: SparkSession, output_root: str, batches: Sequence[int] = ALL_BATCHES
) -> DataFrame:
    """Compute control totals per batch from the CSV files under the output root. Empty batches get zeros."""
    lines = read_written_features(spark, output_root).withColumn(
        "batch", written_batch()
    )
    expected_batches = create_literal_df(
        spark, [(batch,) for batch in batches], "batch INT"
    )
    return (
        lines.filter(F.col("batch").isin(*batches))
        .unionByName(expected_batches, allowMissingColumns=True)
        .groupBy("batch", batch_role(F.col("batch")).alias("role"))
        .agg(
            F.count_distinct("patient_id").alias("n_patients"),
            F.count("patient_id").alias("n_lines"),
            F.count_if(F.col(LABEL_COLUMN) == 1).alias("n_died_lines"),
            F.count_if(is_unfilled()).alias("n_short_lines"),
            sum_if(~is_unfilled(), "f_mean").alias("sum_mean"),
        )
    )


def _check_batches(batches: Sequence[int]) -> None:
    if len(set(batches)) < len(batches) or not set(batches) <= set(ALL_BATCHES):
        raise ValueError(
            f"batches must be different ones out of {ALL_BATCHES}, not {tuple(batches)}"
        )


def _check_prediction_labels(label_audit: DataFrame) -> None:
    invalid_folders = label_audit.filter(
        F.col("batch").isin(*PREDICT_BATCHES) & (F.col("n_labels") != 1)
    )
    n_invalid, example_id = invalid_folders.agg(
        F.count("*"), F.min("patient_id")
    ).first()
    if n_invalid:
        raise ValueError(
            f"{n_invalid} prediction folders lack a single label, such as that of patient {example_id}"
        )
