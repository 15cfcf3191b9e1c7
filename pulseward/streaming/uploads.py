"""Streaming jobs for archive uploads, where a segment's header and signal files may arrive far apart in time."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from pulseward.domain import (
    FOLDER_KEY,
    FOLDER_SEGMENT_KEY,
    TRAIN_BATCHES,
    TRAINING_KEY,
    TRAINING_SCHEMA,
)
from pulseward.functions.clock import seconds_between
from pulseward.functions.keys import SIGNAL, in_batches
from pulseward.operators.beats import build_rate_runs
from pulseward.operators.catalog import get_segment_files
from pulseward.operators.statistics import build_rate_histogram
from pulseward.operators.waveforms import get_usable_signals
from pulseward.plans.extraction import ExtractionSettings, build_labelled_stays
from pulseward.session import broadcast_if_small, run_concurrently
from pulseward.sources.patients import read_patients
from pulseward.sources.storage import materialize
from pulseward.sources.versioned import AppendTable, UpsertTable, AggregateTable
from pulseward.streaming.job import StreamJob

_SEGMENT_FIELDS = "batch INT, patient_id BIGINT, record_name STRING"
_LISTING_SCHEMA = (
    f"{_SEGMENT_FIELDS}, kind STRING, modified_at TIMESTAMP_NTZ, size_bytes BIGINT"
)
_PAIR_SCHEMA = f"{_SEGMENT_FIELDS}, ready_at TIMESTAMP_NTZ, wait_seconds BIGINT, signal_bytes BIGINT"
_HISTOGRAM_SCHEMA = "batch INT, patient_id BIGINT, hr FLOAT, run_len BIGINT"


class PairingJob(StreamJob):
    """Base class for jobs that process each segment once, in the micro-batch where its second file arrives.

    The first file is buffered in a table with no timeout and deleted when the second arrives. A stream-stream
    join would have to keep every file in state indefinitely, because lateness is unbounded.
    """

    input_table = "wave_files"
    file_schema = _LISTING_SCHEMA

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.waiting = UpsertTable(
            spark, f"{folder}/waiting", self.file_schema, FOLDER_SEGMENT_KEY
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            get_segment_files(stream)
            .select(*self.waiting.columns)
            .writeStream.foreachBatch(self.take_delivery)
        )

    def take_delivery(self, new_files: DataFrame, batch_id: int) -> None:
        """Pair new files with each other and with buffered files. Only metadata is aggregated, not file contents."""
        key = list(FOLDER_SEGMENT_KEY)
        metadata = materialize(new_files.drop("body"))
        buffered = materialize(
            self.waiting.read(before=batch_id, among=metadata.select(*key))
        )
        pairs = materialize(
            _get_complete_segments(metadata.unionByName(buffered.drop("body")))
        )
        pair_keys = broadcast_if_small(pairs.select(*key))
        unmatched_new = new_files.join(pair_keys, key, "left_anti")
        matched_buffered = buffered.join(pair_keys, key, "left_semi")
        paired_files = new_files.join(pair_keys, key, "left_semi").unionByName(
            matched_buffered
        )
        run_concurrently(
            self.spark,
            [
                lambda: self.waiting.upsert(
                    unmatched_new, batch_id, deleted=matched_buffered
                ),
                lambda: self.add_segments(pairs, paired_files, batch_id),
            ],
        )

    @abstractmethod
    def add_segments(self, pairs: DataFrame, files: DataFrame, batch_id: int) -> None:
        """Process newly completed segments. ``pairs`` has one row per segment and ``files`` holds their files."""


class SegmentPairs(PairingJob):
    """Appends a row for each segment once its header and its signal have both been uploaded."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.pairs = AppendTable(spark, f"{folder}/pairs", _PAIR_SCHEMA)

    def add_segments(self, pairs: DataFrame, files: DataFrame, batch_id: int) -> None:
        self.pairs.append(pairs, batch_id)

    def result(self) -> DataFrame:
        return self.pairs.read()


class TrainingFeatures(PairingJob):
    """Incrementally updates the labelled whole-stay features for the training batches.

    Each segment is decoded once, when its second file arrives, and added to its patient folder's persisted
    heart-rate histogram. Features for the affected folders are then recomputed from their histograms.
    """

    file_schema = f"{_LISTING_SCHEMA}, object_key STRING, body BINARY"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        patients: DataFrame | str,
        settings: ExtractionSettings = ExtractionSettings(),
    ):
        super().__init__(spark, folder)
        self.patients = read_patients(spark, patients)
        self.settings = settings
        self.features = UpsertTable(
            spark, f"{folder}/features", TRAINING_SCHEMA, TRAINING_KEY
        )
        self.histograms = AggregateTable(
            spark, f"{folder}/histograms", _HISTOGRAM_SCHEMA, {"run_len": F.sum}
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return super().writer(
            stream.filter(in_batches(F.col("object_key"), TRAIN_BATCHES))
        )

    def add_segments(self, pairs: DataFrame, files: DataFrame, batch_id: int) -> None:
        runs = build_rate_runs(self.settings.find_beats(get_usable_signals(files)))
        batch_histograms = self.histograms.add(
            build_rate_histogram(runs, FOLDER_KEY), batch_id
        )
        stay_histograms = self.histograms.read(
            before=batch_id + 1, among=batch_histograms.select(*FOLDER_KEY)
        )
        self.features.upsert(
            build_labelled_stays(stay_histograms, self.patients), batch_id
        )

    def result(self) -> DataFrame:
        return self.features.read()


def _get_complete_segments(files: DataFrame) -> DataFrame:
    first_modified_at = F.min("modified_at")
    last_modified_at = F.max("modified_at")
    segments = files.groupBy(*FOLDER_SEGMENT_KEY).agg(
        last_modified_at.alias("ready_at"),
        seconds_between(first_modified_at, last_modified_at).alias("wait_seconds"),
        F.max(F.when(F.col("kind") == SIGNAL, F.col("size_bytes"))).alias(
            "signal_bytes"
        ),
        F.bool_or(F.col("kind") != SIGNAL).alias("has_header"),
    )
    return segments.filter(
        F.col("has_header") & F.col("signal_bytes").isNotNull()
    ).drop("has_header")
