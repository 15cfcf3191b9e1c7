"""Decode binary signal files into samples, channel summaries and beats.

Work is partitioned by segment, so a patient with many segments is spread across many tasks. Each task reads
and decodes a segment in slices of bounded size and emits only the requested output: beats are about 1% of
the size of the source samples.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pulseward.domain import BEAT_RADIUS, FOLDER_SEGMENT_KEY
from pulseward.functions.keys import SIGNAL
from pulseward.functions.signals import (
    CONTEXT_SECONDS,
    Detector,
    count_unmatched_beats,
    read_frames,
    threshold_beats,
    to_amplitudes,
)
from pulseward.operators.beats import beat_rate, link_beats
from pulseward.operators.catalog import (
    build_segment_catalog,
    get_segment_files,
    get_usable_pairs,
    get_usable_segments,
)
from pulseward.session import get_broadcast_threshold, repartition_by_keys
from pulseward.sources.archive import is_packed, is_tree
from pulseward.sources.files import make_file_opener
from pulseward.sources.storage import materialize

PIECE_SAMPLES = 2**18
CHUNK_SAMPLES = 2**9
CHUNK_FIELDS = "start_i BIGINT, amplitudes ARRAY<DOUBLE>"
OUTPUT_BATCH_VALUES = 2**20
# Two detections within this tolerance count as the same beat.
MATCH_TOLERANCE_SECONDS = 0.15
# Inputs below this size produce too few scan tasks. Shuffling them is cheap and improves parallelism.
SMALL_SIGNAL_BYTES = 2**28
# Upper bounds on the in-memory size of a segment row and of each channel, excluding name strings.
_SEGMENT_BYTES, _CHANNEL_BYTES = 160, 80
# ECG leads are the only monitor channels measured in this unit.
ECG_UNIT = "mV"
_SIGNAL_COLUMNS = ("body", "root_uri", "object_key", "channels", "lead")


def get_usable_signals(
    objects: DataFrame, catalog: DataFrame | None = None
) -> DataFrame:
    """Return every usable segment with its signal. Pass a materialized ``catalog`` to avoid rebuilding it."""
    if is_packed(objects):
        return get_usable_pairs(_get_signal_files(objects))
    catalog = (
        materialize(build_segment_catalog(objects)) if catalog is None else catalog
    )
    return with_signals(get_usable_segments(catalog), objects)


def with_signals(segments: DataFrame, objects: DataFrame) -> DataFrame:
    """Join materialized usable segments to their signal file's location (directory tree) or body (table).

    Signals make up nearly all of the archive's bytes, so the segment headers are broadcast whenever they fit
    within the threshold, to avoid shuffling large signals.
    """
    join_keys = list(FOLDER_SEGMENT_KEY)
    source_cols = ["root_uri", "object_key"] if is_tree(objects) else ["body"]
    signals = _get_signal_files(objects).select(*join_keys, *source_cols)
    header_bytes, signal_bytes = _total_bytes(segments)
    if header_bytes > get_broadcast_threshold(objects.sparkSession):
        # Use a shuffle hash join with the headers as the build side to avoid sorting the signals.
        return repartition_by_keys(signals, *join_keys, n_bytes=signal_bytes).join(
            segments.hint("shuffle_hash"), join_keys
        )
    joined = signals.join(F.broadcast(segments), join_keys)
    is_cheap_to_shuffle = is_tree(objects) or signal_bytes <= SMALL_SIGNAL_BYTES
    return (
        repartition_by_keys(joined, *join_keys, n_bytes=signal_bytes)
        if is_cheap_to_shuffle
        else joined
    )


def with_ecg_lead(signals: DataFrame) -> DataFrame:
    """Add a ``lead`` column selecting each segment's first ECG channel for beat detection, defaulting to 0.

    Useful when channel 0 is a pulse or pressure signal.
    """
    return signals.withColumn(
        "lead", F.greatest(F.array_position("channels.unit", ECG_UNIT) - 1, F.lit(0))
    )


def decode_first_channel_chunks(signals: DataFrame) -> DataFrame:
    """Decode channel 0 into rows of up to ``CHUNK_SAMPLES`` ``amplitudes`` from ``start_i``, NaN where missing."""

    def decode_segment(signal: pa.NativeFile, segment: dict) -> Iterator[tuple]:
        for start, stop in _iter_slices(segment):
            amplitudes = _read_amplitudes(signal, segment["channels"], 0, start, stop)
            for offset in range(0, stop - start, CHUNK_SAMPLES):
                yield start + offset, amplitudes[offset : offset + CHUNK_SAMPLES]

    return _map_signals(signals, decode_segment, CHUNK_FIELDS).select(
        *FOLDER_SEGMENT_KEY, "start_i", "amplitudes"
    )


def chunks_to_samples(chunks: DataFrame) -> DataFrame:
    """Explode chunks into one row per sample. Missing samples get ``amplitude`` 0 and are flagged ``was_missing``."""
    return chunks.select(
        *FOLDER_SEGMENT_KEY, "start_i", F.posexplode("amplitudes").alias("i", "value")
    ).select(
        *FOLDER_SEGMENT_KEY,
        (F.col("start_i") + F.col("i")).alias("sample_i"),
        F.nanvl("value", F.lit(0.0)).alias("amplitude"),
        F.isnan("value").alias("was_missing"),
    )


def summarize_channels(signals: DataFrame) -> DataFrame:
    """Return one row per channel with its missing-sample statistics, range, mean and whether it is flat."""

    def compute_slice_stats(signal: pa.NativeFile, segment: dict) -> Iterator[tuple]:
        channels = segment["channels"]
        last_valid_idx = [-1] * len(channels)
        for start, stop in _iter_slices(segment):
            for channel_no, raw_samples in enumerate(
                read_frames(signal, channels, start, stop)
            ):
                amplitudes = to_amplitudes(raw_samples, channels[channel_no])
                valid_indices = np.flatnonzero(~np.isnan(amplitudes))
                gap_bounds = np.concatenate(
                    ([last_valid_idx[channel_no]], start + valid_indices, [stop])
                )
                last_valid_idx[channel_no], longest_gap = (
                    gap_bounds[-2],
                    np.diff(gap_bounds).max() - 1,
                )
                valid = amplitudes[valid_indices]
                stats = (
                    (valid.min(), valid.max(), valid.sum())
                    if len(valid)
                    else (None, None, None)
                )
                yield channel_no, channels[channel_no]["signal_name"], len(
                    valid
                ), longest_gap, *stats

    fields = "channel_no INT, signal_name STRING, n BIGINT, gap BIGINT, low DOUBLE, high DOUBLE, total DOUBLE"
    return (
        _map_signals(signals, compute_slice_stats, fields)
        .groupBy(*FOLDER_SEGMENT_KEY, "channel_no", "signal_name")
        .agg(
            F.max("sig_len").alias("n_samples"),
            (F.max("sig_len") - F.sum("n")).alias("n_missing"),
            F.max("gap").alias("longest_gap"),
            F.min("low").alias("min_amplitude"),
            F.max("high").alias("max_amplitude"),
            F.try_divide(F.sum("total"), F.sum("n")).alias("mean_amplitude"),
            F.min("low").eqNullSafe(F.max("high")).alias("is_flat"),
        )
    )


def detect_linked_beats(
    signals: DataFrame, detector: Detector = threshold_beats
) -> DataFrame:
    """Detect beats in channel 0, or in ``lead`` if present, and return linked beats (see ``operators.beats``)."""

    def detect_segment_beats(signal: pa.NativeFile, segment: dict) -> Iterator[tuple]:
        prev_beat, buffered_beats = None, []
        for start, stop in _iter_slices(segment):
            beats = _beats_in_range(
                _detect_beats_with_overlap(signal, segment, detector, start, stop),
                start,
                stop,
            )
            if len(beats):
                if len(buffered_beats):
                    yield prev_beat, buffered_beats, beats[0]
                    prev_beat = buffered_beats[-1]
                buffered_beats = beats
        yield prev_beat, buffered_beats, None

    return link_beats(
        _map_signals(
            signals,
            detect_segment_beats,
            "before_i BIGINT, beats ARRAY<BIGINT>, after_i BIGINT",
        )
    )


def build_beat_table(linked_beats: DataFrame) -> DataFrame:
    """Return one row per beat with its instantaneous heart rate ``hr``, which is null for a segment's first beat."""
    beats = linked_beats.where(F.col("beat_i").isNotNull())
    return beats.select(*FOLDER_SEGMENT_KEY, "beat_i", beat_rate().alias("hr"))


def compare_detectors(
    signals: DataFrame, detector: Detector, reference: Detector
) -> DataFrame:
    """Count the beats found by ``detector`` and by ``reference``, and their mismatches, per segment.

    ``n_extra`` counts detected beats with no reference beat within 150 ms. ``n_missed`` counts reference
    beats with no detected beat within the same tolerance.
    """

    def compare_segment_beats(signal: pa.NativeFile, segment: dict) -> Iterator[tuple]:
        tolerance = MATCH_TOLERANCE_SECONDS * segment["fs"]
        for start, stop in _iter_slices(segment):
            found, expected = (
                _detect_beats_with_overlap(signal, segment, fn, start, stop)
                for fn in (detector, reference)
            )
            slice_found = _beats_in_range(found, start, stop)
            slice_expected = _beats_in_range(expected, start, stop)
            n_extra = count_unmatched_beats(slice_found, expected, tolerance)
            n_missed = count_unmatched_beats(slice_expected, found, tolerance)
            yield len(slice_found), len(slice_expected), n_extra, n_missed

    count_cols = ("n_found", "n_expected", "n_extra", "n_missed")
    slice_counts = _map_signals(
        signals,
        compare_segment_beats,
        ", ".join(f"{name} BIGINT" for name in count_cols),
    )
    return slice_counts.groupBy(*FOLDER_SEGMENT_KEY).agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )


def _get_signal_files(objects: DataFrame) -> DataFrame:
    return get_segment_files(objects).where(F.col("kind") == SIGNAL)


def _total_bytes(segments: DataFrame) -> tuple[int, int]:
    """Return an upper bound on the parsed headers' in-memory size and the total signal size, in bytes."""
    names = F.concat_ws("", F.col("channels.unit"), F.col("channels.signal_name"))
    header_bytes = (
        _SEGMENT_BYTES + _CHANNEL_BYTES * F.col("n_channels") + F.octet_length(names)
    )
    return segments.agg(
        F.zeroifnull(F.sum(header_bytes)), F.zeroifnull(F.sum("signal_bytes"))
    ).first()


def _iter_slices(segment: dict) -> Iterator[tuple[int, int]]:
    for start in range(0, segment["sig_len"], PIECE_SAMPLES):
        yield start, min(start + PIECE_SAMPLES, segment["sig_len"])


def _read_amplitudes(
    signal: pa.NativeFile, channels: list[dict], channel_no: int, start: int, stop: int
) -> np.ndarray:
    return to_amplitudes(
        read_frames(signal, channels, start, stop)[channel_no], channels[channel_no]
    )


def _detect_beats_with_overlap(
    signal: pa.NativeFile, segment: dict, detector: Detector, start: int, stop: int
) -> np.ndarray:
    """Detect beats in a slice plus overlap on both sides, so results at its edges match whole-segment detection."""
    fs, sig_len = segment["fs"], segment["sig_len"]
    overlap = int(min(max(CONTEXT_SECONDS * fs, BEAT_RADIUS), sig_len))
    read_start = max(start - overlap, 0)
    read_stop = min(stop + overlap, sig_len)
    return read_start + detector(
        _read_amplitudes(
            signal, segment["channels"], segment.get("lead", 0), read_start, read_stop
        ),
        fs,
    )


def _beats_in_range(beats: np.ndarray, start: int, stop: int) -> np.ndarray:
    return beats[beats.searchsorted(start) : beats.searchsorted(stop)]


def _map_signals(
    signals: DataFrame,
    segment_fn: Callable[[pa.NativeFile, dict], Iterator[tuple]],
    fields: str,
) -> DataFrame:
    """Apply ``segment_fn`` to each segment, emitting one row per yielded tuple: segment columns, then ``fields``."""
    passthrough_schema = signals.drop(*_SIGNAL_COLUMNS).schema
    passthrough_cols = passthrough_schema.names
    result_schema = StructType.fromDDL(fields)
    arrow_fields = list(to_arrow_schema(result_schema))
    input_cols = [
        name for name in signals.columns if name in (*_SIGNAL_COLUMNS, "fs", "sig_len")
    ]

    def build_output_batch(
        batch: pa.RecordBatch, results: list[tuple]
    ) -> pa.RecordBatch:
        row_indices, *columns = zip(*results)
        output_batch = batch.select(passthrough_cols).take(list(row_indices))
        for field, values in zip(arrow_fields, columns):
            output_batch = output_batch.append_column(
                field, pa.array(values, field.type)
            )
        return output_batch

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_file = make_file_opener()
        for batch in batches:
            results, n_values = [], 0
            for row_idx, segment in enumerate(batch.select(input_cols).to_pylist()):
                body = segment.get("body")
                with (
                    pa.BufferReader(body)
                    if body
                    else open_file(segment["root_uri"], segment["object_key"])
                ) as signal:
                    for values in segment_fn(signal, segment):
                        results.append((row_idx, *values))
                        n_values += sum(getattr(value, "size", 1) for value in values)
                        if n_values >= OUTPUT_BATCH_VALUES:
                            yield build_output_batch(batch, results)
                            results, n_values = [], 0
            if results:
                yield build_output_batch(batch, results)

    return signals.mapInArrow(
        process_batches, StructType(passthrough_schema.fields + result_schema.fields)
    )
