"""Archive catalog built from object keys, sizes and headers, without decoding any signal."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseward.domain import FOLDER_KEY, FOLDER_SEGMENT_KEY, MIN_SAMPLES
from pulseward.functions.headers import parse_header
from pulseward.functions.keys import (
    HEADER,
    PATIENT_FOLDER_PATTERN,
    SEGMENT_FILE_PATTERN,
    SIGNAL,
    batch_role,
    folder_fields,
    segment_fields,
)
from pulseward.functions.numeric import sum_if
from pulseward.operators.labels import count_labels
from pulseward.sources.archive import is_packed

USABLE_STATUS = "ok"


def get_folder_objects(objects: DataFrame) -> DataFrame:
    """Filter to objects in a patient folder and add ``batch`` and ``patient_id``."""
    key = F.col("object_key")
    return objects.filter(key.rlike(PATIENT_FOLDER_PATTERN)).withColumns(
        folder_fields(key)
    )


def get_segment_files(objects: DataFrame) -> DataFrame:
    """Filter to segment header and signal files and add ``batch``, ``patient_id``, ``record_name`` and ``kind``."""
    key = F.col("object_key")
    return objects.filter(key.rlike(SEGMENT_FILE_PATTERN)).withColumns(
        segment_fields(key)
    )


def summarize_patient_folders(objects: DataFrame) -> DataFrame:
    """Return the role, file counts, total size and last modified time of each patient folder."""
    return (
        get_folder_objects(objects)
        .groupBy(*FOLDER_KEY, batch_role(F.col("batch")).alias("role"))
        .agg(
            F.count("*").alias("n_objects"),
            F.count_if(F.col("object_key").rlike(SEGMENT_FILE_PATTERN)).alias(
                "n_segment_files"
            ),
            F.sum("size_bytes").alias("total_bytes"),
            F.max("modified_at").alias("last_modified"),
        )
    )


def segment_pairs(objects: DataFrame) -> DataFrame:
    """Pair each segment's header and signal keys by name, so a missing file affects no other segment."""
    status = (
        F.when(F.col("header_key").isNull(), "no_header")
        .when(F.col("signal_key").isNull(), "no_signal")
        .otherwise("paired")
    )
    key = F.col("object_key")
    return (
        get_segment_files(objects)
        .groupBy(*FOLDER_SEGMENT_KEY)
        .agg(
            _file_value(HEADER, key).alias("header_key"),
            _file_value(SIGNAL, key).alias("signal_key"),
        )
        .withColumn("status", status)
    )


def parse_header_channels(objects: DataFrame) -> DataFrame:
    """Parse well-formed headers into one row per channel, with sampling rate, length and calibration."""
    headers = get_segment_files(objects).filter(F.col("kind") == HEADER)
    parsed = headers.select(
        *FOLDER_SEGMENT_KEY, F.inline(F.array(parse_header(F.col("body"))))
    )
    channels = parsed.select(
        "*", F.posexplode("channels").alias("channel_no", "channel")
    )
    return channels.select(
        *FOLDER_SEGMENT_KEY, "channel_no", "n_channels", "fs", "sig_len", "channel.*"
    )


def build_segment_catalog(objects: DataFrame) -> DataFrame:
    """Return one row per segment with its header fields, expected and actual signal size, and ``status``.

    Each file is reduced to its metadata before the aggregation, so file bodies are never shuffled.
    """
    is_header = F.col("kind") == HEADER
    if is_packed(objects):
        header_body = F.col("header_body")
        n_bytes = F.col("size_bytes")
    else:
        header_body = F.col("body")
        n_bytes = F.coalesce(F.length("body"), F.col("size_bytes"))
    files = get_segment_files(objects).select(
        *FOLDER_SEGMENT_KEY,
        "kind",
        F.when(is_header, parse_header(header_body)).alias("header"),
        n_bytes.alias("n_bytes"),
    )
    segments = files.groupBy(*FOLDER_SEGMENT_KEY).agg(
        F.bool_or(is_header).alias("has_header"),
        F.max("header").alias("header"),
        _file_value(SIGNAL, F.col("n_bytes")).alias("signal_bytes"),
    )
    return _with_status(
        segments.select(*FOLDER_SEGMENT_KEY, "has_header", "header.*", "signal_bytes")
    )


def get_segment_statuses(catalog: DataFrame) -> DataFrame:
    """Select each segment's status and the sizes it is based on, for reporting."""
    return catalog.select(
        *FOLDER_SEGMENT_KEY, "status", "sig_len", "expected_bytes", "signal_bytes"
    )


def get_usable_segments(catalog: DataFrame) -> DataFrame:
    """Return the segments that can be decoded and meet the minimum length."""
    return catalog.filter(F.col("status") == USABLE_STATUS).drop(
        "status", "expected_bytes"
    )


def get_usable_pairs(pairs: DataFrame) -> DataFrame:
    """Return the usable segments, ready to decode, from rows pairing a ``header_body`` with a signal ``body``."""
    segments = pairs.select(
        *FOLDER_SEGMENT_KEY,
        F.col("header_body").isNotNull().alias("has_header"),
        F.inline(F.array(parse_header(F.col("header_body")))),
        F.length("body").alias("signal_bytes"),
        "body",
    )
    return get_usable_segments(_with_status(segments))


def unusable_segments(catalog: DataFrame) -> DataFrame:
    """Return the status and sizes of the segments that failed validation."""
    return get_segment_statuses(catalog).filter(F.col("status") != USABLE_STATUS)


def compute_cohort_funnel(objects: DataFrame, patients: DataFrame) -> DataFrame:
    """Count the folders per batch that meet each successive inclusion criterion for a labelled feature row."""
    series_lengths = (
        build_segment_catalog(objects)
        .groupBy(*FOLDER_KEY)
        .agg(sum_if(F.col("status") == USABLE_STATUS, "sig_len").alias("series_len"))
    )
    folders = get_folder_objects(objects).select(*FOLDER_KEY).distinct()
    series_len = F.col("series_len")
    is_labelled = (series_len > MIN_SAMPLES) & (F.col("n_labels") > 0)
    return (
        folders.join(series_lengths, list(FOLDER_KEY), "left")
        .join(count_labels(patients), "patient_id", "left")
        .groupBy("batch")
        .agg(
            F.count("*").alias("n_listed"),
            F.count(series_len).alias("n_with_segments"),
            F.count_if(series_len > 0).alias("n_usable"),
            F.count_if(series_len > MIN_SAMPLES).alias("n_long_enough"),
            F.count_if(is_labelled).alias("n_labelled"),
            F.count_if(is_labelled & (F.col("highest_flag") == 1)).alias("n_died"),
            sum_if(is_labelled, series_len).alias("n_samples"),
        )
    )


def _with_status(segments: DataFrame) -> DataFrame:
    """Add ``status`` from ``has_header``, the header fields and ``signal_bytes``, reporting the first failed check."""
    bytes_per_sample = F.when(F.get("channels", 0)["signal_format"] == 16, 2).otherwise(
        1
    )
    status = (
        F.when(~F.col("has_header"), "no_header")
        .when(F.col("signal_bytes").isNull(), "no_signal")
        .when(F.col("sig_len").isNull(), "bad_header")
        .when(F.col("signal_bytes") < F.col("expected_bytes"), "cut_signal")
        .when(F.col("sig_len") < MIN_SAMPLES, "short")
        .otherwise(USABLE_STATUS)
    )
    return (
        segments.withColumn(
            "expected_bytes", F.col("sig_len") * F.col("n_channels") * bytes_per_sample
        )
        .withColumn("status", status)
        .drop("has_header")
    )


def _file_value(kind: str, value: Column) -> Column:
    """Return an aggregate expression that selects ``value`` from a segment's single file of the given kind."""
    return F.max(F.when(F.col("kind") == kind, value))
