"""Jobs that convert the archive into tables, so downstream jobs do not have to list or decode it again."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseward.domain import FOLDER_SEGMENT_KEY
from pulseward.functions.keys import HEADER
from pulseward.functions.signals import Detector, threshold_beats
from pulseward.operators.catalog import (
    build_segment_catalog,
    get_segment_files,
    unusable_segments,
    get_usable_segments,
    get_segment_statuses,
)
from pulseward.operators.waveforms import (
    CHUNK_FIELDS,
    build_beat_table,
    detect_linked_beats,
    decode_first_channel_chunks,
    chunks_to_samples,
    get_usable_signals,
)
from pulseward.session import broadcast_if_small, repartition_by_keys
from pulseward.sources.archive import PACKED_MARKER, is_tree, read_archive, load_bodies
from pulseward.sources.storage import (
    create_marker,
    materialize,
    read_parquet,
    write_requires_sort,
    materialize_parquet,
    write_report,
)

# By default, Parquet buffers at least 100 file bodies, however large, before it checks the page size.
LARGE_VALUE_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "16",
}
AMPLITUDE_BYTES = 8


def pack_archive(
    spark: SparkSession, archive: DataFrame | str, table_path: str
) -> DataFrame:
    """Pack the segment files into a table partitioned by batch, the cheapest layout for other jobs to read.

    Only segment files are opened. Returns the stored files' keys, sizes and SHA-256 digests.
    """
    files = get_segment_files(read_archive(spark, archive)).drop("header_body")
    files_with_size = _with_headers_and_bodies(files).withColumn(
        "size_bytes", F.length("body").cast("bigint")
    )
    packed = materialize_parquet(
        files_with_size, table_path, partition_by="batch", **LARGE_VALUE_OPTIONS
    )
    create_marker(spark, f"{table_path}/{PACKED_MARKER}")
    return packed.select(
        "object_key",
        *FOLDER_SEGMENT_KEY,
        "kind",
        F.col("size_bytes").alias("n_bytes"),
        F.sha2("body", 256).alias("sha256"),
    )


def quarantine_segments(objects: DataFrame, output_root: str) -> DataFrame:
    """Return every segment's validation status and write the unusable ones to ``reports/unusable_segments``."""
    statuses = materialize(get_segment_statuses(build_segment_catalog(objects)))
    write_report(unusable_segments(statuses), output_root, "unusable_segments")
    return statuses


def store_samples(objects: DataFrame, table_path: str) -> DataFrame:
    """Decode channel 0 of the usable segments into a new table partitioned by batch, and return its samples.

    Samples are stored in chunks to avoid repeating the key and index for each one. Tasks write chunks as they
    decode them. If the write requires a sort by batch, the input is first repartitioned according to its
    decoded size, which is many times the scanned size.
    """
    catalog = materialize(build_segment_catalog(objects))
    signals = get_usable_signals(objects, catalog)
    n_batches, n_samples = (
        get_usable_segments(catalog)
        .agg(F.count_distinct("batch"), F.sum("sig_len"))
        .first()
    )
    if n_samples and write_requires_sort(objects.sparkSession, n_batches):
        signals = repartition_by_keys(
            signals, *FOLDER_SEGMENT_KEY, n_bytes=AMPLITUDE_BYTES * n_samples
        )
    return chunks_to_samples(
        materialize_parquet(
            decode_first_channel_chunks(signals), table_path, partition_by="batch"
        )
    )


def read_samples(spark: SparkSession, table_path: str) -> DataFrame:
    """Read a table written by ``store_samples`` as one row per sample. Filtering on batch prunes partitions."""
    schema = f"batch INT, patient_id BIGINT, record_name STRING, {CHUNK_FIELDS}"
    return chunks_to_samples(read_parquet(spark, schema, table_path))


def store_beats(
    objects: DataFrame, table_path: str, detector: Detector = threshold_beats
) -> DataFrame:
    """Detect beats in the usable segments, write them to a new table partitioned by batch, and return it."""
    return materialize_parquet(
        build_beat_table(detect_linked_beats(get_usable_signals(objects), detector)),
        table_path,
        partition_by="batch",
    )


def _with_headers_and_bodies(files: DataFrame) -> DataFrame:
    """Join each file to its segment's header. For a directory tree, signal bodies are loaded only after the join."""

    def select_headers(df: DataFrame) -> DataFrame:
        return df.filter(F.col("kind") == HEADER).select(
            *FOLDER_SEGMENT_KEY, F.col("body").alias("header_body")
        )

    if not is_tree(files):
        return files.join(
            broadcast_if_small(materialize(select_headers(files))),
            list(FOLDER_SEGMENT_KEY),
            "left",
        )
    listing = materialize(files)
    total_bytes = listing.agg(F.zeroifnull(F.sum("size_bytes"))).first()[0]
    return load_bodies(
        listing.join(select_headers(listing), list(FOLDER_SEGMENT_KEY), "left"),
        total_bytes,
    ).drop("root_uri")
