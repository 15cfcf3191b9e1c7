"""The input tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from pulseward.domain import FEATURE_FIELDS, LABEL_COLUMN, RESULT_SCHEMA
from pulseward.sources.storage import read_parquet

TABLE_SCHEMAS = {
    "wave_files": "object_key STRING, modified_at TIMESTAMP_NTZ, size_bytes BIGINT, body BINARY",
    "patients": "row_id BIGINT, subject_id BIGINT, gender STRING, dob DATE, expire_flag INT",
    "patient_files": "file_name STRING, received_at TIMESTAMP_NTZ, csv_text STRING",
    "patient_services": "patient_id BIGINT, changed_at TIMESTAMP_NTZ, service_name STRING",
    "wave_samples": "patient_id BIGINT, record_name STRING, sample_i BIGINT, amplitude DOUBLE",
    "segments": "record_name STRING, patient_id BIGINT, n_channels INT, fs DOUBLE, sig_len BIGINT",
    "beats": "patient_id BIGINT, record_name STRING, beat_i BIGINT",
    "hr_runs": (
        "patient_id BIGINT, start_i BIGINT, run_len BIGINT, hr FLOAT, "
        "measured_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ"
    ),
    "feature_lines": "file_path STRING, line_no BIGINT, line_text STRING",
    "feature_store": f"patient_id BIGINT, hour_no INT, {FEATURE_FIELDS}, {LABEL_COLUMN} INT",
    "patient_records": f"{RESULT_SCHEMA}, loaded_at TIMESTAMP_NTZ",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet`` with its declared schema."""
    return read_parquet(
        spark, TABLE_SCHEMAS[table_name], f"{data_dir}/{table_name}.parquet"
    )
