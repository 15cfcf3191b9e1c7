"""Builders for small test inputs. All patients, recordings and outcomes are synthetic."""

from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from pulseward.sources.tables import TABLE_SCHEMAS

SPRING = datetime(2024, 3, 10, 2, 30)
AUTUMN = datetime(2024, 11, 3, 1, 30)
GAIN = 100

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "BINARY": pa.binary(),
    "DATE": pa.date32(),
    "DOUBLE": pa.float64(),
    "FLOAT": pa.float32(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}


def make_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    """Build an Arrow table from rows. ``schema`` is a DDL string or the name of an input table."""
    fields = [field.split() for field in TABLE_SCHEMAS.get(schema, schema).split(", ")]
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.table(
        {
            name: pa.array(values, _ARROW_TYPES[dtype])
            for (name, dtype), values in zip(fields, columns)
        }
    )


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Build a DataFrame from rows, resolving ``schema`` as in ``make_arrow_table``."""
    return spark.createDataFrame(
        make_arrow_table(rows, schema), TABLE_SCHEMAS.get(schema, schema)
    )


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write every input table to ``folder`` as Parquet. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(tables.get(name, ()), name), folder / f"{name}.parquet"
        )
    return str(folder)


def make_pulse_signal(
    length: int, beat_indices: Iterable[int], amplitude: float = 1.0
) -> np.ndarray:
    """Build a flat signal with a one-sample pulse at each beat index."""
    signal = np.zeros(length)
    signal[list(beat_indices)] = amplitude
    return signal


def make_ecg(beat_seconds: np.ndarray, duration: float, fs: float = 125) -> np.ndarray:
    """Build an ECG lead in mV with P, Q, R, S and T waves around each beat."""
    time = np.arange(int(duration * fs)) / fs
    waves = [
        (-0.18, 0.12, 0.025),
        (-0.03, -0.12, 0.01),
        (0, 1.0, 0.012),
        (0.035, -0.2, 0.012),
        (0.24, 0.28, 0.045),
    ]
    return sum(
        amplitude * np.exp(-(((time - beat_time - offset) / width) ** 2) / 2)
        for beat_time in beat_seconds
        for offset, amplitude, width in waves
    )


def signal_bytes(channels: Sequence[np.ndarray], signal_format: int = 16) -> bytes:
    """Encode channel amplitudes as a signal file, storing NaN as the format's missing-value sentinel."""
    adc_values = np.rint(np.column_stack(channels) * GAIN)
    if signal_format == 16:
        return np.nan_to_num(adc_values, nan=-32768).astype("<i2").tobytes()
    return (np.nan_to_num(adc_values, nan=-128) + 128).astype("u1").tobytes()


def make_header_bytes(
    n_channels: int, sig_len: int, fs: float = 125, signal_format: int = 16
) -> bytes:
    """Build a well-formed header file."""
    channel_lines = [
        f"r.dat {signal_format} {GAIN}/mV 12 0 0 0 0 lead {i}\n"
        for i in range(n_channels)
    ]
    return "".join([f"r {n_channels} {fs} {sig_len}\n", *channel_lines]).encode()


def make_segment_key(batch: int, patient_id: int, segment_no: int) -> str:
    """Build the object key for a patient's segment, without the file extension."""
    return f"1.0/p{batch:02d}/p{patient_id:06d}/3000000_{segment_no:04d}"


def make_upload_row(key: str, body: bytes, at: datetime = SPRING) -> tuple:
    """Build a ``wave_files`` row."""
    return key, at, len(body), body


def make_segment_uploads(
    key: str,
    *channels: np.ndarray,
    fs: float = 125,
    signal_format: int = 16,
    at: datetime = SPRING,
) -> list[tuple]:
    """Build the ``wave_files`` rows for a segment's header and signal files."""
    return [
        make_upload_row(
            f"{key}.hea",
            make_header_bytes(len(channels), len(channels[0]), fs, signal_format),
            at,
        ),
        make_upload_row(f"{key}.dat", signal_bytes(channels, signal_format), at),
    ]


def make_patient_rows(labels: Iterable[tuple[int, int | None]]) -> list[tuple]:
    """Build ``patients`` rows from (subject ID, mortality flag) pairs."""
    return [
        (row_id, subject_id, None, None, flag)
        for row_id, (subject_id, flag) in enumerate(labels, 1)
    ]


def make_run_row(
    patient_id: int,
    start_i: int,
    run_len: int,
    hr: float | None,
    at=SPRING,
    received_at=None,
) -> tuple:
    """Build an ``hr_runs`` row."""
    return patient_id, start_i, run_len, hr, at, received_at or at


def make_feature_rows(
    n_patients: int, hours: Iterable[int], first_id: int = 1, seed: int = 0
) -> list[tuple]:
    """Build ``feature_store`` rows where a high mean heart rate predicts mortality and the minimum is constant."""
    rng, rows = np.random.default_rng(seed), []
    for patient_id in range(first_id, first_id + n_patients):
        label = int(rng.random() < 0.4)
        for hour in hours:
            mean_hr = rng.normal(75 + 25 * label, 8)
            noise_features = rng.normal(80, 10, 5).tolist()
            rows.append(
                (
                    patient_id,
                    hour,
                    0.0,
                    noise_features[0],
                    mean_hr,
                    *noise_features[1:],
                    label,
                )
            )
    return rows
