"""Verify that segment decoding returns the same rows regardless of chunk size and header join strategy."""

import time
from collections import Counter

import numpy as np
import pytest

from pulseward import session
from pulseward.functions.qrs import adaptive_beats
from pulseward.functions.signals import threshold_beats
from pulseward.operators import catalog, waveforms
from pulseward.operators.waveforms import get_usable_signals
from pulseward.plans.archive_tables import read_samples, store_samples
from pulseward.queries import archive, archive_sql
from pulseward.sources.storage import materialize_parquet
from pulseward.sources.tables import read_table
from tests.building import (
    make_ecg,
    make_df,
    make_pulse_signal,
    make_segment_uploads,
    make_segment_key,
    make_patient_rows,
    make_upload_row,
    write_tables,
)
from tests.comparing import assert_same_rows, run_sql


def test_parses_header_fields(spark):
    header_bytes = b"# note\r\nr 2 62.5 300 08:00\r\nr.dat 80 2.5(-4)/mm/s 8 7 0 0 0  two  words \r\nr.dat 80 9/mV 8 7 0 0 0 V"
    files_df = make_df(
        spark,
        [make_upload_row(f"{make_segment_key(3, 42, 1)}.hea", header_bytes)],
        "wave_files",
    )

    assert sorted(map(tuple, catalog.parse_header_channels(files_df).collect())) == [
        (3, 42, "3000000_0001", 0, 2, 62.5, 300, 80, 2.5, -4, "mm/s", "two  words"),
        (3, 42, "3000000_0001", 1, 2, 62.5, 300, 80, 9.0, 7, "mV", "V"),
    ]


@pytest.mark.parametrize("signal_format", [16, 80])
def test_sample_encoding_round_trips(spark, tmp_path, signal_format):
    amplitudes = np.tile(np.arange(-127, 128), 5) / 100
    amplitudes[5] = np.nan
    files = make_segment_uploads(
        make_segment_key(0, 1, 1), amplitudes, -amplitudes, signal_format=signal_format
    )
    files += make_segment_uploads(make_segment_key(1, 2, 1), amplitudes)

    store_samples(make_df(spark, files, "wave_files"), f"{tmp_path}/samples")
    samples_pdf = (
        read_samples(spark, f"{tmp_path}/samples")
        .where("batch = 0")
        .orderBy("sample_i")
        .toPandas()
    )
    assert samples_pdf.amplitude.tolist() == np.nan_to_num(amplitudes).tolist()
    assert samples_pdf.sample_i[samples_pdf.was_missing].tolist() == [5]


@pytest.fixture
def plain_session(spark):
    """Return a session that uses Spark's default for concurrent output file writers."""
    new_session = spark.newSession()
    new_session.conf.unset("spark.sql.maxConcurrentOutputFileWriters")
    return new_session


def test_task_opens_partition_files_before_consuming_all_rows(plain_session, tmp_path):
    def count_open_files(batches):
        for batch in batches:
            yield batch
        deadline = time.monotonic() + 10
        while (
            len(files := list(tmp_path.rglob("*.parquet"))) < 10
            and time.monotonic() < deadline
        ):
            time.sleep(0.05)
        yield batch.from_pydict({"id": [-len(files)], "batch": [0]}, batch.schema)

    input_df = plain_session.range(100_000, numPartitions=1).selectExpr(
        "id", "id % 10 AS batch"
    )
    result_df = materialize_parquet(
        input_df.mapInArrow(count_open_files, input_df.schema),
        f"{tmp_path}/table",
        partition_by="batch",
    )
    assert tuple(result_df.selectExpr("count(*)", "-min(id)").first()) == (100_001, 10)


def test_sort_based_write_tasks_are_sized_by_decoded_samples(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(waveforms, "SMALL_SIGNAL_BYTES", 0)
    monkeypatch.setattr(session, "BYTES_PER_TASK", 8 * 2000)
    files = [
        file
        for batch in range(40)
        for file in make_segment_uploads(
            make_segment_key(batch, 1, 1), make_pulse_signal(1000, [batch])
        )
    ]
    files_df = read_table(spark, write_tables(tmp_path, wave_files=files), "wave_files")

    samples_df = store_samples(files_df, f"{tmp_path}/samples")
    assert samples_df.count() == 40_000
    assert dict(
        samples_df.where("amplitude = 1").select("batch", "sample_i").collect()
    ) == {n: n for n in range(40)}
    segments_by_task = Counter(
        path.name.split("-")[1] for path in (tmp_path / "samples").rglob("*.parquet")
    )
    assert max(segments_by_task.values()) <= 8


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (archive.decode_first_channel, archive_sql.FIRST_CHANNEL),
        (archive.channel_quality, archive_sql.CHANNEL_QUALITY),
        (archive.extract_train_features, archive_sql.TRAINING_FEATURES),
    ],
    ids=["samples", "channels", "features"],
)
def test_small_chunk_size_does_not_change_results(
    spark, awkward_tables, monkeypatch, query, sql
):
    monkeypatch.setattr(waveforms, "PIECE_SAMPLES", 51)
    monkeypatch.setattr(waveforms, "OUTPUT_BATCH_VALUES", 20)
    assert_same_rows(query(spark, awkward_tables), run_sql(sql, awkward_tables))


@pytest.mark.parametrize(
    ("limit", "join"), [(2**20, "BroadcastHashJoin"), (100, "ShuffledHashJoin")]
)
def test_headers_are_broadcast_only_within_size_limit(
    spark, awkward_tables, monkeypatch, capsys, limit, join
):
    monkeypatch.setattr(waveforms, "SMALL_SIGNAL_BYTES", 0)
    monkeypatch.setattr(session, "MAX_BROADCAST_BYTES", limit)
    signals = get_usable_signals(read_table(spark, awkward_tables, "wave_files"))
    beats_df = waveforms.build_beat_table(waveforms.detect_linked_beats(signals))

    beats_df.explain()
    assert join in capsys.readouterr().out
    assert_same_rows(beats_df, run_sql(archive_sql.BEATS, awkward_tables))


@pytest.fixture(scope="module")
def leads(tmp_path_factory) -> str:
    """Write tables with a 75 bpm ECG on normal, low-amplitude and inverted leads, plus a disconnected lead."""
    ecg = make_ecg(np.arange(0.4, 200, 0.8), 200)
    files = [
        file
        for patient_id, amplitudes in enumerate(
            (ecg, ecg / 4, -ecg, make_pulse_signal(25_000, [])), 1
        )
        for file in make_segment_uploads(make_segment_key(0, patient_id, 1), amplitudes)
    ]
    return write_tables(
        tmp_path_factory.mktemp("leads"),
        wave_files=files,
        patients=make_patient_rows((n, 0) for n in range(5)),
    )


def test_adaptive_detector_recovers_heart_rate_on_every_lead(spark, leads, monkeypatch):
    monkeypatch.setattr(waveforms, "PIECE_SAMPLES", 6050)

    beat_counts = (
        archive.detect_beats_adaptive(spark, leads)
        .groupBy("patient_id", "hr")
        .count()
        .collect()
    )
    assert set(map(tuple, beat_counts)) == {
        (n, hr, count) for n in (1, 2, 3) for hr, count in [(None, 1), (75.0, 249)]
    }
    modes = (
        archive.extract_adaptive_features(spark, leads)
        .select("patient_id", "f_mode")
        .collect()
    )
    assert dict(modes) == {1: 75, 2: 75, 3: 75, 4: 0}


def test_detector_comparison_reports_leads_missed_by_threshold_detector(
    spark, leads, monkeypatch
):
    monkeypatch.setattr(waveforms, "PIECE_SAMPLES", 6050)

    counts = {
        row.patient_id: tuple(row)[3:]
        for row in archive.compare_beat_detectors(spark, leads).collect()
    }
    assert counts == {
        1: (250, 250, 0, 0),
        2: (0, 250, 0, 250),
        3: (0, 250, 0, 250),
        4: (0, 0, 0, 0),
    }


def test_detector_comparison_matches_pairwise_reference(spark, awkward_tables):
    signals = get_usable_signals(read_table(spark, awkward_tables, "wave_files"))
    threshold_pdf, adaptive_pdf = (
        waveforms.detect_linked_beats(signals, detector)
        .dropna(subset="beat_i")
        .toPandas()
        for detector in (threshold_beats, adaptive_beats)
    )

    for row in waveforms.compare_detectors(
        signals, threshold_beats, adaptive_beats
    ).collect():
        segment_filter = f"batch == {row.batch} and patient_id == {row.patient_id} and record_name == '{row.record_name}'"
        left = threshold_pdf.query(segment_filter)
        right = adaptive_pdf.query(segment_filter)
        within_tolerance = (
            np.abs(left.beat_i.to_numpy()[:, None] - right.beat_i.to_numpy())
            <= 0.15 * left.fs.to_numpy()[:, None]
        )
        assert tuple(row)[3:] == (
            len(left),
            len(right),
            (~within_tolerance.any(axis=1)).sum(),
            (~within_tolerance.any(axis=0)).sum(),
        )
