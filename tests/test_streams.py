"""Verify that streaming results are unaffected by late, duplicate or out-of-order rows and micro-batch retries."""

from datetime import timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pulseward.functions.clock import epoch_seconds
from pulseward.functions.signals import threshold_beats
from pulseward.plans.extraction import ExtractionSettings
from pulseward.queries import archive_sql, rates_sql, streams_sql
from pulseward.session import run_concurrently
from pulseward.sources.storage import materialize_parquet
from pulseward.sources.tables import read_table
from pulseward.streaming import rate_feed, uploads
from pulseward.streaming.replay import replay
from tests.building import (
    AUTUMN,
    SPRING,
    make_arrow_table,
    make_df,
    make_pulse_signal,
    make_run_row,
    make_segment_uploads,
    make_segment_key,
    make_patient_rows,
)
from tests.comparing import assert_same_rows, run_sql
from tests.delivering import run_with_input, simulate_crash_before_commit


@pytest.mark.parametrize(
    ("job_type", "sql"),
    [
        (rate_feed.RateIngest, streams_sql.LANDED_RUNS),
        (rate_feed.StayStatistics, rates_sql.STAY_STATISTICS),
        (rate_feed.PrefixStatistics, streams_sql.COMPLETED_HOURS),
        (rate_feed.RateWindows, streams_sql.RATE_WINDOWS),
        (rate_feed.SignalLoss, streams_sql.LOSS_EPISODES),
    ],
    ids=["ingest", "stays", "hours", "windows", "losses"],
)
def test_handles_overlapping_out_of_order_batches(
    spark, awkward_tables, tmp_path, job_type, sql
):
    feed = pq.read_table(f"{awkward_tables}/hr_runs.parquet")
    job = job_type(spark, str(tmp_path))
    one_third = feed.num_rows // 3

    run_with_input(job, feed[: 2 * one_third])
    run_with_input(job, feed[one_third:])
    simulate_crash_before_commit(job)
    run_with_input(job)

    assert_same_rows(job.result(), run_sql(sql, awkward_tables))


def test_uploads_pair_exactly_once_and_only_unmatched_files_stay_pending(
    spark, awkward_tables, tmp_path
):
    files = pq.read_table(f"{awkward_tables}/wave_files.parquet")
    job = uploads.SegmentPairs(spark, str(tmp_path))

    run_with_input(job, files[::2])
    run_with_input(job, files[1::2])
    simulate_crash_before_commit(job)
    run_with_input(job)

    assert_same_rows(job.result(), run_sql(archive_sql.READY_SEGMENTS, awkward_tables))
    unmatched = run_sql(
        f"FROM ({archive_sql.SEGMENT_PAIRS}) WHERE status != 'paired'", awkward_tables
    )
    assert (
        job.waiting.read().count() == unmatched.num_rows
        and not (tmp_path / "progress/state").exists()
    )


def test_replay_and_partitioned_writes_run_concurrently_in_one_session(
    spark, awkward_tables, tmp_path, monkeypatch
):
    for method_name in ("set", "unset"):
        monkeypatch.delattr(type(spark.conf), method_name)
    df = spark.range(600).withColumn("part", F.col("id") % 3)
    feed_df = read_table(spark, awkward_tables, "hr_runs")

    def write_partitioned(thread_id: int) -> list[int]:
        return [
            materialize_parquet(
                df, f"{tmp_path}/{thread_id}-{i}", partition_by="part"
            ).count()
            for i in range(5)
        ]

    replay_signal_loss = partial(
        replay,
        rate_feed.SignalLoss(spark, f"{tmp_path}/job"),
        feed_df,
        epoch_seconds("received_at"),
    )
    episodes_df, *counts = run_concurrently(
        spark,
        [
            replay_signal_loss,
            *(partial(write_partitioned, thread_id) for thread_id in range(3)),
        ],
    )
    assert counts == [[600] * 5] * 3
    assert_same_rows(episodes_df, run_sql(streams_sql.LOSS_EPISODES, awkward_tables))


def test_ingests_file_with_old_modification_time(spark, tmp_path):
    job = rate_feed.RateIngest(spark, str(tmp_path))
    run_with_input(job, make_arrow_table([make_run_row(1, 100, 100, 70.0)], "hr_runs"))
    run_with_input(
        job,
        make_arrow_table([make_run_row(1, 0, 100, 70.0)], "hr_runs"),
        written_at=SPRING.timestamp(),
    )

    assert job.result().count() == 2


def test_late_run_merges_two_signal_loss_episodes(spark, tmp_path):
    def make_loss_run(offset_seconds: int) -> tuple:
        return make_run_row(
            1,
            offset_seconds * 125,
            125,
            None,
            SPRING + timedelta(seconds=offset_seconds),
        )

    job = rate_feed.SignalLoss(spark, str(tmp_path))
    run_with_input(
        job, make_arrow_table([make_loss_run(0), make_loss_run(122)], "hr_runs")
    )
    assert job.result().count() == 2

    run_with_input(job, make_arrow_table([make_loss_run(61)], "hr_runs"))
    assert job.result().collect() == [
        (1, SPRING, SPRING + timedelta(seconds=123), 3, 375)
    ]


def test_late_run_updates_published_hourly_features(spark, tmp_path):
    job = rate_feed.PrefixStatistics(spark, str(tmp_path), hour_samples=100)

    def collect_means() -> list[float]:
        return [row.f_mean for row in job.result().orderBy("hour_no").collect()]

    run_with_input(job, make_arrow_table([make_run_row(1, 1000, 200, 80.0)], "hr_runs"))
    assert collect_means() == [80]
    run_with_input(job, make_arrow_table([make_run_row(1, 0, 50, 60.0)], "hr_runs"))
    assert collect_means() == [70, 75]


def test_segment_is_decoded_once_after_both_files_arrive(spark, tmp_path):
    n_decoded = spark.sparkContext.accumulator(0)

    def counting_detector(amplitudes, fs):
        n_decoded.add(1)
        return threshold_beats(amplitudes, fs)

    first_segment_files = make_segment_uploads(
        make_segment_key(0, 1, 1), make_pulse_signal(1000, range(100, 1000, 100))
    )
    header, signal = make_segment_uploads(
        make_segment_key(0, 1, 2), make_pulse_signal(1000, []), at=AUTUMN
    )
    patients_df = make_df(spark, make_patient_rows([(1, 1)]), "patients")
    job = uploads.TrainingFeatures(
        spark,
        str(tmp_path),
        patients_df,
        ExtractionSettings(detector=counting_detector),
    )

    run_with_input(job, make_arrow_table([*first_segment_files, signal], "wave_files"))
    assert [row.f_mean for row in job.result().collect()] == [60]
    run_with_input(job, make_arrow_table([header], "wave_files"))
    assert [row.f_mean for row in job.result().collect()] == [30]
    assert n_decoded.value == 2
