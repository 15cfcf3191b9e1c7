"""Tests for annotated beats: linking, spectral analysis and filtering to the scoring window."""

import numpy as np
import pytest

from pulseward import session
from pulseward.operators import segments
from pulseward.operators.beats import (
    MARKS_PER_TASK,
    _choose_sort_partitions,
    link_marked_beats,
)
from pulseward.operators.spectrum import window_powers
from pulseward.queries import signals, signals_sql
from tests.building import make_df, write_tables
from tests.comparing import assert_same_rows, run_sql

FS = 1000.0


def make_modulated_beats(
    frequency_hz: float, amplitude_ms: float, seconds: int
) -> list[int]:
    """Return beat positions whose RR intervals vary sinusoidally around 800 ms."""
    beats = [0]
    while beats[-1] < seconds * FS:
        beats.append(
            beats[-1]
            + round(
                800 + amplitude_ms * np.sin(2 * np.pi * frequency_hz * beats[-1] / FS)
            )
        )
    return beats


def test_modulation_power_appears_in_matching_frequency_band(spark, tmp_path):
    beats_with_gap = [
        beat
        for beat in make_modulated_beats(0.25, 30, 900)
        if not 400_000 < beat < 500_000
    ]
    patient_beats = {
        1: make_modulated_beats(0.1, 40, 900) * 2,
        2: [-5, *beats_with_gap],
        3: make_modulated_beats(0, 0, 900),
        4: [7, 807],
    }
    tables = write_tables(
        tmp_path,
        segments=[(f"r{key}", key, 1, FS, 900_000) for key in (*patient_beats, 5)]
        + [("no rate", 1, 1, None, 900_000)],
        beats=[
            (key, f"r{key}", beat)
            for key, beats in patient_beats.items()
            for beat in beats
        ]
        + [(1, "no rate", 9)],
    )

    slow, fast, steady = (
        signals.beat_spectrum(spark, tables).orderBy("patient_id").collect()
    )
    assert (slow.n_windows, slow.low_power) == (
        3,
        pytest.approx(40**2 / 2, rel=0.03),
    ) and slow.low_to_high > 100
    assert (fast.n_windows, fast.high_power) == (
        2,
        pytest.approx(30**2 / 2, rel=0.03),
    ) and fast.low_to_high < 0.01
    assert tuple(steady) == (3, 3, 0, 0, None)


def test_window_powers_match_direct_fourier_sum():
    intervals = np.random.default_rng(5).uniform(600, 1000, 360)
    seconds = np.cumsum(intervals) / 1000
    durations = intervals / 1000
    taper = (1 - np.cos(2 * np.pi * seconds / 300)) / 2
    weighted_deviations = (
        (intervals - np.average(intervals, weights=durations * taper))
        * durations
        * taper
    )

    def compute_band_power(bins: range) -> float:
        coefficients = [
            np.sum(weighted_deviations * np.exp(-2j * np.pi * k * seconds / 300))
            for k in bins
        ]
        return (
            2 * np.sum(np.abs(coefficients) ** 2) / 300 / np.sum(durations * taper**2)
        )

    assert window_powers(seconds, intervals) == pytest.approx(
        (compute_band_power(range(12, 45)), compute_band_power(range(45, 120))),
        rel=0.01,
    )


def test_beats_after_scoring_window_are_filtered_on_read(spark):
    rows = [
        ("a", 1, 1, FS, 1000),
        ("b", 1, 1, FS, 1000),
        ("c", 1, 1, FS, 1000),
        ("d", 2, 1, FS, 1000),
    ]
    scoring_df = segments.get_scoring_segments(
        segments.position_segments(make_df(spark, rows, "segments")), hour_samples=100
    )
    early = [(1, "a", 999), (1, "b", 199), (2, "d", 999)]
    late = [(1, "b", 200), (1, "c", 0)]

    assert (
        sorted(
            segments.get_scoring_beats(
                make_df(spark, early + late, "beats"), scoring_df, 100
            ).collect()
        )
        == early
    )


def test_hourly_features_match_sql_with_broadcast_disabled(
    spark, awkward_tables, monkeypatch
):
    monkeypatch.setattr(session, "MAX_BROADCAST_BYTES", 0)
    expected = run_sql(signals_sql.HOURLY_FEATURES, awkward_tables)
    assert_same_rows(
        signals.hourly_features_from_beats(spark, awkward_tables), expected
    )


def test_rate_runs_match_sql_when_beats_are_repartitioned(
    spark, awkward_tables, set_marks_per_task
):
    set_marks_per_task(50)
    expected = run_sql(signals_sql.RATE_RUNS, awkward_tables)
    assert_same_rows(signals.beats_to_rate_runs(spark, awkward_tables), expected)


def test_stay_features_match_sql_with_oversized_segments(
    spark, awkward_tables, set_marks_per_task
):
    set_marks_per_task(20)
    expected = run_sql(signals_sql.STAY_FEATURES, awkward_tables)
    assert_same_rows(signals.stay_features_from_beats(spark, awkward_tables), expected)


@pytest.mark.parametrize(
    "n_marks", [50, 20], ids=["all segments fit", "most are oversized"]
)
def test_hourly_features_match_sql_when_beats_are_repartitioned(
    spark, awkward_tables, set_marks_per_task, n_marks
):
    set_marks_per_task(n_marks)
    expected = run_sql(signals_sql.HOURLY_FEATURES, awkward_tables)
    assert_same_rows(
        signals.hourly_features_from_beats(spark, awkward_tables), expected
    )


@pytest.mark.parametrize(
    "n_marks", [10, 5], ids=["all segments fit", "most are oversized"]
)
def test_linking_edge_case_rows_is_independent_of_task_size(
    spark, set_marks_per_task, n_marks
):
    # Synthetic edge cases: null keys and positions, duplicate and unmatched beats, and a duplicate segment.
    beat_keys = [(1, "a"), (2, "a"), (3, "twice"), (None, "a"), (1, None)]
    segment_keys = [*beat_keys, (3, "twice"), (4, "no beats"), (5, "only late")]
    positions = [None, -1, 0, 90, 90, 2**20 - 1, 2**20, 3 * 2**20, 2**22, 2**23]
    rows = [
        (*key, position)
        for position in positions
        for key in (*beat_keys, (6, "unlisted"))
    ]
    beats_df = make_df(spark, [*rows, (5, "only late", 2**22)], "beats").coalesce(1)
    segments_df = make_df(
        spark,
        [(name, patient_id, 1, FS, 2**22) for patient_id, name in segment_keys],
        "segments",
    )

    expected = link_marked_beats(beats_df, segments_df).toArrow()
    set_marks_per_task(n_marks)
    assert_same_rows(link_marked_beats(beats_df, segments_df), expected)


def test_segment_yields_single_run_when_beats_table_is_empty(spark, tmp_path):
    tables = write_tables(tmp_path, segments=[("a", 1, 1, FS, 1000)])
    assert signals.beats_to_rate_runs(spark, tables).collect() == [
        (1, "a", 0, 1000, 0.0)
    ]


@pytest.mark.parametrize(
    ("shares", "split_shares", "n_tasks"),
    [(199, 8, 199), (300, 8, 200), (5000, 8, 5000)],
)
def test_sort_partitions_scale_with_beats_unless_shuffle_needs_more_memory(
    spark, shares, split_shares, n_tasks
):
    assert (
        _choose_sort_partitions(
            spark, shares * MARKS_PER_TASK, split_shares * MARKS_PER_TASK
        )
        == n_tasks
    )
