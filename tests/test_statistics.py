"""Verify that the seven features computed from run-length encoded data match a per-sample reference."""

from decimal import ROUND_HALF_EVEN, Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulseward.domain import FEATURES, PATIENT_KEY
from pulseward.functions.numeric import round_to_hundredths
from pulseward.operators import census, clipping, rates, statistics
from pulseward.queries.rates import approx_monitored_patients
from pulseward.sources.tables import read_table
from tests.building import make_df, make_run_row
from tests.comparing import assert_same_rows, run_sql

HOUR_SAMPLES = 100


def describe(samples: np.ndarray) -> list[float]:
    values, counts = np.unique(samples, return_counts=True)
    centred = samples - samples.mean()
    kurtosis = (
        (centred**4).mean() / (centred**2).mean() ** 2 - 3 if len(values) > 1 else 0
    )
    median = np.sort(samples)[(len(samples) - 1) // 2]
    basic_stats = [
        samples.min(),
        samples.max(),
        samples.mean(),
        median,
        values[counts.argmax()],
        samples.std(ddof=1),
    ]
    return [
        float(Decimal(f"{value:.11f}").quantize(Decimal("0.01"), ROUND_HALF_EVEN))
        for value in basic_stats
    ] + [kurtosis]


@pytest.fixture(scope="module")
def series() -> dict[int, list[tuple[int, float | None]]]:
    rng = np.random.default_rng(3)
    choices = [None, np.nan, 0.0, 31.5, 72.115, 72.125, 73.0, 74.0, 75.0, 76.0, 151.0]
    random_cases = {
        patient_id: [
            (int(rng.integers(1, 90)), choices[rng.integers(len(choices))])
            for _ in range(patient_id)
        ]
        for patient_id in range(10, 40)
    }
    edge_cases = {
        1: [(200, 70.0)],
        2: [(201, 70.0)],
        3: [(150, 90.0), (150, 60.0)],
        4: [(5000, 80.0), (1, 20.0)],
    }
    return edge_cases | random_cases


@pytest.fixture(scope="module")
def samples(series) -> dict[int, np.ndarray]:
    def expand_runs(runs) -> np.ndarray:
        lengths, values = zip(*runs)
        return (
            np.nan_to_num(np.array(values, np.float32))
            .astype(np.float64)
            .repeat(lengths)
        )

    return {patient_id: expand_runs(runs) for patient_id, runs in series.items()}


@pytest.fixture(scope="module")
def runs(spark, series):
    """Deduplicate an input that contains every run twice, with consecutive runs spaced into different blocks."""
    rows = [
        make_run_row(key, i * 10**6, *run)
        for key, patient_runs in series.items()
        for i, run in enumerate(patient_runs)
    ]
    return rates.deduplicate_runs(make_df(spark, rows * 2, "hr_runs"))


def test_stay_features_match_per_sample_reference(runs, samples):
    actual = {
        row.patient_id: row
        for row in statistics.compute_stay_features(runs, PATIENT_KEY).collect()
    }

    assert actual.keys() == {
        key for key, values in samples.items() if len(values) > 200
    }
    for key, row in actual.items():
        assert row.n_samples == len(samples[key])
        assert [row[name] for name in FEATURES] == pytest.approx(
            describe(samples[key]), abs=1e-9
        )


@pytest.mark.parametrize("until", [None, 12 * HOUR_SAMPLES])
def test_cumulative_hourly_features_match_per_sample_reference(runs, samples, until):
    rows = statistics.compute_hourly_features(
        rates.position_runs(runs, until), PATIENT_KEY, HOUR_SAMPLES
    ).collect()

    expected_keys = [
        (key, hour)
        for key, values in samples.items()
        if len(values) > 200
        for hour in range(1, 13)
    ]
    assert sorted((row.patient_id, row.hour_no) for row in rows) == expected_keys
    for row in rows:
        values, end = samples[row.patient_id], row.hour_no * HOUR_SAMPLES
        expected = describe(values[:end]) if len(values) > end else [-1] * 7
        assert [row[name] for name in FEATURES] == pytest.approx(expected, abs=1e-9)


def test_median_and_mode_ties_resolve_to_lower_rate(runs):
    row = (
        statistics.compute_stay_features(runs, PATIENT_KEY)
        .filter("patient_id = 3")
        .first()
    )
    assert (row.f_median, row.f_mode, row.f_mean, row.f_kurtosis) == (60, 60, 75, -2)


def test_rounding_is_half_even(spark):
    values_df = make_df(
        spark,
        [(0.125,), (0.135,), (-0.125,), (2.625,), (93.03500000000001,), (0.1251,)],
        "x DOUBLE",
    )
    assert [x for (x,) in values_df.select(round_to_hundredths("x")).collect()] == [
        0.12,
        0.14,
        -0.12,
        2.62,
        93.04,
        0.13,
    ]


@pytest.mark.parametrize(
    "max_cells", [6, 100], ids=["some distributed", "all in tasks"]
)
def test_sigma_clipping_matches_per_sample_reference(
    runs, samples, monkeypatch, max_cells
):
    monkeypatch.setattr(clipping, "MAX_CELLS_IN_TASK", max_cells)
    rows = clipping.compute_clipped_baseline(runs, deviations=2).collect()

    assert len(rows) == len(samples) and max(row.n_rounds for row in rows) > 1
    for row in rows:
        inliers = samples[row.patient_id][samples[row.patient_id] > 0]
        n_iterations = 0
        assert row.n_samples == len(inliers)
        while (
            is_outlier := np.abs(inliers - inliers.mean()) > 2 * inliers.std()
        ).any():
            inliers = inliers[~is_outlier]
            n_iterations = n_iterations + 1
        assert (row.n_kept, row.n_rounds, row.low_hr, row.high_hr) == (
            len(inliers),
            n_iterations,
            inliers.min(),
            inliers.max(),
        )
        assert row.baseline_hr == pytest.approx(inliers.mean())


def test_period_counts_read_only_stored_daily_sketches(spark, sample_tables):
    counts_df = approx_monitored_patients(spark, sample_tables)
    sketches_df = spark.read.parquet(*counts_df.inputFiles())

    monitored_days = run_sql(
        "SELECT DISTINCT measured_at::DATE AS day FROM hr_runs", sample_tables
    )
    assert_same_rows(sketches_df.select("day"), monitored_days)
    assert_same_rows(
        counts_df,
        census.estimate_patients_by_period(
            census.build_daily_sketches(read_table(spark, sample_tables, "hr_runs"))
        ),
    )


def test_sketches_merged_across_loads_approximate_exact_patient_counts(
    spark, sample_tables
):
    feed_df = read_table(spark, sample_tables, "hr_runs")
    is_even = F.col("start_i") % 2 == 0
    sketches_df = census.build_daily_sketches(feed_df.filter(is_even)).union(
        census.build_daily_sketches(feed_df.filter(~is_even))
    )
    estimates = {
        row.period_name: row
        for row in census.estimate_patients_by_period(sketches_df).collect()
    }

    exact_counts = run_sql(
        """
        SELECT name, count(DISTINCT patient_id) AS n, max(measured_at) AS latest
        FROM hr_runs, unnest([strftime(measured_at, '%Y-%m-%d'), strftime(measured_at, '%Y-%m'), 'all']) names(name)
        GROUP BY name
        """,
        sample_tables,
    ).to_pylist()
    assert len(estimates) == len(exact_counts)
    for period in exact_counts:
        assert estimates[period["name"]].n_patients == pytest.approx(
            period["n"], rel=0.05, abs=2
        )
        assert estimates[period["name"]].last_measured_at == period["latest"]
