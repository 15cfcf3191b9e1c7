"""Tests for scoring directly from the heart-rate feed, using synthetic data where a high rate predicts mortality."""

import pytest

from pulseward.domain import HOUR_SAMPLES
from pulseward.queries import streams
from pulseward.streaming.scoring import FeedScores
from tests.building import AUTUMN, SPRING, make_run_row, make_patient_rows, write_tables

CALM, RACING = 70.0, 140.0
TRAINING_RATES = {
    patient_id: (RACING if patient_id % 2 else CALM) + patient_id % 7
    for patient_id in range(1, 41)
}
STAYS = [
    (patient_id, 0, *[rate] * 5, 0.0, 0.0, patient_id % 2)
    for patient_id, rate in TRAINING_RATES.items()
]


@pytest.fixture(scope="module")
def ward(tmp_path_factory) -> str:
    """Write tables where patient 101 has runs at SPRING and AUTUMN, 102 has no label and 103 has too few samples."""
    training_runs = [
        make_run_row(patient_id, 0, 1000, rate, SPRING)
        for patient_id, rate in TRAINING_RATES.items()
    ]
    scoring_runs = [
        make_run_row(101, 0, 2 * HOUR_SAMPLES, RACING, SPRING),
        make_run_row(101, 10**9, 5, None, AUTUMN),
    ]
    scoring_runs += [make_run_row(102, 0, HOUR_SAMPLES + 1, CALM, AUTUMN)] * 2 + [
        make_run_row(103, 0, 200, CALM, AUTUMN)
    ]
    labels = make_patient_rows(
        [*((patient_id, patient_id % 2) for patient_id in TRAINING_RATES), (101, 0)]
    )
    return write_tables(
        tmp_path_factory.mktemp("ward"),
        hr_runs=training_runs + scoring_runs,
        patients=labels,
        feature_store=STAYS,
    )


def test_stream_scores_only_complete_hours(spark, ward):
    rows = (
        streams.stream_feed_scores(spark, ward)
        .select("id", "h1", "h2", "h3")
        .orderBy("id")
        .collect()
    )
    assert rows == [(101, 0, 0, None), (102, 1, None, None)]
