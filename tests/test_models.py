"""Tests for the models, using synthetic data where a high mean heart rate predicts mortality."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pulseward.domain import FEATURES, LABEL_COLUMN
from pulseward.models import clustering, logistic, validation
from pulseward.operators.feature_store import get_training_rows
from tests.building import make_feature_rows, make_df
from tests.plain_forest import auc

STAYS = make_feature_rows(400, [0])
HOURS = make_feature_rows(300, [1, 2], first_id=1001, seed=1)
INVALID_ROWS = [
    (2001, 0, np.nan, *[1.0] * 6, 1),
    (2002, 0, *[1.0] * 7, None),
    (2003, 1, None, *[1.0] * 6, 1),
]
INCOMPLETE_HOUR_ROWS = [(2004, 1, *[-1.0] * 7, None), (2004, 2, *[-1.0] * 7, 1)]


@pytest.fixture(scope="module")
def store(spark):
    return make_df(
        spark,
        STAYS + STAYS[:50] + HOURS + HOURS[:50] + INVALID_ROWS + INCOMPLETE_HOUR_ROWS,
        "feature_store",
    )


def test_out_of_fold_scoring_has_no_label_leakage(store):
    flipped_label = F.when(
        F.col("patient_id") % 2 == 0, 1 - F.col(LABEL_COLUMN)
    ).otherwise(F.col(LABEL_COLUMN))
    baseline, flipped = (
        validation.score_out_of_fold(get_training_rows(df), n_folds=2)
        .orderBy("patient_id")
        .toPandas()
        for df in (store, store.withColumn(LABEL_COLUMN, flipped_label))
    )

    assert len(baseline) == 400 and set(baseline.n_train) == {200}
    assert auc(baseline.mortality, baseline[LABEL_COLUMN]) > 0.9
    assert (
        baseline.query("fold == 0").mortality.tolist()
        == flipped.query("fold == 0").mortality.tolist()
    )
    assert (
        auc(
            flipped.query("fold == 1").mortality,
            baseline.query("fold == 1")[LABEL_COLUMN],
        )
        < 0.1
    )


def test_logistic_coefficients_match_newtons_method(store):
    features = np.array([row[2:9] for row in STAYS])
    labels = np.array([row[9] for row in STAYS])
    std = features.std(axis=0, ddof=1)
    x = np.column_stack(
        [
            np.ones(len(labels)),
            (features - features.mean(axis=0)) / np.where(std > 0, std, 1),
        ]
    )
    weights = np.zeros(8)
    penalty = np.diag([0] + [0.01] * 7)
    for _ in range(30):
        risk = 1 / (1 + np.exp(-x @ weights))
        hessian = (x.T * risk * (1 - risk)) @ x / len(labels) + penalty
        weights -= np.linalg.solve(
            hessian, x.T @ (risk - labels) / len(labels) + penalty @ weights
        )

    actual = dict(
        logistic.fit_logistic_coefficients(get_training_rows(store)).collect()
    )
    assert actual == pytest.approx(
        dict(zip(("intercept", *FEATURES), weights)), abs=1e-6
    )


@pytest.mark.parametrize(
    ("levels", "noise"), [((60, 75, 95, 130), 1), ((70, 90), 0)], ids=["four", "two"]
)
def test_trajectories_are_clustered_by_heart_rate_level(spark, levels, noise):
    rng = np.random.default_rng(4)
    trajectories = {
        n: levels[n % len(levels)] + np.arange(12) + rng.normal(0, noise, 12)
        for n in range(40)
    }
    rows = [
        (n, h, *[float(mean)] * 7, None)
        for n, rates in trajectories.items()
        for h, mean in enumerate(rates, 1)
    ]
    incomplete_rows = [
        (99, hour, *[80.0 if hour < 12 else -1.0] * 7, 0) for hour in range(1, 13)
    ]

    assignments_df = clustering.cluster_trajectories(
        clustering.get_rate_trajectories(
            make_df(spark, rows * 2 + incomplete_rows, "feature_store")
        )
    )
    result = {row.patient_id: row for row in assignments_df.collect()}
    assert result.keys() == trajectories.keys()
    for n, row in result.items():
        centroid = np.mean(
            [
                rates
                for other, rates in trajectories.items()
                if (other - n) % len(levels) == 0
            ],
            axis=0,
        )
        assert row.cluster_no == n % len(levels) + 1
        assert row.distance == pytest.approx(
            np.linalg.norm(trajectories[n] - centroid), abs=1e-9
        )
