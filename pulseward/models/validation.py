"""Evaluate and tune random forests on held-out patients.

Each fit is a distributed job. Independent fits run concurrently on input that is materialized once.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from statistics import fmean

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseward.domain import LABEL_COLUMN
from pulseward.functions.features import is_scored_hour, is_labelled
from pulseward.models.forest import (
    ForestSettings,
    fit_forest,
    score_rows,
    with_probabilities,
)
from pulseward.operators.distributions import compute_score_metrics
from pulseward.operators.feature_store import get_measured_rows, get_training_rows
from pulseward.session import create_literal_df, run_concurrently
from pulseward.sources.storage import materialize, new_scratch_path, materialize_parquet

PARAM_GRID = tuple(
    ForestSettings(n_trees, depth) for n_trees in (20, 50) for depth in (3, 5, 8)
)


@dataclass(frozen=True)
class TuningResult:
    """Cross-validation scores for each candidate, and the best model refitted on all rows."""

    scores: DataFrame
    model: PipelineModel | None


@dataclass(frozen=True)
class HourlyForests:
    """One forest for each hour that has training rows, and their scores for the held-out patients."""

    scores: DataFrame
    models: Mapping[int, PipelineModel]


def evaluate_by_hour(feature_store: DataFrame) -> DataFrame:
    """Fit a forest on whole stays and compute its metrics per hour on held-out patients."""
    train_df = materialize(get_training_rows(feature_store))
    hourly_df = get_measured_rows(
        feature_store.filter(is_scored_hour() & is_labelled())
    )
    holdout_df = hourly_df.join(
        train_df.select("patient_id"), "patient_id", "left_anti"
    )
    scored = score_rows(fit_forest(train_df), holdout_df).select(
        "hour_no", "survival", LABEL_COLUMN
    )
    return compute_score_metrics(materialize(scored), ["hour_no"])


def score_out_of_fold(df: DataFrame, n_folds: int = 5) -> DataFrame:
    """Predict each training row's ``mortality`` with a forest fitted on the ``n_train`` rows of the other folds."""
    folds_df = materialize(_with_folds(df, n_folds))
    fold_sizes = dict(folds_df.groupBy("fold").count().collect())
    n_train = {
        fold: sum(fold_sizes.values()) - size for fold, size in fold_sizes.items()
    }
    fit_jobs = [
        partial(fit_forest, folds_df.filter(F.col("fold") != fold), n_rows=n)
        for fold, n in n_train.items()
    ]
    models = dict(zip(n_train, run_concurrently(df.sparkSession, fit_jobs)))
    scored = _score_groups(folds_df, "fold", models, n_train)
    return scored.select("patient_id", "fold", LABEL_COLUMN, "n_train", "mortality")


def tune_forest(
    df: DataFrame, candidates: Sequence[ForestSettings] = PARAM_GRID, n_folds: int = 3
) -> TuningResult:
    """Select the candidate with the highest mean cross-validation AUC. Ties go to the smallest forest.

    A fold is used only if its training and validation splits each contain both classes.
    """
    spark = df.sparkSession
    folds_df = materialize(_with_folds(df, n_folds))
    counts = folds_df.groupBy("fold").agg(F.count("*"), F.sum(LABEL_COLUMN)).collect()
    n_rows = sum(n for _, n, _ in counts)
    n_died = sum(died for _, _, died in counts)
    n_train = {
        fold: n_rows - n
        for fold, n, died in counts
        if 0 < died < n and 0 < n_died - died < n_rows - n
    }

    def compute_fold_auc(settings: ForestSettings, fold: int) -> float:
        model = fit_forest(
            folds_df.filter(F.col("fold") != fold), settings, n_train[fold]
        )
        scored = with_probabilities(model, folds_df.filter(F.col("fold") == fold))
        return BinaryClassificationEvaluator(
            rawPredictionCol="mortality", labelCol=LABEL_COLUMN, numBins=0
        ).evaluate(scored)

    trials = [(settings, fold) for settings in candidates for fold in n_train]
    aucs = dict(
        zip(
            trials,
            run_concurrently(
                spark, (partial(compute_fold_auc, *trial) for trial in trials)
            ),
        )
    )
    mean_aucs = {
        settings: fmean(aucs[settings, fold] for fold in n_train) if n_train else None
        for settings in candidates
    }
    best = min(
        candidates,
        key=lambda settings: (
            -(mean_aucs[settings] or 0),
            settings.n_trees,
            settings.max_depth,
        ),
    )
    results = [
        (
            settings.n_trees,
            settings.max_depth,
            n_rows,
            mean_aucs[settings],
            settings == best,
        )
        for settings in candidates
    ]
    schema = (
        "n_trees INT, max_depth INT, n_rows BIGINT, mean_auc DOUBLE, is_best BOOLEAN"
    )
    return TuningResult(
        create_literal_df(spark, results, schema), fit_forest(folds_df, best, n_rows)
    )


def fit_per_hour(feature_store: DataFrame, n_folds: int = 5) -> HourlyForests:
    """Fit one forest per hour on that hour's features, and score the held-out patients in fold 0.

    Unlike a forest fitted on whole stays, each model sees the same recording length in training and scoring.
    """
    spark = feature_store.sparkSession
    hourly_df = get_measured_rows(feature_store.filter(is_scored_hour()))
    # Partition by hour so that each fit reads only its own rows.
    folds_df = materialize_parquet(
        _with_folds(hourly_df, n_folds),
        new_scratch_path(spark, "hours"),
        partition_by="hour_no",
    )
    is_train = (F.col("fold") != 0) & is_labelled()
    n_train = dict(folds_df.groupBy("hour_no").agg(F.count_if(is_train)).collect())
    fit_jobs = [
        partial(
            fit_forest, folds_df.filter(is_train & (F.col("hour_no") == hour)), n_rows=n
        )
        for hour, n in n_train.items()
    ]
    models = dict(zip(n_train, run_concurrently(spark, fit_jobs)))
    scored = _score_groups(
        folds_df.filter(F.col("fold") == 0), "hour_no", models, n_train
    )
    return HourlyForests(
        scored.select("patient_id", "hour_no", "n_train", "survival"),
        {hour: model for hour, model in models.items() if model is not None},
    )


def _with_folds(df: DataFrame, n_folds: int) -> DataFrame:
    """Add a ``fold`` derived from the patient id, so it is stable across a patient's rows and across runs."""
    return df.withColumn("fold", F.pmod("patient_id", n_folds).cast("int"))


def _score_groups(
    df: DataFrame,
    group_col: str,
    models: Mapping[int, PipelineModel | None],
    n_train: Mapping[int, int],
) -> DataFrame:
    """Score each row with its group's model and add that model's training row count as ``n_train``."""

    def score(
        group_df: DataFrame, model: PipelineModel | None, n_rows: int
    ) -> DataFrame:
        return with_probabilities(model, group_df).withColumn(
            "n_train", F.lit(n_rows).cast("bigint")
        )

    scored_groups = [
        score(df.filter(F.col(group_col) == key), model, n_train[key])
        for key, model in models.items()
    ]
    return reduce(
        lambda acc, scored: acc.unionByName(scored),
        scored_groups,
        score(df.limit(0), None, 0),
    )
