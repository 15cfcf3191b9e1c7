"""Recalibrate stored survival probabilities per hour, using isotonic regression on known outcomes."""

from collections.abc import Mapping
from functools import partial

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseward.domain import HOUR_COLUMNS, HOURS, LABEL_COLUMN
from pulseward.operators.results import valid_score, get_valid_scores
from pulseward.session import run_concurrently
from pulseward.sources.storage import materialize


def fit_calibrators(records: DataFrame) -> dict[int, IsotonicRegressionModel]:
    """Fit a non-decreasing mapping from score to survival rate for each hour that has scores.

    Expects one labelled result row per patient. Equal scores are aggregated first, so scores rounded to two
    decimals give each fit at most 101 points.
    """
    by_score = get_valid_scores(records).groupBy(
        "hour_no", F.col("survival").alias("score")
    )
    points = materialize(
        by_score.agg(
            F.avg(1 - F.col(LABEL_COLUMN)).alias("lived"),
            F.count("*").alias("n_patients"),
        )
    )
    hours = sorted(row.hour_no for row in points.select("hour_no").distinct().collect())

    def fit(hour: int) -> IsotonicRegressionModel:
        columns = {
            "featuresCol": "score",
            "labelCol": "lived",
            "weightCol": "n_patients",
            "predictionCol": "corrected",
        }
        return IsotonicRegression(**columns).fit(
            points.filter(F.col("hour_no") == hour)
        )

    return dict(
        zip(
            hours,
            run_concurrently(
                records.sparkSession, [partial(fit, hour) for hour in hours]
            ),
        )
    )


def apply_calibrators(
    records: DataFrame, calibrators: Mapping[int, IsotonicRegressionModel]
) -> DataFrame:
    """Replace each score with its calibrated value, or null if it is invalid or its hour has no calibrator."""
    for hour, name in zip(HOURS, HOUR_COLUMNS):
        if hour in calibrators:
            predictions = calibrators[hour].transform(
                records.withColumn("score", F.zeroifnull(valid_score(name)))
            )
            calibrated = F.when(valid_score(name).isNotNull(), F.col("corrected"))
            records = predictions.withColumn(name, calibrated).drop(
                "score", "corrected"
            )
        else:
            records = records.withColumn(name, F.lit(None).cast("double"))
    return records
