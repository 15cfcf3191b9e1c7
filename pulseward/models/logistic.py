"""Logistic regression on the seven features, as an interpretable baseline for the random forest."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseward.domain import FEATURES, LABEL_COLUMN
from pulseward.session import create_literal_df
from pulseward.sources.storage import materialize

COEFFICIENT_SCHEMA = "term STRING, coefficient DOUBLE"


def fit_logistic_coefficients(df: DataFrame, l2_penalty: float = 0.005) -> DataFrame:
    """Fit the log-odds of death and return the intercept and each feature's coefficient per standard deviation.

    The fit minimises the mean logistic loss plus ``l2_penalty`` times the sum of the squared weights. The result
    is empty unless both classes are present.
    """
    spark, df = df.sparkSession, materialize(df.select(*FEATURES, LABEL_COLUMN))
    summary = df.agg(
        *(
            F.struct(F.min(name) < F.max(name), F.avg(name), F.stddev_samp(name)).alias(
                name
            )
            for name in df.columns
        )
    ).first()
    has_both_classes, _, _ = summary[LABEL_COLUMN]
    if not has_both_classes:
        return create_literal_df(spark, [], COEFFICIENT_SCHEMA)

    def standardise(name: str) -> Column:
        has_variance, mean, stddev = summary[name]
        return (F.col(name) - mean) / stddev if has_variance else F.lit(0.0)

    train_df = df.select(
        array_to_vector(F.array(*map(standardise, FEATURES))).alias("features"),
        LABEL_COLUMN,
    )
    # MLlib's penalty is half of regParam times the sum of the squared weights.
    regression = LogisticRegression(
        labelCol=LABEL_COLUMN, regParam=2 * l2_penalty, maxIter=200, tol=1e-12
    )
    model = regression.fit(train_df)
    terms = [
        ("intercept", model.intercept),
        *zip(FEATURES, model.coefficients.toArray().tolist()),
    ]
    return create_literal_df(spark, terms, COEFFICIENT_SCHEMA)
