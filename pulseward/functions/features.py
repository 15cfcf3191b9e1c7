"""Predicates on the seven features and the label of a feature row."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulseward.domain import FEATURES, HOURS, LABEL_COLUMN, UNFILLED_VALUE
from pulseward.functions.numeric import is_finite


def has_finite_features() -> Column:
    """Check whether all features are finite, as the model requires."""
    return reduce(and_, (is_finite(name) for name in FEATURES))


def is_unfilled() -> Column:
    """Check whether all features are ``UNFILLED_VALUE``, meaning the recording did not extend past the hour."""
    return reduce(and_, (F.col(name) == UNFILLED_VALUE for name in FEATURES))


def is_labelled(label_col: str = LABEL_COLUMN) -> Column:
    """Check whether the label is a known outcome (0 or 1)."""
    return F.col(label_col).isin(0, 1)


def is_scored_hour() -> Column:
    """Check whether ``hour_no`` is within the range of scored hours."""
    return F.col("hour_no").between(HOURS[0], HOURS[-1])
