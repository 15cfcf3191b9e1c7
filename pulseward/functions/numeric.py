"""Numeric column helpers for missing values and rounding."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Return false for null, NaN and infinite values, else true; never null. Spark orders NaN above infinity."""
    return F.coalesce(F.abs(value) < math.inf, F.lit(False))


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), as_column(value))


def finite_or_zero(value: Column | str, data_type: str = "double") -> Column:
    """Replace null, NaN and infinite values with a zero of the given type."""
    return F.coalesce(finite_or_null(value), F.lit(0).cast(data_type))


def round_to_hundredths(value: Column | str) -> Column:
    """Round half-even to two decimal places.

    Floating-point error below 1e-11 is removed first. Otherwise a mean that lies exactly on a tie would round
    up or down depending on summation order.
    """
    return F.rint(F.rint(as_column(value) * 1e11) / 1e9) / 100


def integer_divide(dividend: Column | str, divisor: Column | int) -> Column:
    """Perform integer division, which stays exact even where a double would lose precision."""
    return F.call_function("div", as_column(dividend), F.lit(divisor))


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum a value over the rows matching the condition; return 0 if none match."""
    return F.sum(F.when(condition, as_column(value)).otherwise(0))
