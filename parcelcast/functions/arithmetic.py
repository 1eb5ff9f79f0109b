"""Arithmetic expressions that return null when the result is undefined or not finite."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column) -> Column:
    """Check that a value is neither infinite nor NaN. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < math.inf


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning null on a null operand, division by zero or overflow."""
    quotient = F.try_divide(numerator, denominator)
    return F.when(is_finite(quotient), quotient)


def relative_deviation(value: Column, mean: Column) -> Column:
    """Return the absolute deviation from the mean divided by the signed mean."""
    return ratio(F.abs(value - mean), mean)


def mean_absolute_error(label: Column, prediction: Column | float) -> Column:
    """Aggregate the mean absolute error over rows where both label and prediction are non-null."""
    return F.avg(F.abs(label - prediction))
