"""Numeric helpers that handle NaN, infinities and empty groups safely."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_if,
    exp,
    greatest,
    isnan,
    lit,
    log1p,
    try_divide,
)


def is_finite(value: Column) -> Column:
    """Return whether the value is neither NaN nor infinite, or null for null input."""
    return F.abs(value) < math.inf


def exceeds(left: Column, right: Column | float) -> Column:
    """Return ``left > right``, or false if either is NaN. Spark's own ``>`` treats NaN as greater than any number."""
    return (left > right) & ~isnan(left)


def or_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either operand is null."""
    return or_zero(try_divide(numerator, denominator))


def fraction_where(condition: Column) -> Column:
    """Aggregate function: return the fraction of rows in a group that satisfy the condition."""
    return ratio(count_if(condition), count("*"))


def softplus(value: Column) -> Column:
    """Compute ``ln(1 + exp(value))`` in a numerically stable form that cannot overflow."""
    return greatest(value, lit(0.0)) + log1p(exp(-F.abs(value)))


def sigmoid(value: Column) -> Column:
    """Compute the logistic function."""
    return 1 / (1 + exp(-value))
