"""Numeric checks that treat NaN as missing, whereas Spark orders it above infinity."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnan, lit, when


def is_finite(value: Column) -> Column:
    """Check whether a value is neither NaN nor infinite."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), value)


def at_least(value: Column, threshold: float) -> Column:
    """Check ``value >= threshold``, returning false for NaN."""
    return (value >= threshold) & ~isnan(value)


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(column), lit(0))
