"""Numeric helpers shared by predictions and reports."""

from __future__ import annotations

import math
import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    equal_null,
    greatest,
    least,
    lit,
    rint,
    signum,
    try_divide,
    when,
)

MIN_STARS = 1.0
MAX_STARS = 5.0

# Floating-point sums depend on summation order. Differences within this tolerance are rounding
# error and must not affect threshold checks, tie-breaking or histogram binning.
EPSILON = 1e-9

MAX_DOUBLE = sys.float_info.max


def clamp(value: Column, low: float = MIN_STARS, high: float = MAX_STARS) -> Column:
    """Clamp a non-null value to a range, which defaults to the star rating scale."""
    return least(greatest(value, lit(low)), lit(high))


def finite_or_null(value: Column) -> Column:
    """Replace infinite and NaN values with null."""
    return when(F.abs(value) <= MAX_DOUBLE, value)


def clamp_to_finite(value: Column) -> Column:
    """Replace an overflowed value with the nearest finite double. Nulls are preserved."""
    return signum(value) * least(F.abs(value), lit(MAX_DOUBLE))


def finite_mean(column: str) -> Column:
    """Compute the mean of a column's finite values, even if their sum would overflow."""
    value = finite_or_null(col(column).cast("double"))
    count_upper_bound = 2.0**64
    rescaled_mean = clamp_to_finite(avg(value / count_upper_bound) * count_upper_bound)
    return coalesce(finite_or_null(avg(value)), rescaled_mean)


def safe_divide(numerator: Column | str, divisor: Column | str) -> Column:
    """Divide, returning 0 if the divisor is 0 or so small that the quotient overflows."""
    quotient = try_divide(numerator, divisor)
    is_undefined = equal_null(divisor, lit(0)) | (F.abs(quotient) > MAX_DOUBLE)
    return when(is_undefined, 0.0).otherwise(quotient)


def snap_to_zero(value: Column) -> Column:
    """Replace values within ``EPSILON`` of zero with exactly 0."""
    return when(F.abs(value) <= EPSILON, 0.0).otherwise(value)


def round_to_nine_decimals(value: Column) -> Column:
    """Round to nine decimals, avoiding the per-row ``BigDecimal`` allocation of ``F.round``."""
    return rint(value * 1e9) / 1e9


def sql_double(value: float | None) -> str:
    """Format a number as a Spark SQL double literal without loss of precision."""
    if value is None:
        return "CAST(NULL AS DOUBLE)"
    return (
        f"({float(value)!r}D)" if math.isfinite(value) else f"CAST('{value}' AS DOUBLE)"
    )
