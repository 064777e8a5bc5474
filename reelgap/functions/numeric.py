"""Deterministic sums, means and rounding that do not depend on row order or partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    count_if,
    lit,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sqrt,
    stddev_samp,
    try_divide,
    when,
)

from reelgap.functions import ColumnOrName, as_column

Z_SCORE_95 = 1.96


def sum_tenths(rating: ColumnOrName) -> Column:
    """Aggregate: return the exact sum of ratings with at most one decimal place, as an integer number of tenths.

    Precision 8 is the highest at which Spark still sums a decimal as an unscaled long. With a
    lower precision, the sum would overflow after a few tens of billions of rows.
    """
    return (F.sum(as_column(rating).cast("decimal(8,1)")) * 10).cast("bigint")


def exact_mean(tenths: ColumnOrName, count: ColumnOrName) -> Column:
    """Compute the mean from a sum in tenths as the nearest double, so equal means tie. Null if the count is 0."""
    return try_divide(tenths, as_column(count) * 10)


def rounded_mean(tenths: ColumnOrName, count: ColumnOrName, places: int) -> Column:
    """Compute the mean from a sum in tenths, rounded half up to ``places`` >= 1 decimals. Null if the count is 0."""
    return (
        _rounded_quotient(as_column(tenths) * 10 ** (places - 1), as_column(count))
        / 10**places
    )


def rounded_ratio(numerator: ColumnOrName, count: ColumnOrName, places: int) -> Column:
    """Divide an integer by a count, rounding half up. Null if the count is 0."""
    return (
        _rounded_quotient(as_column(numerator) * 10**places, as_column(count))
        / 10**places
    )


def _rounded_quotient(numerator: Column, denominator: Column) -> Column:
    """Divide and round half up using integer arithmetic, since floating-point error can misround exact halves."""
    rounding_offset = when(numerator < 0, -denominator).otherwise(denominator)
    return when(
        denominator != 0,
        call_function("div", numerator * 2 + rounding_offset, denominator * 2),
    )


def percent(count: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``count`` as a percentage of ``total``, rounded half up to one decimal place."""
    return rounded_ratio(as_column(count) * 100, total, 1)


def round_half_away(value: ColumnOrName, places: int) -> Column:
    """Round a double half away from zero, first removing floating-point error that could misround an exact half."""
    return F.round(F.round(value, 12), places)


def sum_or_zero(value: ColumnOrName) -> Column:
    """Aggregate: return the sum, or 0 if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def any_true(condition: Column) -> Column:
    """Aggregate: return whether the condition is true for any row. Never null."""
    return count_if(condition) > 0


def ci95_half_width(value: ColumnOrName) -> Column:
    """Aggregate: return the half-width of the mean's normal 95% confidence interval, or null for a single value."""
    return try_divide(stddev_samp(value) * Z_SCORE_95, sqrt(F.count(value)))


def correlation(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Aggregate: return the Pearson correlation, or null for a constant column, where Spark's ``corr`` would raise."""
    denominator = sqrt(regr_sxx(left, right) * regr_syy(left, right))
    return try_divide(regr_sxy(left, right), denominator)


def is_finite(value: ColumnOrName) -> Column:
    """Return false for infinite values and for NaN, which Spark treats as greater than infinity."""
    return F.abs(value) < float("inf")
