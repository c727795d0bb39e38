"""Numeric column helpers for handling null, NaN and infinity.

Spark sorts NaN above every number and propagates it through sums, but in these tables NaN only indicates a
failed measurement.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Derived latencies are compared at this many decimal places so that summation order cannot affect ties.
LATENCY_DECIMALS = 6


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning Column inputs unchanged."""
    return F.col(value) if isinstance(value, str) else value


def all_not_null(*col_names: str) -> Column:
    """Return true where all columns are non-null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return reduce(and_, (F.col(name).isNotNull() for name in col_names))


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers, false for NaN and infinity, and null for null."""
    return F.abs(as_column(value).cast("double")) < float("inf")


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinity with null."""
    return F.when(is_finite(value), as_column(value))


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null so that aggregates skip it."""
    return F.nanvl(value, F.lit(None).cast("double"))


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def is_true(flag: Column | str) -> Column:
    """Return the flag, treating null as false."""
    return F.coalesce(flag, F.lit(False))


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum ``value`` over the rows matching ``where``, returning 0 if there are none."""
    return null_to_zero(
        F.sum(value if where is None else F.when(where, as_column(value)))
    )


def weighted_mean(value: Column | str, weight: Column | str) -> Column:
    """Compute the weighted mean of ``value`` within a group. Weights must be positive."""
    return F.sum(as_column(weight) * as_column(value)) / F.sum(weight)


def has_variation(value: Column | str) -> Column:
    """Check whether any values in a group differ. Unlike a variance check, this has no floating-point error."""
    return F.min(value) < F.max(value)


def smoothed_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / (denominator + 1)``, which avoids division by zero for idle services and empty plans."""
    return F.try_divide(numerator, as_column(denominator) + 1)


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either input is null."""
    return null_to_zero(F.try_divide(numerator, denominator))


def rounded_latency(latency_ms: Column) -> Column:
    """Round a derived latency to the precision used for comparisons."""
    return F.round(latency_ms, LATENCY_DECIMALS)
