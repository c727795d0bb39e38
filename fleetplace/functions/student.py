"""Student's t-test as column expressions, so that one query can run any number of tests."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetplace.functions.numeric import is_true, nan_to_null, has_variation

DEFAULT_ALPHA = 0.05
# Smaller p-values are reported as 0, because doubles lose precision near underflow.
MIN_P_VALUE = 1e-300
# At these degrees of freedom, the exact p-value and the normal approximation are both accurate to nine digits.
_NORMAL_APPROX_DOF = 10_000_000


class SampleStats(NamedTuple):
    """Summary statistics for one sample in a t-test."""

    size: Column
    mean: Column
    variance: Column


def sample_variance(value: Column | str) -> Column:
    """Aggregate function: return the sample variance, or exactly 0 if no two values differ."""
    return F.when(has_variation(value), F.var_samp(value)).otherwise(0.0)


def pooled_degrees_of_freedom(first: SampleStats, second: SampleStats) -> Column:
    """Return the degrees of freedom of a pooled two-sample t-test."""
    return (first.size + second.size - 2).cast("long")


def pooled_t_statistic(first: SampleStats, second: SampleStats) -> Column:
    """Return the equal-variance t-statistic for ``first - second``.

    The result is null if either sample has fewer than two observations, or if both have zero variance.
    """
    sum_of_squares = (first.size - 1) * first.variance + (
        second.size - 1
    ) * second.variance
    pooled_variance = sum_of_squares / pooled_degrees_of_freedom(first, second)
    standard_error = F.sqrt(pooled_variance * (1 / first.size + 1 / second.size))
    statistic = F.try_divide(first.mean - second.mean, standard_error)
    return F.when((first.size > 1) & (second.size > 1), nan_to_null(statistic))


def one_sample_t_statistic(sample: SampleStats) -> Column:
    """Return the t-statistic against a mean of zero, or null if the sample has zero variance."""
    return nan_to_null(
        F.try_divide(sample.mean, F.sqrt(F.try_divide(sample.variance, sample.size)))
    )


def two_sided_p_value(t: Column, dof: Column) -> Column:
    """Return the two-sided p-value for the statistic ``t`` with ``dof`` degrees of freedom.

    This is the regularized incomplete beta function at ``dof / (dof + t^2)``, an argument that loses precision
    as it approaches 1. To avoid that, a small ``t`` uses the complementary form, and a very large sample uses
    Hill's (1970) normal approximation.
    """
    t_squared, half = t * t, F.lit(0.5)
    central_p = 1 - _call_special_function(
        "Beta", "regularizedBeta", t_squared / (dof + t_squared), half, dof / 2
    )
    tail_p = _call_special_function(
        "Beta", "regularizedBeta", dof / (dof + t_squared), dof / 2, half
    )
    normal_p = _call_special_function(
        "Erf", "erfc", F.sqrt((dof - half) * F.log1p(t_squared / dof) / 2)
    )
    exact_p = F.when(t_squared < 1, central_p).otherwise(tail_p)
    return F.when(
        t.isNotNull(), F.when(dof > _NORMAL_APPROX_DOF, normal_p).otherwise(exact_p)
    )


def flush_to_zero(p_value: Column) -> Column:
    """Replace p-values below ``MIN_P_VALUE`` with 0."""
    return F.when(p_value < MIN_P_VALUE, 0.0).otherwise(p_value)


def is_significant(p_value: Column, alpha: float = DEFAULT_ALPHA) -> Column:
    """Return whether the p-value is non-null and below ``alpha``."""
    return is_true(p_value < alpha)


def _call_special_function(class_name: str, method_name: str, *args: Column) -> Column:
    """Call a special function from Commons Math, which ships with every Spark distribution."""
    method = F.lit(f"org.apache.commons.math3.special.{class_name}"), F.lit(method_name)
    return F.try_reflect(*method, *args).cast("double")
