"""Mean, standard deviation and variance aggregates that are exact for constant columns.

Floating-point summation introduces an error of about 1e-17 in the mean and dispersion of identical
values, and the error depends on partitioning. Downstream, it could make a correlation or decision
tree treat a constant as signal, or make a value compare greater than a mean it should equal.
"""

from __future__ import annotations


def is_constant(expr: str) -> str:
    """Check whether all non-null values in the group are equal; null if there are none."""
    return f"(min({expr}) = max({expr}))"


def mean(expr: str) -> str:
    """Return the mean of the non-null values, or null if there are none."""
    return f"if({is_constant(expr)}, double(min({expr})), avg({expr}))"


def sample_std(expr: str) -> str:
    """Return the sample standard deviation, or null for fewer than two values."""
    return f"if(count({expr}) > 1 AND {is_constant(expr)}, 0D, stddev_samp({expr}))"


def population_variance(expr: str) -> str:
    """Return the population variance, or null if there are no values."""
    return f"if({is_constant(expr)}, 0D, var_pop({expr}))"
