"""Numeric expressions shared by the operators. Each takes and returns Spark SQL expression strings."""

from __future__ import annotations

RELATIVE_TOLERANCE = 1e-9
"""Error metrics within this relative tolerance are treated as equal."""


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null. Spark orders NaN above infinity.

    Written as a product so that a downstream null filter can still be pushed down to the file scan.
    """
    return f"({value} * if(abs({value}) < double('inf'), 1F, NULL))"


def percent(part: str, total: str) -> str:
    """Return `part` as a percentage of `total`, or null when `total` is zero."""
    return f"try_divide(100D * ({part}), {total})"


def absolute_percent_error(predicted: str, actual: str) -> str:
    """Return the absolute prediction error as a percentage of the absolute actual value."""
    return percent(f"abs({predicted} - {actual})", f"abs({actual})")


def stable_mean(value: str) -> str:
    """Aggregate to the mean, avoiding floating-point error when all values are equal."""
    return f"if(min({value}) = max({value}), min({value}), avg({value}))"


def sum_squared_deviations(value: str) -> str:
    """Aggregate to the sum of squared deviations from the mean, exactly zero when all values are equal."""
    return f"if(min({value}) = max({value}), 0D, var_pop({value}) * count({value}))"


def less_than_with_tolerance(error: str, other_error: str) -> str:
    """Check whether one non-negative error metric is lower than another by more than `RELATIVE_TOLERANCE`."""
    return f"({error} < {other_error} * (1D - {RELATIVE_TOLERANCE}D))"


def round_half_even(value: str, decimals: int) -> str:
    """Apply banker's rounding, independent of floating-point summation order.

    The low-order bits of a fitted value vary between runs. Rounding them off first ensures that a value
    that is mathematically a tie rounds the same way on every run.
    """
    return f"bround(bround({value}, {decimals + 7}), {decimals})"


def equal_width_bin(value: str, low: str, high: str, n_bins: int) -> str:
    """Return the zero-based bin index. The maximum falls in the last bin, and a constant column in the first."""
    position = f"try_divide({n_bins}D * ({value} - {low}), {high} - {low})"
    return f"if({value} IS NULL, NULL, int(least(floor(coalesce({position}, 0D)), {n_bins - 1})))"


def linspace_value(index: str, low: str, high: str, n_points: int) -> str:
    """Return the value at zero-based `index` of `n_points` evenly spaced from `low` to `high` inclusive."""
    return f"if({index} = {n_points - 1}, {high}, {low} + {index} * (({high} - {low}) / {max(n_points - 1, 1)}D))"


def standard_uniform(*keys: str) -> str:
    """Sample uniformly from the open interval (0, 1) by hashing `keys`, so task retries are deterministic."""
    return f"((shiftrightunsigned(xxhash64({', '.join(keys)}), 12) + 0.5D) / {2**52}D)"


def standard_normal(*keys: str) -> str:
    """Sample a standard normal deterministically from `keys`, using the Box-Muller transform."""
    u1, u2 = (standard_uniform(salt, *keys) for salt in ("1", "2"))
    return f"(sqrt(-2D * ln({u1})) * cos(2D * pi() * {u2}))"
