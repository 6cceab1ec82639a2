"""Formulas that compare results with targets, and the aggregates built on them."""

# Tolerance for floating-point error in arithmetic on percentages and scores.
ROUNDING_EPSILON = 5e-12
# Values below this keep their decimal places in a double, and their sums fit a 38-digit decimal.
DECIMAL_LIMIT = 1e9


def round_half_up(value: str, decimals: int) -> str:
    """Round a value derived from decimal inputs, with ties rounded away from zero.

    In floating point, 71.005 - 70 is 1.00499999...; adding an epsilon makes it round like 1.005.
    """
    scaled = f"floor((abs({value}) + {ROUNDING_EPSILON}D) * {10**decimals} + 0.5D)"
    rounded = f"sign({value}) * {scaled} / {10**decimals} + 0"
    return f"if(abs({value}) < {DECIMAL_LIMIT}D, {rounded}, round({value}, {decimals}))"


def difference(left: str, right: str, decimals: int = 2) -> str:
    """Compute a rounded gap to a target or change over time, in percentage points."""
    return round_half_up(f"({left}) - ({right})", decimals)


def reached(result: str, target: str) -> str:
    """Check whether the unrounded result meets its target. A rounded gap of 0.00 can still fail."""
    return f"(({result}) >= ({target}))"


def ratio(numerator: str, denominator: str) -> str:
    """Divide two values, returning null unless the denominator is positive."""
    return f"CASE WHEN ({denominator}) > 0 THEN ({numerator}) / ({denominator}) END"


def percentage(part: str, whole: str) -> str:
    """Return ``part`` as a percentage of ``whole``, or null unless ``whole`` is positive."""
    return ratio(f"100D * ({part})", whole)


def is_out_of_range(value: str, low: float = 0, high: float = 100) -> str:
    """Check whether a value is outside the inclusive range; return null for null input."""
    return f"({value} < {low} OR {value} > {high})"


def total(value: str) -> str:
    """Sum a group's values, returning 0 if it has no non-null values."""
    return f"coalesce(sum({value}), 0)"


def weighted_mean(value: str, weight: str) -> str:
    """Compute a group's weighted mean over rows with a non-null value and a positive weight."""
    valid_weight = (
        f"CASE WHEN ({value}) IS NOT NULL AND ({weight}) > 0 THEN double({weight}) END"
    )
    return f"(sum(({value}) * {valid_weight}) / sum({valid_weight}))"


def pearson(left: str, right: str) -> str:
    """Compute the Pearson correlation over non-null pairs; null if either side is constant."""
    x = f"CASE WHEN ({right}) IS NOT NULL THEN double({left}) END"
    y = f"CASE WHEN ({left}) IS NOT NULL THEN double({right}) END"
    return (
        f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y})"
        f" THEN try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y})) END"
    )
