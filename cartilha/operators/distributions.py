"""Distribution statistics for a numeric column: exact quantiles, histogram, density and box plot.

Spark's ``percentile`` and ``median`` hold all of a group's values in one task. These operators
count each distinct value first and compute quantiles from a distributed running total.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row

from cartilha.functions.metrics import total
from cartilha.functions.sql import literal, named
from cartilha.operators.grouping import union_by_name
from cartilha.operators.joins import lookup_join
from cartilha.operators.ordering import with_running_total, with_global_row_number

IQR_MULTIPLIER = 1.5
FENCE_TOLERANCE = 1e-9


def _cumulative_counts(
    rows: DataFrame, group_cols: Sequence[str], column: str
) -> DataFrame:
    counts = rows.groupBy(*group_cols, *named(value=column)).agg(
        *named(n=f"count({column})")
    )
    return with_running_total(counts, group_cols, ["value"], "n")


def _quantile_expr(probability: float) -> str:
    """Build a SQL aggregate that linearly interpolates a quantile from cumulative counts."""
    position = f"{literal(probability)} * (total - 1)"
    lower = f"max(value) FILTER (WHERE before <= floor({position}))"
    upper = f"max(value) FILTER (WHERE before <= ceil({position}))"
    weight = f"max({position} % 1)"
    return (
        f"if({lower} = {upper}, {lower}, {lower} * (1 - {weight}) + {upper} * {weight})"
    )


def _compute_moments(rows: DataFrame, column: str) -> Row:
    measures = {
        "n": "count",
        "low": "min",
        "high": "max",
        "mean": "avg",
        "sd": "stddev_samp",
    }
    aggregates = [
        f"{function}({column}) AS {name}" for name, function in measures.items()
    ]
    return rows.selectExpr(*aggregates).collect()[0]


def exact_quantiles(
    rows: DataFrame, group_cols: Sequence[str], column: str, **probabilities: float
) -> DataFrame:
    """Compute ``n_values`` and the named quantiles of the non-null values in each group."""
    quantiles = {
        name: _quantile_expr(probability) for name, probability in probabilities.items()
    }
    counts = _cumulative_counts(rows, group_cols, column)
    return counts.groupBy(*group_cols).agg(*named(n_values=total("n"), **quantiles))


def summary_stats(rows: DataFrame, column: str) -> DataFrame:
    """Return one row with the count, mean, exact median and sample standard deviation."""
    moments = _compute_moments(rows, column)
    return exact_quantiles(rows, [], column, median_value=0.5).selectExpr(
        "n_values",
        f"double({literal(moments.mean)}) AS mean_value",
        "median_value",
        f"double({literal(moments.sd)}) AS stddev_value",
    )


def histogram(rows: DataFrame, column: str, bins: int = 30) -> DataFrame:
    """Count values in equal-width bins from the minimum to the maximum, including empty bins.

    The last bin includes its upper bound. A constant column has one bin; an empty or all-null
    column has none.
    """
    moments = _compute_moments(rows, column)
    if moments.low == moments.high:
        bins = min(moments.n, 1)
    low = f"double({literal(moments.low)})"
    high = f"double({literal(moments.high)})"
    offset = f"try_divide({bins} * ({column} - {low}), {high} - {low})"
    binned = rows.filter(f"{column} IS NOT NULL").selectExpr(
        f"least(floor({offset}) + 1, {bins}) AS bin", "1 AS n"
    )
    all_bins = rows.sparkSession.range(1, bins + 1, numPartitions=1).selectExpr(
        "id AS bin"
    )
    width = f"try_divide({high} - {low}, {bins})"
    counts = (
        union_by_name([binned, all_bins])
        .groupBy("bin")
        .agg(*named(n_values=total("n")))
    )
    return counts.selectExpr(
        "int(bin) AS bin_no",
        f"{low} + (bin - 1) * {width} AS bin_lower",
        f"{low} + bin * {width} AS bin_upper",
        "n_values",
    )


def density(
    rows: DataFrame, column: str, n_points: int = 200, bins: int = 30
) -> DataFrame:
    """Compute a Gaussian kernel density estimate on a uniform grid, using Scott's bandwidth.

    ``scaled_count`` is the density scaled to match a histogram with ``bins`` bins. The result is
    empty if there are fewer than two distinct values.
    """
    n, low, high, _, sd = _compute_moments(rows, column)
    if low == high:
        rows = rows.filter("false")
        n = 1
        low = 0.0
        high = 1.0
        sd = 1.0
    bandwidth = sd * n ** (-1 / 5)
    step = (high - low) / (n_points - 1)
    grid_value = f"{literal(low)} + (point_no - 1) * {literal(step)}"
    x = f"if(point_no = {n_points}, {literal(high)}, {grid_value})"
    kernel = f"exp(-0.5D * pow(({x} - value) / {literal(bandwidth)}, 2))"
    counts = rows.filter(f"{column} IS NOT NULL").groupBy(*named(value=column)).count()
    kernel_sums = (
        counts.selectExpr("*", f"explode(sequence(1, {n_points})) AS point_no")
        .groupBy("point_no")
        .agg(*named(mass=f"sum(count * {kernel})"))
    )
    return kernel_sums.selectExpr(
        "point_no",
        f"{x} AS x",
        f"mass / {literal(n * bandwidth * math.sqrt(math.tau))} AS density",
        f"density * {literal(n * (high - low) / bins)} AS scaled_count",
    )


def with_median_sort_position(group_stats: DataFrame, group_col: str) -> DataFrame:
    """Add ``sort_position``, ordered by ascending ``median_value`` (nulls last), then by group."""
    order_by = ("median_value IS NULL", "round(median_value, 9)", group_col)
    ranked = with_global_row_number(group_stats, "sort_position", *order_by)
    return ranked.selectExpr(
        *group_stats.columns, "int(sort_position) AS sort_position"
    )


def box_plot_stats(rows: DataFrame, group_col: str, column: str) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts for each group.

    Whiskers extend to the most extreme values within the IQR fences.
    """
    counts = _cumulative_counts(
        rows.filter(f"{column} IS NOT NULL"), [group_col], column
    )
    box_aggs = {"n_values": "sum(n)", "q1": _quantile_expr(0.25)}
    box_aggs |= {"median_value": _quantile_expr(0.5), "q3": _quantile_expr(0.75)}
    quartiles = counts.groupBy(group_col).agg(*named(**box_aggs))
    fence_offset = (
        f"({literal(IQR_MULTIPLIER)} * (q3 - q1) + {literal(FENCE_TOLERANCE)})"
    )
    is_low_outlier = f"value < q1 - {fence_offset}"
    is_high_outlier = f"value > q3 + {fence_offset}"
    return (
        lookup_join(
            counts.select(group_col, "value", "n"),
            quartiles,
            [group_col],
            nulls_match=True,
        )
        .groupBy(group_col, *box_aggs)
        .agg(
            *named(
                whisker_low=f"min(value) FILTER (WHERE NOT {is_low_outlier})",
                whisker_high=f"max(value) FILTER (WHERE NOT {is_high_outlier})",
                n_outliers_low=f"sum(if({is_low_outlier}, n, 0))",
                n_outliers_high=f"sum(if({is_high_outlier}, n, 0))",
            )
        )
    )
