"""Shape and completeness profiles of the raw tables, and approximate pupil microdata statistics."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cartilha.functions.metrics import total
from cartilha.functions.sql import (
    explode_structs,
    identifier,
    literal,
    named,
    named_struct,
)
from cartilha.operators.grouping import aggregate_by_levels, union_by_name
from cartilha.session import run_concurrently
from cartilha.sources.layouts import BRONZE_LAYOUTS
from cartilha.sources.tables import read_bronze_table, read_typed_bronze_table

PERCENTILES = (10, 25, 50, 75, 90)
# The quantile sketch's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# A theta sketch is exact up to 2 ** 14 distinct values and has a standard error of 0.8 % beyond.
SKETCH_BITS = 14
_DISTINCT_COUNT_COLUMNS = {
    "approx_pupils": "id_aluno",
    "approx_schools": "co_entidade",
    "approx_municipalities": "co_municipio",
}


def table_shape(name: str, rows: DataFrame) -> DataFrame:
    """Return one row with the table's row count, column count and column names."""
    return rows.selectExpr(
        f"{literal(name)} AS table_name",
        "count(*) AS n_rows",
        f"{len(rows.columns)} AS n_columns",
        f"{literal(','.join(rows.columns))} AS column_names",
    )


def value_counts(name: str, rows: DataFrame) -> DataFrame:
    """Count non-null values per column in a single scan, treating empty strings as missing."""

    def count_present_expr(column: str, data_type: str) -> str:
        return (
            f"count_if({column} != '')" if data_type == "string" else f"count({column})"
        )

    map_entries = ", ".join(
        f"{literal(c)}, {count_present_expr(identifier(c), data_type)}"
        for c, data_type in rows.dtypes
    )
    return rows.selectExpr(
        "count(*) AS n_rows", f"map({map_entries}) AS counts"
    ).selectExpr(
        f"{literal(name)} AS table_name",
        "n_rows",
        "posexplode(counts) AS (position, column_name, n_present)",
        "position + 1 AS column_no",
    )


def missing_values(name: str, rows: DataFrame) -> DataFrame:
    """Return the missing-value count for each incomplete column."""
    incomplete_df = value_counts(name, rows).filter("n_present < n_rows")
    return incomplete_df.selectExpr(
        "table_name", "column_name", "n_rows - n_present AS n_missing", "n_rows"
    )


def proficiency_quantiles(pupils: DataFrame) -> DataFrame:
    """Estimate score percentiles per state and school owner using mergeable sketches."""
    fractions = ", ".join(literal(percentile / 100) for percentile in PERCENTILES)
    quantiles_expr = f"percentile_approx(vl_proficiencia_lp, array({fractions}), {QUANTILE_ACCURACY})"
    quantiles_df = (
        pupils.filter("vl_proficiencia_lp IS NOT NULL")
        .groupBy("co_uf", "tp_dependencia")
        .agg(*named(n="count(*)", scores=quantiles_expr))
    )
    percentile_structs = [
        named_struct(
            percentile=str(percentile), n_values="n", proficiency=f"scores[{index}]"
        )
        for index, percentile in enumerate(PERCENTILES)
    ]
    return quantiles_df.select(
        "co_uf", "tp_dependencia", explode_structs(percentile_structs)
    )


def distinct_estimates(pupils: DataFrame) -> DataFrame:
    """Estimate distinct counts per state, then merge the state sketches for national counts.

    A theta sketch depends only on the set of values, so duplicates and row order have no effect.
    """
    sketches = {
        name: f"theta_sketch_agg({column}, {SKETCH_BITS})"
        for name, column in _DISTINCT_COUNT_COLUMNS.items()
    }
    estimates = {
        name: f"theta_sketch_estimate(theta_union_agg({name}, {SKETCH_BITS}))"
        for name in sketches
    }
    state_sketches_df = pupils.groupBy("co_uf").agg(
        *named(n_rows="count(*)", **sketches)
    )
    levels = {"uf": ["co_uf"], "pais": []}
    return aggregate_by_levels(
        state_sketches_df, "nivel", levels, n_rows=total("n_rows"), **estimates
    )


def _profile_all_tables(
    spark: SparkSession,
    data_dir: str,
    profile_fn: Callable[[str, DataFrame], DataFrame],
) -> DataFrame:
    # Profiles use the files' actual schemas, and inferring them takes one Spark job per table.
    def profile_table(name: str) -> DataFrame:
        return profile_fn(
            name, read_bronze_table(spark, data_dir, name, declared=False)
        )

    return union_by_name(run_concurrently(spark, profile_table, BRONZE_LAYOUTS))


def profile_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count and columns of every raw table in ``data_dir``."""
    return _profile_all_tables(spark, data_dir, table_shape)


def profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing-value counts for the incomplete columns of every raw table."""
    return _profile_all_tables(spark, data_dir, missing_values)


def approx_proficiency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five score percentiles per state and school owner, within 0.1% rank error."""
    return proficiency_quantiles(
        read_typed_bronze_table(spark, data_dir, "aeeb_ts_aluno")
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct pupil, school and municipality counts without shuffling IDs."""
    return distinct_estimates(read_typed_bronze_table(spark, data_dir, "aeeb_ts_aluno"))
