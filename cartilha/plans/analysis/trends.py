"""Time series of results and targets for each municipal network."""

from pyspark.sql import DataFrame, SparkSession

from cartilha.functions.metrics import difference, reached, round_half_up
from cartilha.functions.sql import all_not_null, explode_structs, named, named_struct
from cartilha.plans.layers.gold import MUNICIPAL_TARGET_FILTER
from cartilha.plans.layers.silver import (
    RESULT_COLUMNS,
    TARGET_COLUMNS,
    get_silver_table,
)
from cartilha.sources.layouts import RESULT_YEARS, TARGET_YEARS

_RESULT_COLUMN_BY_YEAR = dict(zip(RESULT_YEARS, RESULT_COLUMNS))
_TARGET_COLUMN_BY_YEAR = dict(zip(TARGET_YEARS, TARGET_COLUMNS))


def unpivot_by_year(sheet: DataFrame) -> DataFrame:
    """Unpivot municipal sheet rows by year. ``variacao`` is null if the prior year has no result."""
    year_structs = [
        named_struct(
            ano=str(year),
            resultado=_RESULT_COLUMN_BY_YEAR.get(year, "NULL"),
            meta=_TARGET_COLUMN_BY_YEAR.get(year, "NULL"),
            anterior=_RESULT_COLUMN_BY_YEAR.get(year - 1, "NULL"),
        )
        for year in sorted({*RESULT_YEARS, *TARGET_YEARS})
    ]
    yearly_df = sheet.filter(MUNICIPAL_TARGET_FILTER).select(
        "co_uf", "co_municipio", explode_structs(year_structs)
    )
    comparisons = named(
        gap=difference("resultado", "meta"),
        atingiu=reached("resultado", "meta"),
        variacao=difference("resultado", "anterior"),
    )
    return yearly_df.select("*", *comparisons).drop("anterior")


def project_linear_trend(sheet: DataFrame) -> DataFrame:
    """Extrapolate a least-squares fit of each row's non-null results to the final target year."""
    latest_year = RESULT_YEARS[-1]
    years_left = TARGET_YEARS[-1] - latest_year

    def sum_over_observed_years(template: str) -> str:
        return " + ".join(
            f"nvl2({column}, {template.format(x=f'({year - latest_year})', y=column)}, 0)"
            for year, column in _RESULT_COLUMN_BY_YEAR.items()
        )

    terms = {
        "n_years": "1",
        "sx": "{x}",
        "sy": "{y}",
        "sxx": "{x} * {x}",
        "sxy": "{x} * {y}",
    }
    fitted_df = sheet.filter(MUNICIPAL_TARGET_FILTER).select(
        "*",
        *named(**{name: sum_over_observed_years(term) for name, term in terms.items()}),
        *named(
            slope="try_divide(n_years * sxy - sx * sy, n_years * sxx - sx * sx)",
            at_end=f"try_divide(sy - slope * sx, n_years) + slope * {years_left}",
        ),
    )
    clamped_expr = (
        "CASE WHEN at_end < 0 THEN 0 WHEN at_end > 100 THEN 100 ELSE at_end END"
    )
    return fitted_df.selectExpr(
        "co_uf",
        "co_municipio",
        "n_years",
        f"{round_half_up('slope', 6)} AS trend_per_year",
        f"{round_half_up(clamped_expr, 6)} AS projected_2030",
        "meta_2030",
        f"{round_half_up(f'(meta_2030 - {_RESULT_COLUMN_BY_YEAR[latest_year]}) / {years_left}', 6)} AS needed_per_year",
        f"{reached('projected_2030', 'meta_2030')} AS on_course",
    )


def find_target_anomalies(sheet: DataFrame) -> DataFrame:
    """Find years whose target decreases ('falls') or is null between known targets ('missing')."""

    def coalesce_expr(columns: list[str]) -> str:
        return f"coalesce({', '.join([*columns, 'NULL'])})"

    year_structs = [
        named_struct(
            ano=str(year),
            meta=TARGET_COLUMNS[index],
            meta_anterior=coalesce_expr(TARGET_COLUMNS[:index][::-1]),
            meta_seguinte=coalesce_expr(TARGET_COLUMNS[index + 1 :]),
        )
        for index, year in enumerate(TARGET_YEARS)
    ]
    anomaly_expr = (
        "CASE WHEN meta < meta_anterior THEN 'falls'"
        f" WHEN meta IS NULL AND {all_not_null('meta_anterior', 'meta_seguinte')} THEN 'missing' END"
    )
    yearly_df = sheet.filter(MUNICIPAL_TARGET_FILTER).select(
        "co_uf", "co_municipio", explode_structs(year_structs)
    )
    return yearly_df.select("*", *named(flaw=anomaly_expr)).filter("flaw IS NOT NULL")


def yearly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the sheet's year columns into a time series for charting and filtering by year."""
    return unpivot_by_year(get_silver_table(spark, data_dir, "metas_municipios"))


def target_2030_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the 2023-2025 trend reaches the 2030 target, and the annual gain required."""
    return project_linear_trend(get_silver_table(spark, data_dir, "metas_municipios"))


def target_path_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find decreasing or missing targets through 2030, which suggest data entry errors."""
    return find_target_anomalies(get_silver_table(spark, data_dir, "metas_municipios"))
