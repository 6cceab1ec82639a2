"""Within-state inequality: gaps by school characteristic and score variance decomposition."""

from pyspark.sql import DataFrame, SparkSession

from cartilha.functions.metrics import difference, percentage, round_half_up
from cartilha.functions.sql import (
    all_not_null,
    explode_structs,
    literal,
    named,
    named_struct,
)
from cartilha.plans.layers.silver import get_silver_table
from cartilha.plans.pupils.records import (
    MEAN_SCORE,
    PERCENT_LITERATE,
    PUPIL_AGGREGATES,
    ROLLUP_AGGREGATES,
    get_latest_school_records,
    get_pupil_table,
)
from cartilha.sources.layouts import ASSESSMENT_YEAR

SCHOOL_FACTORS = ("tp_localizacao", "in_internet", "in_biblioteca")


def results_by_school_context(
    pupils: DataFrame, schools: DataFrame, year: int = ASSESSMENT_YEAR
) -> DataFrame:
    """Compute results per state and school factor value, with the gap to the state's result.

    Pupil records are pre-aggregated by school, so the census join runs at school level.
    """
    school_totals_df = (
        pupils.filter(f"nu_ano_avaliacao = {year} AND scored")
        .groupBy("co_uf", "co_entidade")
        .agg(*named(**PUPIL_AGGREGATES))
    )
    unpivoted_factors = explode_structs(
        [named_struct(factor=literal(f), factor_value=f) for f in SCHOOL_FACTORS]
    )
    factor_totals_df = (
        school_totals_df.join(get_latest_school_records(schools), "co_entidade", "left")
        .select("*", unpivoted_factors)
        .groupBy("co_uf", "factor", "factor_value")
        .agg(*named(**ROLLUP_AGGREGATES))
    )
    # Each pupil is counted once per factor, so summing a factor's few groups gives the state total.
    state_window = "OVER (PARTITION BY co_uf, factor)"
    state_result_expr = percentage(
        f"sum(literate) {state_window}", f"sum(weight) {state_window}"
    )
    return factor_totals_df.selectExpr(
        "*", f"{state_result_expr} AS state_result"
    ).selectExpr(
        "co_uf",
        "factor",
        "factor_value",
        "n_pupils",
        f"{PERCENT_LITERATE} AS pc_alfabetizado",
        f"{MEAN_SCORE} AS vl_media_lp",
        f"{difference('pc_alfabetizado', 'state_result', 6)} AS gap_to_state",
    )


def variance_components(pupils: DataFrame, year: int = ASSESSMENT_YEAR) -> DataFrame:
    """Decompose each state's score variance into municipality, school and pupil components.

    A single rollup computes the within-group sum of squares at school, municipality and state
    level. Each level explains the difference between its parent's sum of squares and its own.
    """
    hierarchy = ["co_uf", "co_municipio", "co_entidade"]
    rollup_df = (
        pupils.filter(f"nu_ano_avaliacao = {year} AND scored")
        .filter(all_not_null(*hierarchy))
        .groupingSets([hierarchy, hierarchy[:2], hierarchy[:1]], *hierarchy)
        .agg(*named(n="count(*)", squares="var_pop(vl_proficiencia_lp) * count(*)"))
    )
    is_school = "co_entidade IS NOT NULL"
    is_state = "co_municipio IS NULL"
    is_municipality = f"NOT ({is_school} OR {is_state})"
    state_totals_df = rollup_df.groupBy("co_uf").agg(
        *named(
            n_pupils=f"sum(n) FILTER (WHERE {is_state})",
            n_municipalities=f"count_if({is_municipality})",
            n_schools=f"count_if({is_school})",
            in_state=f"sum(squares) FILTER (WHERE {is_state})",
            in_municipalities=f"sum(squares) FILTER (WHERE {is_municipality})",
            in_schools=f"sum(squares) FILTER (WHERE {is_school})",
        )
    )
    components = {
        "var_total": "in_state",
        "var_between_municipalities": "in_state - in_municipalities",
        "var_between_schools": "in_municipalities - in_schools",
        "var_within_schools": "in_schools",
    }
    return state_totals_df.selectExpr(
        "co_uf",
        "n_pupils",
        "n_municipalities",
        "n_schools",
        *(
            f"{round_half_up(f'({expr}) / n_pupils', 6)} AS {name}"
            for name, expr in components.items()
        ),
    )


def inequality_by_school_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure literacy gaps by school location, internet access and library availability."""
    schools_df = get_silver_table(spark, data_dir, "censo_escola")
    return results_by_school_context(get_pupil_table(spark, data_dir), schools_df)


def proficiency_variance_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each state's score variance by level, to show which level policy should target."""
    return variance_components(get_pupil_table(spark, data_dir))
