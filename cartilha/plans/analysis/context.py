"""Relationships between literacy results and school facilities, enrolment and pupil-teacher ratio."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession

from cartilha.functions.metrics import pearson, total
from cartilha.functions.sql import explode_structs, literal, named, named_struct
from cartilha.operators.grouping import union_by_name
from cartilha.plans.layers.census import FACILITIES
from cartilha.plans.layers.gold import get_municipal_table

BAND_LIMITS = (0.25, 0.5, 0.75)
OUTCOMES = ("pc_alfabetizado_aeeb_2025", "gap_meta_2025", "evolucao_2023_2025")
FACTORS = (*FACILITIES, "alunos_por_docente_ai", "total_mat_fund_ai", "pc_participacao")


def results_by_facility(municipalities: DataFrame) -> DataFrame:
    """Aggregate results by the share of schools with each facility (bands 1 to 4, 0 if unknown)."""

    def band_expr(share_column: str) -> str:
        n_limits_met = " + ".join(
            f"int({share_column} >= {limit})" for limit in BAND_LIMITS
        )
        return f"coalesce(1 + {n_limits_met}, 0)"

    bands = explode_structs(
        [
            named_struct(facility=literal(column), band=band_expr(column))
            for column in FACILITIES
        ]
    )
    return (
        municipalities.select("*", bands)
        .groupBy("facility", "band")
        .agg(
            *named(
                n_municipios="count(*)",
                mean_result="avg(pc_alfabetizado_aeeb_2025)",
                n_known="count(atingiu_meta_2025)",
                n_reached="count_if(atingiu_meta_2025)",
                total_mat_fund_ai=total("total_mat_fund_ai"),
            )
        )
    )


def compute_correlations(municipalities: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each outcome and factor, excluding nulls pairwise."""
    pairs = [
        named_struct(
            outcome=literal(outcome),
            factor=literal(factor),
            y=outcome,
            x=f"double({factor})",
        )
        for outcome, factor in product(OUTCOMES, FACTORS)
    ]
    # An all-null row makes every pair appear even for empty input, without affecting the aggregates.
    null_row_df = municipalities.sparkSession.sql(
        f"SELECT double(NULL) AS {OUTCOMES[0]}"
    )
    return (
        union_by_name([municipalities.select(*OUTCOMES, *FACTORS), null_row_df])
        .select(explode_structs(pairs))
        .groupBy("outcome", "factor")
        .agg(*named(n_pairs="count(x, y)", correlation=pearson("x", "y")))
    )


def infrastructure_vs_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare municipal results by the availability of each school facility."""
    return results_by_facility(get_municipal_table(spark, data_dir))


def context_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate eight context factors with the result, the gap to target and the change since 2023."""
    return compute_correlations(get_municipal_table(spark, data_dir))
