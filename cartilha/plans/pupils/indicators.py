"""Recompute the literacy indicator from pupil records, per network and per school."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cartilha.functions.metrics import difference, percentage, total
from cartilha.functions.sql import all_not_null, literal, named
from cartilha.operators.grouping import union_by_name
from cartilha.plans.layers.silver import get_silver_table
from cartilha.plans.pupils.records import (
    IN_MUNICIPAL_NETWORK,
    MEAN_SCORE,
    PERCENT_LITERATE,
    PUPIL_AGGREGATES,
    SCHOOL_CONTEXT_COLUMNS,
    get_latest_school_records,
    get_pupil_table,
)
from cartilha.sources import layouts

# Minimum scores for proficiency levels 1 to 8.
LEVEL_LIMITS = (650, 675, 700, 725, 750, 775, 800, 825)
NETWORKS_BY_OWNER = {
    layouts.FEDERAL_OWNER: (layouts.PUBLIC_NETWORK,),
    layouts.STATE_OWNER: (layouts.STATE_NETWORK, layouts.PUBLIC_NETWORK),
    layouts.MUNICIPAL_OWNER: (layouts.MUNICIPAL_NETWORK, layouts.PUBLIC_NETWORK),
}
_NETWORK_KEY = ["nu_ano_avaliacao", "co_municipio", "id_tipo_rede"]


def aggregate_network_results(pupils: DataFrame, **extra_aggregates: str) -> DataFrame:
    """Compute the weighted literacy rate and mean score per year, municipality and network.

    Any ``extra_aggregates`` are appended as additional columns.
    """
    network_cases = " ".join(
        f"WHEN {owner} THEN array({', '.join(f'{network}L' for network in networks)})"
        for owner, networks in NETWORKS_BY_OWNER.items()
    )
    return (
        pupils.filter("co_municipio IS NOT NULL")
        .selectExpr(
            "*", f"explode(CASE tp_dependencia {network_cases} END) AS id_tipo_rede"
        )
        .groupBy(*_NETWORK_KEY)
        .agg(*named(**PUPIL_AGGREGATES, **extra_aggregates))
        .selectExpr(
            *_NETWORK_KEY,
            "n_pupils",
            "n_scored",
            f"{PERCENT_LITERATE} AS pc_aluno_alfabetizado",
            f"{MEAN_SCORE} AS vl_media_lp",
            *extra_aggregates,
        )
    )


def compute_level_shares(
    pupils: DataFrame, limits: Sequence[float] = LEVEL_LIMITS
) -> DataFrame:
    """Compute the weighted percentage of scored pupils at each level, per municipal network."""
    level_expr = " + ".join(
        f"int(vl_proficiencia_lp >= {literal(limit)})" for limit in limits
    )
    share_exprs = {
        f"pc_nivel_{level}": percentage(
            f"sum(if(level = {level}, vl_peso_aluno_lp, 0))", "sum(vl_peso_aluno_lp)"
        )
        for level in range(len(limits) + 1)
    }
    return (
        pupils.filter(f"scored AND {IN_MUNICIPAL_NETWORK}")
        .selectExpr("*", f"{level_expr} AS level")
        .groupBy("nu_ano_avaliacao", "co_municipio")
        .agg(*named(n_scored="count(*)", **share_exprs))
    )


def compare_with_published(
    pupils: DataFrame, published_results: DataFrame
) -> DataFrame:
    """Reconcile recomputed and published results with a full outer join."""
    recomputed_df = aggregate_network_results(pupils).withColumnRenamed(
        "pc_aluno_alfabetizado", "recomputed"
    )
    published_df = (
        published_results.filter(all_not_null(*_NETWORK_KEY))
        .groupBy(*_NETWORK_KEY)
        .agg(*named(published="avg(pc_aluno_alfabetizado)", n_published="count(*)"))
    )
    return published_df.join(recomputed_df, _NETWORK_KEY, "full").selectExpr(
        *_NETWORK_KEY,
        "CASE WHEN n_pupils IS NULL THEN 'published_only'"
        " WHEN n_published IS NULL THEN 'pupils_only' ELSE 'both' END AS found_in",
        "coalesce(n_scored, 0) AS n_scored",
        "published",
        "recomputed",
        f"{difference('recomputed', 'published', 6)} AS difference",
    )


def aggregate_school_results(pupils: DataFrame, schools: DataFrame) -> DataFrame:
    """Compute each school's yearly literacy rate and mean score, with its latest census record."""
    school_totals_df = (
        pupils.filter("co_entidade IS NOT NULL")
        .groupBy("nu_ano_avaliacao", "co_entidade")
        .agg(*named(**PUPIL_AGGREGATES))
    )
    census_df = get_latest_school_records(schools).selectExpr("*", "true AS in_census")
    return school_totals_df.join(census_df, "co_entidade", "left").selectExpr(
        "nu_ano_avaliacao",
        "co_entidade",
        "n_pupils",
        "n_scored",
        f"{PERCENT_LITERATE} AS pc_alfabetizado",
        f"{MEAN_SCORE} AS vl_media_lp",
        "in_census IS NOT NULL AS in_census",
        *SCHOOL_CONTEXT_COLUMNS,
    )


def compute_participation(
    pupils: DataFrame,
    schools: DataFrame,
    year: int = layouts.ASSESSMENT_YEAR,
    census_year: int = layouts.CENSUS_YEAR,
) -> DataFrame:
    """Compare listed and present pupil counts with second-grade enrolment per municipal network."""
    listed_df = pupils.filter(f"nu_ano_avaliacao = {year} AND {IN_MUNICIPAL_NETWORK}")
    enrolment_df = (
        schools.filter(f"nu_ano_censo = {census_year} AND {IN_MUNICIPAL_NETWORK}")
        .groupBy("co_municipio", "co_entidade")
        .agg(*named(enrolled="max(qt_mat_fund_ai_2)"))
    )
    counts = named(
        n_listed="count(id_aluno)",
        n_present="count_if(in_presenca_lp = 1)",
        n_enrolled=total("enrolled"),
    )
    rates = named(
        pct_present=percentage("n_present", "n_listed"),
        pct_of_enrolled=percentage("n_present", "n_enrolled"),
    )
    return (
        union_by_name([listed_df, enrolment_df])
        .groupBy("co_municipio")
        .agg(*counts)
        .select("*", *rates)
    )


def pupil_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each network's literacy rate and mean score from pupil records."""
    return aggregate_network_results(get_pupil_table(spark, data_dir))


def pupil_level_shares(
    spark: SparkSession, data_dir: str, limits: Sequence[float] = LEVEL_LIMITS
) -> DataFrame:
    """Recompute each municipal network's level shares using the given score thresholds."""
    return compute_level_shares(get_pupil_table(spark, data_dir), limits)


def pupil_vs_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report differences between published results and those recomputed from pupil records."""
    published_df = get_silver_table(spark, data_dir, "aeeb_municipio")
    return compare_with_published(get_pupil_table(spark, data_dir), published_df)


def school_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the indicator at school level, which the published results do not cover."""
    schools_df = get_silver_table(spark, data_dir, "censo_escola")
    return aggregate_school_results(get_pupil_table(spark, data_dir), schools_df)


def assessment_participation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of enrolled pupils who took the test, as a measure of result reliability."""
    schools_df = get_silver_table(spark, data_dir, "censo_escola")
    return compute_participation(get_pupil_table(spark, data_dir), schools_df)
