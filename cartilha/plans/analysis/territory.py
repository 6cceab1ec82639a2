"""Results across states, regions and school networks."""

from pyspark.sql import DataFrame, SparkSession

from cartilha.functions.metrics import difference, ratio, total, weighted_mean
from cartilha.functions.sql import all_not_null, explode_structs, named, named_struct
from cartilha.operators.grouping import aggregate_by_levels
from cartilha.plans.layers.gold import get_municipal_table
from cartilha.plans.layers.silver import LEVEL_SHARE_COLUMNS, get_silver_table
from cartilha.sources.layouts import MUNICIPAL_NETWORK, PUBLIC_NETWORK, STATE_NETWORK

# The test is taken at the end of grade 2, so municipalities are weighted by grade 1-2 enrolment.
ENROLMENT_COLUMN = "total_mat_1_2_ano"
_RESULT_COLUMN = "pc_alfabetizado_aeeb_2025"
_TERRITORY_KEYS = {"uf": ["co_regiao", "co_uf"], "regiao": ["co_regiao"], "pais": []}
_NETWORKS = {
    "result_state": STATE_NETWORK,
    "result_municipal": MUNICIPAL_NETWORK,
    "result_public": PUBLIC_NETWORK,
}


def aggregate_by_territory(municipalities: DataFrame, schools: DataFrame) -> DataFrame:
    """Compute state, regional and national totals and means, looking up regions in the census."""
    valid_filter = f"{_RESULT_COLUMN} IS NOT NULL AND {ENROLMENT_COLUMN} > 0"
    count_exprs = {
        "n_municipios": "count(*)",
        "n_reached": "count_if(atingiu_meta_2025)",
        "pupils": f"sum({ENROLMENT_COLUMN})",
        "pupils_below_target": f"sum({ENROLMENT_COLUMN}) FILTER (WHERE NOT atingiu_meta_2025)",
    }
    state_totals = municipalities.groupBy("co_uf").agg(
        *named(
            **count_exprs,
            result_sum=f"sum({_RESULT_COLUMN})",
            n_results=f"count({_RESULT_COLUMN})",
            weighted_sum=f"sum({_RESULT_COLUMN} * {ENROLMENT_COLUMN}) FILTER (WHERE {valid_filter})",
            weight=f"sum({ENROLMENT_COLUMN}) FILTER (WHERE {valid_filter})",
        )
    )
    region_lookup = schools.groupBy("co_uf").agg(*named(co_regiao="min(co_regiao)"))
    return aggregate_by_levels(
        state_totals.join(region_lookup, "co_uf", "left"),
        "nivel",
        _TERRITORY_KEYS,
        **{name: total(name) for name in count_exprs},
        mean_result=ratio("sum(result_sum)", "sum(n_results)"),
        weighted_result=ratio("sum(weighted_sum)", "sum(weight)"),
    )


def level_shares_by_state(municipalities: DataFrame) -> DataFrame:
    """Compute each state's enrolment-weighted share and cumulative share of pupils per level."""
    complete_df = municipalities.filter(
        f"{ENROLMENT_COLUMN} > 0 AND {all_not_null(*LEVEL_SHARE_COLUMNS)}"
    )
    mean_exprs = {
        column: weighted_mean(column, ENROLMENT_COLUMN)
        for column in LEVEL_SHARE_COLUMNS
    }
    state_means = complete_df.groupBy("co_uf").agg(*named(n="count(*)", **mean_exprs))
    level_structs = [
        named_struct(
            level_no=str(level),
            n_municipios="n",
            pct_pupils=column,
            pct_at_or_below=" + ".join(LEVEL_SHARE_COLUMNS[: level + 1]),
        )
        for level, column in enumerate(LEVEL_SHARE_COLUMNS)
    ]
    return state_means.select("co_uf", explode_structs(level_structs))


def compare_networks(results: DataFrame) -> DataFrame:
    """Pivot results by network for each municipality and year, and label the higher-scoring one."""
    network_codes = ", ".join(map(str, _NETWORKS.values()))
    mean_exprs = {
        name: f"avg(pc_aluno_alfabetizado) FILTER (WHERE id_tipo_rede = {network})"
        for name, network in _NETWORKS.items()
    }
    return (
        results.filter(
            f"co_municipio IS NOT NULL AND id_tipo_rede IN ({network_codes})"
        )
        .groupBy("co_municipio", "nu_ano_avaliacao")
        .agg(*named(**mean_exprs))
        .selectExpr(
            "*",
            f"{difference('result_municipal', 'result_state', 6)} AS municipal_minus_state",
            "CASE sign(municipal_minus_state)"
            " WHEN 1 THEN 'municipal' WHEN -1 THEN 'state' WHEN 0 THEN 'tie' END AS leader",
        )
    )


def territory_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up municipalities to state, region and country, unweighted and weighted by enrolment."""
    schools = get_silver_table(spark, data_dir, "censo_escola")
    return aggregate_by_territory(get_municipal_table(spark, data_dir), schools)


def level_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each state's distribution of municipal-network pupils across proficiency levels."""
    return level_shares_by_state(get_municipal_table(spark, data_dir))


def network_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare municipal and state school results within each municipality."""
    return compare_networks(get_silver_table(spark, data_dir, "aeeb_municipio"))
