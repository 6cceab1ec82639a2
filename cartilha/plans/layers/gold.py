"""Gold: literacy results joined with targets and school context, by municipality and state.

Each table is based on the assessment results. Values missing from the sheets or the census stay
null, and duplicate join keys fan out instead of being silently deduplicated; the audit reports both.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cartilha.functions.metrics import difference, percentage, ratio, reached
from cartilha.functions.parsing import to_integer
from cartilha.operators.grouping import exact_means, first_per_group, union_by_name
from cartilha.operators.joins import coalesce_merge, skew_aware_left_join
from cartilha.plans.layers import census
from cartilha.plans.layers.silver import (
    LEVEL_SHARE_COLUMNS,
    TARGET_COLUMNS,
    get_silver_table,
)
from cartilha.sources.layouts import MUNICIPAL_NETWORK, PUBLIC_NETWORK
from cartilha.sources.lineage import (
    TABLE_DEPENDENCIES,
    read_if_current,
    build_and_store,
)
from cartilha.sources.warehouse import Warehouse

# Filters that restrict each source to the same schools, so results and targets are comparable.
MUNICIPAL_RESULT_FILTER = (
    f"id_tipo_rede = {MUNICIPAL_NETWORK} AND co_municipio IS NOT NULL"
)
MUNICIPAL_LABEL_FILTER = "tp_rede = 'MUNICIPAL'"
MUNICIPAL_TARGET_FILTER = f"{MUNICIPAL_LABEL_FILTER} AND co_municipio IS NOT NULL"
PUBLIC_RESULT_FILTER = f"id_tipo_rede = {PUBLIC_NETWORK}"
PUBLIC_TARGET_FILTER = "upper(tp_rede) LIKE '%P%BLICA%'"

_ASSESSMENT_COLUMNS = [
    "nu_ano_avaliacao",
    "pc_aluno_alfabetizado AS pc_alfabetizado_aeeb_2025",
    "vl_media_lp",
    *LEVEL_SHARE_COLUMNS,
]
_PRIOR_RESULT_COLUMNS = ["pc_alfabetizado_2023", "pc_alfabetizado_2024"]
_SHEET_COLUMNS = [
    *_PRIOR_RESULT_COLUMNS,
    "pc_alfabetizado_2025 AS pc_alfabetizado_metas_2025",
    *TARGET_COLUMNS,
]
# Attainment is computed from the sheet's 2025 result, which can differ from the assessment's.
_ATTAINMENT_EXPRS = {
    "gap_meta_2025": difference("pc_alfabetizado_2025", "meta_2025"),
    "atingiu_meta_2025": reached("pc_alfabetizado_2025", "meta_2025"),
    "evolucao_2023_2025": difference("pc_alfabetizado_2025", "pc_alfabetizado_2023"),
}
_ATTAINMENT_COLUMNS = [f"{expr} AS {name}" for name, expr in _ATTAINMENT_EXPRS.items()]
_COUNTS = {
    "qtd_municipios": "true",
    "qtd_municipios_atingiram_meta": "atingiu_meta_2025",
}
_MEANS = {
    "media_pc_alfabetizado_mun": "pc_alfabetizado_aeeb_2025",
    "media_gap_meta": "gap_meta_2025",
}


def municipal_indicators(
    results: DataFrame, sheet: DataFrame, schools: DataFrame
) -> DataFrame:
    """Join municipal-network results with targets and school context, and compute attainment."""
    targets = sheet.filter(MUNICIPAL_TARGET_FILTER).drop(
        "co_uf", "sg_uf", "no_municipio"
    )
    context = census.aggregate_school_context(schools, "co_municipio")
    return skew_aware_left_join(
        results.filter(MUNICIPAL_RESULT_FILTER), targets, "co_municipio", context
    ).selectExpr(
        "co_uf",
        "sg_uf",
        "co_municipio",
        "no_municipio",
        *_ASSESSMENT_COLUMNS,
        *_SHEET_COLUMNS,
        "co_nivel_alfabetizacao",
        "pc_participacao",
        *_ATTAINMENT_COLUMNS,
        *census.MEASURES,
        f"round({ratio('total_mat_fund_ai', 'total_doc_fund_ai')}, 2) AS alunos_por_docente_ai",
    )


def targets_and_results(municipalities: DataFrame, state_sheet: DataFrame) -> DataFrame:
    """Union municipalities that have a 2025 target with state rows that have a network label."""
    milestone_columns = ["meta_2024", "meta_2025", "meta_2026", "meta_2030"]
    municipal_df = municipalities.filter("meta_2025 IS NOT NULL").selectExpr(
        "'municipio' AS nivel",
        "string(co_municipio) AS codigo",
        "no_municipio AS nome",
        "sg_uf",
        "co_uf",
        *_PRIOR_RESULT_COLUMNS,
        "pc_alfabetizado_metas_2025 AS pc_alfabetizado_2025",
        *milestone_columns,
        *_ATTAINMENT_EXPRS,
        "pc_participacao",
        "co_nivel_alfabetizacao",
    )
    state_df = state_sheet.filter("tp_rede IS NOT NULL").selectExpr(
        "*",
        "'uf' AS nivel",
        "string(co_uf) AS codigo",
        "no_uf AS nome",
        *_ATTAINMENT_COLUMNS,
        f"{to_integer('ds_nivel_alfabetizacao')} AS co_nivel_alfabetizacao",
    )
    return union_by_name([municipal_df, state_df]).selectExpr(*municipal_df.columns)


def resolve_state_targets(state_sheet: DataFrame) -> DataFrame:
    """Return each state's public-network targets, filling nulls from its first row by label order."""
    valid_df = state_sheet.filter("co_uf IS NOT NULL")
    order_by = [
        "tp_rede",
        *(c for c in valid_df.columns if c not in ("co_uf", "tp_rede")),
    ]
    fallback_df = first_per_group(
        valid_df, ["co_uf"], [f"{column} NULLS FIRST" for column in order_by]
    )
    return coalesce_merge(
        valid_df.filter(PUBLIC_TARGET_FILTER), fallback_df, "co_uf"
    ).drop("sg_uf", "tp_rede")


def attainment_by_state(municipalities: DataFrame) -> DataFrame:
    """Aggregate municipal target attainment by state. Null outcomes count in the denominator."""
    pct_on_target = percentage("qtd_municipios_atingiram_meta", "qtd_municipios")
    return exact_means(municipalities, ["co_uf"], _MEANS, 2, _COUNTS).selectExpr(
        "co_uf",
        *_COUNTS,
        f"round({pct_on_target}, 2) AS pct_municipios_atingiram_meta",
        *_MEANS,
    )


def state_indicators(
    results: DataFrame,
    state_sheet: DataFrame,
    schools: DataFrame,
    municipalities: DataFrame,
) -> DataFrame:
    """Join each state's public-network result with its targets, context and municipal attainment."""
    public_results = results.filter(PUBLIC_RESULT_FILTER)
    targets = resolve_state_targets(state_sheet)
    context = census.aggregate_school_context(schools, "co_uf", census.STATE_MEASURES)
    attainment = attainment_by_state(municipalities)
    return skew_aware_left_join(
        public_results, targets, "co_uf", context, attainment
    ).selectExpr(
        "co_uf",
        "sg_uf",
        "no_uf",
        *_ASSESSMENT_COLUMNS,
        *_SHEET_COLUMNS,
        "ds_nivel_alfabetizacao",
        *_ATTAINMENT_COLUMNS,
        *census.STATE_MEASURES,
        *attainment.columns[1:],
    )


def _build_municipal_from_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    input_tables = ("aeeb_municipio", "metas_municipios", "censo_escola")
    return municipal_indicators(
        *(get_silver_table(spark, data_dir, table) for table in input_tables)
    )


def get_municipal_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored municipal indicators if up to date, otherwise compute them from Silver."""
    stored_df = read_if_current(Warehouse(spark, data_dir), "gold.indicador_municipio")
    return (
        _build_municipal_from_silver(spark, data_dir)
        if stored_df is None
        else stored_df
    )


def _rebuild(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    transform: Callable[..., DataFrame],
    warehouse: Warehouse | None,
) -> DataFrame:
    def read_dependency(source_table: str) -> DataFrame:
        if source_table.startswith("gold."):
            return get_municipal_table(spark, data_dir)
        return get_silver_table(spark, data_dir, source_table.removeprefix("silver."))

    def build() -> DataFrame:
        return transform(*map(read_dependency, TABLE_DEPENDENCIES[table_name]))

    return build_and_store(spark, data_dir, table_name, build, warehouse).rows


def gold_indicador_municipio(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the main Gold table of municipal-network results, targets, attainment and context."""
    return _rebuild(
        spark, data_dir, "gold.indicador_municipio", municipal_indicators, warehouse
    )


def gold_metas_vs_resultados(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the combined table for charting municipal and state results against targets."""
    return _rebuild(
        spark, data_dir, "gold.metas_vs_resultados", targets_and_results, warehouse
    )


def gold_indicador_uf(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the state indicators table, including each state's municipal target attainment."""
    return _rebuild(spark, data_dir, "gold.indicador_uf", state_indicators, warehouse)


def attainment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each state's municipalities met the target, with mean result and gap."""
    return attainment_by_state(get_municipal_table(spark, data_dir))


def state_targets_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each state's targets from a sheet with inconsistent network labels."""
    return resolve_state_targets(get_silver_table(spark, data_dir, "metas_ufs"))
