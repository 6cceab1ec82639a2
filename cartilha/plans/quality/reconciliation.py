"""Reconcile row counts, results and geographic attributes across layers and sources."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from cartilha.functions.metrics import difference, is_out_of_range, reached
from cartilha.functions.sql import all_not_null, literal, named
from cartilha.operators.conform import Field, conform_schema
from cartilha.operators.grouping import union_by_name
from cartilha.plans.layers import census, gold
from cartilha.plans.layers.silver import CLEANING_SPECS, get_silver_table
from cartilha.plans.quality.audit import GAP_TOLERANCE
from cartilha.sources.tables import read_bronze_table

# The join key and row filter that Gold uses for each Silver table.
GOLD_INPUT_FILTERS = {
    "aeeb_municipio": ("co_municipio", gold.MUNICIPAL_RESULT_FILTER),
    "aeeb_estado": ("co_uf", gold.PUBLIC_RESULT_FILTER),
    "censo_escola": ("co_municipio", census.TEACHES_EARLY_PRIMARY),
    "metas_municipios": ("co_municipio", gold.MUNICIPAL_LABEL_FILTER),
    "metas_ufs": ("co_uf", "tp_rede IS NOT NULL"),
}


def reconcile_row_counts(table: str, bronze: DataFrame) -> DataFrame:
    """Count a table's Bronze rows that are retained or dropped at each layer, in a single scan."""
    spec = CLEANING_SPECS[table]
    join_key, gold_filter = GOLD_INPUT_FILTERS[table]
    flagged = bronze.selectExpr("*", f"{spec.keep} AS kept")
    counts = conform_schema(
        flagged, [*spec.fields, Field("kept", "kept", "boolean")]
    ).selectExpr(
        "count(*) AS n_bronze",
        "count_if(kept) AS n_silver",
        f"count_if(kept AND {join_key} IS NULL) AS n_no_key",
        f"count_if(kept AND {join_key} IS NOT NULL AND {gold_filter}) AS n_selected",
    )
    return counts.selectExpr(
        f"{literal(table)} AS tabela",
        "n_bronze",
        "n_bronze - n_silver AS n_dropped",
        "n_silver",
        "n_no_key",
        "n_selected",
        "n_silver - n_no_key - n_selected AS n_other",
    )


def compare_results(
    municipalities: DataFrame, tolerance: float = GAP_TOLERANCE
) -> DataFrame:
    """Compare the 2025 assessment and target sheet results, flagging differing target verdicts."""
    assessment_column = "pc_alfabetizado_aeeb_2025"
    sheet_column = "pc_alfabetizado_metas_2025"
    status_expr = f"""
        CASE WHEN {assessment_column} IS NULL AND {sheet_column} IS NULL THEN 'neither'
             WHEN {sheet_column} IS NULL THEN 'assessment_only'
             WHEN {assessment_column} IS NULL THEN 'sheet_only'
             WHEN abs(difference) <= {literal(tolerance)} THEN 'agree'
             ELSE 'differ' END"""
    return municipalities.select(
        "co_uf",
        "co_municipio",
        assessment_column,
        sheet_column,
        *named(
            difference=difference(assessment_column, sheet_column),
            status=status_expr,
            verdict_changes=f"{reached(assessment_column, 'meta_2025')} != {reached(sheet_column, 'meta_2025')}",
        ),
    )


def find_municipality_conflicts(sources: Iterable[DataFrame]) -> DataFrame:
    """Find municipality codes that map to more than one state or name.

    Names are compared ignoring case and surrounding spaces. Rows are deduplicated before the
    aggregation, so each code collects only the distinct spellings listed in its output row.
    """
    normalised = union_by_name(
        df.selectExpr("co_municipio", "co_uf", "upper(trim(no_municipio)) AS name")
        for df in sources
    )
    municipalities = (
        normalised.filter("co_municipio IS NOT NULL")
        .distinct()
        .groupBy("co_municipio")
        .agg(
            *named(
                states="sort_array(collect_set(co_uf))",
                names="sort_array(collect_set(name))",
            )
        )
    )
    return municipalities.filter("size(states) > 1 OR size(names) > 1").selectExpr(
        "co_municipio",
        "bigint(size(states)) AS n_states",
        "bigint(size(names)) AS n_names",
        "array_join(CAST(states AS ARRAY<STRING>), ',') AS state_codes",
        "array_join(names, '|') AS place_names",
    )


def reconcile_state_results(states: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Compare each published state result with the range of its municipal results, per network.

    A state's result must lie within that range regardless of pupil weighting. Municipal results
    outside 0 to 100 would distort the range, so they are excluded and counted separately.
    """
    key_columns = ["nu_ano_avaliacao", "co_uf", "id_tipo_rede"]
    result_column = "pc_aluno_alfabetizado"
    combined = union_by_name(
        [
            states.selectExpr(*key_columns, f"{result_column} AS of_state"),
            municipalities.selectExpr(
                *key_columns,
                f"{is_out_of_range(result_column)} AS impossible",
                f"if(impossible, NULL, {result_column}) AS of_municipality",
            ),
        ]
    )
    agg_exprs = named(
        state_result="avg(of_state)",
        n_results="count(of_municipality)",
        n_impossible="count_if(impossible)",
        lowest_result="min(of_municipality)",
        mean_result="avg(of_municipality)",
        highest_result="max(of_municipality)",
    )
    tolerance = literal(GAP_TOLERANCE)
    is_plausible = f"state_result BETWEEN lowest_result - {tolerance} AND highest_result + {tolerance}"
    state_stats = (
        combined.filter(all_not_null(*key_columns))
        .groupBy(*key_columns)
        .agg(*agg_exprs)
    )
    return state_stats.selectExpr("*", f"{is_plausible} AS is_plausible")


def layer_row_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each source's row counts from Bronze to Gold."""
    return union_by_name(
        reconcile_row_counts(table, read_bronze_table(spark, data_dir, spec.source))
        for table, spec in CLEANING_SPECS.items()
    )


def result_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the two sources of the 2025 result; only one determines the target verdict."""
    return compare_results(gold.get_municipal_table(spark, data_dir))


def hierarchy_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find municipality codes with conflicting states or names across the three sources."""
    tables = ("aeeb_municipio", "metas_municipios", "censo_escola")
    return find_municipality_conflicts(
        get_silver_table(spark, data_dir, table) for table in tables
    )


def state_result_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each published state result against the results published for its municipalities."""
    tables = (
        get_silver_table(spark, data_dir, name)
        for name in ("aeeb_estado", "aeeb_municipio")
    )
    return reconcile_state_results(*tables)
