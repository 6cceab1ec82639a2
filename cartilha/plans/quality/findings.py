"""Drill-down reports for audit findings: duplicate keys, orphan rows and invalid values."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from cartilha.functions.metrics import is_out_of_range, percentage
from cartilha.functions.sql import explode_structs, literal, named, named_struct
from cartilha.operators.checks import Coverage
from cartilha.operators.conform import count_cast_failures
from cartilha.operators.grouping import find_duplicate_keys, union_by_name
from cartilha.operators.joins import count_orphans
from cartilha.plans.layers import gold
from cartilha.plans.layers.silver import CLEANING_SPECS, get_silver_table
from cartilha.plans.quality.audit import GOLD_RULES
from cartilha.sources.tables import read_bronze_table, read_typed_bronze_table

# Each Silver table's business key: an entity code plus the network, where applicable.
BUSINESS_KEYS = {
    "aeeb_municipio": ("co_municipio", "id_tipo_rede"),
    "metas_municipios": ("co_municipio", "tp_rede"),
    "censo_escola": ("co_entidade",),
}
_PERCENTAGE_PREFIXES = ("pc_", "meta_")


def _network_expr(table: str) -> str:
    _, *network_columns = BUSINESS_KEYS[table]
    return f"string({network_columns[0] if network_columns else 'NULL'}) AS rede"


def find_duplicate_business_keys(table: str, df: DataFrame) -> DataFrame:
    """Return a Silver table's duplicate business keys. ``n_versions`` is 1 for exact duplicates."""
    key_columns = BUSINESS_KEYS[table]
    return find_duplicate_keys(df, key_columns).selectExpr(
        f"{literal(table)} AS tabela",
        f"{key_columns[0]} AS codigo",
        _network_expr(table),
        "n_rows",
        "n_versions",
    )


def find_out_of_range_values(table: str, df: DataFrame) -> DataFrame:
    """Return one row per percentage value outside 0 to 100 in a municipal Silver table."""
    percentage_columns = [
        column for column in df.columns if column.startswith(_PERCENTAGE_PREFIXES)
    ]
    tagged = df.selectExpr(f"{literal(table)} AS tabela", _network_expr(table), "*")
    unpivot_expr = explode_structs(
        [
            named_struct(coluna=literal(column), valor=column)
            for column in percentage_columns
        ]
    )
    return tagged.select("tabela", "co_municipio", "rede", unpivot_expr).filter(
        is_out_of_range("valor")
    )


def count_municipal_orphans(
    results: DataFrame, child_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Count the rows of each child table whose municipality has no municipal-network result."""
    child_keys = union_by_name(
        df.selectExpr(f"{literal(table)} AS tabela", "co_municipio")
        for table, df in child_tables.items()
    )
    return count_orphans(
        child_keys,
        results.filter(gold.MUNICIPAL_RESULT_FILTER),
        "co_municipio",
        ["tabela"],
    )


def state_coverage(municipalities: DataFrame) -> DataFrame:
    """Evaluate the audit's coverage checks for each state."""
    rules = [rule for rule in GOLD_RULES if isinstance(rule, Coverage)]
    counts = municipalities.groupBy("co_uf").agg(
        *named(
            n_rows="count(*)", **{rule.name: f"count({rule.column})" for rule in rules}
        )
    )
    check_structs = [
        named_struct(
            nome=literal(rule.name),
            n_rows="n_rows",
            n_covered=rule.name,
            pct_covered=percentage(rule.name, "n_rows"),
            status=rule.status(percentage(rule.name, "n_rows")),
        )
        for rule in rules
    ]
    return counts.select("co_uf", explode_structs(check_structs))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List keys that fail a uniqueness check, distinguishing exact duplicates from conflicts."""
    return union_by_name(
        find_duplicate_business_keys(table, get_silver_table(spark, data_dir, table))
        for table in BUSINESS_KEYS
    )


def range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the out-of-range percentages in the municipal Silver tables."""
    return union_by_name(
        find_out_of_range_values(table, get_silver_table(spark, data_dir, table))
        for table in ("aeeb_municipio", "metas_municipios")
    )


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows excluded from Gold because their municipality has no municipal-network result."""
    targets = get_silver_table(spark, data_dir, "metas_municipios")
    child_tables = {
        "metas_municipios": targets.filter(gold.MUNICIPAL_LABEL_FILTER),
        "censo_escola": get_silver_table(spark, data_dir, "censo_escola"),
        "aeeb_ts_aluno": read_typed_bronze_table(spark, data_dir, "aeeb_ts_aluno"),
    }
    return count_municipal_orphans(
        get_silver_table(spark, data_dir, "aeeb_municipio"), child_tables
    )


def coverage_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the audit's join coverage by state to locate missing data."""
    return state_coverage(gold.get_municipal_table(spark, data_dir))


def unparsed_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count target sheet values that fail numeric casts in Silver, to expose silent data loss."""

    def count_unparsed_cells(table: str) -> DataFrame:
        spec = CLEANING_SPECS[table]
        filtered = read_bronze_table(spark, data_dir, spec.source).filter(spec.keep)
        return count_cast_failures(filtered, spec.fields).selectExpr(
            f"{literal(table)} AS tabela", "*"
        )

    return union_by_name(map(count_unparsed_cells, ("metas_municipios", "metas_ufs")))
