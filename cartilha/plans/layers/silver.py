"""Silver layer: cast types and drop rows with missing keys in the five indicator source tables.

Cleaning is a filter and a projection, with no shuffle. The filter runs on the raw key, so a row
with an unparseable key is kept with a null key, which the audit then reports. Nothing is
deduplicated, imputed or clamped.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cartilha.operators.conform import Field, conform_schema, data_row_filter
from cartilha.sources.layouts import (
    BRONZE_LAYOUTS,
    LEVELS,
    RESULT_YEARS,
    TARGET_YEARS,
    Layout,
)
from cartilha.sources.lineage import read_if_current, build_and_store
from cartilha.sources.tables import read_bronze_table
from cartilha.sources.warehouse import WriteResult, Warehouse

LEVEL_SHARE_COLUMNS = [f"pc_nivel_{level}" for level in LEVELS]
RESULT_COLUMNS = [f"pc_alfabetizado_{year}" for year in RESULT_YEARS]
TARGET_COLUMNS = [f"meta_{year}" for year in TARGET_YEARS]

_COLUMN_RENAMES = {
    "in_laboratorio_informatica": "in_lab_informatica",
    "in_inf": "in_infantil",
    **{f"pc_aluno_nivel_{level}_lp": LEVEL_SHARE_COLUMNS[level] for level in LEVELS},
}
_YEARLY_COLUMN_TYPES = dict.fromkeys(RESULT_COLUMNS + TARGET_COLUMNS, "double")


@dataclass(frozen=True)
class CleaningSpec:
    """The Bronze source, row filter and output fields of a Silver table."""

    source: str
    keep: str
    fields: list[Field]


def _make_extract_spec(
    source: str, key: str, excluded_prefixes: tuple[str, ...] = ()
) -> CleaningSpec:
    fields = [
        Field(_COLUMN_RENAMES.get(column, column), column, data_type)
        for column, data_type in BRONZE_LAYOUTS[source].items()
        if not column.startswith(excluded_prefixes)
    ]
    return CleaningSpec(source, f"{key} IS NOT NULL", fields)


def _make_sheet_spec(
    source: str, schema: Layout, key: str, *key_labels: str
) -> CleaningSpec:
    year_column, *source_columns = BRONZE_LAYOUTS[source]
    column_map = dict(zip(schema, source_columns, strict=True))
    fields = [
        Field(name, column_map[name], schema[name], decimal_comma=True)
        for name in schema
    ]
    return CleaningSpec(
        source,
        data_row_filter(year_column, "ANO", column_map[key], *key_labels),
        fields,
    )


CLEANING_SPECS = {
    "aeeb_municipio": _make_extract_spec("aeeb_ts_municipio", "co_municipio"),
    "aeeb_estado": _make_extract_spec("aeeb_ts_estado", "co_uf"),
    "censo_escola": _make_extract_spec(
        "censo_escola", "co_entidade", ("in_recurso_", "vl_area_", "ds_")
    ),
    "metas_municipios": _make_sheet_spec(
        "metas_municipios",
        {
            "co_uf": "bigint",
            "sg_uf": "string",
            "co_municipio": "bigint",
            "no_municipio": "string",
            "tp_rede": "string",
            **_YEARLY_COLUMN_TYPES,
            "co_nivel_alfabetizacao": "bigint",
            "pc_participacao": "double",
        },
        "co_municipio",
    ),
    "metas_ufs": _make_sheet_spec(
        "metas_ufs",
        {
            "co_uf": "bigint",
            "sg_uf": "string",
            "no_uf": "string",
            "tp_rede": "string",
            **_YEARLY_COLUMN_TYPES,
            "ds_nivel_alfabetizacao": "string",
        },
        "co_uf",
        "CÓDIGO UF",
    ),
}


def clean(table: str, bronze: DataFrame) -> DataFrame:
    """Build the given Silver table by applying its cleaning spec to the Bronze rows."""
    spec = CLEANING_SPECS[table]
    return conform_schema(bronze.filter(spec.keep), spec.fields)


def _build_from_bronze(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return clean(
        table, read_bronze_table(spark, data_dir, CLEANING_SPECS[table].source)
    )


def get_silver_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the stored Silver table if it is up to date, otherwise compute it from Bronze."""
    stored_df = read_if_current(Warehouse(spark, data_dir), f"silver.{table}")
    if stored_df is None:
        return _build_from_bronze(spark, data_dir, table)
    return stored_df.select(*(field.name for field in CLEANING_SPECS[table].fields))


def _rebuild(
    spark: SparkSession, data_dir: str, table: str, warehouse: Warehouse | None
) -> WriteResult:
    build = partial(_build_from_bronze, spark, data_dir, table)
    return build_and_store(spark, data_dir, f"silver.{table}", build, warehouse)


def silver_aeeb_municipio(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the published assessment results per municipality and network."""
    return _rebuild(spark, data_dir, "aeeb_municipio", warehouse).rows


def silver_aeeb_estado(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the published assessment results per state and network, without national totals."""
    return _rebuild(spark, data_dir, "aeeb_estado", warehouse).rows


def silver_censo_escola(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the school census, selecting only the 39 columns that the indicators need."""
    return _rebuild(spark, data_dir, "censo_escola", warehouse).rows


def silver_metas_municipios(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the municipal results and targets from their spreadsheet."""
    return _rebuild(spark, data_dir, "metas_municipios", warehouse).rows


def silver_metas_ufs(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the state results and targets from their spreadsheet."""
    return _rebuild(spark, data_dir, "metas_ufs", warehouse).rows
