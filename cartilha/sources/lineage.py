"""Lineage and freshness checks for Silver and Gold tables.

Each table is stored with the versions of all its upstream tables. Once any of those is replaced,
the table is stale and jobs no longer use it.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cartilha.sources.warehouse import WriteResult, Warehouse

log = logging.getLogger(__name__)

ABSENT = "absent"
STALE = "stale"
CURRENT = "current"
TABLE_DEPENDENCIES = {
    "silver.aeeb_municipio": ("bronze.aeeb_ts_municipio",),
    "silver.aeeb_estado": ("bronze.aeeb_ts_estado",),
    "silver.censo_escola": ("bronze.censo_escola",),
    "silver.metas_municipios": ("bronze.metas_municipios",),
    "silver.metas_ufs": ("bronze.metas_ufs",),
    "silver.aeeb_aluno": ("bronze.aeeb_ts_aluno",),
    "gold.indicador_municipio": (
        "silver.aeeb_municipio",
        "silver.metas_municipios",
        "silver.censo_escola",
    ),
    "gold.metas_vs_resultados": ("gold.indicador_municipio", "silver.metas_ufs"),
    "gold.indicador_uf": (
        "silver.aeeb_estado",
        "silver.metas_ufs",
        "silver.censo_escola",
        "gold.indicador_municipio",
    ),
}


def get_upstream_tables(name: str) -> set[str]:
    """Return all direct and transitive dependencies of ``LAYER.TABLE``."""
    return {
        upstream
        for parent in TABLE_DEPENDENCIES.get(name, ())
        for upstream in (parent, *get_upstream_tables(parent))
    }


def get_table_versions(warehouse: Warehouse, names: set[str]) -> dict[str, str | None]:
    """Return the current version of each table, with None for tables that do not exist."""
    versions = {name: warehouse.version(*name.split(".")) for name in sorted(names)}
    return {name: version and version.name for name, version in versions.items()}


def get_freshness(warehouse: Warehouse, name: str) -> str:
    """Return whether the table is absent, stale or current."""
    stored_version = warehouse.version(*name.split("."))
    if stored_version is None:
        return ABSENT
    upstream_versions = get_table_versions(warehouse, get_upstream_tables(name))
    return (
        STALE
        if any(
            v and v != stored_version.inputs.get(table)
            for table, v in upstream_versions.items()
        )
        else CURRENT
    )


def read_if_current(warehouse: Warehouse, name: str) -> DataFrame | None:
    """Read the stored table, or return None if it is absent or stale."""
    freshness = get_freshness(warehouse, name)
    if freshness == STALE:
        log.warning("%s is older than its inputs, and is not used", name)
    return warehouse.read(*name.split(".")) if freshness == CURRENT else None


def build_and_store(
    spark: SparkSession,
    data_dir: str,
    name: str,
    build: Callable[[], DataFrame],
    warehouse: Warehouse | None,
) -> WriteResult:
    """Store the result of ``build`` with the upstream versions found in ``data_dir`` beforehand."""
    input_versions = get_table_versions(
        Warehouse(spark, data_dir), get_upstream_tables(name)
    )
    return (warehouse or Warehouse.scratch(spark)).replace(
        *name.split("."), build(), inputs=input_versions
    )
