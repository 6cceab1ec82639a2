"""Rebuild a warehouse's Silver and Gold tables from its Bronze tables."""

from collections.abc import Iterable
from functools import partial
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame

from cartilha.plans.layers import gold
from cartilha.plans.layers.silver import CLEANING_SPECS, clean
from cartilha.plans.pupils.records import clean_pupils
from cartilha.session import run_concurrently
from cartilha.sources.lineage import (
    CURRENT,
    TABLE_DEPENDENCIES,
    get_freshness,
    build_and_store,
)
from cartilha.sources.tables import read_bronze_table, cast_to_declared_types
from cartilha.sources.warehouse import WriteResult, Warehouse

# Each builder takes its input tables in the order listed in TABLE_DEPENDENCIES.
_BUILDERS = {
    **{f"silver.{table}": partial(clean, table) for table in CLEANING_SPECS},
    "silver.aeeb_aluno": lambda raw_df: clean_pupils(
        cast_to_declared_types(raw_df, "aeeb_ts_aluno")
    ),
    "gold.indicador_municipio": gold.municipal_indicators,
    "gold.metas_vs_resultados": gold.targets_and_results,
    "gold.indicador_uf": gold.state_indicators,
}


def rebuild(
    warehouse: Warehouse, table_names: Iterable[str], extracts_dir: str | None = None
) -> dict[str, WriteResult]:
    """Rebuild the given tables in dependency order, running independent builds concurrently.

    A Bronze table missing from the warehouse is read from the extract with the same name.
    """
    spark, table_names, results = warehouse.spark, list(table_names), {}

    def read_table(name: str) -> DataFrame:
        layer, table = name.split(".")
        if (
            layer == "bronze"
            and extracts_dir
            and warehouse.version(layer, table) is None
        ):
            return read_bronze_table(spark, extracts_dir, table)
        return warehouse.read(layer, table)

    def rebuild_table(name: str) -> WriteResult:
        def build() -> DataFrame:
            return _BUILDERS[name](*map(read_table, TABLE_DEPENDENCIES[name]))

        return build_and_store(spark, warehouse.root.path, name, build, warehouse)

    sorter = TopologicalSorter(
        {name: set(TABLE_DEPENDENCIES[name]) & set(table_names) for name in table_names}
    )
    sorter.prepare()
    while ready := sorter.get_ready():
        results.update(
            zip(ready, run_concurrently(spark, rebuild_table, ready), strict=True)
        )
        sorter.done(*ready)
    return results


def rebuild_stale(
    warehouse: Warehouse, extracts_dir: str | None = None
) -> dict[str, WriteResult]:
    """Rebuild only missing or stale tables. This also resumes an interrupted run."""
    tables_to_rebuild = [
        name for name in TABLE_DEPENDENCIES if get_freshness(warehouse, name) != CURRENT
    ]
    return rebuild(warehouse, tables_to_rebuild, extracts_dir)
