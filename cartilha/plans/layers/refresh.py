"""End-to-end batch pipeline: load landing files into Bronze, build Silver and Gold, then audit.

Each step reads the previous step's stored output and fully overwrites its own tables, so an
interrupted run can be recovered by rerunning it.
"""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from cartilha.plans.ingest.manifest import (
    MANIFEST,
    MICRODATA_DIALECT,
    SOURCES,
    LoadError,
    LoadResult,
    load_by_header,
    load_sources,
)
from cartilha.plans.layers.rebuild import rebuild
from cartilha.plans.layers.silver import CLEANING_SPECS, clean
from cartilha.plans.quality.audit import AUDITED_TABLES, Report, store_report
from cartilha.sources.delivery import CsvSource, Delivery
from cartilha.sources.landing import Landing, open_landing
from cartilha.sources.layouts import to_ddl
from cartilha.sources.lineage import TABLE_DEPENDENCIES, STALE, get_freshness
from cartilha.sources.tables import read_bronze_table, create_report_df
from cartilha.sources.warehouse import WriteResult, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshResult:
    """A refresh's load results, write results keyed by ``LAYER.NAME``, and audit report."""

    loads: list[LoadResult]
    tables: dict[str, WriteResult]
    audit: Report


def by_header(source: CsvSource) -> CsvSource:
    """Return the source configured to match columns by name, requiring those used by Silver.

    Spreadsheet sources are still read by position.
    """
    if source.dialect != MICRODATA_DIALECT or source.layout is None:
        return source
    used_columns = [
        f.source
        for spec in CLEANING_SPECS.values()
        if spec.source == source.name
        for f in spec.fields
    ]
    return replace(source, required_names=tuple(used_columns or source.layout))


def refresh(
    landing: Landing,
    warehouse: Warehouse,
    extracts_dir: str | None = None,
    match_headers: bool = False,
) -> RefreshResult:
    """Rebuild every layer from a delivery. Failed loads and checks are reported, not raised.

    A source that fails to load falls back to its existing Bronze table, then to the extract with
    the same name in ``extracts_dir``. With ``match_headers``, columns are matched by name instead
    of position. The Silver pupil table is also rebuilt if it exists and is stale.
    """
    sources = [by_header(source) if match_headers else source for source in MANIFEST]
    loads = load_sources(landing, warehouse, sources)
    tables_to_rebuild = [
        name
        for name in TABLE_DEPENDENCIES
        if name in AUDITED_TABLES or get_freshness(warehouse, name) == STALE
    ]
    tables = rebuild(warehouse, tables_to_rebuild, extracts_dir)
    audit = store_report(
        {name: result.rows for name, result in tables.items()}, warehouse
    )
    return RefreshResult(loads, tables, audit)


def census_load_by_header(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Refresh the Bronze and Silver census tables, tolerating changes in column order and count.

    If the load fails, log the error, leave both tables unchanged and return an empty DataFrame.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    source = by_header(SOURCES["censo_escola"])
    try:
        load_by_header(
            Delivery(open_landing(spark, data_dir), [source]), source, warehouse
        )
    except LoadError as error:
        log.warning("could not load %s: %s", source.name, error)
        return create_report_df(
            spark,
            [],
            to_ddl({f.name: f.kind for f in CLEANING_SPECS[source.name].fields}),
        )
    return rebuild(warehouse, ["silver.censo_escola"])["silver.censo_escola"].rows


def medallion_refresh(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run the batch pipeline on the delivery in ``data_dir`` and return the state indicators."""
    result = refresh(
        open_landing(spark, data_dir), warehouse or Warehouse.scratch(spark), data_dir
    )
    return result.tables["gold.indicador_uf"].rows


def table_replace(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Check that the warehouse overwrites both data and schema, before running a refresh on it.

    Write the wide raw census and then its narrower Silver version to the same table. For each
    write, return the reported row count and the row and column counts read back from the catalog.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    raw_df = read_bronze_table(spark, data_dir, "censo_escola")
    write_stats = []
    for write_no, df in enumerate([raw_df, clean("censo_escola", raw_df)], 1):
        result = warehouse.replace("silver", "censo_escola_ensaio", df)
        stored_df = spark.table(result.name)
        write_stats.append(
            (write_no, result.n_rows, stored_df.count(), len(stored_df.columns))
        )
    schema = "write_no int, n_reported bigint, n_stored bigint, n_columns int"
    return create_report_df(spark, write_stats, schema)
