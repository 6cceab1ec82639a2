"""Compare a revised delivery with the loaded tables and upsert its target sheet."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from cartilha.functions.metrics import percentage
from cartilha.functions.sql import named
from cartilha.operators.changes import find_changed_keys
from cartilha.operators.grouping import union_by_name
from cartilha.operators.joins import upsert
from cartilha.plans.ingest.manifest import SOURCES
from cartilha.plans.layers.silver import clean, get_silver_table
from cartilha.plans.profiles.bronze import value_counts
from cartilha.sources.delivery import Delivery, parse_records
from cartilha.sources.landing import open_landing
from cartilha.sources.layouts import BRONZE_LAYOUTS
from cartilha.sources.lineage import read_if_current, build_and_store
from cartilha.sources.scratch import checkpoint_reliably
from cartilha.sources.tables import read_bronze_table, create_report_df
from cartilha.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SHEET_TABLE = "metas_municipios"
SHEET_KEY = ["co_municipio", "tp_rede"]
_HAS_CODE = "co_municipio IS NOT NULL"


def diff_revision(current_df: DataFrame, revised_df: DataFrame) -> DataFrame:
    """Return the (municipality, network) keys that a revision adds, removes or changes."""
    return find_changed_keys(
        current_df.filter(_HAS_CODE), revised_df.filter(_HAS_CODE), SHEET_KEY
    )


def upsert_revision(current_df: DataFrame, revised_df: DataFrame) -> DataFrame:
    """Upsert revised rows into the sheet by key; ``origem`` marks each as delivered or kept."""
    existing_df = current_df.drop("origem").selectExpr("*", "'kept' AS origem")
    updates_df = (
        revised_df.filter(_HAS_CODE).distinct().selectExpr("*", "'delivery' AS origem")
    )
    return upsert(existing_df, updates_df, SHEET_KEY)


def completeness_drift(
    delivery: Delivery, current_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Compare each Bronze column's percentage of missing values with that of the delivery.

    Delivery metrics cover valid records only and are null for a source with no files. Files with
    no records would empty the table, so every column is reported as 100% missing.
    """
    profile = checkpoint_reliably(delivery.column_profile())
    valid_profile = profile.filter("reason IS NULL")
    delivered_sources = [
        (
            source.name,
            0,
            "unreadable" if delivery.landing.unreadable(source.files) else None,
        )
        for source in delivery.sources
        if delivery.has_files(source)
    ]
    schema = "table_name string, n_records bigint, reason string"
    delivery_counts = (
        union_by_name(
            [profile, create_report_df(profile.sparkSession, delivered_sources, schema)]
        )
        .groupBy("table_name")
        .agg(
            *named(
                n_delivered="max(if(reason IS NULL, n_records, 0))",
                n_faults="count(reason)",
            )
        )
    )
    current_counts = union_by_name(
        value_counts(name, df) for name, df in current_tables.items()
    )
    pct_missing_current = percentage("n_rows - n_present", "n_rows")
    pct_missing_delivered = percentage(
        "n_delivered - coalesce(n_values, 0)", "n_delivered"
    )
    return (
        current_counts.join(delivery_counts, "table_name", "left")
        .join(valid_profile, ["table_name", "column_no"], "left")
        .selectExpr(
            "table_name",
            "column_name",
            "n_rows AS n_current",
            "n_delivered",
            f"{pct_missing_current} AS pct_missing_current",
            f"if(n_delivered = 0, 100D, {pct_missing_delivered}) AS pct_missing_delivered",
            "pct_missing_delivered - pct_missing_current AS drift",
            "n_faults <=> 0 AS would_load",
        )
    )


def _read_delivered_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned delivered sheet without storing it, or no rows if any record is bad."""
    source = SOURCES[SHEET_TABLE]
    records = Delivery(open_landing(spark, data_dir), [source]).records()
    parsed_df = checkpoint_reliably(
        parse_records(records, source.dialect, source.layout, "reason")
    )
    if parsed_df.filter("reason IS NOT NULL").isEmpty():
        return clean(SHEET_TABLE, parsed_df)
    log.warning("ignoring the delivery of %s, which has bad records", SHEET_TABLE)
    return clean(SHEET_TABLE, parsed_df.filter("false"))


def sheet_revision_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keys that a revised target sheet adds or removes, and the columns it changes."""
    return diff_revision(
        get_silver_table(spark, data_dir, SHEET_TABLE),
        _read_delivered_sheet(spark, data_dir),
    )


def sheet_revision_upsert(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert a revised target sheet into Silver, preserving keys absent from a partial revision.

    The upsert is idempotent, and a delivery that fails to load changes no rows.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    table_name = f"silver.{SHEET_TABLE}"

    def build_merged_sheet() -> DataFrame:
        current_df = read_if_current(warehouse, table_name)
        if current_df is None:
            bronze_df = warehouse.find("bronze", SHEET_TABLE)
            current_df = (
                clean(SHEET_TABLE, bronze_df)
                if bronze_df
                else get_silver_table(spark, data_dir, SHEET_TABLE)
            )
        return upsert_revision(current_df, _read_delivered_sheet(spark, data_dir))

    return build_and_store(
        spark, warehouse.root.path, table_name, build_merged_sheet, warehouse
    ).rows


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing rows or emptied columns in an otherwise valid delivery before loading it."""
    current_tables = {
        table: read_bronze_table(spark, data_dir, table) for table in BRONZE_LAYOUTS
    }
    delivery = Delivery(
        open_landing(spark, data_dir), [SOURCES[table] for table in current_tables]
    )
    return completeness_drift(delivery, current_tables)
