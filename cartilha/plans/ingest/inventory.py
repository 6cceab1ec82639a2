"""Pre-load inspection of a delivery: file listing, previews, schema inference and bad records."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from cartilha.functions.csv_text import strip_carriage_return
from cartilha.functions.sql import literal
from cartilha.plans.ingest.manifest import (
    MANIFEST,
    MICRODATA_DIALECT,
    SOURCES,
    SPREADSHEET_DIALECT,
    SPREADSHEET_PREFIX,
)
from cartilha.sources.delivery import Delivery
from cartilha.sources.landing import Landing, open_landing
from cartilha.sources.layouts import BRONZE_LAYOUTS
from cartilha.sources.scratch import checkpoint_reliably
from cartilha.sources.tables import read_bronze_table

SOURCE_FILE_GLOB = "*/*.csv"


def list_files(landing: Landing, pattern: str = SOURCE_FILE_GLOB) -> DataFrame:
    """List the files matching a glob, with their size and, if readable, their record count."""
    return landing.listing(pattern).selectExpr(
        "file_path",
        "regexp_extract(file_path, '(?s)(.*)/') AS folder",
        "substring_index(file_path, '/', -1) AS file_name",
        "size_bytes",
        "n_rows",
    )


def first_records(landing: Landing, n: int = 5) -> DataFrame:
    """Return the first ``n`` records of each CSV file, decoded but not split into fields."""
    records = landing.first_records("**.csv", n)
    line = strip_carriage_return("line_bytes")
    return records.selectExpr(
        "file_path",
        "record_no",
        f"if(startswith(file_path, {literal(SPREADSHEET_PREFIX)}),"
        f" {SPREADSHEET_DIALECT.decode(line)}, {MICRODATA_DIALECT.decode(line)}) AS record_text",
    )


def infer_column_types(delivery: Delivery) -> DataFrame:
    """Return each column's name, narrowest type and value count, skipping invalid sources."""
    profile = checkpoint_reliably(delivery.column_profile())
    invalid_tables = profile.filter("reason IS NOT NULL").select("table_name")
    columns = delivery.column_names().join(invalid_tables, "table_name", "left_anti")
    return columns.join(profile, ["table_name", "column_no"], "left").selectExpr(
        "table_name",
        "column_no",
        "column_name",
        "coalesce(inferred_type, 'string') AS inferred_type",
        "coalesce(n_values, 0) AS n_values",
    )


def find_bad_records(delivery: Delivery) -> DataFrame:
    """Return every record that fails validation, with its line number and the reason."""
    return delivery.records(numbered=True).filter("reason IS NOT NULL").drop("text")


def compare_headers(
    delivery: Delivery, expected_columns: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Report the header position and status of every expected or delivered column, per file."""
    cases = " ".join(
        f"WHEN {literal(table)} THEN array({', '.join(map(literal, names))})"
        for table, names in expected_columns.items()
    )
    return (
        delivery.header_names()
        .selectExpr("*", f"CASE table_name {cases} END AS expected")
        .selectExpr("*", "explode(array_union(expected, names)) AS column_name")
        .selectExpr(
            "file_path",
            "column_name",
            "table_name",
            "nullif(int(array_position(expected, column_name)), 0) AS expected_no",
            "nullif(int(array_position(names, column_name)), 0) AS found_no",
            "CASE WHEN found_no IS NULL THEN 'missing' WHEN expected_no IS NULL THEN 'extra'"
            " WHEN size(names) - size(array_remove(names, column_name)) > 1 THEN 'repeated'"
            " WHEN found_no != expected_no THEN 'moved' ELSE 'ok' END AS status",
        )
    )


def folder_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each delivered CSV file with its size and record count, to help spot truncated files."""
    return list_files(open_landing(spark, data_dir))


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first records of each CSV file for a manual check of encoding and delimiter."""
    return first_records(open_landing(spark, data_dir))


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each delivered column's narrowest type; one non-numeric value widens it to string."""
    return infer_column_types(Delivery(open_landing(spark, data_dir), MANIFEST))


def csv_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the file, line and error of every record blocking a load, for the provider to fix."""
    return find_bad_records(Delivery(open_landing(spark, data_dir), MANIFEST))


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing, extra and reordered columns that would misalign a positional load."""
    tables = [
        table for table in BRONZE_LAYOUTS if not table.startswith(SPREADSHEET_PREFIX)
    ]
    expected_columns = {
        name: read_bronze_table(spark, data_dir, name, declared=False).columns
        for name in tables
    }
    delivery = Delivery(
        open_landing(spark, data_dir), [SOURCES[table] for table in tables]
    )
    return compare_headers(delivery, expected_columns)
