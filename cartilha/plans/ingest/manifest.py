"""Load the landing sources into Bronze.

Each source loads atomically: a single bad record fails the load and leaves the existing table
unchanged. Other sources continue to load.
"""

import logging
import re
import unicodedata
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, Row, SparkSession

from cartilha.functions.csv_text import Dialect
from cartilha.functions.sql import identifier, literal, named
from cartilha.session import run_concurrently
from cartilha.sources.delivery import CsvSource, Delivery, parse_records
from cartilha.sources.landing import Landing, open_landing
from cartilha.sources.layouts import BRONZE_LAYOUTS, Layout, to_ddl
from cartilha.sources.tables import create_report_df
from cartilha.sources.warehouse import WriteResult, Warehouse

log = logging.getLogger(__name__)

SPREADSHEET_DIALECT = Dialect("UTF-8", ",")
MICRODATA_DIALECT = Dialect("ISO-8859-1", ";")
SPREADSHEET_PREFIX = "metas_"

# The landing folders, each named after the Bronze table that it feeds.
_SOURCE_NAMES = (
    "metas_municipios",
    "metas_municipios_variaveis",
    "metas_ufs",
    "metas_ufs_variaveis",
    "aeeb_ts_aluno",
    "aeeb_ts_estado",
    "aeeb_ts_item",
    "aeeb_ts_municipio",
    "censo_escola",
    "censo_suplemento_tecnico",
)
SOURCES = {
    name: CsvSource(
        name,
        (
            SPREADSHEET_DIALECT
            if name.startswith(SPREADSHEET_PREFIX)
            else MICRODATA_DIALECT
        ),
        BRONZE_LAYOUTS.get(name),
    )
    for name in _SOURCE_NAMES
}
MANIFEST = tuple(SOURCES.values())


class LoadError(Exception):
    """Raised when a source has no files, an unreadable file, bad records or missing columns."""


class LoadResult(NamedTuple):
    """The outcome of loading one source."""

    table_name: str
    status: str
    n_rows: int | None
    error: str | None


def require_readable(landing: Landing, source: CsvSource) -> None:
    """Raise ``LoadError`` for unreadable source files instead of silently skipping them."""
    if hidden_files := landing.unreadable(source.files):
        raise LoadError(
            f"cannot read files whose name starts with _ or .: {', '.join(hidden_files)}"
        )


def _require_files(delivery: Delivery, source: CsvSource) -> None:
    require_readable(delivery.landing, source)
    if not delivery.has_files(source):
        raise LoadError(f"no file matches {source.files}")


def _validate_and_store(
    records: DataFrame,
    parse: Callable[[DataFrame], DataFrame],
    table_name: str,
    warehouse: Warehouse,
) -> WriteResult:
    """Overwrite a Bronze table, validating records in the same pass as the write."""
    observation = Observation()

    def require_valid_records(n_rows: int) -> None:
        if n_rows and observation.get["n_bad"]:
            raise LoadError(f"bad records: {observation.get['n_bad']} of {n_rows}")

    parsed_df = parse(records.observe(observation, *named(n_bad="count(reason)")))
    return warehouse.replace("bronze", table_name, parsed_df, require_valid_records)


def load_source(
    delivery: Delivery, source: CsvSource, warehouse: Warehouse
) -> WriteResult:
    """Overwrite a source's Bronze table in one pass, applying its declared schema by position."""
    _require_files(delivery, source)
    parse = partial(parse_records, dialect=source.dialect, layout=source.layout)
    return _validate_and_store(delivery.records(source), parse, source.name, warehouse)


def load_by_header(
    delivery: Delivery, source: CsvSource, warehouse: Warehouse
) -> WriteResult:
    """Overwrite a source's Bronze table with the union of its files' named columns, as strings.

    Files may differ in column order and count. Casting is deferred to Silver, which selects
    columns by name and needs to distinguish unparseable keys from empty ones.
    """
    _require_files(delivery, source)
    headers = delivery.header_names().filter(f"table_name = {literal(source.name)}")
    n_files = headers.count()
    columns = (
        headers.selectExpr("posexplode(array_distinct(names)) AS (place, name)")
        .filter("name != ''")
        .groupBy("name")
        .agg(*named(place="min(place)", n_files="count(*)"))
        .orderBy("place", "name")
        .collect()
    )
    common_names = {column.name for column in columns if column.n_files == n_files}
    if missing := [name for name in source.required_names if name not in common_names]:
        raise LoadError(f"a file lacks the columns {', '.join(missing)}")
    names = [column.name for column in columns]
    # Spark is case-insensitive even for accented letters, so names differing only in case collide.
    lower_names = [name.lower() for name in names]
    aliases = [
        f"{name}_{i}" if name.lower() in lower_names[:i] else name
        for i, name in enumerate(names)
    ]
    select_exprs = [
        f"cells[{i}] AS {identifier(alias)}" for i, alias in enumerate(aliases)
    ]
    records = delivery.named_cells(source, names)
    return _validate_and_store(
        records, lambda df: df.selectExpr(*select_exprs), source.name, warehouse
    )


def _normalise_column_names(header: Sequence[str | None]) -> list[str]:
    """Convert header fields to unique lowercase ASCII names, falling back to positional names."""
    names: list[str] = []
    for position, field in enumerate(header):
        ascii_text = (
            unicodedata.normalize("NFKD", field or "")
            .encode("ascii", "ignore")
            .decode()
        )
        name = re.sub(r"\W+", "_", ascii_text).strip("_").lower() or f"field_{position}"
        while name in names:
            name += f"_{position}"
        names.append(name)
    return names


def _infer_layout(source: CsvSource, header: list[Row], profile: list[Row]) -> Layout:
    """Infer lossless types. A declared numeric column stays a string if any value does not fit."""
    errors = [f"{row.n_records} with {row.reason}" for row in profile if row.reason]
    if errors:
        raise LoadError(f"bad records: {', '.join(sorted(errors))}")
    inferred_types = {
        row.column_no: row.inferred_type for row in profile if row.n_values
    }
    if source.layout is None:
        names = _normalise_column_names([row.column_name for row in sorted(header)])
        return {
            name: inferred_types.get(column_no, "string")
            for column_no, name in enumerate(names, 1)
        }
    return {
        name: (
            dtype
            if inferred_types.get(column_no, dtype) in (dtype, "bigint")
            else "string"
        )
        for column_no, (name, dtype) in enumerate(source.layout.items(), 1)
    }


def load_sources(
    landing: Landing, warehouse: Warehouse, sources: Sequence[CsvSource] = MANIFEST
) -> list[LoadResult]:
    """Validate all sources and infer types in one pass, then write the valid ones concurrently."""
    spark = landing.spark
    warehouse.create_layer("bronze")
    delivery = Delivery(landing, sources)
    # Safe to collect: both have one row per column, regardless of the record count.
    headers, profile = run_concurrently(
        spark,
        lambda df: df.collect(),
        [delivery.column_names(), delivery.column_profile()],
    )

    def load(source: CsvSource) -> WriteResult:
        if source.required_names is not None:
            return load_by_header(delivery, source, warehouse)
        _require_files(delivery, source)
        source_profile = [row for row in profile if row.table_name == source.name]
        header = [row for row in headers if row.table_name == source.name]
        layout = _infer_layout(source, header, source_profile)

        def require_matching_row_count(n_rows: int) -> None:
            if n_rows != max((row.n_records for row in source_profile), default=0):
                raise LoadError("the files changed while they were being loaded")

        parsed_df = parse_records(
            delivery.sound_records(source), source.dialect, layout
        )
        return warehouse.replace(
            "bronze", source.name, parsed_df, require_matching_row_count
        )

    def try_load(source: CsvSource) -> LoadResult:
        try:
            write_result = load(source)
        except (LoadError, PySparkException, Py4JJavaError) as error:
            log.warning("could not load %s: %s", source.name, error)
            return LoadResult(source.name, "failed", None, str(error))
        return LoadResult(source.name, "loaded", write_result.n_rows, None)

    return run_concurrently(spark, try_load, sources)


def load_with_declared_schema(
    landing: Landing, source: CsvSource, warehouse: Warehouse
) -> DataFrame:
    """Load a source with its declared schema; return its rows, or an empty DataFrame on failure."""
    try:
        return load_source(Delivery(landing, [source]), source, warehouse).rows
    except LoadError as error:
        log.warning("could not load %s: %s", source.name, error)
        return create_report_df(landing.spark, [], to_ddl(source.layout))


def _load_named_source(
    spark: SparkSession, data_dir: str, source_name: str, warehouse: Warehouse | None
) -> DataFrame:
    landing = open_landing(spark, data_dir)
    return load_with_declared_schema(
        landing, SOURCES[source_name], warehouse or Warehouse.scratch(spark)
    )


def manifest_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the whole delivery into Bronze and report the status of each source."""
    load_results = load_sources(
        open_landing(spark, data_dir), warehouse or Warehouse.scratch(spark)
    )
    schema = "table_name string, status string, n_rows bigint, error string"
    return create_report_df(spark, load_results, schema)


def csv_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Refresh only the Bronze census table, in one pass, using its declared schema.

    Values that cannot be cast become null. Returns an empty DataFrame if the load fails.
    """
    return _load_named_source(spark, data_dir, "censo_escola", warehouse)


def csv_untyped(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Refresh only the Bronze municipal sheet, keeping every value as a raw string.

    Decimal commas, padding and leading zeros are handled in Silver. Returns an empty DataFrame if
    the load fails.
    """
    return _load_named_source(spark, data_dir, "metas_municipios", warehouse)
