"""Incrementally load landed CSV files into an append-only Bronze history table, once per file."""

from urllib.parse import unquote

from pyspark.sql import DataFrame

from cartilha.operators.joins import lookup_join
from cartilha.plans.ingest.manifest import SOURCES, require_readable
from cartilha.sources.delivery import CsvSource, Delivery, parse_records
from cartilha.sources.files import file_stream
from cartilha.sources.landing import Folder, path_matches
from cartilha.sources.warehouse import Warehouse
from cartilha.streaming import sinks

STUDENT_SOURCE = SOURCES["aeeb_ts_aluno"]
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def append_landed_files(
    landing_dir: str,
    warehouse: Warehouse,
    source: CsvSource = STUDENT_SOURCE,
    max_files: int | None = None,
    original_names: DataFrame | None = None,
) -> DataFrame:
    """Append the source's unprocessed files and return the full history table.

    The stream only discovers files; each is then parsed and written in a single pass. Records
    include their file name and ingestion time. For files that land under generated names,
    ``original_names`` maps each ``file_path`` to its ``sent_name``. Malformed records are skipped
    without failing the rest of the file. If Spark cannot read a file because of its name, an error
    is raised after the other files are loaded.
    """
    spark = warehouse.spark
    table = ("bronze", f"{source.name}_historico")
    landing = Folder(spark, landing_dir)

    def parse_with_lineage(records: DataFrame) -> DataFrame:
        name_expr = "substring_index(file_path, '/', -1)"
        if original_names is not None:
            records = lookup_join(records, original_names, ["file_path"])
            name_expr = f"nvl(sent_name, {name_expr})"
        lineage_exprs = f"{name_expr} AS file_name", "current_timestamp() AS ingest_ts"
        return parse_records(records, source.dialect, source.layout, *lineage_exprs)

    def load_batch(files: DataFrame, batch_id: int) -> None:
        # Safe to collect: the stream already holds at least this many paths for the batch.
        if paths := [unquote(file.uri) for file in files.collect()]:
            records = Delivery(Folder(spark, landing_dir, paths), [source]).records()
            warehouse.append_batch(
                *table, parse_with_lineage(records.filter("reason IS NULL")), batch_id
            )

    warehouse.append_only(
        *table,
        parse_with_lineage(spark.sql("SELECT '' AS file_path, '' AS text")).schema,
    )
    if (source_dir := landing.location / source.name).exists():
        discovered_files = file_stream(spark, max_files).load(
            source_dir.path, "binaryFile", _BINARY_FILE_SCHEMA
        )
        files = discovered_files.selectExpr(
            "_metadata.file_path AS uri", f"{landing.relative_path()} AS file_path"
        )
        sinks.for_each_batch(
            files.filter(path_matches(source.files)), warehouse, *table, load_batch
        )
    require_readable(landing, source)
    return warehouse.read(*table)
