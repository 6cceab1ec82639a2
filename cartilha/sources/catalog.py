"""Register Parquet folders as external tables in the Spark catalog. Only metadata is changed."""

from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from cartilha.functions.sql import identifier, literal


def get_external_location(spark: SparkSession, name: str) -> str | None:
    """Return the location of an external table, or None for a managed table or a view."""
    metadata = {
        row[0]: row[1] for row in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    }
    return metadata["Location"] if metadata.get("Type") == "EXTERNAL" else None


def _create_external_table(
    spark: SparkSession, name: str, schema: StructType, clause: str, location: str
) -> None:
    columns = ", ".join(
        f"{identifier(f.name)} {f.dataType.simpleString()}" for f in schema
    )
    if spark.catalog.tableExists(name):
        spark.sql(f"DROP TABLE {name}")
    spark.sql(
        f"CREATE TABLE {name} ({columns}) USING parquet {clause} LOCATION {literal(location)}"
    )


def point(spark: SparkSession, name: str, schema: StructType, location: str) -> None:
    """Create or update an external table to read all files under ``location``."""
    if spark.catalog.tableExists(name):
        existing_columns = [
            row[:2] for row in spark.sql(f"DESCRIBE TABLE {name}").collect()
        ]
        if existing_columns == [(f.name, f.dataType.simpleString()) for f in schema]:
            spark.sql(f"ALTER TABLE {name} SET LOCATION {literal(location)}")
            return
    _create_external_table(
        spark, name, schema, "OPTIONS (recursiveFileLookup true)", location
    )


def set_partition_locations(
    spark: SparkSession,
    name: str,
    schema: StructType,
    location: str,
    partition_by: Sequence[str],
    partition_locations: Mapping[str, str],
) -> None:
    """Recreate the table and add each partition (e.g. ``year=2025/state=11``) at its location."""

    def build_partition_clause(partition: str) -> str:
        pairs = (map(unquote, segment.split("=")) for segment in partition.split("/"))
        spec = ", ".join(
            f"{identifier(column)} = {literal(value)}" for column, value in pairs
        )
        spec = spec.replace("'__HIVE_DEFAULT_PARTITION__'", "NULL")
        return f"PARTITION ({spec}) LOCATION {literal(partition_locations[partition])}"

    columns = ", ".join(map(identifier, partition_by))
    _create_external_table(spark, name, schema, f"PARTITIONED BY ({columns})", location)
    if partition_locations:
        spark.sql(
            f"ALTER TABLE {name} ADD {' '.join(map(build_partition_clause, partition_locations))}"
        )
