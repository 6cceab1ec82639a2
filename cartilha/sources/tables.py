"""Read Bronze tables from a data directory.

A data directory is either a warehouse root or a plain directory of ``NAME.parquet`` extracts.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartilha.operators.conform import Field, conform_schema
from cartilha.sources import layouts
from cartilha.sources.warehouse import Warehouse


def read_bronze_table(
    spark: SparkSession, data_dir: str, table: str, declared: bool = True
) -> DataFrame:
    """Read a Bronze table. Extracts use their declared schema unless ``declared`` is false."""
    warehouse_df = Warehouse(spark, data_dir).find("bronze", table)
    if warehouse_df is not None:
        return warehouse_df
    reader = (
        spark.read.schema(layouts.to_ddl(layouts.BRONZE_LAYOUTS[table]))
        if declared
        else spark.read
    )
    return reader.parquet(f"{data_dir}/{table}.parquet")


def cast_to_declared_types(df: DataFrame, table: str) -> DataFrame:
    """Cast Bronze columns to their declared types, including any that were loaded as strings."""
    column_types = layouts.BRONZE_LAYOUTS[table]
    if dict(df.dtypes) == column_types:
        return df
    return conform_schema(
        df, [Field(column, column, dtype) for column, dtype in column_types.items()]
    )


def read_typed_bronze_table(
    spark: SparkSession, data_dir: str, table: str
) -> DataFrame:
    """Read a Bronze table and cast its columns to their declared types."""
    return cast_to_declared_types(read_bronze_table(spark, data_dir, table), table)


def create_report_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame of run metrics, using Arrow to avoid launching Spark tasks."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
