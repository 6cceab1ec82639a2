"""Streaming sinks for warehouse tables.

Every query uses the available-now trigger: it processes the backlog in bounded micro-batches and
stops. Its checkpoint is stored in the warehouse next to the table, so the next run resumes from it.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cartilha.sources.warehouse import Warehouse

Result = TypeVar("Result")

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_CONF = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# A query copies the session config on startup, so queries must start one at a time.
_QUERY_START_LOCK = Lock()


def _create_available_now_writer(
    df: DataFrame, warehouse: Warehouse, layer: str, table: str
) -> DataStreamWriter:
    checkpoint_dir = warehouse.progress_folder(layer, table)
    return df.writeStream.trigger(availableNow=True).option(
        "checkpointLocation", checkpoint_dir
    )


def _await_and_stop(query: StreamingQuery) -> None:
    try:
        query.awaitTermination()
    finally:
        query.stop()


def for_each_batch(
    df: DataFrame,
    warehouse: Warehouse,
    layer: str,
    table: str,
    process_batch: Callable[[DataFrame, int], Result],
    output_mode: str = "append",
) -> list[Result]:
    """Process each available micro-batch and return the results. A crash can replay a batch."""
    results: list[Result] = []
    writer = _create_available_now_writer(df, warehouse, layer, table).outputMode(
        output_mode
    )
    with _QUERY_START_LOCK, _use_rocksdb_state_store(df.sparkSession):
        query = writer.foreachBatch(
            lambda *args: results.append(process_batch(*args))
        ).start()
    _await_and_stop(query)
    return results


def write_streaming_aggregate(
    aggregate_df: DataFrame, warehouse: Warehouse, layer: str, table: str
) -> DataFrame:
    """Overwrite a table with a streaming aggregate on each micro-batch, and return the table.

    There is no watermark, so late rows are never dropped. The state holds one row per group.
    """

    def overwrite_table(batch_df: DataFrame, _: int) -> None:
        warehouse.replace(layer, table, batch_df)

    for_each_batch(aggregate_df, warehouse, layer, table, overwrite_table, "complete")
    return warehouse.find(layer, table) or empty_like(aggregate_df)


def empty_like(df: DataFrame) -> DataFrame:
    """Return an empty batch DataFrame with the columns and types of a streaming DataFrame."""
    return df.sparkSession.range(0).selectExpr(
        *(f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in df.dtypes)
    )


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily use RocksDB to keep query state off-heap, unless a provider is already set."""
    provider = spark.conf.get(_STATE_STORE_PROVIDER_KEY, None)
    unset_keys = (
        []
        if provider
        else [key for key in _ROCKSDB_CONF if spark.conf.get(key, None) is None]
    )
    for key in unset_keys:
        spark.conf.set(key, _ROCKSDB_CONF[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
