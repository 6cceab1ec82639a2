"""Queue consumer that writes each delivery exactly once, to the Bronze event or quarantine table.

Bronze is a raw log: a message delivered twice produces two rows, and late events are kept.
"""

import logging
import time
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cartilha.functions.sql import named
from cartilha.operators.grouping import union_by_name
from cartilha.sources.queue import Queue
from cartilha.sources.tables import create_report_df
from cartilha.sources.warehouse import Warehouse
from cartilha.streaming import sinks
from cartilha.streaming.events import event_rows, parse_messages, quarantine_rows

log = logging.getLogger(__name__)

EVENTS_TABLE = ("bronze", "eventos_streaming")
QUARANTINE_TABLE = ("bronze", "eventos_quarentena")
MAX_FILES = 50
WAIT_SECONDS = 30
_RETRY_SECONDS = 2
_ROW_BUILDERS = {EVENTS_TABLE: event_rows, QUARANTINE_TABLE: quarantine_rows}


class ConsumerRunStats(NamedTuple):
    """Metrics for a single consumer run."""

    n_read: int
    n_appended: int
    n_rejected: int
    n_table_rows: int
    n_batches: int
    largest_batch: int


def consume(
    messages: DataFrame, warehouse: Warehouse, wait_seconds: float = 0
) -> ConsumerRunStats:
    """Ingest all available messages and stop. If there are none, poll for up to ``wait_seconds``.

    Each batch is parsed once and committed only after it is written to both tables. If a batch is
    replayed after a crash, any table that already contains it skips the write.
    """
    parsed = parse_messages(messages)
    for table, build_rows in _ROW_BUILDERS.items():
        warehouse.append_only(*table, build_rows(parsed).schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> list[int]:
        batch_df.persist()
        try:
            return [
                warehouse.append_batch(*table, build_rows(batch_df), batch_id)
                for table, build_rows in _ROW_BUILDERS.items()
            ]
        finally:
            batch_df.unpersist()

    deadline = time.monotonic() + wait_seconds
    while True:
        batch_counts = sinks.for_each_batch(
            parsed, warehouse, *EVENTS_TABLE, write_batch
        )
        time_left = deadline - time.monotonic()
        if batch_counts or time_left <= 0:
            break
        time.sleep(min(_RETRY_SECONDS, time_left))

    batch_sizes = [sum(counts) for counts in batch_counts if any(counts)]
    n_appended = sum(n_events for n_events, _ in batch_counts)
    stats = ConsumerRunStats(
        n_read=sum(batch_sizes),
        n_appended=n_appended,
        n_rejected=sum(batch_sizes) - n_appended,
        n_table_rows=warehouse.read(*EVENTS_TABLE).count(),
        n_batches=len(batch_sizes),
        largest_batch=max(batch_sizes, default=0),
    )
    log.info("%s", stats)
    return stats


def count_deliveries_by_message(warehouse: Warehouse) -> DataFrame:
    """Count each message's deliveries in the event and quarantine tables."""
    stored = warehouse.read(*EVENTS_TABLE).selectExpr("message_id", "true AS stored")
    quarantined = warehouse.read(*QUARANTINE_TABLE).selectExpr(
        "message_id", "false AS stored"
    )
    counts = named(n_stored="count_if(stored)", n_quarantined="count_if(NOT stored)")
    return union_by_name([stored, quarantined]).groupBy("message_id").agg(*counts)


def stream_append(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Drain the queue into Bronze and return the event table, including raw payloads."""
    warehouse = warehouse or Warehouse.scratch(spark)
    consume(Queue.of(spark, data_dir).stream(), warehouse)
    return warehouse.read(*EVENTS_TABLE)


def stream_bounded_read(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    max_files: int = MAX_FILES,
    wait_seconds: float = WAIT_SECONDS,
) -> DataFrame:
    """Drain the queue in batches of at most ``max_files`` files and return the run metrics."""
    messages = Queue.of(spark, data_dir).stream(max_files)
    stats = consume(messages, warehouse or Warehouse.scratch(spark), wait_seconds)
    return create_report_df(
        spark, [stats], ", ".join(f"{metric} bigint" for metric in stats._fields)
    )


def events_quarantine(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Drain the queue and return the quarantined deliveries with their rejection reasons."""
    warehouse = warehouse or Warehouse.scratch(spark)
    consume(Queue.of(spark, data_dir).stream(), warehouse)
    return warehouse.read(*QUARANTINE_TABLE)
