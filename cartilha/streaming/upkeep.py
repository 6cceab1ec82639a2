"""Bronze event table maintenance: replay of repaired messages and compaction by day."""

from pyspark.sql import DataFrame, SparkSession

from cartilha.functions.parsing import utc_date
from cartilha.functions.sql import named
from cartilha.operators.grouping import first_per_group
from cartilha.operators.joins import null_safe_isin, lookup_join
from cartilha.sources.queue import Queue
from cartilha.sources.scratch import checkpoint_reliably
from cartilha.sources.warehouse import Warehouse
from cartilha.streaming.consumer import EVENTS_TABLE, QUARANTINE_TABLE, consume
from cartilha.streaming.events import EVENT_COLUMNS, parse_messages

REPAIRED_EVENTS_TABLE = ("bronze", "eventos_reparados")
# Split a daily partition only if each file reaches this size, estimated from the input file sizes.
TARGET_FILE_BYTES = 256 * 1024 * 1024
_REPLAY = "replay"


def repair_quarantined_events(quarantine: DataFrame) -> DataFrame:
    """Return one event per message that parses as Latin-1, with decimal commas, or with both.

    ``repair`` lists the rules applied. The payload is decoded but keeps its decimal commas.
    """
    is_latin1 = "NOT is_valid_utf8(string(unhex(payload_hex)))"
    payload_expr = f"if({is_latin1}, decode(unhex(payload_hex), 'ISO-8859-1'), string(unhex(payload_hex)))"
    messages = first_per_group(quarantine, ["message_id"], ["payload_hex"]).select(
        "message_id", *named(latin1=is_latin1, payload=payload_expr)
    )
    decoded = parse_messages(messages).selectExpr(
        "message_id",
        "payload_json AS payload",
        "concat_ws('+', if(latin1, 'latin1', NULL), nvl2(reason, 'decimal_comma', NULL)) AS repair",
    )
    repaired = parse_messages(decoded, decimal_comma=True).filter("reason IS NULL")
    return repaired.selectExpr("*", "current_timestamp() AS ingest_ts").select(
        *EVENT_COLUMNS, "repair"
    )


def replay(warehouse: Warehouse) -> int:
    """Append repairable messages not yet replayed to the event table, and return their count.

    They are first staged as a numbered batch in the repairs table, then appended under the same
    batch ID. A failure at any point therefore neither duplicates nor loses a message.
    """
    quarantined = warehouse.read(*QUARANTINE_TABLE)
    warehouse.append_only(
        *REPAIRED_EVENTS_TABLE, repair_quarantined_events(quarantined).schema
    )
    new_repairs = checkpoint_reliably(
        repair_quarantined_events(
            lookup_join(
                quarantined,
                warehouse.read(*REPAIRED_EVENTS_TABLE),
                ["message_id"],
                "left_anti",
            )
        )
    )
    n_new = new_repairs.count()
    if n_new:
        warehouse.append_batch(
            *REPAIRED_EVENTS_TABLE,
            new_repairs,
            len(warehouse.fresh_batches(*REPAIRED_EVENTS_TABLE, None)),
        )
    for batch_id, batch in enumerate(
        warehouse.fresh_batches(*REPAIRED_EVENTS_TABLE, None)
    ):
        if not warehouse.has_batch(*EVENTS_TABLE, batch_id, _REPLAY):
            batch_df = warehouse.spark.read.parquet(batch.path).drop("repair")
            warehouse.append_batch(*EVENTS_TABLE, batch_df, batch_id, _REPLAY)
    return n_new


def compact_events(warehouse: Warehouse, file_bytes: int = TARGET_FILE_BYTES) -> None:
    """Compact newly appended batches, partitioning by ``event_day``, the event's UTC date.

    Only partitions with new rows are rewritten. One atomic commit publishes them and records the
    last compacted batch, so a failure cannot lose or duplicate rows. The consumer is unaffected.
    """
    version = warehouse.version(*EVENTS_TABLE)
    batches = warehouse.fresh_batches(*EVENTS_TABLE, version)
    if version and not batches:
        return
    reader = warehouse.spark.read.schema(warehouse.read(*EVENTS_TABLE).schema)
    metadata_exprs = "_metadata.file_path AS file", "_metadata.file_size AS file_size"
    events = reader.parquet(*(batch.path for batch in batches))
    events = events.selectExpr(
        "*", f"{utc_date('event_ts')} AS event_day", *metadata_exprs
    )
    if version:
        # Safe to collect: there is one partition per day, so the partition count bounds the result.
        days = [
            day
            for (day,) in events.selectExpr("unix_date(event_day)").distinct().collect()
        ]
        existing = warehouse.scan(*EVENTS_TABLE, version).filter(
            null_safe_isin("unix_date(event_day)", days)
        )
        events = events.unionByName(existing.selectExpr("*", *metadata_exprs))
    size_expr = "count * file_size / sum(count) OVER (PARTITION BY file) AS n_bytes"
    sizes = (
        events.groupBy("file", "file_size", "event_day")
        .count()
        .selectExpr("event_day", size_expr)
    )
    file_counts = sizes.groupBy("event_day").agg(
        *named(n_files=f"greatest(floor(sum(n_bytes) / {file_bytes}), 1)")
    )
    bucketed = lookup_join(
        events, checkpoint_reliably(file_counts), ["event_day"], nulls_match=True
    ).selectExpr(
        *EVENT_COLUMNS, "event_day", "pmod(xxhash64(message_id, file), n_files) AS part"
    )
    latest_batches = {batch.name.partition("-")[0]: batch.name for batch in batches}
    warehouse.replace(
        *EVENTS_TABLE,
        bucketed.repartition("event_day", "part").drop("part"),
        inputs=(version.inputs if version else {}) | latest_batches,
        partition_by=["event_day"],
        keep_other_partitions=True,
    )


def read_compacted_events(warehouse: Warehouse) -> DataFrame:
    """Read the compacted events, including ``event_day``. Filtering on it prunes partitions."""
    return warehouse.scan(*EVENTS_TABLE, warehouse.version(*EVENTS_TABLE))


def summarize_daily_partitions(warehouse: Warehouse) -> DataFrame:
    """Return row and message counts, payload size, time range and file stats per compacted day."""
    events = read_compacted_events(warehouse)
    event_stats = events.groupBy("event_day").agg(
        *named(
            n_rows="count(*)",
            n_messages="count(DISTINCT message_id)",
            payload_bytes="sum(octet_length(payload_json))",
            first_ts="min(event_ts)",
            last_ts="max(event_ts)",
        )
    )
    files = events.select(
        "event_day", "_metadata.file_path", "_metadata.file_size"
    ).distinct()
    file_stats = files.groupBy("event_day").agg(
        *named(n_files="count(*)", stored_bytes="sum(file_size)")
    )
    return lookup_join(event_stats, file_stats, ["event_day"], nulls_match=True)


def quarantine_replay(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Drain the queue, replay repairable messages, and return all events with their ``repair``."""
    warehouse = warehouse or Warehouse.scratch(spark)
    consume(Queue.of(spark, data_dir).stream(), warehouse)
    replay(warehouse)
    repairs = warehouse.read(*REPAIRED_EVENTS_TABLE).select("message_id", "repair")
    return lookup_join(warehouse.read(*EVENTS_TABLE), repairs, ["message_id"])
