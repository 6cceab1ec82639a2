"""Silver and Gold tables maintained incrementally from the update event stream.

Results are independent of arrival order and batch size, and batch writes are idempotent. Upserted
tables are bucketed by municipality, and each batch rewrites only the affected buckets.
"""

from collections.abc import Mapping
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from cartilha.functions.metrics import difference, reached
from cartilha.functions.sql import all_not_null, literal, named
from cartilha.operators.grouping import first_per_group, union_by_name
from cartilha.operators.joins import skew_aware_left_join, lookup_join
from cartilha.plans.layers.census import aggregate_school_context
from cartilha.plans.layers.gold import get_municipal_table
from cartilha.plans.layers.silver import get_silver_table
from cartilha.sources.buckets import BucketedTable
from cartilha.sources.lineage import CURRENT, get_freshness, get_table_versions
from cartilha.sources.queue import Queue
from cartilha.sources.scratch import checkpoint_reliably, scratch_folder, written
from cartilha.sources.warehouse import Warehouse
from cartilha.streaming import sinks
from cartilha.streaming.events import (
    FIELDS,
    INDICATOR_UPDATE,
    TARGET_UPDATE,
    get_accepted_events,
)

UNIQUE_EVENTS_TABLE = ("silver", "eventos")
LATEST_EVENTS_TABLE = ("silver", "eventos_recentes")
ENRICHED_EVENTS_TABLE = ("silver", "eventos_com_contexto")
CURRENT_INDICATORS_TABLE = ("gold", "indicador_municipio_atual")
_APPLIED_UPDATES_TABLE = ("silver", "atualizacoes_aplicadas")
_BATCH_INDICATORS_TABLE = "gold.indicador_municipio"

EVENT_CONTEXT_COLUMNS = (
    "qtd_escolas",
    "total_mat_1_2_ano",
    "pct_escolas_com_internet",
    "pct_escolas_com_biblioteca",
)
NEWEST_FIRST = ["event_ts DESC", "publish_ts DESC", "message_id DESC"]
_ENRICHED_COLUMNS = [
    "message_id",
    "event_type",
    "event_ts",
    "co_municipio",
    "pc_alfabetizado",
    "meta_2025",
]
_UPDATE_KEY = ["co_municipio", "event_type"]
_UPDATE_COLUMNS = [
    *_UPDATE_KEY,
    "event_id",
    "event_ts",
    "pc_alfabetizado",
    "meta_2025",
    "gap_meta_2025",
    "fonte",
    "message_id",
    "publish_ts",
]
# Maps each updatable Gold column to its source event type and field.
_UPDATE_SOURCE_BY_COLUMN = {
    "pc_alfabetizado_aeeb_2025": (INDICATOR_UPDATE, "pc_alfabetizado"),
    "pc_alfabetizado_metas_2025": (TARGET_UPDATE, "pc_alfabetizado"),
    "meta_2025": (TARGET_UPDATE, "meta_2025"),
}


def append_deduplicated_events(messages: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append the first occurrence of each event, deduplicating on all event fields.

    Retries can arrive arbitrarily late, so state never expires and is kept on disk. An aggregation
    is used because ``dropDuplicates`` would shuffle all copies to one task without pre-aggregation.
    """
    # In a stream, current_timestamp() is the batch timestamp, even on replay. Each batch emits the
    # events it saw, so an event is new if it was first seen at that batch's timestamp.
    batch_ts_bounds = named(first_batch="min(batch_ts)", last_batch="max(batch_ts)")
    new_events = (
        get_accepted_events(messages)
        .selectExpr(*FIELDS, "current_timestamp() AS batch_ts")
        .groupBy(*FIELDS)
        .agg(*batch_ts_bounds)
        .filter("first_batch = last_batch")
        .select(*FIELDS)
    )
    warehouse.append_only(*UNIQUE_EVENTS_TABLE, new_events.schema)
    write_batch = partial(warehouse.append_batch, *UNIQUE_EVENTS_TABLE)
    sinks.for_each_batch(
        new_events, warehouse, *UNIQUE_EVENTS_TABLE, write_batch, "update"
    )
    return warehouse.read(*UNIQUE_EVENTS_TABLE)


def _extract_updates(messages: DataFrame) -> DataFrame:
    valid_events = get_accepted_events(messages).filter(
        all_not_null(*_UPDATE_KEY, "event_ts")
    )
    return valid_events.selectExpr(*_UPDATE_COLUMNS)


def _upsert_latest(updates: DataFrame, table: BucketedTable) -> list[int] | None:
    """Upsert updates, keeping the latest record per key, and return the affected buckets."""
    latest = first_per_group(updates, _UPDATE_KEY, NEWEST_FIRST)
    if table.is_bucketed():
        latest = checkpoint_reliably(latest)
    buckets = table.touched_by(latest)
    if (existing := table.find(buckets)) is not None:
        latest = first_per_group(
            union_by_name([existing, latest]), _UPDATE_KEY, NEWEST_FIRST
        )
    table.replace(latest, buckets)
    return buckets


def upsert_latest_events(messages: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert each batch into a table of the latest event per municipality and event type."""
    updates = _extract_updates(messages)
    table = BucketedTable(warehouse, *LATEST_EVENTS_TABLE, "co_municipio")

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        _upsert_latest(batch_df, table)

    sinks.for_each_batch(updates, warehouse, *LATEST_EVENTS_TABLE, upsert_batch)
    return (table.find() or sinks.empty_like(updates)).drop("publish_ts")


def apply_updates(municipalities: DataFrame, latest_events: DataFrame) -> DataFrame:
    """Apply the latest event values to Gold rows and recompute the target gap and status.

    Missing events and null values fall back to the batch value. The sender's gap is ignored.
    """
    update_exprs = {
        f"sent_{column}": f"max({field}) FILTER (WHERE event_type = {literal(event_type)})"
        for column, (event_type, field) in _UPDATE_SOURCE_BY_COLUMN.items()
    }
    updates = latest_events.groupBy("co_municipio").agg(
        *named(**update_exprs, updated_ts="max(event_ts)")
    )
    merged = lookup_join(municipalities, updates, ["co_municipio"]).selectExpr(
        "co_uf",
        "co_municipio",
        *(
            f"coalesce(sent_{column}, {column}) AS {column}"
            for column in _UPDATE_SOURCE_BY_COLUMN
        ),
        "updated_ts",
    )
    return merged.selectExpr(
        "* EXCEPT (updated_ts)",
        f"{difference('pc_alfabetizado_metas_2025', 'meta_2025')} AS gap_meta_2025",
        f"{reached('pc_alfabetizado_metas_2025', 'meta_2025')} AS atingiu_meta_2025",
        "updated_ts",
    )


def refresh_current_indicators(
    messages: DataFrame,
    municipalities: DataFrame,
    warehouse: Warehouse,
    input_versions: Mapping[str, str | None] | None = None,
) -> DataFrame:
    """Maintain a separate table of the batch indicators with the latest events applied.

    ``input_versions`` identifies the batch indicators' version. If it is unchanged, only buckets
    with new events are rewritten. If it changed or is omitted, the run starts with a full refresh.
    """
    event_types = f"{literal(INDICATOR_UPDATE)}, {literal(TARGET_UPDATE)}"
    updates = _extract_updates(messages).filter(f"event_type IN ({event_types})")
    base_df = municipalities.select("co_uf", "co_municipio", *_UPDATE_SOURCE_BY_COLUMN)
    applied_table = BucketedTable(warehouse, *_APPLIED_UPDATES_TABLE, "co_municipio")
    current_table = BucketedTable(
        warehouse, *CURRENT_INDICATORS_TABLE, "co_municipio", applied_table.n_buckets
    )
    inputs = dict(input_versions or {"run": uuid4().hex})

    def refresh_buckets(buckets: list[int] | None) -> None:
        if (
            not current_table.is_bucketed()
            or warehouse.version(*CURRENT_INDICATORS_TABLE).inputs != inputs
        ):
            buckets = None
        latest_events = applied_table.find(buckets) or sinks.empty_like(updates)
        current_table.replace(
            apply_updates(current_table.within(base_df, buckets), latest_events),
            buckets,
            inputs,
        )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        refresh_buckets(_upsert_latest(batch_df, applied_table))

    if not sinks.for_each_batch(
        updates, warehouse, *CURRENT_INDICATORS_TABLE, upsert_batch
    ):
        # No new events, but the batch table may have been rebuilt since the last run.
        refresh_buckets([])
    return current_table.find()


def with_school_context(events: DataFrame, context: DataFrame) -> DataFrame:
    """Enrich each event with its target status and its municipality's row from ``context``.

    Context rows for hot join keys are broadcast to avoid shuffling those municipalities' events.
    """
    return skew_aware_left_join(events, context, "co_municipio").selectExpr(
        *_ENRICHED_COLUMNS,
        f"{reached('pc_alfabetizado', 'meta_2025')} AS atingiu_meta_2025",
        "qtd_escolas IS NOT NULL AS has_context",
        *EVENT_CONTEXT_COLUMNS,
    )


def append_enriched_events(
    messages: DataFrame, schools: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Append each accepted delivery with its school context, which is aggregated once per run."""
    context = written(
        aggregate_school_context(schools, "co_municipio", EVENT_CONTEXT_COLUMNS),
        scratch_folder(schools.sparkSession, "context"),
    )
    events = get_accepted_events(messages).select(*_ENRICHED_COLUMNS)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Hot key detection also scans the batch, so cache it to avoid parsing payloads twice.
        batch_df.persist()
        try:
            warehouse.append_batch(
                *ENRICHED_EVENTS_TABLE, with_school_context(batch_df, context), batch_id
            )
        finally:
            batch_df.unpersist()

    schema = with_school_context(sinks.empty_like(events), context.limit(0)).schema
    warehouse.append_only(*ENRICHED_EVENTS_TABLE, schema)
    sinks.for_each_batch(events, warehouse, *ENRICHED_EVENTS_TABLE, write_batch)
    return warehouse.read(*ENRICHED_EVENTS_TABLE)


def stream_dedup(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream the queue into a Silver table, deduplicating redeliveries and retries."""
    messages = Queue.of(spark, data_dir).stream()
    return append_deduplicated_events(messages, warehouse or Warehouse.scratch(spark))


def stream_latest_upsert(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream the queue into a table of the latest event per municipality and event type."""
    messages = Queue.of(spark, data_dir).stream()
    return upsert_latest_events(messages, warehouse or Warehouse.scratch(spark))


def stream_indicator_refresh(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Update the indicators from the queue without waiting for the next batch refresh."""
    messages = Queue.of(spark, data_dir).stream()
    source = Warehouse(spark, data_dir)
    is_current = get_freshness(source, _BATCH_INDICATORS_TABLE) == CURRENT
    input_versions = (
        get_table_versions(source, {_BATCH_INDICATORS_TABLE}) if is_current else None
    )
    warehouse = warehouse or Warehouse.scratch(spark)
    return refresh_current_indicators(
        messages, get_municipal_table(spark, data_dir), warehouse, input_versions
    )


def stream_enrich(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream the queue into a table of events enriched with target status and school context."""
    schools = get_silver_table(spark, data_dir, "censo_escola")
    messages = Queue.of(spark, data_dir).stream()
    return append_enriched_events(
        messages, schools, warehouse or Warehouse.scratch(spark)
    )
