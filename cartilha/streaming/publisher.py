"""Event producer: convert Gold municipal rows to update events and publish them to a queue."""

import logging

from pyspark.sql import DataFrame, SparkSession

from cartilha.functions.sql import explode_structs, literal, named_struct
from cartilha.operators.sampling import sample_rows
from cartilha.plans.layers.gold import get_municipal_table
from cartilha.sources.layouts import to_ddl
from cartilha.sources.queue import Queue
from cartilha.sources.scratch import scratch_folder
from cartilha.sources.warehouse import Warehouse
from cartilha.streaming.consumer import EVENTS_TABLE, consume
from cartilha.streaming.events import (
    DEFAULT_SENDER,
    FIELDS,
    INDICATOR_UPDATE,
    TARGET_UPDATE,
)

log = logging.getLogger(__name__)

SEED = 42
# The Gold column that supplies the result value for each event type.
RESULT_COLUMN_BY_EVENT_TYPE = {
    INDICATOR_UPDATE: "pc_alfabetizado_aeeb_2025",
    TARGET_UPDATE: "pc_alfabetizado_metas_2025",
}
_LOCATION_COLUMNS = ["co_municipio", "sg_uf", "no_municipio"]
_TARGET_COLUMNS = ["meta_2025", "gap_meta_2025"]
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
}


def select_assessed_municipalities(municipalities: DataFrame) -> DataFrame:
    """Filter to municipalities with an assessment result and select the columns used in events."""
    assessed = municipalities.filter(
        f"{RESULT_COLUMN_BY_EVENT_TYPE[INDICATOR_UPDATE]} IS NOT NULL"
    )
    return assessed.select(
        *_LOCATION_COLUMNS, *RESULT_COLUMN_BY_EVENT_TYPE.values(), *_TARGET_COLUMNS
    )


def to_events(df: DataFrame, sender: str = DEFAULT_SENDER) -> DataFrame:
    """Explode each row into an indicator update and a target update, each with a unique ID."""
    updates = [
        named_struct(event_type=literal(t), pc_alfabetizado=c)
        for t, c in RESULT_COLUMN_BY_EVENT_TYPE.items()
    ]
    return df.select("*", explode_structs(updates)).selectExpr(
        "uuid() AS event_id",
        "event_type",
        "current_timestamp() AS event_ts",
        *_LOCATION_COLUMNS,
        f"{literal(sender)} AS fonte",
        "pc_alfabetizado",
        *_TARGET_COLUMNS,
    )


def publish(events: DataFrame, queue: Queue) -> int:
    """Publish events as JSON messages with routing attributes; fail unless all are stored."""
    options = ", ".join(
        literal(part) for option in _JSON_OPTIONS.items() for part in option
    )
    attributes = named_struct(
        event_type="event_type", sg_uf="coalesce(sg_uf, '')", fonte="fonte"
    )
    messages = events.selectExpr(
        "uuid() AS message_id",
        "current_timestamp() AS publish_ts",
        f"binary(to_json(struct({', '.join(FIELDS)}), map({options}))) AS payload",
        f"{attributes} AS attrs",
    )
    n_published = queue.publish(messages)
    log.info("published all %d events offered to %s", n_published, queue.location.path)
    return n_published


def _publish_gold(spark: SparkSession, data_dir: str, queue: Queue | None) -> Queue:
    queue = queue or Queue(spark, scratch_folder(spark, "queue").path)
    publish(rows_to_events(spark, data_dir), queue)
    return queue


def sample_n(
    spark: SparkSession, data_dir: str, n: int = 15, seed: int = SEED
) -> DataFrame:
    """Randomly sample assessed municipalities for spot checks or a test run of the event feed."""
    return sample_rows(
        select_assessed_municipalities(get_municipal_table(spark, data_dir)), n, seed
    )


def rows_to_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build two events for each assessed Gold municipality, one per result source."""
    return to_events(
        select_assessed_municipalities(get_municipal_table(spark, data_dir))
    )


def events_publish(
    spark: SparkSession, data_dir: str, queue: Queue | None = None
) -> DataFrame:
    """Publish the Gold indicators to a queue and return the messages as a consumer reads them."""
    payload_columns = [
        "co_municipio",
        "no_municipio",
        "pc_alfabetizado",
        *_TARGET_COLUMNS,
    ]
    schema = literal(to_ddl({key: FIELDS[key] for key in payload_columns}))
    messages = _publish_gold(spark, data_dir, queue).read()
    decoded = messages.selectExpr("message_id", "string(payload) AS payload", "attrs")
    return decoded.selectExpr("*", f"from_json(payload, {schema}) AS event").selectExpr(
        "message_id",
        "payload",
        *(f"attrs.{name} AS attr_{name}" for name in ("event_type", "sg_uf", "fonte")),
        "event.*",
        "array_size(json_object_keys(payload)) AS n_keys",
    )


def events_round_trip(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    queue: Queue | None = None,
) -> DataFrame:
    """Publish and consume the Gold events as an end-to-end check, and return the event table."""
    warehouse = warehouse or Warehouse.scratch(spark)
    queue = queue or Queue.of(spark, warehouse.root.path)
    consume(_publish_gold(spark, data_dir, queue).stream(), warehouse)
    return warehouse.read(*EVENTS_TABLE)
