"""Update event schema and the parser shared by batch and streaming jobs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cartilha.functions import json_text
from cartilha.functions.parsing import to_double, to_integer, to_timestamp
from cartilha.functions.sql import literal
from cartilha.operators.planning import with_column_evaluated_once
from cartilha.sources.queue import Queue

# Event types (new assessment result, new target) and the default sender.
INDICATOR_UPDATE = "atualizacao_indicador"
TARGET_UPDATE = "atualizacao_meta"
DEFAULT_SENDER = "simulador_streaming"

FIELDS = {
    "event_id": "string",
    "event_type": "string",
    "event_ts": "timestamp",
    "co_municipio": "bigint",
    "sg_uf": "string",
    "no_municipio": "string",
    "pc_alfabetizado": "double",
    "meta_2025": "double",
    "gap_meta_2025": "double",
    "fonte": "string",
}
_HEAD, _BODY = list(FIELDS)[:3], list(FIELDS)[3:]
EVENT_COLUMNS = [*_HEAD, "ingest_ts", *_BODY, "payload_json", "message_id"]


def parse_messages(messages: DataFrame, decimal_comma: bool = False) -> DataFrame:
    """Parse each delivery into typed event fields, setting ``reason`` on rejected rows.

    A payload is rejected if it is not UTF-8, not a single strict JSON value, not an object, or has
    a type mismatch in a known key. Missing keys, unknown keys and implausible values are accepted.
    With ``decimal_comma``, quoted numbers may use a comma as the decimal separator.
    """
    parsers = {
        "bigint": partial(to_integer, padded=False),
        "double": partial(to_double, padded=False, decimal_comma=decimal_comma),
        "timestamp": to_timestamp,
    }
    string_fields = {
        key: f"sent.{key}" for key, dtype in FIELDS.items() if dtype == "string"
    }
    field_exprs = {
        key: json_text.raw_field_text("tagged", key, expr)
        for key, expr in string_fields.items()
    }
    type_mismatches = [json_text.is_nested("tagged", key) for key in string_fields]
    for key, dtype in FIELDS.items():
        if dtype in parsers:
            field_exprs[key] = parsers[dtype](f"sent.{key}")
            type_mismatches.append(f"(sent.{key} IS NOT NULL AND {key} IS NULL)")
    field_exprs["event_id"] = (
        f"if(sent.event_id != '', {field_exprs['event_id']}, message_id)"
    )
    # An explicit null means the sender is unknown; the default applies only if the key is missing.
    has_sender_key = f"sent.fonte IS NOT NULL OR {json_text.has_key('body', 'fonte')}"
    field_exprs["fonte"] = (
        f"if({has_sender_key}, {field_exprs['fonte']}, {literal(DEFAULT_SENDER)})"
    )
    reason_expr = f"""
        CASE WHEN NOT is_valid_utf8(payload_json) THEN 'bad_utf8'
             WHEN sent IS NULL AND {json_text.is_json("body")} THEN 'not_object'
             WHEN sent IS NULL THEN 'bad_json'
             WHEN {" OR ".join(type_mismatches)} THEN 'bad_type' END"""
    # Casting to string preserves the raw bytes, including invalid UTF-8.
    payloads = messages.selectExpr(
        "* EXCEPT (payload)", "string(payload) AS payload_json"
    )
    payloads = with_column_evaluated_once(
        payloads, "body", json_text.normalise_for_parser("payload_json")
    )
    typed_df = (
        with_column_evaluated_once(
            payloads, "parsed", json_text.parse_object("body", FIELDS)
        )
        .selectExpr("*", f"{json_text.object_fields('parsed')} AS sent")
        .selectExpr("*", f"{json_text.parse_tagged('body', string_fields)} AS tagged")
        .selectExpr("*", *(f"{expr} AS {key}" for key, expr in field_exprs.items()))
    )
    return with_column_evaluated_once(typed_df, "reason", reason_expr).drop(
        "body", "parsed", "sent", "tagged"
    )


def get_accepted_events(messages: DataFrame) -> DataFrame:
    """Return successfully parsed deliveries with their event fields, including duplicates."""
    return parse_messages(messages).filter("reason IS NULL")


def event_rows(parsed: DataFrame) -> DataFrame:
    """Return accepted deliveries in the Bronze event table's schema."""
    accepted = parsed.filter("reason IS NULL").selectExpr(
        "*", "current_timestamp() AS ingest_ts"
    )
    return accepted.selectExpr(*EVENT_COLUMNS)


def quarantine_rows(parsed: DataFrame) -> DataFrame:
    """Return rejected deliveries, preserving the raw payload bytes for repair and replay."""
    return parsed.filter("reason IS NOT NULL").selectExpr(
        "message_id",
        "publish_ts",
        "attrs.fonte AS attr_fonte",
        "hex(binary(payload_json)) AS payload_hex",
        "reason",
    )


def events_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the whole queue in one batch with the consumer's parser, to backfill or reprocess."""
    return event_rows(parse_messages(Queue.of(spark, data_dir).read()))
