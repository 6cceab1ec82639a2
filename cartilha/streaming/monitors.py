"""Streaming volume and data quality metrics for the event feed."""

from pyspark.sql import DataFrame, SparkSession

from cartilha.functions.metrics import is_out_of_range
from cartilha.functions.parsing import utc_date
from cartilha.functions.sql import literal, named
from cartilha.plans.quality.audit import GAP_TOLERANCE
from cartilha.sources.queue import Queue
from cartilha.sources.warehouse import Warehouse
from cartilha.streaming.events import TARGET_UPDATE, get_accepted_events, parse_messages
from cartilha.streaming.sinks import write_streaming_aggregate

HOURLY_ACTIVITY_TABLE = ("gold", "eventos_por_hora")
DAILY_QUALITY_TABLE = ("gold", "qualidade_dos_eventos")

# Data quality checks for successfully parsed events.
_QUALITY_ISSUE_CONDITIONS = {
    "n_null_key": "co_municipio IS NULL",
    "n_out_of_range": f"{is_out_of_range('pc_alfabetizado')} OR {is_out_of_range('meta_2025')}",
    "n_bad_gap": (
        f"event_type = {literal(TARGET_UPDATE)}"
        f" AND abs(gap_meta_2025 - (pc_alfabetizado - meta_2025)) > {literal(GAP_TOLERANCE)}"
    ),
    "n_no_time": "event_ts IS NULL",
    "n_late": "unix_micros(publish_ts) - unix_micros(event_ts) > 3600 * 1000000L",
}


def aggregate_hourly_activity(messages: DataFrame) -> DataFrame:
    """Aggregate delivery counts and results by event-time hour (UTC), state and event type."""
    return (
        get_accepted_events(messages)
        .groupBy(*named(hour="window(event_ts, '1 hour')"), "sg_uf", "event_type")
        .agg(
            *named(
                n_deliveries="count(*)",
                mean_result="avg(pc_alfabetizado)",
                min_result="min(pc_alfabetizado)",
                max_result="max(pc_alfabetizado)",
            )
        )
        .selectExpr("hour.start AS window_start", "* EXCEPT (hour)")
    )


def aggregate_daily_quality(messages: DataFrame) -> DataFrame:
    """Count deliveries, rejections and quality issues in accepted events per UTC publish date."""
    issue_counts = {
        name: f"count_if(reason IS NULL AND ({condition}))"
        for name, condition in _QUALITY_ISSUE_CONDITIONS.items()
    }
    return (
        parse_messages(messages)
        .groupBy(*named(publish_day=utc_date("publish_ts")))
        .agg(
            *named(n_deliveries="count(*)", n_rejected="count(reason)", **issue_counts)
        )
    )


def stream_hourly_activity(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Monitor hourly feed volume by event time rather than arrival time."""
    metrics = aggregate_hourly_activity(Queue.of(spark, data_dir).stream())
    return write_streaming_aggregate(
        metrics, warehouse or Warehouse.scratch(spark), *HOURLY_ACTIVITY_TABLE
    )


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Monitor daily feed quality to detect when a sender publishes bad data."""
    metrics = aggregate_daily_quality(Queue.of(spark, data_dir).stream())
    return write_streaming_aggregate(
        metrics, warehouse or Warehouse.scratch(spark), *DAILY_QUALITY_TABLE
    )
