"""Batch jobs over the full message log."""

from pyspark.sql import DataFrame, SparkSession

from cartilha.functions.json_text import object_keys
from cartilha.functions.metrics import reached
from cartilha.functions.sql import all_not_null, literal, named
from cartilha.operators.distributions import exact_quantiles
from cartilha.operators.grouping import first_per_group, find_duplicate_keys
from cartilha.operators.ordering import runs
from cartilha.sources.queue import Queue
from cartilha.sources.scratch import checkpoint_reliably
from cartilha.streaming.events import FIELDS, TARGET_UPDATE, get_accepted_events
from cartilha.streaming.live_tables import NEWEST_FIRST


def build_status_periods(messages: DataFrame) -> DataFrame:
    """Build each municipality's on-target and off-target periods from its target updates.

    Updates with the same event time are deduplicated, keeping the most recently published.
    """
    dedup_keys = ["co_municipio", "event_ts"]
    updates = (
        get_accepted_events(messages)
        .filter(f"event_type = {literal(TARGET_UPDATE)}")
        .selectExpr("*", f"{reached('pc_alfabetizado', 'meta_2025')} AS atingiu")
        .filter(all_not_null(*dedup_keys, "atingiu"))
    )
    deduplicated = first_per_group(updates, dedup_keys, NEWEST_FIRST)
    return runs(deduplicated, *dedup_keys, "atingiu").withColumnRenamed(
        "n_rows", "n_events"
    )


def profile_payload_keys(messages: DataFrame) -> DataFrame:
    """Return counts and first/last seen times for each top-level key in the accepted payloads."""
    # Add a null sentinel key to every payload; its count is the total number of payloads.
    keys_expr = (
        f"explode(array_union({object_keys('payload_json')}, array(NULL))) AS key_name"
    )
    counts = checkpoint_reliably(
        get_accepted_events(messages)
        .selectExpr("publish_ts", keys_expr)
        .groupBy("key_name")
        .agg(
            *named(
                n="count(*)", first_seen="min(publish_ts)", last_seen="max(publish_ts)"
            )
        )
    )
    n_payloads = (
        counts.filter("key_name IS NULL").select("n").scalar().alias("n_payloads")
    )
    key_counts = counts.filter("key_name IS NOT NULL").select("*", n_payloads)
    return key_counts.selectExpr(
        "key_name",
        f"key_name IN ({', '.join(map(literal, FIELDS))}) AS is_known",
        "n AS n_present",
        "n_payloads - n AS n_absent",
        "first_seen",
        "last_seen",
    )


def compute_delays_by_sender(messages: DataFrame) -> DataFrame:
    """Compute exact quantiles of the event-to-publish delay per sender, in seconds.

    A negative delay means that the sender's clock runs ahead.
    """
    delay_expr = "(unix_micros(publish_ts) - unix_micros(event_ts)) / 1e6 AS delay"
    quantiles = {
        "min_s": 0.0,
        "median_s": 0.5,
        "p95_s": 0.95,
        "p99_s": 0.99,
        "max_s": 1.0,
    }
    delays = get_accepted_events(messages).selectExpr("fonte", delay_expr)
    return exact_quantiles(delays, ["fonte"], "delay", **quantiles)


def find_reused_event_ids(messages: DataFrame) -> DataFrame:
    """Return event IDs shared by distinct events, with their delivery and version counts."""
    return find_duplicate_keys(
        get_accepted_events(messages).select(*FIELDS), ["event_id"]
    ).filter("n_versions > 1")


def target_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay target updates to build each municipality's history of on- and off-target periods."""
    return build_status_periods(Queue.of(spark, data_dir).read())


def payload_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift by listing every payload key and whether the parser recognises it."""
    return profile_payload_keys(Queue.of(spark, data_dir).read())


def event_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure event delays per sender to determine when hourly aggregates are final."""
    return compute_delays_by_sender(Queue.of(spark, data_dir).read())


def event_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event IDs reused by senders, where deduplicating by ID alone would lose events."""
    return find_reused_event_ids(Queue.of(spark, data_dir).read())
