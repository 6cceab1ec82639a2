"""Tests for stream restarts and crash recovery as messages arrive incrementally."""

import json
import threading

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cartilha.plans.layers.gold import gold_indicador_municipio
from cartilha.sources.files import OwnFolder
from cartilha.sources.queue import Queue
from cartilha.sources.warehouse import Warehouse
from cartilha.streaming import consumer, live_tables, monitors
from cartilha.streaming.events import TARGET_UPDATE
from tests.awkward import START
from tests.support import (
    LAYOUTS,
    assert_same_rows,
    assert_same_table,
    stated,
    collect_tuples,
    write_table,
)

N_INCREMENTS = 3


@pytest.fixture
def data(awkward_data, tmp_path):
    """Return a data directory with the edge-case tables and an initially empty queue."""
    for table in LAYOUTS.keys() - {"queue_messages"}:
        (tmp_path / f"{table}.parquet").symlink_to(f"{awkward_data}/{table}.parquet")
    (tmp_path / "queue_messages.parquet").mkdir()
    return str(tmp_path)


@pytest.fixture
def deliver(awkward_data, tmp_path, data):
    messages = pq.read_table(f"{awkward_data}/queue_messages.parquet")

    def publish_increments(*increments):
        for increment in increments:
            pq.write_table(messages[increment::N_INCREMENTS], tmp_path / "arriving")
            (tmp_path / "arriving").rename(
                f"{data}/queue_messages.parquet/{increment}.parquet"
            )

    return publish_increments


@pytest.fixture
def crash_after(monkeypatch):
    """Return a function that makes the next write to a table fail after storing its rows."""

    def inject_failure(method_name, table):
        original_write = getattr(Warehouse, method_name)

        def write_then_crash(warehouse, *args, **kwargs):
            result = original_write(warehouse, *args, **kwargs)
            if args[:2] == table:
                monkeypatch.undo()
                raise RuntimeError("crash")
            return result

        monkeypatch.setattr(Warehouse, method_name, write_then_crash)

    return inject_failure


def compute_expected_delivery_counts(data_dir):
    counts = {}
    for message_id, reason in collect_tuples(
        stated(data_dir, "parsed_messages"), "message_id", "reason"
    ):
        counts.setdefault(message_id, [0, 0])[reason is not None] += 1
    return [(message_id, *count) for message_id, count in counts.items()]


def test_consumer_resumes_from_checkpoint(spark, awkward_data, data, deliver):
    def run_consumer():
        return consumer.consume(
            Queue.of(spark, data).stream(max_files=1), Warehouse(spark, data)
        )

    assert run_consumer() == (0, 0, 0, 0, 0, 0)
    deliver(0)
    first_run = run_consumer()
    idle_run = run_consumer()
    assert idle_run == (0, 0, 0, first_run.n_appended, 0, 0)
    deliver(1, 2)
    last_run = run_consumer()

    expected = compute_expected_delivery_counts(awkward_data)
    assert_same_rows(
        consumer.count_deliveries_by_message(Warehouse(spark, data)), expected
    )
    assert (
        last_run.n_table_rows
        == first_run.n_appended + last_run.n_appended
        == sum(n for _, n, _ in expected)
    )
    assert first_run.n_rejected + last_run.n_rejected == sum(n for *_, n in expected)
    assert (last_run.n_batches, last_run.largest_batch) == (
        2,
        (last_run.n_read + 1) // 2,
    )
    assert spark.table("bronze.eventos_streaming").count() == last_run.n_table_rows


@pytest.mark.parametrize("table", [consumer.EVENTS_TABLE, consumer.QUARANTINE_TABLE])
def test_batch_replayed_after_crash_is_written_exactly_once(
    spark, awkward_data, data, deliver, crash_after, table
):
    deliver(0, 1)
    crash_after("append_batch", table)
    with pytest.raises(StreamingQueryException, match="crash"):
        consumer.stream_append(spark, data, Warehouse(spark, data))
    deliver(2)
    consumer.stream_append(spark, data, Warehouse(spark, data))
    assert_same_rows(
        consumer.count_deliveries_by_message(Warehouse(spark, data)),
        compute_expected_delivery_counts(awkward_data),
    )


def test_consumer_waits_for_first_message_until_timeout(spark, data, deliver):
    assert collect_tuples(
        consumer.stream_bounded_read(spark, data, wait_seconds=1)
    ) == [(0,) * 6]
    threading.Timer(2, deliver, [0]).start()
    assert (
        consumer.stream_bounded_read(spark, data, wait_seconds=60).first().n_batches
        == 1
    )


def test_bounded_read_accounts_for_every_delivery(spark, any_data):
    rejection_reasons = stated(any_data, "parsed_messages")["reason"]
    n_total = len(rejection_reasons)
    n_valid = rejection_reasons.null_count
    expected = (n_total, n_valid, n_total - n_valid, n_valid, min(n_total, 1), n_total)
    assert collect_tuples(consumer.stream_bounded_read(spark, any_data)) == [expected]


@pytest.mark.parametrize(
    "job",
    [
        live_tables.stream_dedup,
        live_tables.stream_enrich,
        live_tables.stream_latest_upsert,
        live_tables.stream_indicator_refresh,
        monitors.stream_hourly_activity,
        monitors.stream_quality_monitor,
    ],
)
def test_result_is_independent_of_restarts_and_arrival_order(
    spark, awkward_data, data, deliver, job
):
    expected = stated(awkward_data, job.__name__)
    for increments in [(), (2,), (1, 0), ()]:
        deliver(*increments)
        result_df = job(spark, data, Warehouse(spark, data))
        assert result_df.columns == expected.column_names
    assert_same_table(result_df, expected)


@pytest.mark.parametrize(
    "job, write",
    [
        (live_tables.stream_dedup, ("append_batch", live_tables.UNIQUE_EVENTS_TABLE)),
        (
            live_tables.stream_enrich,
            ("append_batch", live_tables.ENRICHED_EVENTS_TABLE),
        ),
        (
            live_tables.stream_latest_upsert,
            ("replace", live_tables.LATEST_EVENTS_TABLE),
        ),
        (
            live_tables.stream_indicator_refresh,
            ("replace", live_tables.CURRENT_INDICATORS_TABLE),
        ),
        (monitors.stream_hourly_activity, ("replace", monitors.HOURLY_ACTIVITY_TABLE)),
    ],
)
def test_batch_replay_is_idempotent(
    spark, awkward_data, tmp_path, crash_after, job, write
):
    crash_after(*write)
    with pytest.raises(StreamingQueryException, match="crash"):
        job(spark, awkward_data, Warehouse(spark, tmp_path))
    result_df = job(spark, awkward_data, Warehouse(spark, tmp_path))
    assert_same_table(result_df, stated(awkward_data, job.__name__))


def test_stream_does_not_modify_batch_indicators(spark, awkward_data, data, deliver):
    warehouse = Warehouse(spark, data)
    gold_indicador_municipio(spark, data, warehouse)
    deliver(0, 1, 2)
    live_tables.stream_indicator_refresh(spark, data, warehouse)
    batch_df = warehouse.read("gold", "indicador_municipio")
    assert_same_table(batch_df, stated(awkward_data, "gold_indicador_municipio"))


def test_catalog_exposes_only_committed_stream_files(
    spark, awkward_data, data, deliver, tmp_path, monkeypatch
):
    def crash(*_):
        raise OSError("crash")

    deliver(0)
    n_events = live_tables.stream_enrich(spark, data, Warehouse(spark, data)).count()
    table_dir = tmp_path / "silver/eventos_com_contexto/appended"
    committed_files = set(table_dir.rglob("*.parquet"))
    deliver(1, 2)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crash"
    ):
        patch.setattr(OwnFolder, "rename", crash)
        live_tables.stream_enrich(spark, data, Warehouse(spark, data))
    assert set(table_dir.rglob("*.parquet")) > committed_files
    spark.catalog.refreshTable("silver.eventos_com_contexto")
    assert spark.table("silver.eventos_com_contexto").count() == n_events
    assert (
        Warehouse(spark, data).read(*live_tables.ENRICHED_EVENTS_TABLE).count()
        == n_events
    )
    resumed_df = live_tables.stream_enrich(spark, data, Warehouse(spark, data))
    assert_same_table(resumed_df, stated(awkward_data, "stream_enrich"))


def test_enrichment_result_is_unchanged_without_broadcast_join(
    spark, awkward_data, as_on_a_cluster
):
    enriched_df = live_tables.stream_enrich(spark, awkward_data)
    assert_same_table(enriched_df, stated(awkward_data, "stream_enrich"))


@pytest.mark.parametrize(
    "job, table",
    [
        (live_tables.stream_latest_upsert, live_tables.LATEST_EVENTS_TABLE),
        (live_tables.stream_indicator_refresh, live_tables.CURRENT_INDICATORS_TABLE),
    ],
)
def test_one_event_rewrites_one_bucket(spark, data, deliver, tmp_path, job, table):
    warehouse = Warehouse(spark, data)
    municipality_code = (
        gold_indicador_municipio(spark, data, warehouse).first().co_municipio
    )
    deliver(0)
    job(spark, data, warehouse)
    buckets_before = warehouse.version(*table).parts

    event = {
        "co_municipio": municipality_code,
        "event_type": TARGET_UPDATE,
        "event_ts": "2099-01-01T00:00",
    }
    payload = json.dumps(event | {"meta_2025": 12.5}).encode()
    message = {"message_id": "last", "publish_ts": START, "payload": payload}
    write_table(
        tmp_path / "queue_messages.parquet/last.parquet", "queue_messages", [message]
    )
    updated_df = job(spark, data, warehouse).filter(
        f"co_municipio = {municipality_code} AND meta_2025 = 12.5"
    )
    assert not updated_df.isEmpty()
    assert (
        len(buckets_before) > 1
        and len(warehouse.version(*table).parts.items() - buckets_before.items()) == 1
    )


def test_max_bytes_splits_queue_into_micro_batches(spark, data, deliver):
    deliver(0, 1, 2)
    messages_df = Queue.of(spark, data).stream(max_bytes=1)
    assert consumer.consume(messages_df, Warehouse(spark, data)).n_batches == 3
