import json
import re
from datetime import datetime

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from cartilha.sources.queue import PublishError, Queue
from cartilha.sources.warehouse import Warehouse
from cartilha.streaming import consumer, publisher
from cartilha.streaming.events import FIELDS
from tests.support import assert_same_rows, stated, collect_tuples


def assert_matches_gold_events(events: list[dict], data_dir: str):
    expected = stated(data_dir, "gold_update_events")
    actual = [tuple(event[key] for key in expected.column_names) for event in events]
    assert_same_rows(actual, collect_tuples(expected))
    assert len({event["event_id"] for event in events if event["event_id"]}) == len(
        events
    )
    assert all(event["event_ts"] for event in events)


def test_each_gold_row_produces_two_events(spark, any_data):
    events_df = publisher.rows_to_events(spark, any_data)
    assert_matches_gold_events(events_df.toArrow().to_pylist(), any_data)


def test_messages_include_all_fields_and_routing_attributes(spark, any_data):
    messages = publisher.events_publish(spark, any_data).collect()
    events = [json.loads(message.payload) for message in messages]
    assert_matches_gold_events(events, any_data)
    assert len({message.message_id for message in messages}) == len(messages)
    for message, event in zip(messages, events):
        assert event.keys() == FIELDS.keys() and message.n_keys == 10
        assert re.fullmatch(r"[\d-]{10}T[\d:]{8}\.\d{6}\+00:00", event["event_ts"])
        assert "\\u" not in message.payload
        assert message[2:5] == (
            event["event_type"],
            event["sg_uf"] or "",
            event["fonte"],
        )
        assert all(message[key] == event[key] for key in FIELDS if key in message)


def test_queue_round_trip_preserves_events(spark, any_data):
    events = publisher.events_round_trip(spark, any_data).toArrow().to_pylist()
    assert_matches_gold_events(events, any_data)
    assert len({event["message_id"] for event in events}) == len(events)
    for event in events:
        payload = json.loads(event["payload_json"])
        assert (
            event["event_id"] == payload["event_id"]
            and event["ingest_ts"] >= event["event_ts"]
        )
        assert event["event_ts"] == datetime.fromisoformat(payload["event_ts"])


def test_nothing_is_consumed_on_publish_count_mismatch(
    spark, awkward_data, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, tmp_path)
    queue = Queue(spark, tmp_path / "queue")
    monkeypatch.setattr(DataFrame, "count", lambda df: 1)
    with pytest.raises(PublishError, match="stored 1 of"):
        publisher.events_round_trip(spark, awkward_data, warehouse, queue)
    assert queue.read().isEmpty() and warehouse.find(*consumer.EVENTS_TABLE) is None
