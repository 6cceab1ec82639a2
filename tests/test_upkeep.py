"""Tests for quarantine replay and event table compaction. The malformed payloads are synthetic."""

import json
from datetime import date

import pytest

from cartilha.sources.files import Location
from cartilha.sources.queue import Queue
from cartilha.sources.warehouse import Warehouse
from cartilha.streaming import upkeep
from cartilha.streaming.consumer import EVENTS_TABLE, QUARANTINE_TABLE, consume
from tests.awkward import START
from tests.support import assert_same_rows, collect_tuples, write_table

PAYLOADS = {
    "sound": b'{"meta_2025": 1.5}',
    "latin": '{"no_municipio": "São"}'.encode("latin-1"),
    "comma": b'{"meta_2025": "64,3", "no_municipio": "a,b"}',
    "twin": b'{"meta_2025": "64,3", "no_municipio": "a,b"}',
    "both": '{"no_municipio": "é", "meta_2025": "-0,5"}'.encode("latin-1"),
    "thousands": b'{"meta_2025": "1.234,5"}',
    "code": b'{"co_municipio": "1,0"}',
    "cut": '{"no_municipio": "é'.encode("latin-1"),
}


@pytest.fixture
def receive(spark, tmp_path):
    """Return a function that ingests (message ID, payload) pairs and returns the warehouse."""

    def ingest_messages(messages):
        rows = [
            {"message_id": message_id, "publish_ts": START, "payload": payload}
            for message_id, payload in messages
        ]
        queue_dir = tmp_path / "queue_messages.parquet"
        write_table(
            queue_dir / f"{len(list(queue_dir.glob('*')))}.parquet",
            "queue_messages",
            rows,
        )
        consume(Queue.of(spark, str(tmp_path)).stream(), Warehouse(spark, tmp_path))
        return Warehouse(spark, tmp_path)

    return ingest_messages


def on(*timestamps):
    return [(f"m{ts}", json.dumps({"event_ts": ts}).encode()) for ts in timestamps]


def test_replay_appends_each_repaired_message_once_with_repair_type(
    spark, tmp_path, receive
):
    warehouse = receive([*PAYLOADS.items()] * 2)
    for _ in range(2):
        events_df = upkeep.quarantine_replay(spark, str(tmp_path), warehouse)
        assert_same_rows(
            events_df.select("message_id", "no_municipio", "meta_2025", "repair"),
            [
                *[("sound", None, 1.5, None)] * 2,
                ("latin", "São", None, "latin1"),
                ("comma", "a,b", 64.3, "decimal_comma"),
                ("twin", "a,b", 64.3, "decimal_comma"),
                ("both", "é", -0.5, "latin1+decimal_comma"),
            ],
        )
    repaired_row = events_df.filter("message_id = 'both'").first()
    assert repaired_row.payload_json == PAYLOADS["both"].decode("latin-1")
    assert (
        len(warehouse.read(*EVENTS_TABLE).columns) == 13
        and warehouse.read(*QUARANTINE_TABLE).count() == 14
    )


def test_interrupted_replay_completes_on_next_run(receive, monkeypatch):
    warehouse = receive(PAYLOADS.items())
    original_append = Warehouse.append_batch

    def append_then_crash(*args):
        original_append(*args)
        raise RuntimeError("stop")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stop"):
        patch.setattr(Warehouse, "append_batch", append_then_crash)
        upkeep.replay(warehouse)
    assert warehouse.read(*EVENTS_TABLE).count() == 1
    upkeep.replay(warehouse)
    upkeep.compact_events(warehouse)
    assert upkeep.replay(warehouse) == 0 and warehouse.read(*EVENTS_TABLE).count() == 5


def test_compaction_preserves_rows_and_skips_unchanged_partitions(spark, receive):
    receive(on("2026-03-01T10:00", "2026-03-02T01:00+03", None))
    warehouse = receive(on("2026-03-02T00:00", "2026-03-02T00:00"))
    expected = collect_tuples(warehouse.read(*EVENTS_TABLE))
    upkeep.compact_events(warehouse)
    assert_same_rows(warehouse.read(*EVENTS_TABLE), expected)
    partitions_before = warehouse.version(*EVENTS_TABLE).parts

    warehouse = receive(on("2026-03-01T05:00", None))
    expected = collect_tuples(warehouse.read(*EVENTS_TABLE))
    assert_same_rows(spark.table("bronze.eventos_streaming"), expected)
    upkeep.compact_events(warehouse)
    assert_same_rows(spark.table("bronze.eventos_streaming"), expected)
    assert dict(
        partitions_before.items() & warehouse.version(*EVENTS_TABLE).parts.items()
    ).keys() == {"event_day=2026-03-02"}
    assert_same_rows(
        upkeep.summarize_daily_partitions(warehouse).select(
            "event_day", "n_rows", "n_messages", "n_files"
        ),
        [(date(2026, 3, 1), 3, 3, 1), (date(2026, 3, 2), 2, 1, 1), (None, 2, 1, 1)],
    )
    assert len(warehouse.read(*EVENTS_TABLE).inputFiles()) == 3


def test_compaction_failure_before_commit_leaves_table_unchanged(receive, monkeypatch):
    warehouse = receive(on("2026-03-01T10:00", None))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Location, "rename", lambda *_: 1 / 0)
        upkeep.compact_events(warehouse)
    assert warehouse.read(*EVENTS_TABLE).count() == 2
    upkeep.compact_events(warehouse)
    assert receive([]).read(*EVENTS_TABLE).count() == 2


def test_large_daily_partition_is_written_by_multiple_tasks(receive, as_on_a_cluster):
    warehouse = receive(on(*(f"2026-03-01T10:00:00.{n}" for n in range(3000))))
    upkeep.compact_events(warehouse, file_bytes=10_000)
    partition_stats = upkeep.summarize_daily_partitions(warehouse).first()
    assert partition_stats.n_rows == 3000 and partition_stats.n_files > 1
