"""Tests for message parsing. The malformed payloads are synthetic."""

import json
import random

import pyarrow.parquet as pq
import pytest

from cartilha.functions.json_text import object_keys
from cartilha.streaming.consumer import events_quarantine, stream_append
from cartilha.streaming.event_log import payload_key_profile
from cartilha.streaming.events import (
    DEFAULT_SENDER,
    EVENT_COLUMNS,
    FIELDS,
    events_parse,
    parse_messages,
)
from tests import brute_force
from tests.awkward import START
from tests.support import assert_same_rows, create_df, collect_tuples, write_tables

VALID_PAYLOAD = json.dumps(
    {
        "event_id": "e",
        "co_municipio": 12,
        "meta_2025": 7.5,
        "x": [{"y": "ã\n"}, None],
        "fonte": "f",
    }
).encode()

EDGE_CASE_PAYLOADS = [
    b"{}",
    b" \n{}\t",
    b"\xef\xbb\xbf{}",
    b"{} {}",
    b"{},{}",
    b'{}],"x":[{}',
    b"{}]}",
    b"{},",
    b"",
    b" ",
    b'""',
    b"1",
    b"null",
    b"[]",
    b"[{}]",
    b"{'fonte': 'a'}",
    b'{"x": NaN}',
    b'{"x": 01}',
    b'{"x": "a\tb"}',
    b'{"x": 1,}',
    b'{"x": 1} // note',
    b'{"x": "\xed\xa0\x80"}',
    b'{"corrupt": 1, "_corrupt_record": 2}',
    b'{"event_id": "", "fonte": null}',
    b'{"event_id": 0, "event_type": false, "sg_uf": 1.5}',
    b'{"event_id": 1.50, "event_type": 1e3, "sg_uf": 12345678.5, "fonte": "=1. \\"2\\\\"}',
    b'{"event_id": "{a}", "sg_uf": "[1]", "fonte": ""}',
    b'{"event_id": {"a": 1, "a": 2}}',
    b'{"sg_uf": []}',
    b'{"sg_uf": [], "sg_uf": "[last"}',
    b'{"fonte": "a", "fonte": null, "co_municipio": "x", "co_municipio": 2}',
    b'{"Fonte": "a", "origem": {"fonte": "b"}, "EVENT_TS": 1}',
    b'{"font\\u0065": null}',
    b'{"co_municipio": 9223372036854775807, "meta_2025": "7e1", "pc_alfabetizado": 1E-7}',
    b'{"co_municipio": 9223372036854775808}',
    b'{"co_municipio": 12.0}',
    b'{"co_municipio": 1e3}',
    b'{"co_municipio": ""}',
    b'{"co_municipio": true}',
    b'{"meta_2025": 1e999}',
    b'{"meta_2025": "Infinity"}',
    b'{"meta_2025": "64,3"}',
    b'{"event_ts": 1772445600}',
    b'{"event_ts": "2026-03-02"}',
    b'{"event_ts": "2026-03-02T10:00:00.5-03:00"}',
]


def generate_mutated_payloads(n):
    rng = random.Random(2)
    for _ in range(n):
        offset = rng.randrange(len(VALID_PAYLOAD))
        inserted = bytes(rng.choices(b'{}[]",:\\ 1-.\xe3', k=rng.randrange(3)))
        yield VALID_PAYLOAD[:offset] + inserted + VALID_PAYLOAD[
            offset + rng.randrange(3) :
        ]


def verdicts(data_dir):
    messages = collect_tuples(
        pq.read_table(f"{data_dir}/queue_messages.parquet"), "payload", "message_id"
    )
    return [
        (*message, brute_force.parse_event(*message, FIELDS)) for message in messages
    ]


def assert_matches_valid_events(df, data_dir):
    assert df.columns == EVENT_COLUMNS
    actual = df.toArrow()
    assert actual["ingest_ts"].null_count == 0
    expected = [
        (*event.values(), payload.decode(), message_id)
        for payload, message_id, event in verdicts(data_dir)
        if isinstance(event, dict)
    ]
    assert_same_rows(collect_tuples(actual.drop(["ingest_ts"])), expected)


@pytest.fixture(scope="module")
def hard_data(tmp_path_factory):
    messages = [
        {"message_id": f"m{i}", "publish_ts": START, "payload": payload}
        for i, payload in enumerate(
            [*EDGE_CASE_PAYLOADS, *generate_mutated_payloads(3000)]
        )
    ]
    return write_tables(tmp_path_factory.mktemp("hard"), queue_messages=messages)


@pytest.mark.parametrize("job", [events_parse, stream_append])
def test_batch_and_stream_match_reference_parser(spark, any_data, job):
    assert_matches_valid_events(job(spark, any_data), any_data)


def test_accepted_edge_case_payloads_match_reference_parser(spark, hard_data):
    assert_matches_valid_events(events_parse(spark, hard_data), hard_data)


def test_invalid_payloads_are_quarantined_with_first_applicable_reason(
    spark, hard_data
):
    expected = [
        (payload.hex().upper(), message_id, reason)
        for payload, message_id, reason in verdicts(hard_data)
        if isinstance(reason, str)
    ]
    actual = collect_tuples(
        events_quarantine(spark, hard_data), "payload_hex", "message_id", "reason"
    )
    assert_same_rows(actual, expected)


def test_key_profile_counts_only_top_level_keys_once_per_payload(spark, hard_data):
    bodies = [
        json.loads(payload)
        for payload, _, event in verdicts(hard_data)
        if isinstance(event, dict)
    ]
    expected = [
        (key, sum(key in body for body in bodies)) for key in set().union(*bodies)
    ]
    profile_df = payload_key_profile(spark, hard_data)
    assert_same_rows(collect_tuples(profile_df, "key_name", "n_present"), expected)


def parsed(spark, payloads, *columns):
    rows = [(str(i), payload) for i, payload in enumerate(payloads)]
    parsed_df = parse_messages(
        create_df(spark, "message_id string, payload binary", rows)
    )
    return collect_tuples(parsed_df.orderBy(parsed_df.message_id.cast("int")), *columns)


def test_validation_is_independent_of_key_length_number_length_and_nesting_depth(spark):
    nested_array = "[" * 1100 + "]" * 1100
    expected = {
        f'{{"x": {nested_array}, "co_municipio": 7, "fonte": null}}': (None, 7, None),
        f'{{"co_municipio": 7, "x": {"9" * 1200}}}': (None, 7, DEFAULT_SENDER),
        f'{{"{"k" * 60_000}": 1, "fonte": 1.50, "co_municipio": "7"}}': (
            None,
            7,
            "1.50",
        ),
        f'{{"fonte": {"9" * 1200}}}': (None, None, "9" * 1200),
    }
    actual = parsed(
        spark, [text.encode() for text in expected], "reason", "co_municipio", "fonte"
    )
    assert actual == list(expected.values())
    expected_reasons = {
        f'{{"sg_uf": {nested_array}}}': "bad_type",
        nested_array: "not_object",
        "9" * 1200: "not_object",
        f'{{"x": {nested_array}]}}': "bad_json",
        f'{{"x": {nested_array}}} 1': "bad_json",
    }
    assert parsed(spark, [text.encode() for text in expected_reasons], "reason") == [
        (reason,) for reason in expected_reasons.values()
    ]
    keys_df = create_df(spark, "x string", [(text,) for text in expected]).selectExpr(
        object_keys("x")
    )
    assert [row[0] for row in keys_df.collect()][:3] == [
        ["x", "co_municipio", "fonte"],
        ["co_municipio", "x"],
        ["k" * 60_000, "fonte", "co_municipio"],
    ]


def test_fallback_parser_matches_primary_parser(spark):
    original = [
        text
        for text in [*EDGE_CASE_PAYLOADS, *generate_mutated_payloads(1500)]
        if text.startswith(b'{"')
    ]
    oversized = [b'{"big": ' + b"9" * 1200 + b"," + text[1:] for text in original]
    actual, expected = (
        parsed(spark, payloads, "reason", *FIELDS) for payloads in (oversized, original)
    )
    assert [row[0] or row for row in actual] == [row[0] or row for row in expected]


def test_number_in_string_field_preserves_original_text(spark):
    numbers = ["1e999", "-1E999", "-0", "0", "-0.0", "1E2"]
    payloads = [f'{{"event_id": {number}}}'.encode() for number in numbers]
    assert parsed(spark, payloads, "event_id") == [(number,) for number in numbers]
