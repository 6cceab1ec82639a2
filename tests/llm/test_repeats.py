import hashlib
import os.path
import random
import re

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from cartilha.llm import jobs
from cartilha.llm.repeats import remove_repeats
from cartilha.llm.suffix_array import permuted_lcp, build_suffix_array
from tests.llm.corpus import Doc, to_multiset, create_docs_df, generate_text


def reference_remove_repeats(docs: list[Doc], window: int) -> list[tuple]:
    """Deduplicate substrings by scanning byte windows in order and removing those already seen."""

    def sort_key(row: tuple) -> tuple:
        doc_id, data = row
        return doc_id is None, doc_id, xxhash.xxh64_intdigest(data, 42) ^ 2**63

    rows = [(doc.doc_id, (doc.text or "").encode()) for doc in docs]
    seen, results = set(), {}
    for doc_id, data in sorted(set(rows), key=sort_key):
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removal_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        spans = tuple(run.span() for run in re.finditer(b"\1+", removal_mask))
        deduped = bytes(
            byte
            for byte, removed in zip(data, removal_mask, strict=True)
            if not removed
        )
        results[doc_id, data] = doc_id, len(data), spans, deduped
    return [results[row] for row in rows]


def run_repeat_removal(spark, docs: list[Doc], **options) -> list[tuple]:
    rows = remove_repeats(create_docs_df(spark, docs), **options).collect()
    return [
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.removed)), bytes(r.kept)) for r in rows
    ]


@settings(max_examples=150, deadline=None, database=None)
@given(st.lists(st.sampled_from([0, 1, 2, 255]), max_size=40), st.integers(1, 6))
def test_suffix_array_and_lcp_match_naive_sort(pattern, n_repeats):
    text = bytes(pattern * n_repeats)
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    suffixes = [text[start:] for start in suffix_array]
    assert suffixes == sorted(text[start:] for start in range(len(text)))
    if text:
        expected_lcp = [
            len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
        ]
        assert permuted_lcp(data, suffix_array)[suffix_array].tolist() == expected_lcp


def test_suffix_array_is_sorted_for_long_text():
    text = (generate_text(1, 1500) + generate_text(2, 300) * 3).encode()
    suffix_array = build_suffix_array(np.frombuffer(text, np.uint8)).tolist()
    assert sorted(suffix_array) == list(range(len(text)))
    assert all(text[a:] < text[b:] for a, b in zip(suffix_array, suffix_array[1:]))


def test_removes_only_later_occurrences_meeting_minimum_length(spark):
    passage = generate_text(1)[:100]
    docs = [Doc(9, f"<{passage}>"), Doc(2, f"[{passage}]"), Doc(5, f"({passage[:99]})")]
    assert {row[0]: row[2:] for row in run_repeat_removal(spark, docs)} == {
        2: ((), f"[{passage}]".encode()),
        5: ((), f"({passage[:99]})".encode()),
        9: (((1, 101),), b"<>"),
    }


def test_repeat_removal_matches_reference_on_edge_cases(spark, unusual_docs):
    assert to_multiset(run_repeat_removal(spark, unusual_docs)) == to_multiset(
        reference_remove_repeats(unusual_docs, 100)
    )


@pytest.mark.parametrize("window", [9, 100])
def test_splitting_skewed_anchors_does_not_change_results(
    spark, as_on_a_cluster, window
):
    rng = random.Random(window)
    boilerplate = [generate_text(0, 40), generate_text(1, 9), "ab" * 90, "é" * 120]
    docs = [
        Doc(
            n,
            "".join(
                generate_text(rng.randrange(150), 4) + rng.choice(boilerplate)
                for _ in range(3)
            ),
        )
        for n in rng.sample(range(1000), 150)
    ]
    actual = run_repeat_removal(
        spark, docs, window_bytes=window, max_anchor_bytes=6 * window
    )
    assert to_multiset(actual) == to_multiset(reference_remove_repeats(docs, window))


def test_repeated_passages_report_on_typical_docs(spark, typical_data, typical_docs):
    expected = [
        (
            doc_id,
            size,
            size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, size, spans, deduped in reference_remove_repeats(typical_docs, 100)
    ]
    assert to_multiset(jobs.repeated_passages(spark, typical_data)) == to_multiset(
        expected
    )
