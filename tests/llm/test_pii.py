"""Tests for PII detection. All addresses, numbers, names and credentials are synthetic."""

import hashlib
import random
import re
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from cartilha.llm import jobs, pii
from cartilha.llm.crf import ChainLayout, Crf
from tests.llm.corpus import Doc, to_multiset, create_docs_df, generate_text


def passes_luhn(digits: str) -> bool:
    doubled = "".join(str(int(d) * (1 + n % 2)) for n, d in enumerate(reversed(digits)))
    return sum(map(int, doubled)) % 10 == 0


def reference_pii_spans(text: str | None) -> list[tuple]:
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda m, d: True,
        ),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m, d: max(map(int, m.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda m, d: 14 <= len(d) <= 19 and passes_luhn(d),
        ),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m, d: 10 <= len(d) <= 15),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


def test_pattern_spans_match_reference():
    parts = [
        "a@b.c",
        "@",
        "_",
        ".",
        "-",
        " ",
        "+1",
        "(",
        "0",
        "007",
        "255",
        "256",
        "1.2",
        "é😀",
        "\n",
    ]
    parts += ["4111 1111 1111 1111", "5550100", "1.2.3.4"]
    rng = random.Random(1)
    texts = ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(3000)]
    actual = [
        [span[:3] for span in spans]
        for spans in pii.find_pattern_spans(pa.array(texts))
    ]
    assert actual == [reference_pii_spans(text) for text in texts]
    assert {span[0] for spans in actual for span in spans} == set(pii.PII_KINDS)


def test_long_character_runs_match_in_linear_time():
    texts = ["a" * 500_000 + " @", "1" * 500_000, "0" * 9000 + "1.2.3.4"]
    assert list(map(len, pii.find_pattern_spans(pa.array(texts)))) == [0, 0, 1]


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(1)
    lengths = np.array([2, 5, 1, 5, 3])
    crf = Crf(rng.normal(size=(20, 3)), 2 * rng.normal(size=(3, 3)))
    features = rng.integers(0, 20, (2, lengths.sum()))
    labels, (marginals, _) = crf.decode(features, lengths), crf.expectations(
        features, ChainLayout(lengths)
    )
    for positions in np.split(np.arange(lengths.sum()), np.cumsum(lengths)[:-1]):
        paths = np.array(list(product(range(3), repeat=len(positions))))
        scores = [
            crf.weights[features[:, positions], path].sum()
            + sum(crf.transitions[transition] for transition in pairwise([0, *path]))
            for path in paths
        ]
        assert labels[positions].tolist() == paths[np.argmax(scores)].tolist()
        assert marginals[1, positions] == pytest.approx(
            np.average(paths == 1, 0, np.exp(scores))
        )


def test_tagger_learns_new_entity_type_from_small_training_set(spark):
    def make_example(seed: int) -> tuple[str, list[tuple]]:
        name = (
            re.sub("[.,]", "", generate_text(seed, 2, "south"))
            .replace("\n", " ")
            .title()
        )
        prefix = f"{generate_text(seed, 5)} señor "
        return f"{prefix}{name}, {generate_text(-seed, 5).lower()}", [
            ("name", len(prefix), len(prefix + name))
        ]

    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    train_rows = [make_example(seed) for seed in range(80)] + [
        (generate_text(1), None),
        (None, None),
    ]
    tagger = pii.fit_tagger(spark.createDataFrame(train_rows, schema))
    texts, expected = zip(*(make_example(seed) for seed in range(100, 200)))
    actual = tagger.spans(pa.array(texts))
    assert (
        sum([s[:3] for s in spans] == gold for spans, gold in zip(actual, expected))
        >= 95
    )
    assert not any(tagger.spans(pa.array([generate_text(seed) for seed in range(30)])))

    doc = Doc(1, "😀 an señor Laos Boque, on 10.0.0.1@mail.example.org")
    redacted = (
        pii.find_personal_data(create_docs_df(spark, [doc]), tagger, redact=True)
        .first()
        .text
    )
    assert redacted == "😀 an señor <name>, on <email>"


def test_detects_no_pii_in_edge_cases(spark, unusual_docs):
    docs_df = create_docs_df(spark, unusual_docs)
    tagger = pii.fit_tagger(pii.build_weak_labels(docs_df))
    actual_df = pii.find_personal_data(docs_df, tagger, redact=True).selectExpr(
        "doc_id", "size(spans)", "text"
    )
    assert to_multiset(actual_df) == to_multiset(
        (doc.doc_id, 0, doc.text or "") for doc in unusual_docs
    )


def test_pii_report_on_typical_docs(spark, typical_data, typical_docs):
    rows = {
        row.doc_id: row for row in jobs.personal_data(spark, typical_data).collect()
    }
    assert len(rows) == len(typical_docs)
    for doc in typical_docs:
        row, pattern_spans = rows[doc.doc_id], [
            "{}:{}:{}".format(*span) for span in reference_pii_spans(doc.text)
        ]
        assert row[1:5] == tuple(
            sum(span.startswith(kind) for span in pattern_spans)
            for kind in pii.PII_KINDS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(pattern_spans).encode()).hexdigest()
        )
        spans = row.spans.split(",") if row.spans else []
        assert [span for span in spans if span in pattern_spans] == pattern_spans
        for _, start, end in (span.split(":") for span in spans):
            assert re.search("[0-9@]", doc.text[int(start) : int(end)])
        for secret in re.finditer(r'token = "(\w+)"', doc.text):
            assert "secret:{}:{}".format(*secret.span(1)) in spans
