import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cartilha.llm import jobs
from cartilha.llm.quality import (
    fit_prose_model,
    evaluate_quality,
    compute_text_statistics,
)
from cartilha.llm.texts import Texts
from tests.llm.corpus import (
    Doc,
    to_multiset,
    create_docs_df,
    make_edge_case_docs,
    generate_text,
    words,
)


def reference_quality_metrics(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[n : n + 8]) for n in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        n + k for n, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 20 or 100 * len(repeated_positions) > 30 * len(tokens),
    )


def collect_quality_results(spark, train_docs: list[Doc], *held_out_docs: Doc) -> list:
    model = fit_prose_model(create_docs_df(spark, train_docs))
    return evaluate_quality(
        create_docs_df(spark, [*train_docs, *held_out_docs]), model
    ).collect()


def test_text_statistics_match_reference():
    rng, parts = random.Random(1), [
        "a ",
        "a ",
        "a ",
        "a\n",
        "é ",
        "\n",
        " ",
        "#|",
        "\r\n",
        "A ",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(1500)]
    batch = Texts.of(pa.array(texts))
    actual = zip(*compute_text_statistics(batch, batch.words()).values())
    assert list(actual) == [reference_quality_metrics(text)[:5] for text in texts]


def test_rejects_perplexity_above_or_below_per_language_bounds(spark):
    docs = [
        Doc(n, generate_text(n, 400, lang), lang)
        for n, lang in enumerate(["north", "south"] * 400)
    ]
    all_caps = " ".join(f"{word.upper()}###" for word in words(generate_text(1, 400)))
    rng = random.Random(1)
    garbled = "".join(
        rng.choices([c, c.upper(), ",", "1"], [12, 2, 1, 1])[0]
        for c in generate_text(2, 400)
    )
    outliers = [
        Doc(-1, all_caps),
        Doc(-2, generate_text(3, 400, "east")),
        Doc(-3, garbled),
    ]
    rows = {
        row.doc_id: row
        for row in collect_quality_results(spark, docs + outliers[:1], *outliers[1:])
    }
    assert np.mean([rows[doc.doc_id].kept for doc in docs]) > 0.99
    assert rows[-1].class_perplexity < rows[-1].class_low
    for row in rows[-3], rows[-2]:
        assert row.word_perplexity > row.word_high
    assert not any(
        rows[doc.doc_id].kept or rows[doc.doc_id].base_failed for doc in outliers
    )
    assert rows[0].word_low == rows[2].word_low != rows[1].word_low


def test_word_and_ngram_broadcast_limits_do_not_change_results(spark, as_on_a_cluster):
    texts = [doc.text for doc in make_edge_case_docs()] + [
        generate_text(n % 40, 200) for n in range(60)
    ]
    docs_df = create_docs_df(spark, [Doc(n, text) for n, text in enumerate(texts)])
    broadcast_model = fit_prose_model(docs_df)
    join_model = fit_prose_model(docs_df, broadcast_words=5, broadcast_ngrams=50)
    assert (
        broadcast_model.rare_counts.isEmpty() and join_model.rare_counts.count() > 1000
    )
    assert (
        broadcast_model.rare_shares.isEmpty() and join_model.rare_shares.count() > 1000
    )
    expected, actual = (
        sorted(evaluate_quality(docs_df, model).collect())
        for model in (broadcast_model, join_model)
    )
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert actual_row[:8] == expected_row[:8] and actual_row[8:] == pytest.approx(
            expected_row[8:], rel=1e-5
        )
    assert actual[-1][1:] == actual[-41][1:]


def test_quality_metrics_match_reference_on_edge_cases(spark, unusual_docs):
    rows = collect_quality_results(spark, unusual_docs)
    assert to_multiset(row[:7] for row in rows) == to_multiset(
        (d.doc_id, *reference_quality_metrics(d.text)) for d in unusual_docs
    )
    assert all(
        row.kept is False or row.kept is True and not row.base_failed for row in rows
    )


def test_quality_report_on_typical_docs(
    spark, typical_data, typical_docs, typical_labels
):
    rows = jobs.quality_verdicts(spark, typical_data).collect()
    assert to_multiset(row[:7] for row in rows) == to_multiset(
        (d.doc_id, *reference_quality_metrics(d.text)) for d in typical_docs
    )
    candidates = [
        row for row in rows if row.doc_id in typical_labels and not row.base_failed
    ]
    for label in 0, 1:
        predictions = [
            row.kept
            for row in candidates
            if typical_labels[row.doc_id]["quality"] == label
        ]
        assert abs(np.mean(predictions) - label) < 0.05
