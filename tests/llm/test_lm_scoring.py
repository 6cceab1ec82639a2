import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from cartilha.llm import jobs
from cartilha.llm.lm_scoring import fit_language_model, score_texts
from cartilha.llm.log_bilinear import WeightLayout, LogBilinear
from tests.llm.corpus import Doc, create_docs_df, lowered, words

LAYOUT = WeightLayout(n_inputs=7, n_classes=3, class_size=4, context=2, dimension=6)


def make_random_model() -> LogBilinear:
    rng = np.random.default_rng(1)
    weights = rng.normal(0, 0.5, LAYOUT.initial_weights(0).shape)
    return LogBilinear(LAYOUT, rng.dirichlet(np.ones(12)), weights)


def assert_unigram_scores(rows, train_docs: list[Doc], docs: list[Doc]) -> None:
    def tokenize(doc: Doc) -> list:
        return [*words(lowered(doc.text)), None]

    counts = Counter(token for doc in train_docs for token in tokenize(doc))
    total = counts.total()
    smoothed_total = total + 0.5 * (len(counts) + 1)
    expected = []
    for doc in docs:
        freqs = [counts[token] for token in tokenize(doc)]
        score = sum(math.log10((count + 0.5) / smoothed_total) for count in freqs)
        expected.append(
            (str(doc.doc_id), len(freqs), sum(map(bool, freqs)), total, score)
        )
    actual = [
        (str(r.doc_id), r.n_tokens, r.n_known, r.train_tokens, r.base_score)
        for r in rows
    ]
    for actual_row, expected_row in zip(sorted(actual), sorted(expected), strict=True):
        assert actual_row == (
            *expected_row[:4],
            pytest.approx(expected_row[4], rel=1e-10),
        )


def test_conditional_probabilities_sum_to_one():
    for context in [0, 0], [3, 6]:
        log_probs = make_random_model().log_probabilities(
            np.tile(context, (12, 1)), np.arange(12)
        )
        assert np.exp(log_probs).sum() == pytest.approx(1)


def test_gradient_matches_finite_difference_of_nce_objective():
    model = make_random_model()
    rng = np.random.default_rng(2)
    contexts = rng.integers(0, 7, (5, 2))
    symbols = rng.integers(0, 12, 5)
    noise = rng.integers(0, 12, (2, 4))

    def nce_objective(weights: np.ndarray) -> float:
        embeddings, projection, class_vectors, symbol_vectors = LAYOUT.tables(weights)
        total = 0.0
        for n, (context, symbol) in enumerate(zip(contexts, symbols)):
            for vectors, size in (class_vectors, 4), (symbol_vectors, 1):
                logits = vectors @ (embeddings[context].ravel() @ projection) - np.log(
                    4
                )
                total -= np.logaddexp(
                    0, [-logits[symbol // size], *logits[noise[n // 3] // size]]
                ).sum()
        return total

    step = 1e-6 * rng.normal(size=model.weights.shape)
    finite_diff = (
        nce_objective(model.weights + step) - nce_objective(model.weights - step)
    ) / 2
    assert (model.gradient(contexts, symbols, noise) * step).sum() == pytest.approx(
        finite_diff, rel=1e-4
    )


def test_word_order_affects_neural_score_but_not_unigram_score(spark):
    def make_cyclic_tokens(start: int) -> list[str]:
        return [f"w{n % 30}" for n in range(start, start + 2000)]

    model = fit_language_model(
        create_docs_df(
            spark,
            [Doc(n, f"{n} {' '.join(make_cyclic_tokens(n))}") for n in range(150)],
        )
    )
    sequences = make_cyclic_tokens(7), random.Random(1).sample(
        make_cyclic_tokens(7), 2000
    )
    docs_df = create_docs_df(
        spark, [Doc(n, " ".join(tokens)) for n, tokens in enumerate(sequences)]
    )
    ordered, shuffled = sorted(score_texts(docs_df, model).collect())
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert shuffled.score < ordered.base_score < 3 * ordered.score < 0


def test_scores_edge_cases_when_vocabulary_exceeds_broadcast_limit(spark, unusual_docs):
    train_docs = unusual_docs[::2]
    docs = [*unusual_docs, Doc(99, "never seen")]
    model = fit_language_model(
        create_docs_df(spark, train_docs), n_classes=4, broadcast_tokens=40
    )
    rows = score_texts(create_docs_df(spark, docs), model).collect()
    assert_unigram_scores(rows, train_docs, docs)
    assert all(-math.inf < row.score <= 0 for row in rows)
    assert score_texts(create_docs_df(spark, []), model).count() == 0


def test_lm_scores_report_on_typical_docs(spark, typical_data, typical_docs):
    rows = jobs.language_model_scores(spark, typical_data).collect()
    train_docs = [
        doc for doc in typical_docs if zlib.crc32(b"%d" % doc.doc_id) % 5 != 1
    ]
    assert_unigram_scores(rows, train_docs, typical_docs)
    assert {row.doc_id for row in rows if not row.held_out} == {
        doc.doc_id for doc in train_docs
    }
    assert np.mean([row.score > row.base_score for row in rows if row.held_out]) > 0.9
