from collections import Counter

import numpy as np
import pytest

from cartilha.llm.kneser_ney import (
    MODEL_SHIFT,
    START,
    SYMBOL_BITS,
    fit_kneser_ney,
    fit_unpruned_kneser_ney,
    encode_ngrams,
)

N_SYMBOLS = 40


def key(ngram: tuple, model_id: int = 0) -> int:
    return model_id << MODEL_SHIFT | sum(
        s << SYMBOL_BITS * n for n, s in enumerate(reversed(ngram))
    )


def generate_trigram_counts(seed: int) -> Counter:
    sequences = np.minimum(
        np.random.default_rng(seed).zipf(1.4, (150, 12)), N_SYMBOLS - 2
    ).tolist()
    return Counter(
        g for seq in sequences for g in zip([START, START, *seq], [START, *seq], seq)
    )


def reference_probability(counts: Counter, ngram: tuple) -> float:
    if not ngram:
        return 1 / N_SYMBOLS
    lower_order_counts = Counter()
    for gram, count in counts.items():
        lower_order_counts[gram[1:]] += count if gram[1:2] == (START,) else 1
    lower_order_prob = reference_probability(lower_order_counts, ngram[1:])
    count_freqs = Counter(counts.values())

    def compute_discount(count: int) -> float:
        n = min(count, 3)
        if not count_freqs[n] or not count_freqs[1]:
            return n / 2
        estimate = (
            n
            - (n + 1)
            * count_freqs[1]
            / (count_freqs[1] + 2 * count_freqs[2])
            * count_freqs[n + 1]
            / count_freqs[n]
        )
        return estimate if 0 < estimate < n else n / 2

    context_counts = [
        count for gram, count in counts.items() if gram[:-1] == ngram[:-1]
    ]
    if not context_counts:
        return lower_order_prob
    discounted_count = counts[ngram] - compute_discount(counts[ngram])
    return (
        discounted_count + sum(map(compute_discount, context_counts)) * lower_order_prob
    ) / sum(context_counts)


def fit_model(spark, fit=fit_kneser_ney, **options):
    rows = [
        (key(gram, model_id), n)
        for model_id in (0, 1)
        for gram, n in generate_trigram_counts(model_id).items()
    ]
    return fit(spark.createDataFrame(rows, "key long, n long"), 3, N_SYMBOLS, **options)


def test_ngrams_do_not_cross_sequence_boundaries():
    keys = encode_ngrams(np.array([1, 2, 3, 4, 5]), np.array([0, 3]), 3)
    assert keys.tolist() == [
        key(gram) for gram in [(1,), (1, 2), (1, 2, 3), (4,), (4, 5)]
    ]


def test_model_probabilities_match_reference(spark):
    model = fit_model(spark)
    counts = generate_trigram_counts(1)
    ngrams = [
        *list(counts)[:25],
        (1, 1, 40),
        (40, 1, 2),
        (39, 39, 1),
        (START, START, 39),
    ]
    actual = np.exp(
        model.log_probabilities(np.array([key(gram, 1) for gram in ngrams]))
    )
    assert actual == pytest.approx(
        [reference_probability(counts, gram) for gram in ngrams], rel=1e-5
    )


def test_broadcast_model_plus_rare_ngram_terms_matches_reference(spark):
    (model, rare_df), counts = fit_model(
        spark, fit_unpruned_kneser_ney, broadcast_ngrams=50
    ), generate_trigram_counts(1)
    ngrams = [*list(counts)[:40], (1, 1, 40), (40, 1, 2)]
    rare_terms = dict(rare_df.collect())
    keys = np.array([key(gram, 1) for gram in ngrams])
    assert 0 < len(generate_trigram_counts(0)) + len(counts) - len(rare_terms) <= 50
    assert model.lacks(keys[:40]).tolist() == [k in rare_terms for k in keys[:40]]
    actual = np.exp(model.log_probabilities(keys)) + [
        rare_terms.get(k, 0) for k in keys
    ]
    assert actual == pytest.approx(
        [reference_probability(counts, gram) for gram in ngrams], rel=1e-5
    )


def test_pruned_model_probabilities_sum_to_one(spark):
    model = fit_model(spark, max_ngrams=200)
    assert 0 < sum(map(len, model.known)) <= 200
    for context in (START, START), (1, 1), (2, 7), (39, 39):
        keys = np.array([key((*context, symbol)) for symbol in range(1, N_SYMBOLS + 1)])
        assert np.exp(model.log_probabilities(keys)).sum() == pytest.approx(1, rel=1e-5)
