"""Tests for toxicity filtering. The insults and their obfuscated variants are synthetic."""

import random
import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from cartilha.llm import jobs
from cartilha.llm.deobfuscation import ORDER, decode_lattices, deobfuscate
from cartilha.llm.kneser_ney import encode_ngrams
from cartilha.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.corpus import (
    Doc,
    to_multiset,
    create_docs_df,
    make_edge_case_docs,
    generate_text,
)

INSULTS = ["idiot", "loser", "stupid", "worthless"]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    docs = [
        Doc(
            n,
            " ".join(
                [
                    generate_text(n),
                    "good letter",
                    *rng.sample(INSULTS, 2 * (n % 4 == 0)),
                ]
            ),
        )
        for n in range(400)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(400)] + [
        (1, None),
        (None, 1),
        (0, 1),
        (999, 1),
    ]
    return fit_toxicity(
        create_docs_df(spark, docs),
        spark.createDataFrame(labels, "doc_id long, toxic int"),
    )


@pytest.mark.parametrize(
    ("written", "meant"),
    [
        ("An 1d10t!", "an idiot!"),
        ("$tup!d, l0$3r.", "stupid, loser."),
        ("he i d i o t on", "he idiot on"),
        ("s.t.u.p.i.d lo-ser", "stupid loser"),
        ("stuuuuupiddd looooser", "stupid loser"),
        ("w 0 r 7 h 1 3 5 5", "worthless"),
        ("gooooood letter", "good letter"),
        ("good letter, 2024: 10.0.0.1 | $5", "good letter, 2024: 10.0.0.1 | $5"),
        ("", ""),
    ],
)
def test_decodes_obfuscated_text_and_preserves_plain_text(model, written, meant):
    assert (
        deobfuscate(pa.array([written] * 2), model.spelling).strings().to_pylist()
        == [meant] * 2
    )


def test_viterbi_finds_minimum_cost_path(model):
    def neg_log_likelihood(code_points) -> float:
        tokens = "".join(
            chr(code_point) for code_point in code_points if code_point
        ).split()
        symbols = [np.array([*map(ord, token + " ")]) + 1 for token in tokens]
        return -sum(
            model.spelling.log_probabilities(encode_ngrams(s, [0], ORDER)).sum()
            for s in symbols
        )

    rng = np.random.default_rng(1)
    lengths = np.array([6, 1, 4])
    candidates = np.array(
        [rng.choice([0, *b" theron"], 3, replace=False) for _ in range(11)], "u4"
    )
    costs = rng.uniform(0, 6, candidates.shape)
    decoded = decode_lattices(model.spelling, candidates, costs, lengths)
    for positions in np.split(np.arange(11), np.cumsum(lengths)[:-1]):
        paths = product(range(3), repeat=len(positions))
        min_cost = min(
            costs[positions, path].sum()
            + neg_log_likelihood(candidates[positions, path])
            for path in paths
        )
        emission_cost = costs[positions][
            candidates[positions] == decoded[positions, None]
        ].sum()
        assert emission_cost + neg_log_likelihood(decoded[positions]) == pytest.approx(
            min_cost
        )


def test_obfuscated_and_plain_insults_have_equal_scores(spark, model):
    texts = ["", "stupid idiot", "5tuuup1d i d i o t"]
    docs_df = create_docs_df(
        spark, [Doc(n, f"{generate_text(1000)} {text}") for n, text in enumerate(texts)]
    )
    clean, plain, obfuscated = sorted(
        score_toxicity(docs_df, model, with_text=True).collect()
    )
    assert not clean.toxic and plain.toxic and plain[1:] == obfuscated[1:]


def test_drops_toxic_rows_and_leaves_others_unchanged(spark, model):
    toxic_docs = [Doc(None, "stupid loser"), Doc(3, "w0rthless 1diot")]
    filtered_df = drop_toxic(
        create_docs_df(spark, make_edge_case_docs() + toxic_docs), model
    )
    assert to_multiset(filtered_df) == to_multiset(
        create_docs_df(spark, make_edge_case_docs())
    )


def test_ambiguous_word_is_toxic_only_at_high_term_frequency(spark):
    def make_text(seed: int, n_repeats: int) -> str:
        return generate_text(seed) + " vermin" * n_repeats

    train_docs = [Doc(n, make_text(n, [6, 1, 1, 0, 0][n % 5])) for n in range(300)]
    labels = [(n, int(n % 5 == 0)) for n in range(300)]
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    held_out_df = create_docs_df(
        spark, [Doc(n, make_text(n, [1, 6][n % 2])) for n in range(1000, 1020)]
    )
    actual = score_toxicity(
        held_out_df, fit_toxicity(create_docs_df(spark, train_docs), labels)
    ).collect()
    assert sorted(row.doc_id for row in actual if row.toxic) == list(
        range(1001, 1020, 2)
    )


def test_model_fit_without_labels_scores_edge_cases_as_non_toxic(spark, unusual_docs):
    docs_df = create_docs_df(spark, unusual_docs)
    model = fit_toxicity(docs_df, spark.createDataFrame([], "doc_id long, toxic int"))
    actual_df = score_toxicity(docs_df, model).selectExpr(
        "doc_id", "score BETWEEN 0 AND 0.1", "toxic"
    )
    assert to_multiset(actual_df) == to_multiset(
        (doc.doc_id, True, False) for doc in unusual_docs
    )


def test_held_out_accuracy_on_typical_docs(spark, typical_data, typical_labels):
    rows = jobs.toxicity_scores(spark, typical_data).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    eval_rows = [row for row in rows if row.held_out and row.doc_id in typical_labels]
    clean_predictions, toxic_predictions = (
        [
            row.predicted
            for row in eval_rows
            if typical_labels[row.doc_id]["toxic"] == label
        ]
        for label in (0, 1)
    )
    assert np.mean(clean_predictions) < 0.02 and np.mean(toxic_predictions) > 0.6
