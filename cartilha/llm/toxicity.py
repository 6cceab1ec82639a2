"""Toxicity scoring of deobfuscated text.

Candidate features are selected in Spark: words and stems associated with the toxic examples,
either by any occurrence or only by frequent repetition within a text. A sparse logistic regression
then drops the redundant ones. Weights are non-negative so that benign words cannot offset toxic
ones.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc

from cartilha.functions.sql import literal, named
from cartilha.llm.arrays import (
    SortedHashMap,
    read_leading_bytes,
    mix64,
    lengths_to_offsets,
    owners,
    hash_short_ranges,
    find_true_runs,
)
from cartilha.llm.deobfuscation import fit_spelling_model, deobfuscate
from cartilha.llm.frames import sample_distinct_keys, wrap_in_struct, stored
from cartilha.llm.kneser_ney import KneserNey
from cartilha.llm.tasks import Columns, count_keys, collect_as_numpy, map_texts
from cartilha.llm.texts import SPACE, Characters

THRESHOLD = 0.3
MAX_EXAMPLES = 30_000
MAX_TERMS = 10_000
STEM_BYTES = (5, 6, 7)
# A term is frequent in a text if it occurs more than once, and at least once per this many words.
REPETITION_WORDS = 100
_SLICE_BYTES = 1024 * 1024
# The low bits of a term's hash are zeroed to make room for two flags or a row index.
_FLAG_BITS_MASK = np.uint64(2**17 - 1)
_TOXIC, _HARPS = 1, 2
_L1_PENALTY = 0.3
_L2_PENALTY = 0.03
_FIT_STEPS = 300


def extract_terms(texts: Characters) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return ``(hashes, text indices)`` for whole words, followed by one pair per stem length."""
    points, offsets = texts.letters_only()
    text_idx = owners(
        np.diff(np.searchsorted(np.flatnonzero(points == SPACE), offsets))
    )
    data = np.frombuffer(points.tobytes().decode("utf-32-le").encode(), np.uint8)
    starts, ends = find_true_runs(data != SPACE)
    terms = [(hash_short_ranges(data, starts, ends), text_idx)]
    prefixes = read_leading_bytes(data, starts, 8)
    for n_bytes in STEM_BYTES:
        word_idx = np.flatnonzero(ends - starts >= n_bytes)
        terms.append(
            (
                mix64(prefixes[word_idx] & np.uint64(256**n_bytes - 1)),
                text_idx[word_idx],
            )
        )
    return [(hashes & ~_FLAG_BITS_MASK, indices) for hashes, indices in terms]


class Hits(NamedTuple):
    """Sparse document-term matrix over a lexicon, in coordinate (COO) format and sorted by text."""

    text: np.ndarray
    term: np.ndarray
    strength: np.ndarray

    @classmethod
    def of(cls, texts: Characters, lexicon: SortedHashMap) -> "Hits":
        """Build the matrix using square-root term frequency with mild length normalization."""
        terms, pairs = extract_terms(texts), []
        for hashes, row_idx in terms:
            term_idx = lexicon[hashes]
            pairs.append(row_idx[term_idx >= 0] << 32 | term_idx[term_idx >= 0])
        pairs, counts = np.unique(np.concatenate(pairs), return_counts=True)
        text_idx, term_idx = np.divmod(pairs, 2**32)
        n_words = np.bincount(terms[0][1])[text_idx]
        return cls(text_idx, term_idx, np.sqrt(counts) * (300 / (n_words + 100)) ** 0.3)

    def chances(self, weights: np.ndarray, bias: float, n_texts: int) -> np.ndarray:
        logits = bias + np.bincount(
            self.text, weights[self.term] * self.strength, n_texts
        )
        return np.exp(-np.logaddexp(0, -logits))


def fit_weights(
    features: Hits, labels: np.ndarray, n_terms: int
) -> tuple[np.ndarray, float]:
    """Fit an elastic-net logistic regression with projected Adagrad and return (weights, bias)."""
    weights = np.zeros(n_terms)
    grad_sq_sum = np.ones(n_terms)
    bias = -3.0
    bias_grad_sq_sum = 1.0
    for _ in range(_FIT_STEPS):
        residuals = labels - features.chances(weights, bias, len(labels))
        loglik_grad = np.bincount(
            features.term, residuals[features.text] * features.strength, n_terms
        )
        grad = loglik_grad - _L1_PENALTY - _L2_PENALTY * weights
        grad_sq_sum += grad**2
        weights = np.maximum(weights + grad / np.sqrt(grad_sq_sum), 0)
        bias_grad_sq_sum += residuals.sum() ** 2
        bias += residuals.sum() / np.sqrt(bias_grad_sq_sum)
    return weights, float(bias)


class ToxicityModel(NamedTuple):
    spelling: KneserNey
    lexicon: SortedHashMap
    weights: np.ndarray
    bias: float

    def scores(self, deobfuscated: Characters) -> np.ndarray:
        features = Hits.of(deobfuscated, self.lexicon)
        return features.chances(self.weights, self.bias, len(deobfuscated.offsets) - 1)


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample labelled documents and deduplicate by text. A text is toxic if any label says so."""
    non_null = labels.filter("toxic IS NOT NULL")
    sampled = non_null.join(
        broadcast(sample_distinct_keys(non_null, "doc_id", max_examples)), "doc_id"
    )
    sampled = sampled.groupBy("doc_id").agg(*named(toxic="max(int(toxic)) = 1"))
    texts = docs.selectExpr("doc_id", "string(text) AS text").join(
        broadcast(sampled), "doc_id"
    )
    return texts.groupBy("text").agg(*named(toxic="max(toxic)"))


def _extract_labelled_terms(batch: pa.RecordBatch) -> np.ndarray:
    """Return each example's distinct term hashes, with flags in the low bits.

    ``_TOXIC`` is set if the example is toxic, and ``_HARPS`` if the term is frequent in it.
    """
    terms = extract_terms(Characters.of(batch["text"]))
    pairs = np.concatenate(
        [hashes | row_idx.view(np.uint64) for hashes, row_idx in terms]
    )
    pairs, counts = np.unique(pairs, return_counts=True)
    row_idx = pairs & _FLAG_BITS_MASK
    is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[row_idx]
    is_frequent = (counts > 1) & (
        REPETITION_WORDS * counts >= np.bincount(terms[0][1])[row_idx]
    )
    return pairs & ~_FLAG_BITS_MASK | (_TOXIC * is_toxic + _HARPS * is_frequent).view(
        np.uint64
    )


def _build_lexicon(examples: DataFrame, max_terms: int) -> SortedHashMap:
    """Map the terms with the highest smoothed share of toxic examples to feature indices."""
    counts = (
        count_keys(examples, _extract_labelled_terms, int(_FLAG_BITS_MASK))
        .selectExpr(
            "*", f"explode(array_distinct(array(0L, key & {_HARPS}))) AS manner"
        )
        .groupBy("manner", *named(term=f"key & {~(_TOXIC | _HARPS)}"))
        .agg(*named(n_toxic=f"sum((key & {_TOXIC}) * n)", n="sum(n)"))
    )
    candidates = counts.filter("n_toxic > 1 AND 2 * n_toxic > n").groupBy("term")
    ranked = candidates.agg(*named(lean="max(n_toxic / (n + 5))")).orderBy(
        desc("lean"), "term"
    )
    (terms,) = collect_as_numpy(ranked.limit(max_terms).select("term"))
    return SortedHashMap(terms, np.arange(len(terms)), -1)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Fit a spelling model on all ``docs`` and a classifier on ``labels`` (``doc_id``, ``toxic``).

    The classifier is trained on at most ``max_examples`` labelled documents, sampled by hash, with
    up to ``max_terms`` candidate features. Null labels and ids are ignored. If there are no toxic
    examples, the model flags no text as toxic.
    """
    spelling_model = fit_spelling_model(docs)
    spelling_bc = docs.sparkSession.sparkContext.broadcast(spelling_model)
    examples = map_texts(
        _sample_training_examples(docs, labels, max_examples),
        lambda batch: {"text": deobfuscate(batch["text"], spelling_bc.value).strings()},
        "text string",
        _SLICE_BYTES,
    )
    examples = stored(examples, "examples")
    lexicon = _build_lexicon(examples, max_terms)

    def featurize(batch: pa.RecordBatch) -> Columns:
        features = Hits.of(Characters.of(batch["text"]), lexicon)
        offsets = lengths_to_offsets(np.bincount(features.text, minlength=len(batch)))
        return {
            "terms": pa.ListArray.from_arrays(offsets, features.term),
            "strengths": pa.ListArray.from_arrays(offsets, features.strength),
        }

    table = map_texts(
        examples, featurize, "terms array<int>, strengths array<double>"
    ).toArrow()
    is_toxic, terms, strengths = (column.combine_chunks() for column in table.columns)
    features = Hits(
        *map(
            np.asarray,
            (pc.list_parent_indices(terms), terms.flatten(), strengths.flatten()),
        )
    )
    return ToxicityModel(
        spelling_model,
        lexicon,
        *fit_weights(features, np.asarray(is_toxic), len(lexicon)),
    )


def _score_rows(df: DataFrame, model: ToxicityModel, with_text: bool) -> DataFrame:
    model_bc = df.sparkSession.sparkContext.broadcast(model)

    def score_batch(batch: pa.RecordBatch) -> Columns:
        deobfuscated = deobfuscate(batch["text"], model_bc.value.spelling)
        text_cols = {"restored": deobfuscated.strings()} if with_text else {}
        return {"score": model_bc.value.scores(deobfuscated)} | text_cols

    return map_texts(
        df, score_batch, "score double" + ", restored string" * with_text, _SLICE_BYTES
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    with_text: bool = False,
) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1 and a ``toxic`` flag for each row.

    The score depends only on the text, so duplicate rows get the same score. Null or empty text is
    scored like text with no toxic terms. ``with_text`` adds the deobfuscated text as ``restored``.
    """
    scored = _score_rows(
        docs.selectExpr("doc_id", "string(text) AS text"), model, with_text
    )
    return scored.selectExpr("*", f"score >= {literal(threshold)} AS toxic")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged, in one pass without a shuffle."""
    scored = _score_rows(
        wrap_in_struct(docs).selectExpr("row", "string(row.text) AS text"), model, False
    )
    return scored.filter(f"score < {literal(threshold)}").select("row.*")
