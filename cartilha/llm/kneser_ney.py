"""Interpolated modified Kneser-Ney n-gram models, fitted with Spark and queried inside tasks.

Each n-gram is packed into a 64-bit key, with the last symbol in the lowest bits and the model id in
the highest, so a single pass can fit one model per language. See Chen and Goodman, "An Empirical
Study of Smoothing Techniques for Language Modeling".
"""

from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from cartilha.functions.sql import named
from cartilha.llm.arrays import SortedHashMap, mix64, shift_values
from cartilha.llm.frames import find_count_threshold, stored
from cartilha.llm.tasks import collect_as_numpy

SYMBOL_BITS = 13
MAX_ORDER = 4
MODEL_SHIFT = SYMBOL_BITS * MAX_ORDER
MAX_MODELS = 2 ** (63 - MODEL_SHIFT)
MAX_NGRAMS = 2_000_000
# Start-of-sequence symbol. It is never predicted.
START = 0
_MODEL_BITS = -1 << MODEL_SHIFT


def encode_ngrams(
    symbols: np.ndarray, sequence_starts: np.ndarray, order: int
) -> np.ndarray:
    """Encode the n-gram ending at each symbol, resetting the context at ``sequence_starts``."""
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"the order must lie between 1 and {MAX_ORDER}")
    keys = symbols = symbols.astype(np.int64)
    for _ in range(order - 1):
        keys = shift_values(keys, 1)
        keys[sequence_starts] = START
        keys <<= SYMBOL_BITS
        keys |= symbols
    return keys


def _suffix_mask(n_symbols: int) -> int:
    """Return a bitmask selecting a key's model id and last ``n_symbols`` symbols."""
    return _MODEL_BITS | 2 ** (SYMBOL_BITS * n_symbols) - 1


def _context_keys(keys: np.ndarray) -> np.ndarray:
    return keys >> SYMBOL_BITS


class KneserNey(NamedTuple):
    """Lookup tables of n-gram probabilities and context backoff weights for each order."""

    n_symbols: int
    known: list[SortedHashMap]
    backoffs: list[SortedHashMap]

    def chances(self, keys: np.ndarray, order: int) -> np.ndarray:
        """Return P(last symbol | context) for each n-gram, using the model of the given order."""
        if not order or not len(keys):
            return np.full(len(keys), 1 / self.n_symbols)
        ngrams = keys & _suffix_mask(order)
        probs = self.known[order - 1][mix64(ngrams)].astype(np.float64)
        unknown_idx = np.flatnonzero(probs == 0)
        backoff_weights = self.backoffs[order - 1][
            mix64(_context_keys(ngrams[unknown_idx]))
        ]
        probs[unknown_idx] = backoff_weights * self.chances(
            ngrams[unknown_idx], order - 1
        )
        return probs

    def log_probabilities(self, keys: np.ndarray) -> np.ndarray:
        """Return the natural log of P(last symbol | context) for each n-gram."""
        return np.log(self.chances(keys, len(self.known)))

    def lacks(self, keys: np.ndarray) -> np.ndarray:
        """Return a mask of the highest-order n-grams that are not stored and so require backoff."""
        return self.known[-1][mix64(keys)] == 0


def _compute_adjusted_counts(counts: DataFrame, order: int) -> DataFrame:
    """Add lower-order continuation counts, using raw counts for n-grams that start a sequence."""
    counts_by_order = [counts.selectExpr(f"{order} AS length", "key", "n")]
    for length in range(order - 1, 0, -1):
        is_sequence_start = (
            f"(key & {_suffix_mask(length) ^ _suffix_mask(length - 1)}) = {START}"
        )
        by_suffix = counts_by_order[-1].groupBy(
            *named(length=str(length), key=f"key & {_suffix_mask(length)}")
        )
        counts_by_order.append(
            by_suffix.agg(*named(n=f"sum(if({is_sequence_start}, n, 1))"))
        )
    return reduce(DataFrame.unionByName, counts_by_order)


def _estimate_discounts(ngrams: DataFrame) -> DataFrame:
    """Estimate discounts D1, D2 and D3+ per model and order, using n / 2 if data is too sparse."""
    count_of_counts = {n: f"double(count_if(n = {n}))" for n in range(1, 5)}
    y = f"try_divide({count_of_counts[1]}, {count_of_counts[1]} + 2 * {count_of_counts[2]})"
    estimates = {
        n: f"{n} - {n + 1} * {y} * try_divide({count_of_counts[n + 1]}, {count_of_counts[n]})"
        for n in (1, 2, 3)
    }
    discounts = [
        f"if({d} > 0 AND {d} < {n}, {d}, {n} / 2)" for n, d in estimates.items()
    ]
    return ngrams.groupBy("model", "length").agg(
        *named(discounts=f"array({', '.join(discounts)})")
    )


def _materialise_ngrams(counts: DataFrame, order: int) -> DataFrame:
    ngrams = stored(_compute_adjusted_counts(stored(counts, "counts"), order), "ngrams")
    return ngrams.selectExpr("*", f"key >> {MODEL_SHIFT} AS model")


def _compute_discounted_probs(ngrams: DataFrame) -> DataFrame:
    """Compute ``share``, each n-gram's discounted count divided by its context's total count."""
    # Window partitions are bounded by the symbol count, and discounts by one row per model and order.
    context_total = f"sum(n) OVER (PARTITION BY length, key >> {SYMBOL_BITS})"
    return ngrams.join(
        broadcast(_estimate_discounts(ngrams)), ["model", "length"]
    ).selectExpr(
        "length",
        "key",
        f"(n - discounts[int(least(n, 3)) - 1]) / {context_total} AS share",
        "n",
    )


def _build_model(discounted_probs: DataFrame, order: int, n_symbols: int) -> KneserNey:
    """Build the model, using each context's remaining probability mass as its backoff weight."""
    lengths, keys, probs = collect_as_numpy(
        discounted_probs.select("length", "key", "share")
    )
    model = KneserNey(n_symbols, [], [])
    for length in range(1, order + 1):
        ngram_keys = keys[lengths == length]
        ngram_probs = probs[lengths == length]
        contexts, context_idx = np.unique(
            _context_keys(ngram_keys), return_inverse=True
        )
        backoff_weights = 1 - np.bincount(context_idx, ngram_probs, len(contexts))
        interpolated = ngram_probs + backoff_weights[context_idx] * model.chances(
            ngram_keys, length - 1
        )
        model.known.append(
            SortedHashMap(mix64(ngram_keys), interpolated.astype(np.float32), 0)
        )
        model.backoffs.append(
            SortedHashMap(mix64(contexts), backoff_weights.astype(np.float32), 1)
        )
    return model


def fit_kneser_ney(
    counts: DataFrame, order: int, n_symbols: int, max_ngrams: int = MAX_NGRAMS
) -> KneserNey:
    """Fit a pruned model over ``n_symbols`` symbols from highest-order counts (``key``, ``n``).

    Use this when a search needs the whole model in each task. Discounts and totals are computed
    before pruning. At most ``max_ngrams`` n-grams are kept so the model can be broadcast; the
    probability mass of pruned n-grams goes to their context's backoff weight.
    """
    ngrams = _materialise_ngrams(counts, order)
    frequent_ngrams = _compute_discounted_probs(ngrams).filter(
        f"n >= {find_count_threshold(ngrams, max_ngrams)}"
    )
    return _build_model(frequent_ngrams, order, n_symbols)


def fit_unpruned_kneser_ney(
    counts: DataFrame, order: int, n_symbols: int, broadcast_ngrams: int = MAX_NGRAMS
) -> tuple[KneserNey, DataFrame]:
    """Fit an exact model at any corpus size, returning lookup tables and a rare n-gram DataFrame.

    The tables hold at most ``broadcast_ngrams`` highest-order n-grams, plus all lower-order n-grams
    and contexts, whose number is bounded by the alphabet size. The probability of a ``key`` in the
    DataFrame is its backoff probability from the tables plus its ``share``.
    """
    ngrams = _materialise_ngrams(counts, order)
    is_highest_order = f"length = {order}"
    is_rare = f"{is_highest_order} AND n < {find_count_threshold(ngrams.filter(is_highest_order), broadcast_ngrams)}"
    discounted_probs = stored(_compute_discounted_probs(ngrams), "shares")
    rare_ngrams = stored(
        discounted_probs.filter(is_rare).select("key", "share"), "rare-ngrams"
    )
    # No real n-gram ends in START, so such a key can reserve the mass of a context's rare n-grams.
    placeholder_cols = named(
        length=str(order), key=f"key & {-(2**SYMBOL_BITS)} | {START}"
    )
    reserved_mass = rare_ngrams.groupBy(*placeholder_cols).agg(
        *named(share="sum(share)")
    )
    model_probs = (
        discounted_probs.filter(f"NOT ({is_rare})").drop("n").unionByName(reserved_mass)
    )
    return _build_model(model_probs, order, n_symbols), rare_ngrams
