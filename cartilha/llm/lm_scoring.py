"""Text scoring with unigram and log-bilinear language models trained on a full corpus.

Tokens are ASCII-lowercased words plus one end token per text, identified by their 64-bit hashes.
Spark counts every token. Frequent tokens are broadcast and rare ones are looked up with a join, so
counts are exact at any vocabulary size.

The neural model predicts the most frequent tokens plus one out-of-vocabulary (OOV) symbol, whose
probability is split among the remaining tokens by count. Both models are therefore distributions
over the same tokens. Training runs in passes over disjoint corpus splits of increasing size. In
each pass, every task trains on its partition from the current weights, and Spark averages the
results.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame

from cartilha.functions.sql import literal, named
from cartilha.llm.arrays import (
    SortedHashMap,
    sum_segments,
    shift_values,
    hash_short_ranges,
)
from cartilha.llm.frames import find_count_threshold, ensure_parallelism, stored
from cartilha.llm.log_bilinear import WeightLayout, LogBilinear, Trainer
from cartilha.llm.tasks import (
    Columns,
    count_keys,
    collect_as_numpy,
    map_partitions,
    map_texts,
    slice_batches,
)
from cartilha.llm.texts import Texts

SMOOTHING = 0.5
MAX_BROADCAST_TOKENS = 2**20
# Training pass boundaries, in sixteenths of the corpus. Early passes are short so that tasks
# converge on a shared embedding space before training independently for longer.
PASSES = (0, 1, 4, 16)
# Number of hash buckets for OOV context tokens, keyed by their first two bytes.
_SPELLINGS = 1021
_END_TOKEN = np.uint64(0)


class Tokens(NamedTuple):
    hashes: np.ndarray
    spellings: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Tokens":
        texts = Texts.of(column).lowered()
        starts, ends, offsets = texts.words()
        hashes = hash_short_ranges(texts.data, starts, ends)
        prefix_buckets = (
            texts.data[starts].astype(np.int32) << 8 | texts.data[starts + 1]
        ) % _SPELLINGS
        with_end_tokens = np.insert(hashes, offsets[1:], _END_TOKEN), np.insert(
            prefix_buckets, offsets[1:], 0
        )
        return cls(*with_end_tokens, offsets + np.arange(len(offsets)))


class Vocabulary(NamedTuple):
    """Ranks and counts of frequent tokens. All other tokens share the next rank, with count 0."""

    ranks: SortedHashMap
    counts: np.ndarray
    n_tokens: int
    n_different: int

    @property
    def mass(self) -> float:
        """Total smoothed count, including one extra token that represents all unseen tokens."""
        return self.n_tokens + SMOOTHING * (self.n_different + 1)

    def unigram(self, layout: WeightLayout) -> np.ndarray:
        """Return each symbol's unigram probability: the most frequent tokens by rank, then OOV."""
        probs = (self.counts[:-1][: layout.n_symbols - 1] + SMOOTHING) / self.mass
        return np.pad(
            np.append(probs, 1 - probs.sum()), (0, layout.n_symbols - len(probs) - 1)
        )

    def examples(
        self, tokens: Tokens, layout: WeightLayout
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's rank, context input ids and target symbol."""
        ranks = self.ranks[tokens.hashes]
        oov_id = min(len(self.ranks), layout.n_symbols - 1)
        inputs = [np.where(ranks < oov_id, ranks, layout.n_symbols + tokens.spellings)]
        for _ in range(layout.context):
            inputs.append(shift_values(inputs[-1], 1))
            # No token uses the OOV id as its input, so reuse it as start-of-text padding.
            inputs[-1][tokens.offsets[:-1]] = oov_id
        return ranks, np.stack(inputs[1:], axis=1), np.minimum(ranks, oov_id)


class LanguageModel(NamedTuple):
    vocabulary: Broadcast
    rare_counts: DataFrame
    network: LogBilinear


def _train_pass(
    texts: DataFrame, vocabulary: Broadcast, model: LogBilinear, seed: int
) -> LogBilinear:
    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        trainer = Trainer(model, [seed, TaskContext.get().partitionId()])
        for batch in slice_batches(batches):
            trainer.learn(
                *vocabulary.value.examples(Tokens.of(batch["text"]), model.layout)[1:]
            )
        if trainer.n_tokens:
            row_ids = np.arange(len(model.weights))
            yield dict(
                zip(weight_cols, trainer.model.weights.T.copy(), strict=True)
            ) | {
                "row": row_ids,
                "n": np.full(len(row_ids), trainer.n_tokens),
            }

    weight_cols = [f"w{dim}" for dim in range(model.layout.dimension)]
    partition_weights = map_partitions(
        ensure_parallelism(texts),
        train_partition,
        " float, ".join([*weight_cols, "row int, n long"]),
    )
    weighted_means = named(
        **{
            column: f"float(sum(double({column}) * n) / sum(n))"
            for column in weight_cols
        }
    )
    row_ids, *averaged_weights = collect_as_numpy(
        partition_weights.groupBy("row").agg(*weighted_means)
    )
    weights = (
        np.stack(averaged_weights, axis=1)[np.argsort(row_ids)]
        if len(row_ids)
        else model.weights
    )
    return LogBilinear(model.layout, model.unigram, weights)


def fit_language_model(
    docs: DataFrame,
    n_classes: int = 64,
    context_size: int = 2,
    embedding_dim: int = 16,
    broadcast_tokens: int = MAX_BROADCAST_TOKENS,
    seed: int = 0,
) -> LanguageModel:
    """Fit both models on the ``text`` column. The network has ``n_classes ** 2`` output symbols.

    Its weights depend on the seed and input partitioning, but are unaffected by task retries.
    """
    texts = docs.selectExpr("string(text) AS text")
    counts = stored(
        count_keys(texts, lambda batch: Tokens.of(batch["text"]).hashes), "tokens"
    )
    min_count = find_count_threshold(counts, broadcast_tokens)
    keys, frequencies = collect_as_numpy(counts.filter(f"n >= {min_count}"))
    sort_idx = np.lexsort((keys, -frequencies))
    ranks = SortedHashMap(
        keys[sort_idx], np.arange(len(keys), dtype=np.int32), len(keys)
    )
    totals = counts.selectExpr("coalesce(sum(n), 0)", "count(*)").first()
    vocabulary = Vocabulary(ranks, np.append(frequencies[sort_idx], 0), *totals)
    vocabulary_broadcast = docs.sparkSession.sparkContext.broadcast(vocabulary)

    layout = WeightLayout(
        n_classes**2 + _SPELLINGS, n_classes, n_classes, context_size, embedding_dim
    )
    network = LogBilinear(
        layout, vocabulary.unigram(layout), layout.initial_weights(seed)
    )
    for start, end in pairwise(PASSES):
        train_split = texts.filter(
            f"pmod(xxhash64({seed}, text), {PASSES[-1]}) BETWEEN {start} AND {end - 1}"
        )
        network = _train_pass(train_split, vocabulary_broadcast, network, seed + end)
    return LanguageModel(
        vocabulary_broadcast, counts.filter(f"n < {min_count}"), network
    )


def _score(column: pa.Array, vocabulary: Vocabulary, network: LogBilinear) -> Columns:
    tokens = Tokens.of(column)
    ranks, contexts, symbols = vocabulary.examples(tokens, network.layout)
    counts = vocabulary.counts[ranks]
    log_prob_ratios = network.log_probabilities(contexts, symbols) - np.log(
        network.unigram[symbols]
    )
    rare_idx = np.flatnonzero(counts == 0)
    return {
        "n_tokens": np.diff(tokens.offsets),
        "unigram": sum_segments(
            np.log10((counts + SMOOTHING) / vocabulary.mass), tokens.offsets
        ),
        "lift": sum_segments(log_prob_ratios, tokens.offsets) / np.log(10),
        "rare": pa.ListArray.from_arrays(
            np.searchsorted(rare_idx, tokens.offsets),
            tokens.hashes[rare_idx].view(np.int64),
        ),
    }


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute each row's log10 probability: ``base_score`` (unigram) and ``score`` (neural).

    Also returns ``doc_id``, ``n_tokens``, ``n_known`` (seen in training) and ``train_tokens``. Null
    and empty texts contain only the end token. Duplicate rows get identical scores. A model fitted
    on an empty corpus has only the unseen token, so it scores every text 0.
    """
    vocabulary = model.vocabulary
    network = model.network
    scored = map_texts(
        docs.selectExpr("doc_id", "string(text) AS text"),
        lambda batch: _score(batch["text"], vocabulary.value, network),
        "n_tokens long, unigram double, lift double, rare array<long>",
    )
    helper_cols = named(number="monotonically_increasing_id()", n_rare="size(rare)")
    scored = stored(scored.select("*", *helper_cols), "scores")
    # Correct for rare tokens that were scored as unseen. Being rare, they do not skew the join.
    corrections = (
        scored.selectExpr("number", "explode(rare) AS key")
        .join(model.rare_counts, "key")
        .groupBy("number")
        .agg(
            *named(n_seen="count(*)", gain=f"sum(log10(1 + n / {literal(SMOOTHING)}))")
        )
    )
    return scored.join(corrections, "number", "left").selectExpr(
        "doc_id",
        "n_tokens",
        "n_tokens - n_rare + coalesce(n_seen, 0) AS n_known",
        f"{vocabulary.value.n_tokens}L AS train_tokens",
        "unigram + coalesce(gain, 0) AS base_score",
        "unigram + coalesce(gain, 0) + lift AS score",
    )
