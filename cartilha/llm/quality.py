"""Document quality filters based on text statistics and per-language perplexity bounds.

A class-based word n-gram model is fitted per language on the whole corpus. The most frequent words
each get their own class, and all other words are classified by shape and length. This yields two
metrics: word perplexity, which is high for gibberish and text in another language, and class
perplexity, which is low for lists, all-caps text and repetition. Each metric has per-language lower
and upper bounds, and a document is rejected if either metric is out of bounds.

Frequent words and n-grams are broadcast and the rest are looked up with joins, so nothing is
pruned, regardless of corpus size.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from cartilha.functions.sql import named
from cartilha.llm.arrays import (
    GOLDEN_RATIO_64,
    SortedHashMap,
    mix64,
    sum_segments,
    shift_values,
    hash_short_ranges,
)
from cartilha.llm.frames import find_count_threshold, stored
from cartilha.llm.kneser_ney import (
    MAX_MODELS,
    MAX_NGRAMS,
    MODEL_SHIFT,
    SYMBOL_BITS,
    KneserNey,
    fit_unpruned_kneser_ney,
    encode_ngrams,
)
from cartilha.llm.tasks import Columns, count_keys, collect_as_numpy, map_texts
from cartilha.llm.texts import (
    LINE_FEED,
    Texts,
    WordRanges,
    build_byte_class_table,
    is_space,
)
from cartilha.operators.joins import lookup_join
from cartilha.sources.layouts import to_ddl

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"
ORDER = 3
COMMON_WORDS = 100
MAX_BROADCAST_WORDS = 2**20
IQR_MULTIPLIER = 3.0
# Perplexity bounds also allow for this many standard errors of a document's mean surprisal.
_STANDARD_ERRORS = 3.0

_IS_SYMBOL = build_byte_class_table({SYMBOLS: 1}, other=0)
# Bit flags for the character classes that make up a word's shape. Lowercase letters set no bit.
_SHAPE_BITS = build_byte_class_table(
    {
        bytes(range(0x21, 0x7F)): 1,
        b"abcdefghijklmnopqrstuvwxyz": 0,
        b"ABCDEFGHIJKLMNOPQRSTUVWXYZ": 2,
        b"0123456789": 4,
        b".!?": 8,
        b",;:": 16,
    },
    other=0,
)
_LENGTH_CLASSES = 4
_END, _FIRST_SHAPE = 1, 2
_N_SHAPES = 32 * _LENGTH_CLASSES
_FIRST_WORD_SYMBOL = _FIRST_SHAPE + _N_SHAPES
# A word key is the word's hash with the low bits replaced by its shape followed by its model ID.
_N_SHAPE_MODEL_PAIRS = _N_SHAPES * MAX_MODELS
_COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_MEASURES = ("word", "class")
_MOMENT_COLUMNS = [
    f"{name}_{moment}" for name in _MEASURES for moment in ("mean", "square")
]
# Schema of a token whose word or n-gram is not in the broadcast tables. A part that is found is null.
_RARE_TOKEN_FIELDS = {
    "key": "long",
    "word_nats": "float",
    "ngram": "long",
    "class_nats": "float",
}


def _is_duplicated(keys: np.ndarray) -> np.ndarray:
    sorted_keys = np.sort(keys)
    duplicates = sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]]
    duplicates = duplicates[duplicates != shift_values(duplicates, 1)]
    return SortedHashMap(duplicates, np.ones(len(duplicates), bool), False)[keys]


def compute_text_statistics(texts: Texts, words: WordRanges) -> Columns:
    """Compute the counts for the heuristic rules. Lines and windows are compared by 64-bit hash."""
    data, offsets = texts
    doc_idx = words.owners()
    window_hashes = hash_short_ranges(data, words.starts, words.ends) ^ mix64(doc_idx)
    span = 1
    while span < REPEAT_WINDOW:
        window_hashes = mix64(window_hashes) + shift_values(window_hashes, -span)
        span = 2 * span
    is_repeated = _is_duplicated(window_hashes) & (
        doc_idx == shift_values(doc_idx, 1 - REPEAT_WINDOW, -1)
    )
    span = 1
    while span < REPEAT_WINDOW:
        is_repeated = is_repeated | shift_values(is_repeated, span)
        span = 2 * span

    lines = texts.runs(data != LINE_FEED)
    has_words = np.searchsorted(words.starts, lines.starts) < np.searchsorted(
        words.starts, lines.ends
    )
    line_doc_idx = lines.owners()[has_words]
    line_keys = (
        hash_short_ranges(data, lines.starts[has_words], lines.ends[has_words])
        + mix64(line_doc_idx) * GOLDEN_RATIO_64
    )
    dup_line_doc_idx = np.delete(
        line_doc_idx, np.unique(line_keys, return_index=True)[1]
    )
    return {
        "n_words": np.diff(words.offsets),
        "word_chars": sum_segments(~is_space(data) & (data & 0xC0 != 0x80), offsets),
        "n_symbols": sum_segments(_IS_SYMBOL.take(data), offsets),
        "n_dup_lines": np.bincount(dup_line_doc_idx, minlength=len(offsets) - 1),
        "n_repeat_words": sum_segments(is_repeated, words.offsets),
    }


def _word_keys(texts: Texts, words: WordRanges, model_ids: np.ndarray) -> np.ndarray:
    hashes = mix64(hash_short_ranges(texts.data, words.starts, words.ends)).view(
        np.int64
    )
    shape_bits = np.bitwise_or.reduceat(_SHAPE_BITS.take(texts.data), words.starts)
    length_class = np.minimum((words.ends - words.starts) // 5, _LENGTH_CLASSES - 1)
    shape = _LENGTH_CLASSES * shape_bits + length_class
    return (
        hashes & -_N_SHAPE_MODEL_PAIRS
        | shape * MAX_MODELS
        | np.repeat(model_ids, np.diff(words.offsets))
    )


def _get_model_ids(batch: pa.RecordBatch, languages: pa.Array) -> np.ndarray:
    """Return each row's model ID. Unlisted languages share the fallback ID ``len(languages)``."""
    indices = pc.index_in(batch["lang"], languages)
    return indices.fill_null(len(languages)).to_numpy().astype(np.int64)


class ClassVocabulary(NamedTuple):
    """The languages and common-word symbols used to encode texts as class n-grams."""

    languages: pa.Array
    common: SortedHashMap
    order: int

    def read(
        self, batch: pa.RecordBatch, texts: Texts, words: WordRanges
    ) -> tuple[np.ndarray, ...]:
        """Return the word keys, and one n-gram for each word and end-of-text token."""
        model_ids = _get_model_ids(batch, self.languages)
        keys = _word_keys(texts, words, model_ids)
        common_symbols = self.common[keys.view(np.uint64)]
        symbols = np.where(
            common_symbols > 0,
            common_symbols,
            _FIRST_SHAPE + (keys & _N_SHAPE_MODEL_PAIRS - 1) // MAX_MODELS,
        )
        doc_starts = words.offsets[:-1] + np.arange(len(batch))
        ngrams = encode_ngrams(
            np.insert(symbols, words.offsets[1:], _END), doc_starts, self.order
        )
        return keys, ngrams | np.repeat(
            model_ids << MODEL_SHIFT, np.diff(words.offsets) + 1
        )


class ProseTables(NamedTuple):
    """The class n-gram model and the log counts used to compute P(word | class)."""

    alphabet: ClassVocabulary
    ngrams: KneserNey
    word_counts: SortedHashMap
    class_counts: np.ndarray

    def measure(self, batch: pa.RecordBatch) -> Columns:
        """Compute text statistics and the mean and mean square of word and class surprisal.

        Words missing from the tables are treated as seen once, and missing n-grams as unseen. The
        ``rare`` column lists these tokens with their provisional surprisal.
        """
        texts = Texts.of(batch["text"])
        words = texts.words()
        keys, ngrams = self.alphabet.read(batch, texts, words)
        class_nats = -self.ngrams.log_probabilities(ngrams)
        log_counts = self.word_counts[keys.view(np.uint64)]
        emission_nats = self.class_counts[keys & _N_SHAPE_MODEL_PAIRS - 1] - np.maximum(
            log_counts, 0
        )
        word_nats = class_nats + np.insert(emission_nats, words.offsets[1:], 0)
        offsets = words.offsets + np.arange(len(batch) + 1)
        columns = compute_text_statistics(texts, words) | {
            "model": _get_model_ids(batch, self.alphabet.languages)
        }
        for name, nats in zip(_MEASURES, (word_nats, class_nats), strict=True):
            mean, mean_square = (
                sum_segments(x, offsets) / np.diff(offsets) for x in (nats, nats**2)
            )
            columns |= {f"{name}_mean": mean, f"{name}_square": mean_square}
        has_word = np.insert(log_counts >= 0, words.offsets[1:], True)
        has_ngram = ~self.ngrams.lacks(ngrams)
        rare_idx = np.flatnonzero(~(has_word & has_ngram))
        fields = [
            pa.array(
                np.insert(keys, words.offsets[1:], 0)[rare_idx], mask=has_word[rare_idx]
            ),
            pa.array(word_nats[rare_idx].astype(np.float32)),
            pa.array(ngrams[rare_idx], mask=has_ngram[rare_idx]),
            pa.array(class_nats[rare_idx].astype(np.float32), mask=has_ngram[rare_idx]),
        ]
        rare_tokens = pa.StructArray.from_arrays(fields, list(_RARE_TOKEN_FIELDS))
        return columns | {
            "rare": pa.ListArray.from_arrays(
                np.searchsorted(rare_idx, offsets), rare_tokens
            )
        }


class ProseModel(NamedTuple):
    """The broadcast tables, plus the remaining non-singleton word counts and n-gram probability mass."""

    tables: ProseTables
    rare_counts: DataFrame
    rare_shares: DataFrame


def _compute_log_counts(
    counts_df: DataFrame,
    common_keys: np.ndarray,
    common_counts: np.ndarray,
    min_count: int,
) -> tuple[SortedHashMap, np.ndarray]:
    """Return log counts for words seen at least ``min_count`` times (default -1) and for all classes."""
    class_ids, totals = collect_as_numpy(
        counts_df.groupBy(expr(f"key & {_N_SHAPE_MODEL_PAIRS - 1}")).sum("n")
    )
    class_counts = np.bincount(class_ids, totals, _N_SHAPE_MODEL_PAIRS) - np.bincount(
        common_keys & _N_SHAPE_MODEL_PAIRS - 1, common_counts, _N_SHAPE_MODEL_PAIRS
    )
    keys, counts = collect_as_numpy(counts_df.filter(f"n >= {min_count}"))
    not_common = ~np.isin(keys, common_keys)
    # A common word is the only member of its class. Its shape's full count gives P(word | class) = 1.
    keys = np.append(keys[not_common], common_keys)
    counts = np.append(
        counts[not_common], class_counts[common_keys & _N_SHAPE_MODEL_PAIRS - 1] + 1
    )
    word_log_counts = SortedHashMap(keys, np.log(counts).astype(np.float32), -1)
    return word_log_counts, np.log1p(class_counts).astype(np.float32)


def fit_prose_model(
    docs: DataFrame,
    order: int = ORDER,
    common_words: int = COMMON_WORDS,
    broadcast_words: int = MAX_BROADCAST_WORDS,
    broadcast_ngrams: int = MAX_NGRAMS,
) -> ProseModel:
    """Fit one class-based n-gram model per ``lang`` on the ``text`` column.

    In each model, the ``common_words`` most frequent words get their own classes. Across all models,
    at most ``broadcast_words`` other words and ``broadcast_ngrams`` highest-order n-grams are
    broadcast. Neither limit affects the results.
    """
    if _FIRST_WORD_SYMBOL + common_words > 2**SYMBOL_BITS:
        raise ValueError(
            f"a model has at most {2**SYMBOL_BITS - _FIRST_WORD_SYMBOL} common words"
        )
    texts_df = docs.selectExpr("string(lang) AS lang", "string(text) AS text")
    lang_counts_df = (
        texts_df.filter("lang IS NOT NULL")
        .groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
    )
    languages = pa.array(
        [row.lang for row in lang_counts_df.take(MAX_MODELS - 1)], pa.string()
    )

    def extract_word_keys(batch: pa.RecordBatch) -> np.ndarray:
        texts = Texts.of(batch["text"])
        return _word_keys(texts, texts.words(), _get_model_ids(batch, languages))

    counts_df = stored(count_keys(texts_df, extract_word_keys), "words")
    # Each task keeps only its local top words per language before the shuffle.
    rank_expr = f"row_number() OVER (PARTITION BY key & {MAX_MODELS - 1} ORDER BY n DESC, key) AS rank"
    common_keys, common_counts, ranks = collect_as_numpy(
        counts_df.selectExpr("key", "n", rank_expr).filter(f"rank <= {common_words}")
    )
    vocabulary = ClassVocabulary(
        languages, SortedHashMap(common_keys, _FIRST_WORD_SYMBOL + ranks - 1, 0), order
    )

    def extract_ngrams(batch: pa.RecordBatch) -> np.ndarray:
        texts = Texts.of(batch["text"])
        return vocabulary.read(batch, texts, texts.words())[1]

    n_symbols = _FIRST_WORD_SYMBOL + common_words - 1
    ngram_model, rare_shares_df = fit_unpruned_kneser_ney(
        count_keys(texts_df, extract_ngrams), order, n_symbols, broadcast_ngrams
    )
    min_count = max(2, find_count_threshold(counts_df, broadcast_words))
    tables = ProseTables(
        vocabulary,
        ngram_model,
        *_compute_log_counts(counts_df, common_keys, common_counts, min_count),
    )
    return ProseModel(
        tables, counts_df.filter(f"n > 1 AND n < {min_count}"), rare_shares_df
    )


def _compute_rare_token_corrections(
    tokens_df: DataFrame, model: ProseModel
) -> DataFrame:
    """Use exact rare-token counts to compute the amount to subtract from each moment sum, per ``number``."""

    def select_corrections(gains_df: DataFrame, *measures: str) -> DataFrame:
        mean_exprs = {f"{name}_mean": "gain" for name in measures}
        square_exprs = {
            f"{name}_square": f"gain * (2 * {name}_nats - gain)" for name in measures
        }
        return gains_df.select("number", *named(**mean_exprs, **square_exprs))

    shares_df = model.rare_shares.withColumnRenamed("key", "ngram")
    ngram_gains_df = lookup_join(
        tokens_df.filter("ngram IS NOT NULL"), shares_df, ["ngram"]
    ).selectExpr("*", "log1p(nvl(share, 0) * exp(class_nats)) AS gain")
    words_df = ngram_gains_df.selectExpr(
        "number", "key", "float(word_nats - gain) AS word_nats"
    )
    words_df = words_df.unionByName(
        tokens_df.filter("ngram IS NULL").select(words_df.columns)
    )
    word_gains_df = lookup_join(
        words_df, model.rare_counts, ["key"], "inner"
    ).selectExpr("*", "ln(n) AS gain")
    corrections_df = select_corrections(ngram_gains_df, *_MEASURES).unionByName(
        select_corrections(word_gains_df, "word"), allowMissingColumns=True
    )
    # Decimal sums are order-independent, so duplicate texts get identical metrics.
    sum_exprs = {
        f"saved_{name}": f"sum(CAST({name} AS DECIMAL(18, 9)))"
        for name in _MOMENT_COLUMNS
    }
    return corrections_df.groupBy("number").agg(*named(**sum_exprs))


def _compute_quality_metrics(docs: DataFrame, model: ProseModel) -> DataFrame:
    """Compute each row's text statistics and surprisal moments, corrected for rare tokens."""
    broadcast_tables = docs.sparkSession.sparkContext.broadcast(model.tables)
    schema = dict.fromkeys([*_COUNT_COLUMNS, "model"], "long") | dict.fromkeys(
        _MOMENT_COLUMNS, "double"
    )
    metrics_df = map_texts(
        docs.selectExpr("doc_id", "string(lang) AS lang", "string(text) AS text"),
        lambda batch: broadcast_tables.value.measure(batch),
        to_ddl(schema | {"rare": f"array<struct<{to_ddl(_RARE_TOKEN_FIELDS)}>>"}),
    )
    metrics_df = stored(
        metrics_df.select("*", *named(number="monotonically_increasing_id()")),
        "surprises",
    )
    corrections_df = _compute_rare_token_corrections(
        metrics_df.selectExpr("number", "inline(rare)"), model
    )
    corrected_exprs = {
        name: f"{name} - double(nvl(saved_{name}, 0)) / (n_words + 1)"
        for name in _MOMENT_COLUMNS
    }
    other_columns = [name for name in schema if name not in corrected_exprs]
    return metrics_df.join(corrections_df, "number", "left").select(
        "doc_id", *other_columns, *named(**corrected_exprs)
    )


def evaluate_quality(
    docs: DataFrame, model: ProseModel, iqr_multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Return each row's counts, ``base_failed``, ``kept``, and both perplexities with their bounds.

    The bounds extend ``iqr_multiplier`` interquartile ranges beyond the quartiles of the language's
    log perplexities, and are wider for short texts, whose perplexity is less certain. Duplicate
    texts count once toward the bounds. Null is treated as a separate language. Null or empty texts
    fail the minimum word count, and duplicate rows get the same result.
    """
    failure_condition = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    metrics_df = stored(_compute_quality_metrics(docs, model), "perplexities")
    metrics_df = metrics_df.selectExpr("*", f"{failure_condition} AS base_failed")

    agg_exprs = {}
    perplexity_exprs = {}
    keep_conditions = ["NOT base_failed"]
    for name in _MEASURES:
        # Rounding leaves a few thousand distinct values, so exact quantiles need little memory.
        agg_exprs[f"{name}_q"] = f"percentile(round({name}_mean, 3), array(0.25, 0.75))"
        stddev = f"sqrt(greatest({name}_square - {name}_mean * {name}_mean, 0))"
        agg_exprs[f"{name}_noise"] = f"median(round({stddev}, 3))"
        sampling_error = f"{_STANDARD_ERRORS} * {name}_noise / sqrt(n_words + 1)"
        margin = f"greatest(hypot({iqr_multiplier} * ({name}_q[1] - {name}_q[0]), {sampling_error}), 0.001)"
        perplexity_exprs[f"{name}_perplexity"] = f"exp({name}_mean)"
        perplexity_exprs[f"{name}_low"] = f"exp({name}_q[0] - {margin})"
        perplexity_exprs[f"{name}_high"] = f"exp({name}_q[1] + {margin})"
        keep_conditions.append(f"{name}_perplexity BETWEEN {name}_low AND {name}_high")
    passing_df = (
        metrics_df.filter("NOT base_failed")
        .select("model", *_MOMENT_COLUMNS)
        .distinct()
    )
    lang_stats_df = passing_df.groupBy("model").agg(*named(**agg_exprs))
    return (
        metrics_df.join(broadcast(lang_stats_df), "model", "left")
        .select("*", *named(**perplexity_exprs))
        .select(
            "doc_id",
            *_COUNT_COLUMNS,
            "base_failed",
            *named(kept=" AND ".join(keep_conditions)),
            *perplexity_exprs,
        )
    )
