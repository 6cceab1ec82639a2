"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share hash functions and
are stored together, with one bit per language in each cell, so a few lookups return a bitmask of
all languages containing an n-gram. A text is assigned the language that matches the largest
fraction of its n-grams, after correcting for each filter's false positive rate.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc

from cartilha.functions.sql import named
from cartilha.llm.arrays import (
    GOLDEN_RATIO_64,
    count_bits_by_group,
    mix64,
    owners,
    shift_values,
)
from cartilha.llm.frames import stored
from cartilha.llm.tasks import Columns, count_keys, map_texts
from cartilha.llm.texts import SPACE, Characters

UNDETERMINED = "und"
MAX_LANGUAGES = 1024
CELL_BITS = 21
MIN_RATE = 2e-6
MIN_SHARE_OF_BEST = 0.2
# Bit offsets into an n-gram's hash from which each hash function takes its cell index.
_HASH_SHIFTS = (10, 37)
# Number of bits in a Spark SQL bitmap.
_BITMAP_CELLS = 32768
_SLICE_BYTES = 64 * 1024


def hash_ngrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the 2-gram and 4-gram hashes as two rows, and the number of each per text.

    Texts are first normalised to runs of lowercase letters delimited by single spaces.
    """
    code_points, offsets = Characters.of(column).letters_only()
    lengths = np.diff(offsets)
    text_starts = offsets[:-1][lengths > 0]
    # Each text's trailing space also serves as the next text's leading space.
    bigrams = mix64(
        shift_values(code_points, 1, SPACE).astype(np.uint64) << np.uint64(32)
        | code_points
    )
    prev_bigrams = shift_values(bigrams, 2)
    prev_bigrams[text_starts] = prev_bigrams[text_starts + 1] = 1
    return (
        np.stack([bigrams, prev_bigrams * GOLDEN_RATIO_64 + bigrams]).view(np.int64),
        lengths,
    )


class LanguageFilters(NamedTuple):
    """Bloom filters for ``languages``. ``cells`` has one row per cell and one bit per language."""

    languages: list[str]
    cells: np.ndarray
    false_positives: np.ndarray

    def shares(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's estimated n-gram match rate per language, and its n-gram count."""
        hashes, lengths = hash_ngrams(column)
        text_idx, hits = owners(lengths), 0
        for ngram_hashes in hashes:
            first_mask, second_mask = (
                self.cells.take(ngram_hashes >> shift & len(self.cells) - 1, 0)
                for shift in _HASH_SHIFTS
            )
            hits = (
                hits
                + count_bits_by_group(first_mask & second_mask, text_idx, len(column))[
                    :, : len(self.languages)
                ]
            )
        hit_rates = hits / np.maximum(len(hashes) * lengths, 1)[:, None]
        return (hit_rates - self.false_positives) / np.maximum(
            1 - self.false_positives, 1e-9
        ), lengths

    def predict(self, column: pa.Array) -> Columns:
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(column),
                "score": np.zeros(len(column)),
            }
        match_rates, lengths = self.shares(column)
        best_idx = np.where(
            lengths > 0, match_rates.argmax(axis=1), len(self.languages)
        )
        labels = pa.array([*self.languages, UNDETERMINED])
        return {
            "lang_pred": labels.take(best_idx),
            "score": match_rates.max(axis=1).clip(0, 1),
        }


def fit_language_filters(
    labelled_docs: DataFrame,
    cell_bits: int = CELL_BITS,
    min_rate: float = MIN_RATE,
    min_share_of_best: float = MIN_SHARE_OF_BEST,
) -> LanguageFilters:
    """Build Bloom filters of ``2 ** cell_bits`` cells from every ``text`` with a non-null ``lang``.

    A language's filter includes an n-gram if its relative frequency is at least ``min_rate``, which
    bounds the fill ratio, and at least ``min_share_of_best`` times its highest relative frequency
    in any language, which excludes quotations and boilerplate.
    """
    train_docs = labelled_docs.filter("lang IS NOT NULL").selectExpr(
        "string(lang) AS lang", "string(text) AS text"
    )
    language_counts = train_docs.groupBy("lang").count().orderBy(desc("count"), "lang")
    languages = [row.lang for row in language_counts.take(MAX_LANGUAGES + 1)]
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")

    def extract_ngram_keys(batch: pa.RecordBatch) -> np.ndarray:
        hashes, lengths = hash_ngrams(batch["text"])
        language_ids = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
        return (hashes & -MAX_LANGUAGES | np.repeat(language_ids, lengths)).ravel()

    counts = stored(
        count_keys(train_docs, extract_ngram_keys, _SLICE_BYTES), "ngrams"
    ).selectExpr(
        f"key & {MAX_LANGUAGES - 1} AS language",
        f"key & {-MAX_LANGUAGES} AS ngram",
        "n",
    )
    totals = counts.groupBy("language").agg(*named(total="sum(n)"))
    cell_exprs = ", ".join(
        f"shiftright(ngram, {shift}) & {2**cell_bits - 1}" for shift in _HASH_SHIFTS
    )
    bitmaps = (
        counts.join(broadcast(totals), "language")
        .selectExpr("*", "max(n / total) OVER (PARTITION BY ngram) AS best")
        .filter(f"n / total >= greatest({min_rate}, {min_share_of_best} * best)")
        .selectExpr("language", f"explode(array({cell_exprs})) AS cell")
        .groupBy("language", *named(first=f"cell - cell % {_BITMAP_CELLS}"))
        .agg(*named(bitmap=f"bitmap_construct_agg(cell % {_BITMAP_CELLS})"))
    )
    cells = np.zeros((2**cell_bits, -(-len(languages) // 8)), np.uint8)
    fill_ratios = np.zeros(len(languages))
    for language_id, cell_offset, bitmap in bitmaps.collect():
        set_bits = np.flatnonzero(
            np.unpackbits(np.frombuffer(bitmap, np.uint8), bitorder="little")
        )
        cells[cell_offset + set_bits, language_id // 8] |= 1 << language_id % 8
        fill_ratios[language_id] += len(set_bits) / len(cells)
    return LanguageFilters(languages, cells, fill_ratios ** len(_HASH_SHIFTS))


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Return each row's ``doc_id``, ``lang_pred`` and ``score`` (that language's match rate).

    Ties go to the language with more training documents. Null texts and texts without letters get
    ``und`` with score 0, as do all texts if the filters contain no languages.
    """
    filters_broadcast = docs.sparkSession.sparkContext.broadcast(filters)
    return map_texts(
        docs.selectExpr("doc_id", "string(text) AS text"),
        lambda batch: filters_broadcast.value.predict(batch["text"]),
        "lang_pred string, score double",
        _SLICE_BYTES,
    )
