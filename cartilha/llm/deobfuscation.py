"""Text deobfuscation with a noisy channel model.

Writers evade filters by replacing letters with homoglyphs, inserting separators or repeating
characters. Each ambiguous position has a few weighted candidates, so a word forms a lattice.
Viterbi decoding finds the path that minimises channel cost plus negative log-likelihood under a
character model of clean words. Words with no ambiguous positions are not decoded.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cartilha.llm.arrays import (
    lengths_to_offsets,
    is_run_start,
    owners,
    expand_ranges,
    shift_values,
    hash_short_ranges,
    find_true_runs,
)
from cartilha.llm.kneser_ney import (
    START,
    SYMBOL_BITS,
    KneserNey,
    fit_kneser_ney,
    encode_ngrams,
)
from cartilha.llm.tasks import count_keys
from cartilha.llm.texts import SPACE, Characters, build_byte_class_table

# Maps each leetspeak character to the letters it can represent.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "+": "t",
    "!": "il",
    "|": "li",
}
SEPARATORS = b" .-_*"
ORDER = 4
# Channel costs in nats for decoding a homoglyph as a letter or literally, and for deleting a
# separator or repeated character. Double letters are often correct, so deleting one costs more.
HOMOGLYPH_COST = 1.0
LITERAL_SIGN_COST = 2.0
SEPARATOR_COST = 0.5
DOUBLE_COST = 5.0
REPEAT_COST = 0.5
# Longer unbroken runs are split into chunks of this length, each decoded as a separate word.
_LATTICE_CHARS = 64
_N_SYMBOLS = 2**SYMBOL_BITS - 1
_SKIP = 0

_HOMOGLYPH_CANDIDATES = np.zeros((256, 2), np.uint32)
for _sign, _letters in HOMOGLYPHS.items():
    _HOMOGLYPH_CANDIDATES[ord(_sign), : len(_letters)] = list(_letters.encode())
_SIGN, _BAR, _SEPARATOR = 1, 2, 3
_BYTE_ROLES = build_byte_class_table(
    {"".join(HOMOGLYPHS).encode(): _SIGN, b"!|": _BAR, SEPARATORS: _SEPARATOR}, 0
)


def _code_points_to_symbols(code_points: np.ndarray) -> np.ndarray:
    """Map code points to model symbols. Alphabets fit in range; larger scripts share symbols."""
    return code_points % np.uint32(_N_SYMBOLS) + np.uint32(1)


class Doubts(NamedTuple):
    """Per-character masks for letters and for each type of possible obfuscation."""

    letter: np.ndarray
    sign: np.ndarray
    gap: np.ndarray
    double: np.ndarray
    repeat: np.ndarray

    @classmethod
    def of(cls, text: Characters) -> "Doubts":
        is_letter = text.is_letter()
        roles = _BYTE_ROLES.take(text.points, mode="clip")
        is_homoglyph = roles == _SIGN
        # Treat "!" and "|" as punctuation unless followed by a letter or homoglyph.
        is_homoglyph |= (roles == _BAR) & shift_values(is_letter | is_homoglyph, -1)
        is_glyph = is_letter | is_homoglyph
        prev_is_glyph = shift_values(is_glyph, 1)
        next_is_glyph = shift_values(is_glyph, -1)
        is_isolated = is_glyph & ~prev_is_glyph & ~next_is_glyph
        is_space = text.points == SPACE
        is_spacer = (
            is_space & shift_values(is_isolated, 1) & shift_values(is_isolated, -1)
        )
        is_gap = (roles == _SEPARATOR) & prev_is_glyph & next_is_glyph & ~is_space
        is_gap |= is_spacer & (shift_values(is_spacer, 2) | shift_values(is_spacer, -2))
        equals_prev = is_glyph & ~is_run_start(text.points)
        is_repeat = equals_prev & (
            shift_values(equals_prev, 1) | shift_values(equals_prev, -1)
        )
        return cls(is_letter, is_homoglyph, is_gap, equals_prev & ~is_repeat, is_repeat)

    def stretches(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return starts and lengths of candidate words with a letter and a position in ``mask``."""
        starts, ends = find_true_runs(self.letter | self.sign | self.gap)
        span_idx = np.searchsorted(starts, np.flatnonzero(mask), "right") - 1
        span_idx = span_idx[is_run_start(span_idx)]
        starts, lengths = starts[span_idx], (ends - starts)[span_idx]
        is_letter = self.letter[expand_ranges(starts, lengths)]
        has_letter = np.logical_or.reduceat(is_letter, lengths_to_offsets(lengths)[:-1])
        return starts[has_letter], lengths[has_letter]


def _extract_clean_ngrams(batch: pa.RecordBatch) -> np.ndarray:
    text = Characters.of(batch["text"])
    masks = Doubts.of(text)
    code_points = text.points.copy()
    code_points[
        expand_ranges(*masks.stretches(masks.sign | masks.gap | masks.repeat))
    ] = SPACE
    words = Characters(code_points, text.offsets).letters_only().points
    return encode_ngrams(
        _code_points_to_symbols(words), np.flatnonzero(words[:-1] == SPACE) + 1, ORDER
    )


def fit_spelling_model(docs: DataFrame) -> KneserNey:
    """Fit a character n-gram model on all words in ``text`` that do not look obfuscated."""
    counts = count_keys(
        docs.selectExpr("string(text) AS text"), _extract_clean_ngrams, 128 * 1024
    )
    return fit_kneser_ney(counts, ORDER, _N_SYMBOLS)


def _advance_states(
    model: KneserNey, states: np.ndarray, code_points: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return next states and negative log probabilities. Skips and repeated spaces are no-ops."""
    ngrams = states << SYMBOL_BITS | _code_points_to_symbols(code_points)
    should_advance = (code_points != _SKIP) & (
        (code_points != SPACE) | (states != START)
    )
    lm_costs = np.zeros(len(states))
    lm_costs[should_advance] = -model.log_probabilities(ngrams[should_advance])
    next_states = np.where(
        code_points == SPACE, START, ngrams & 2 ** (SYMBOL_BITS * (ORDER - 1)) - 1
    )
    return np.where(should_advance, next_states, states), lm_costs


def _argmin_by_key(keys: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Return the index of the lowest-cost row for each key, taking the first on ties."""
    sort_idx = np.argsort(keys, kind="stable")
    is_group_start = is_run_start(keys[sort_idx])
    costs = costs[sort_idx]
    group_ids = np.cumsum(is_group_start) - 1
    min_idx = np.flatnonzero(
        costs == np.minimum.reduceat(costs, np.flatnonzero(is_group_start))[group_ids]
    )
    return sort_idx[min_idx[is_run_start(group_ids[min_idx])]]


def decode_lattices(
    model: KneserNey, candidates: np.ndarray, costs: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Viterbi-decode concatenated lattices and return the best candidate at each position.

    ``candidates`` and ``costs`` have one row per position, with infinite cost for unused entries.
    The lowest-cost path into every model state is kept, so the search is exact.
    """
    is_valid = np.isfinite(costs)
    arc_labels = candidates[is_valid]
    arc_costs = costs[is_valid]
    n_arcs = is_valid.sum(axis=1)
    arc_offsets = lengths_to_offsets(n_arcs)
    positions = lengths_to_offsets(lengths)[:-1]
    ends = np.cumsum(lengths)
    states = np.full(len(positions), START)
    path_costs = np.zeros(len(positions))
    backpointers = np.arange(len(positions))
    history = []
    while len(positions):
        path_idx = owners(n_arcs[positions])
        arc_idx = expand_ranges(arc_offsets[positions], n_arcs[positions])
        positions = positions[path_idx]
        ends = ends[path_idx]
        code_points = arc_labels[arc_idx]
        states, lm_costs = _advance_states(model, states[path_idx], code_points)
        path_costs = path_costs[path_idx] + arc_costs[arc_idx] + lm_costs
        is_last = positions + 1 == ends
        states[is_last], end_costs = _advance_states(
            model, states[is_last], np.full(is_last.sum(), SPACE, np.uint32)
        )
        path_costs[is_last] += end_costs

        best = _argmin_by_key(
            np.cumsum(is_run_start(positions)) << SYMBOL_BITS * (ORDER - 1) | states,
            path_costs,
        )
        history.append(
            (
                positions[best],
                code_points[best],
                backpointers[path_idx[best]],
                np.flatnonzero(is_last[best]),
            )
        )
        backpointers = np.flatnonzero(~is_last[best])
        active = best[backpointers]
        positions = positions[active] + 1
        ends = ends[active]
        states = states[active]
        path_costs = path_costs[active]

    decoded = np.empty(len(candidates), np.uint32)
    backtrace_idx = np.zeros(0, np.int64)
    for positions, code_points, backpointers, finished in reversed(history):
        backtrace_idx = np.concatenate([backtrace_idx, finished])
        decoded[positions[backtrace_idx]] = code_points[backtrace_idx]
        backtrace_idx = backpointers[backtrace_idx]
    return decoded


def _build_lattices(
    text: Characters, masks: Doubts, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each position's candidates and costs: literal, two homoglyph letters, and skip."""
    code_points = text.points[positions]
    substitutions = (
        _HOMOGLYPH_CANDIDATES.take(code_points, 0, mode="clip")
        * masks.sign[positions, None]
    )
    literals = np.where(masks.letter[positions], code_points, SPACE)
    skippable = [masks.gap[positions], masks.double[positions], masks.repeat[positions]]
    skip_cost = np.select(skippable, [SEPARATOR_COST, DOUBLE_COST, REPEAT_COST], np.inf)
    substitution_costs = np.where(substitutions > 0, HOMOGLYPH_COST, np.inf)
    costs = LITERAL_SIGN_COST * masks.sign[positions], substitution_costs, skip_cost
    return np.column_stack(
        [literals, substitutions, np.full_like(code_points, _SKIP)]
    ), np.column_stack(costs)


def deobfuscate(column: pa.Array, model: KneserNey) -> Characters:
    """Lowercase the texts and replace each ambiguous word with its most likely decoding."""
    text = Characters.of(column)
    masks = Doubts.of(text)
    starts, lengths = masks.stretches(
        masks.sign | masks.gap | masks.double | masks.repeat
    )
    n_chunks = -(-lengths // _LATTICE_CHARS)
    chunk_offsets = _LATTICE_CHARS * expand_ranges(0, n_chunks)
    starts = np.repeat(starts, n_chunks) + chunk_offsets
    lengths = np.minimum(np.repeat(lengths, n_chunks) - chunk_offsets, _LATTICE_CHARS)

    hashes = hash_short_ranges(
        text.points.view(np.uint8), 4 * starts, 4 * (starts + lengths)
    )
    # Deduplicate lattices per batch, except chunks of long runs, which depend on their neighbours.
    hashes += np.where(np.repeat(n_chunks, n_chunks) > 1, starts + 1, 0).astype(
        np.uint64
    )
    _, unique_idx, inverse_idx = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    lattices = _build_lattices(
        text, masks, expand_ranges(starts[unique_idx], lengths[unique_idx])
    )
    decoded = decode_lattices(model, *lattices, lengths[unique_idx])
    decoded = decoded[
        expand_ranges(lengths_to_offsets(lengths[unique_idx])[inverse_idx], lengths)
    ]

    code_points = text.points.copy()
    keep_mask = np.ones(len(text.points), bool)
    positions = expand_ranges(starts, lengths)
    code_points[positions], keep_mask[positions] = (
        np.where(decoded == SPACE, code_points[positions], decoded),
        decoded != _SKIP,
    )
    return Characters(code_points, text.offsets).only(keep_mask)
