"""Suffix array construction by induced sorting (SA-IS) and the permuted LCP array for one shard.

See Nong, Zhang and Chan, "Two Efficient Algorithms for Linear Time Suffix Array Construction", and
Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array".
"""

import numpy as np

from cartilha.llm.arrays import (
    read_uint64_windows,
    lengths_to_offsets,
    expand_ranges,
    shift_values,
)

_BLOCK_BITS = 13
_BLOCK_POSITIONS = np.arange(2**_BLOCK_BITS)
# Blocks smaller than this are not worth the fixed overhead of vectorized operations.
_SMALL_BLOCK_SIZE = 48


def _scan(
    symbols: np.ndarray, induce_mask: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Induce the selected suffixes from sorted seeds, placing them before the seeds in each bucket.

    Each scanned suffix appends its predecessor to the predecessor's bucket. All slots up to the
    next empty one are final, so they are processed together as one vectorized block.
    """
    n_buckets = int(symbols.max()) + 1
    n_induced = np.bincount(symbols[induce_mask], minlength=n_buckets)
    seed_buckets = symbols[seeds]
    heads = lengths_to_offsets(
        n_induced + np.bincount(seed_buckets, minlength=n_buckets)
    )
    queue = np.full(heads[-1], -1, np.int32)
    queue[np.arange(len(seeds)) + np.cumsum(n_induced)[seed_buckets]] = seeds
    predecessor_buckets = shift_values(np.where(induce_mask, symbols, -1), 1, -1)

    scalar_views = memoryview(queue), memoryview(heads), memoryview(predecessor_buckets)
    cursor = 0
    while cursor < len(queue):
        block = queue[cursor : cursor + len(_BLOCK_POSITIONS)]
        if block[min_idx := block.argmin()] < 0:
            block = block[:min_idx]
        if len(block) < _SMALL_BLOCK_SIZE:
            cursor = _induce_step(
                *scalar_views, cursor, min(cursor + 4 * _SMALL_BLOCK_SIZE, len(queue))
            )
            continue
        cursor += len(block)
        sort_keys = (
            predecessor_buckets.take(block).astype(np.int64) << _BLOCK_BITS
            | _BLOCK_POSITIONS[: len(block)]
        )
        sort_keys = sort_keys[sort_keys >= 0]
        sort_keys.sort()
        buckets = sort_keys >> _BLOCK_BITS
        positions = _BLOCK_POSITIONS[: len(sort_keys)]
        run_starts = positions.copy()
        run_starts[1:] *= buckets[1:] != buckets[:-1]
        slots = heads[buckets] + positions - np.maximum.accumulate(run_starts)
        queue[slots] = block[sort_keys & len(_BLOCK_POSITIONS) - 1] - 1
        np.add.at(heads, buckets, 1)
    return queue


def _induce_step(
    queue: memoryview,
    heads: memoryview,
    predecessor_buckets: memoryview,
    start: int,
    end: int,
) -> int:
    for slot in range(start, end):
        suffix = queue[slot]
        bucket = predecessor_buckets[suffix]
        if bucket >= 0:
            queue[heads[bucket]] = suffix - 1
            heads[bucket] += 1
    return end


def _induced_sort(
    symbols: np.ndarray, is_s_type: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Induce L-type suffixes from the seeds in a forward scan, then S-type suffixes in a backward scan."""
    forward = _scan(symbols, ~is_s_type, seeds)
    l_suffixes = forward[~is_s_type.take(forward)]
    # The sentinel has no successor to induce it, and always sorts first.
    backward = _scan(symbols.max() - symbols[:-1], is_s_type[:-1], l_suffixes[::-1])
    return np.append(np.int32(len(symbols) - 1), backward[::-1])


def _rank_substrings(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Assign zero-based dense ranks to sorted substrings, so only equal substrings share a rank."""
    candidates = np.flatnonzero(lengths[1:] == lengths[:-1]) + 1
    is_new_rank = np.ones(len(starts), bool)
    if len(candidates):
        positions = expand_ranges(starts[candidates], lengths[candidates])
        prev_positions = positions + np.repeat(
            starts[candidates - 1] - starts[candidates], lengths[candidates]
        )
        mismatches = np.flatnonzero(symbols[positions] != symbols[prev_positions])
        is_new_rank[candidates] = False
        is_new_rank[
            candidates[
                np.searchsorted(np.cumsum(lengths[candidates]), mismatches, "right")
            ]
        ] = True
    return np.cumsum(is_new_rank) - 1


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Run SA-IS on two or more symbols. The last symbol is the sentinel and must be the only zero."""
    run_ends = np.flatnonzero(symbols[:-1] != symbols[1:])
    is_ascending = symbols[run_ends] < symbols[run_ends + 1]
    is_s_type = np.append(np.repeat(is_ascending, np.diff(run_ends, prepend=-1)), True)
    lms_positions = np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1

    lms_idx = np.full(len(symbols), -1, np.int32)
    lms_idx[lms_positions] = np.arange(len(lms_positions))
    lms_by_symbol = (
        np.sort(symbols[lms_positions].astype(np.int64) << 32 | lms_positions)
        & 0xFFFFFFFF
    )
    lms_order = lms_idx.take(_induced_sort(symbols, is_s_type, lms_by_symbol))
    lms_order = lms_order[lms_order >= 0]
    lengths = np.diff(lms_positions, append=lms_positions[-1]) + 1
    ranks = _rank_substrings(symbols, lms_positions[lms_order], lengths[lms_order])
    if ranks[-1] + 1 < len(lms_positions):
        reduced = np.empty(len(lms_positions), np.int32)
        reduced[lms_order] = ranks
        lms_order = _sort_suffixes(reduced)
    return _induced_sort(symbols, is_s_type, lms_positions[lms_order])


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of a byte array's suffixes in lexicographic order."""
    if not len(data):
        return np.zeros(0, np.int32)
    return _sort_suffixes(np.append(data.astype(np.int16) + 1, np.int16(0)))[1:]


def _match_lengths(data: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the common prefix length of each suffix pair, comparing eight bytes at a time."""
    windows = read_uint64_windows(data)
    max_lengths = len(data) - np.maximum(left, right)
    lengths = np.zeros(len(left), np.int64)
    active = np.arange(len(left))
    offset = 0
    while len(active):
        diff_bits = windows[left[active] + offset] ^ windows[right[active] + offset]
        equal_bytes = np.bitwise_count(~diff_bits & diff_bits - np.uint64(1)) // 8
        lengths[active] += equal_bytes
        offset += 8
        active = active[(equal_bytes == 8) & (max_lengths[active] > offset)]
    return np.minimum(lengths, max_lengths)


def permuted_lcp(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor in ``suffix_array``, in text order.

    If both suffixes are preceded by the same byte, the value is one less than at the previous
    position, so bytes are only compared at the remaining (irreducible) positions.
    """
    prev_suffix = np.empty(len(data), np.int64)
    prev_suffix[suffix_array] = shift_values(suffix_array, 1, len(data))
    prev_bytes = np.concatenate([[-1], data[:-1], [-2]], dtype=np.int16)
    irreducible = np.flatnonzero(prev_bytes[: len(data)] != prev_bytes[prev_suffix])
    match_ends = np.zeros(len(data), np.int64)
    match_ends[irreducible] = irreducible + _match_lengths(
        data, irreducible, prev_suffix[irreducible]
    )
    return np.maximum.accumulate(match_ends) - np.arange(len(data))
