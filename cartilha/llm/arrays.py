"""Vectorised building blocks for the work inside a task: ranges, hashes and hash lookups."""

from itertools import repeat

import numpy as np
import xxhash

GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of the consecutive parts starts, followed by where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def owners(lengths: np.ndarray) -> np.ndarray:
    """For each element of the consecutive parts, the number of its part."""
    return np.repeat(np.arange(len(lengths)), lengths)


def expand_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """All positions of the given ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and exclusive ends of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[0::2], edges[1::2]


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Which rows differ from the row before them; the first one does."""
    opens = np.ones(len(columns[0]), bool)
    opens[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return opens


def shift_values(values: np.ndarray, by: int, fill=0) -> np.ndarray:
    """Each element's neighbour ``by`` places earlier, or later if that is negative."""
    moved = np.empty_like(values)
    if by > 0:
        moved[:by], moved[by:] = fill, values[:-by]
    else:
        moved[by:], moved[:by] = fill, values[-by:]
    return moved


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each part of the values, which is zero for an empty part."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    filled = np.flatnonzero(np.diff(offsets))
    if len(filled):
        sums[filled] = np.add.reduceat(values, offsets[filled], dtype=sums.dtype)
    return sums


def count_bits_by_group(
    masks: np.ndarray, owner: np.ndarray, n_owners: int
) -> np.ndarray:
    """How many of each owner's masks have each bit set. A mask is a row of little-endian bytes."""
    cell = owner * 256
    counts = [
        np.bincount(cell + column, minlength=256 * n_owners).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for column in masks.T
    ]
    return np.hstack(counts)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, with the finaliser of SplitMix64."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def read_uint64_windows(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, the end included, as little-endian numbers."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def read_leading_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Up to eight bytes of each range, as a little-endian number."""
    return read_uint64_windows(data)[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def hash_short_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """A 64-bit hash of each byte range. Any length works; it is fastest on word-sized ones."""
    lengths = ends - starts
    hashes = mix64(read_leading_bytes(data, starts, lengths))
    hashes += lengths.astype(np.uint64) * GOLDEN_RATIO_64
    longer = np.flatnonzero(lengths > 8)
    if len(longer):
        n_more = (lengths[longer] - 1) // 8
        skip = 8 * expand_ranges(1, n_more)
        owner = np.repeat(longer, n_more)
        chunks = read_leading_bytes(data, starts[owner] + skip, lengths[owner] - skip)
        hashes[longer] += np.add.reduceat(
            mix64(chunks ^ mix64(skip)), lengths_to_offsets(n_more)[:-1]
        )
    return hashes


def xxh64(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0
) -> np.ndarray:
    """The XXH64 of each byte range."""
    raw = data.tobytes()
    parts = (
        raw[start:end]
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
    )
    return np.fromiter(
        map(xxhash.xxh64_intdigest, parts, repeat(seed)), np.uint64, len(starts)
    )


class SortedHashMap:
    """A read-only map from evenly spread 64-bit hashes to values, as two sorted arrays.

    A directory of the hashes' top bits takes a lookup to within a step or two of its entry.
    """

    def __init__(self, hashes: np.ndarray, values: np.ndarray, default):
        order = np.argsort(hashes.view(np.uint64))
        # The last entry ends every search, and answers for the hashes that are absent.
        self.hashes = np.append(hashes.view(np.uint64)[order], np.uint64(2**64 - 1))
        self.values = np.append(values[order], np.array(default, values.dtype))
        bits = len(order).bit_length() + 1
        self._shift = np.uint64(64 - bits)
        self._directory = np.zeros(2**bits + 1, np.int32)
        cells = (self.hashes[:-1] >> self._shift).view(np.int64)
        np.add.at(self._directory[1:], cells, np.int32(1))
        np.cumsum(self._directory, dtype=np.int32, out=self._directory)

    def __len__(self) -> int:
        return len(self.hashes) - 1

    def __getitem__(self, wanted: np.ndarray) -> np.ndarray:
        place = self._directory[(wanted >> self._shift).view(np.int64)].astype(np.int64)
        behind = np.flatnonzero(self.hashes[place] < wanted)
        while len(behind):
            place[behind] += 1
            behind = behind[self.hashes[place[behind]] < wanted[behind]]
        return self.values[np.where(self.hashes[place] == wanted, place, len(self))]
