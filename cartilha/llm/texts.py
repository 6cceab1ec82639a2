"""Flat byte, word and character array representations of a batch of texts."""

from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartilha.llm.arrays import lengths_to_offsets, owners, find_true_runs

LINE_FEED = 0x0A
SPACE = 0x20


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == SPACE) | (data - np.uint8(0x09) <= 4)


def is_capital(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII uppercase bytes (A-Z)."""
    return data - np.uint8(ord("A")) < 26


def build_byte_class_table(
    classes: dict[bytes, int], other: int | None = None
) -> np.ndarray:
    """Build a lookup table from byte value to class.

    Later entries override earlier ones. Unlisted bytes map to ``other``, or to themselves if
    ``other`` is None.
    """
    table = (
        np.arange(256, dtype=np.uint8)
        if other is None
        else np.full(256, other, np.uint8)
    )
    for byte_values, class_id in classes.items():
        table[list(byte_values)] = class_id
    return table


def decode_texts(column: pa.Array) -> list[str]:
    """Decode a column to Python strings, replacing invalid UTF-8 bytes."""
    raw_texts = column.cast(pa.large_binary()).fill_null(b"").to_pylist()
    return [text.decode(errors="replace") for text in raw_texts]


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a flat byte array and its offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class WordRanges(NamedTuple):
    """Byte ranges in a batch. The ranges of text ``i`` are at ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def owners(self) -> np.ndarray:
        return owners(np.diff(self.offsets))


class Texts(NamedTuple):
    """Concatenated UTF-8 texts, each terminated by a line feed so words never span two texts."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        empty, line_feed = (
            pa.scalar(value, pa.large_binary()) for value in (b"", b"\n")
        )
        filled = column.cast(pa.large_binary()).fill_null(empty)
        _, offsets, data = pc.binary_join_element_wise(
            filled, empty, line_feed
        ).buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1)
        return cls(np.frombuffer(data, np.uint8, offsets[-1]), offsets)

    def lowered(self) -> "Texts":
        """Return a copy with A-Z lowercased and all other bytes unchanged."""
        return Texts(self.data + is_capital(self.data) * np.uint8(32), self.offsets)

    def runs(self, mask: np.ndarray) -> WordRanges:
        """Return the maximal runs of bytes selected by ``mask``, which must exclude line feeds."""
        starts, ends = find_true_runs(mask)
        return WordRanges(starts, ends, np.searchsorted(starts, self.offsets))

    def words(self) -> WordRanges:
        """Return the byte ranges of words, split on ASCII whitespace."""
        return self.runs(~is_space(self.data))


@cache
def _letter_table() -> np.ndarray:
    return np.char.isalpha(np.arange(0x110000, dtype="<u4").view("<U1"))


class Characters(NamedTuple):
    """Concatenated code points of lowercased texts, with a line feed terminating each text."""

    points: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Characters":
        texts = [text.lower() + "\n" for text in decode_texts(column)]
        points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        return cls(
            points,
            lengths_to_offsets(np.array([len(text) for text in texts], np.int64)),
        )

    def is_letter(self) -> np.ndarray:
        return _letter_table().take(self.points)

    def only(self, mask: np.ndarray) -> "Characters":
        """Return only the characters selected by ``mask``."""
        n_dropped_before = np.searchsorted(np.flatnonzero(~mask), self.offsets)
        return Characters(self.points[mask], self.offsets - n_dropped_before)

    def letters_only(self) -> "Characters":
        """Return only the runs of letters, each followed by a single space."""
        mask = self.is_letter()
        normalized = Characters(
            np.where(mask, self.points, np.uint32(SPACE)), self.offsets
        )
        mask[1:] |= mask[:-1].copy()
        return normalized.only(mask)

    def strings(self) -> pa.Array:
        """Return the texts as an Arrow string array, without their terminators."""
        decoded = self.points.tobytes().decode("utf-32-le")
        offsets = self.offsets.tolist()
        texts = [
            decoded[start:end][:-1]
            for start, end in zip(offsets, offsets[1:], strict=False)
        ]
        return pa.array(texts, pa.large_string())
