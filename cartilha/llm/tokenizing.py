"""Tokenize documents into chunks of token ids using a pretrained tokenizer file."""

import json
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from cartilha.llm.arrays import lengths_to_offsets, owners, expand_ranges, shift_values
from cartilha.llm.frames import ensure_parallelism
from cartilha.llm.tasks import Columns, map_partitions, slice_batches
from cartilha.llm.texts import Texts, binary_array, decode_texts, is_capital, is_space

ID_BYTES = 4
WORD_CACHE_SIZE = 600_000
_SLICE_BYTES = 2 * 1024 * 1024
_WORD_BATCH_SIZE = 1000
# UTF-8 bytes from this value up may start a combining mark. A mark may compose with only the
# uppercase or only the lowercase form of a letter, so the preceding letter keeps its case.
_FIRST_MARK_BYTE = 0xCC
# Normalizer and pre-tokenizer steps that make per-word caching safe: they ignore case and
# whitespace, and always end a token at the end of a run of letters.
_WORD_LEVEL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


class CachingEncoder:
    """Tokenizer wrapper that caches token ids per word when the tokenizer's pipeline allows it."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        steps = [
            *(config["normalizer"] or {}).get("normalizers", []),
            *(config["pre_tokenizer"] or {}).get("pretokenizers", []),
        ]
        self._by_word = steps == _WORD_LEVEL_NORMALIZERS
        self._special = [
            token["content"].encode().lower() for token in config["added_tokens"]
        ]
        self._known: dict[bytes, bytes] = {}

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets into them."""
        texts = Texts.of(column)
        lowered = texts.lowered().data
        if not self._by_word or any(map(lowered.tobytes().__contains__, self._special)):
            encoded = [self._ids(text) for text in decode_texts(column)]
            return np.concatenate(encoded), lengths_to_offsets(
                np.array([len(ids) for ids in encoded])
            )

        data = np.where(
            shift_values(texts.data, -1) < _FIRST_MARK_BYTE, lowered, texts.data
        )
        non_space = ~is_space(data)
        is_letter = is_capital(lowered - np.uint8(32))
        is_start = ~shift_values(non_space, 1) | shift_values(
            is_letter, 1
        ) & ~is_letter & (data < 0x80)
        word_bounds = np.flatnonzero(np.append(is_start[non_space], True))
        words = binary_array(data[non_space], word_bounds).dictionary_encode()
        _, offsets, ids = self._word_ids(words.dictionary).take(words.indices).buffers()
        offsets = np.frombuffer(offsets, np.int64, len(words) + 1) // ID_BYTES
        first_word_idx = np.searchsorted(
            np.flatnonzero(is_start & non_space), texts.offsets
        )
        return np.frombuffer(ids, "<u4", offsets[-1]), offsets[first_word_idx]

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4"
        )

    def _word_ids(self, distinct_words: pa.Array) -> pa.Array:
        words = distinct_words.to_numpy(zero_copy_only=False).tolist()
        encoded = list(map(self._known.get, words))
        cache_misses = [i for i, ids in enumerate(encoded) if ids is None]
        for start in range(0, len(cache_misses), _WORD_BATCH_SIZE):
            indices = cache_misses[start : start + _WORD_BATCH_SIZE]
            decoded = [words[i].decode(errors="replace") for i in indices]
            tokens = self._tokenizer.encode(
                decoded, is_pretokenized=True, add_special_tokens=False
            )
            ids = np.array(tokens.ids, "<u4").tobytes()
            offsets = (
                ID_BYTES * np.searchsorted(tokens.word_ids, range(len(indices) + 1))
            ).tolist()
            for i, low, high in zip(indices, offsets, offsets[1:], strict=False):
                encoded[i] = ids[low:high]
            if len(self._known) < WORD_CACHE_SIZE:
                self._known.update(
                    (words[i], encoded[i]) for i in indices if len(words[i]) < 32
                )
        return pa.array(encoded, pa.large_binary())


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> CachingEncoder:
    """Return this worker's encoder, reused so that its word cache persists across tasks."""
    return CachingEncoder(definition)


def _tokenize_batch(
    batch: pa.RecordBatch, definition: str, max_tokens: int, eos_id: int
) -> Columns:
    ids, offsets = _get_encoder(definition).encode(batch["text"])
    ids = np.insert(ids, offsets[1:], eos_id)
    n_tokens = np.diff(offsets) + 1
    n_chunks = -(-n_tokens // max_tokens)
    doc_idx = owners(n_chunks)
    chunk_idx = expand_ranges(0, n_chunks)
    chunk_lengths = np.minimum(n_tokens[doc_idx] - chunk_idx * max_tokens, max_tokens)
    return {
        "doc_id": batch["doc_id"].take(doc_idx),
        "piece": chunk_idx,
        "start": chunk_idx * max_tokens,
        "length": chunk_lengths,
        "ids": binary_array(
            ids.view(np.uint8), ID_BYTES * lengths_to_offsets(chunk_lengths)
        ),
    }


def tokenize_documents(
    docs: DataFrame, tokenizer_file: str, max_tokens: int, eos_id: int
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split into chunks of at most ``max_tokens``.

    Returns one row per chunk: ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token
    offset in the document), ``length`` and ``ids`` (little-endian 32-bit integers). Null or empty
    text yields only ``eos_id``. Duplicate rows yield duplicate chunks, as required by data mixes
    that upsample documents.
    """
    definition_bc = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches, _SLICE_BYTES):
            yield _tokenize_batch(batch, definition_bc.value, max_tokens, eos_id)

    texts = ensure_parallelism(
        docs.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
    )
    return map_partitions(
        texts, tokenize, "doc_id long, piece int, start long, length long, ids binary"
    )
