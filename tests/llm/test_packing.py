import os
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cartilha.llm import jobs
from cartilha.llm.packing import (
    best_fit_decreasing,
    pack_lengths,
    pack_pieces,
    assemble_sequences,
)
from cartilha.llm.tokenizing import CachingEncoder
from tests.llm.corpus import Doc, to_multiset, create_docs_df


def read_tokenizer_file(filename: str = jobs.TOKENIZER_FILE) -> str:
    return (Path(os.environ["TOKENIZER_DIR"]) / filename).read_text("utf-8")


def reference_pieces(docs: list[Doc]) -> list[tuple]:
    tokenizer = Tokenizer.from_str(read_tokenizer_file())
    pieces = []
    for doc in docs:
        ids = np.array(
            [*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_idx, start in enumerate(range(0, len(ids), 4096)):
            piece = ids[start : start + 4096]
            pieces.append(
                (doc.doc_id, piece_idx, start, len(piece), zlib.crc32(piece.tobytes()))
            )
    return pieces


def check_contiguous_fills(rows) -> Counter:
    seq_lengths = Counter()
    for row in sorted(rows, key=lambda row: (row.offset, row.length or 0)):
        assert row.offset == seq_lengths[row.sequence_id]
        seq_lengths[row.sequence_id] += row.length or 0
    return seq_lengths


@pytest.mark.parametrize("name", [jobs.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_caching_encoder_matches_reference_tokenizer(name):
    encoder = CachingEncoder(read_tokenizer_file(name))
    tokenizer = Tokenizer.from_str(read_tokenizer_file(name))
    parts = [*"aZJEé İΣ漢😀1.,'`{@-\n\t\v\f\x00\x1c\x85\xa0́̌ ", "'s", "'LL", "word"]
    parts = parts * 20 + ["<|endoftext|>", "<|ENDOFTEXT|>"]
    rng = random.Random(1)
    for _ in range(300):
        texts = [
            "".join(rng.choices(parts, k=rng.randrange(25)))
            for _ in range(rng.randint(1, 4))
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected


@pytest.mark.parametrize(
    ("lengths", "capacity"), [([3, 3, 2, 2, 2, 2], 7), ([5, 4, 3, 3, 3, 2], 10)]
)
def test_swaps_save_one_bin_over_best_fit_decreasing(lengths, capacity):
    assert len(best_fit_decreasing(lengths, capacity)) == 3
    assert len(pack_lengths(lengths, capacity)) == 2


def test_local_search_closes_most_of_gap_to_lower_bound():
    lengths = random.Random(1).choices(range(800, 1700), k=900)
    lower_bound = sum(lengths) / 4096
    bins_before = len(best_fit_decreasing(lengths, 4096))
    bins_after = len(pack_lengths(lengths, 4096))
    assert bins_after - lower_bound < (bins_before - lower_bound) / 2


@settings(max_examples=100, deadline=None, database=None)
@given(st.lists(st.integers(0, 30), max_size=60))
def test_packs_each_piece_once_within_bin_capacity(lengths):
    bins = pack_lengths(lengths, 30)
    assert sorted(piece for pieces in bins for piece in pieces) == list(
        range(len(lengths))
    )
    assert all(
        pieces and sum(lengths[piece] for piece in pieces) <= 30 for pieces in bins
    )
    assert len(bins) <= len(best_fit_decreasing(lengths, 30))


def test_rejects_piece_exceeding_bin_capacity():
    with pytest.raises(ValueError, match="between 0 and 10"):
        pack_lengths([11], 10)


def test_sequence_ids_are_unique_across_shards(spark):
    pieces_df = spark.range(400).selectExpr(
        "nullif(id % 10, 0) AS length", "'old' AS offset"
    )
    seq_lengths = check_contiguous_fills(
        pack_pieces(pieces_df, 20, shard_pieces=60).collect()
    )
    assert (
        max(seq_lengths.values()) <= 20
        and seq_lengths.total() == 1800
        and len(seq_lengths) <= 90 + 7
    )


def test_edge_cases_round_trip_through_packed_sequences(spark, unusual_docs):
    packed_df = pack_pieces(
        jobs.standard_pieces(create_docs_df(spark, unusual_docs)), 4096
    )
    rows = packed_df.collect()
    sequences = dict(assemble_sequences(packed_df).drop("doc_ids", "offsets").collect())
    assert check_contiguous_fills(rows) == {
        seq_id: len(ids) // 4 for seq_id, ids in sequences.items()
    }
    actual = [
        (
            *row[:4],
            zlib.crc32(sequences[row.sequence_id][4 * row.offset :][: 4 * row.length]),
        )
        for row in rows
    ]
    assert to_multiset(actual) == to_multiset(reference_pieces(unusual_docs))


def test_packing_report_on_typical_docs(spark, typical_data, typical_docs):
    rows = jobs.packing_layout(spark, typical_data).collect()
    assert to_multiset(row[:5] for row in rows) == to_multiset(
        reference_pieces(typical_docs)
    )
    seq_lengths = check_contiguous_fills(rows)
    assert max(seq_lengths.values()) <= 4096 and len(seq_lengths) == -(
        -seq_lengths.total() // 4096
    )
