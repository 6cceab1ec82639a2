"""Near-duplicate detection using SimHash and bit-sliced Hamming distance.

If the bits are split into ``radius + 1`` bands, two fingerprints within Hamming distance ``radius``
match in at least one band, so distinct fingerprints are bucketed by each band. Oversized buckets are
split again on the bits that still vary, which bounds bucket size without losing any matches.

Within a bucket, fingerprints are stored as 64 bit planes. Each word of a plane holds the same bit of
64 fingerprints, so a few bitwise operations update 64 distances at once.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cartilha.functions.sql import named
from cartilha.llm.arrays import (
    count_bits_by_group,
    lengths_to_offsets,
    is_run_start,
    owners,
    expand_ranges,
    xxh64,
)
from cartilha.llm.components import connected_components, merge_roots
from cartilha.llm.frames import (
    wrap_in_struct,
    document_key,
    deduplicate_by_key,
    flag_candidates,
    stored,
    with_group_totals,
)
from cartilha.llm.tasks import Columns, map_partitions, map_texts, rebatch_by_key
from cartilha.llm.texts import SPACE, Texts, is_space
from cartilha.operators.joins import skew_aware_lookup_join

SHINGLE_WORDS = 4
RADIUS = 4
HASH_SEED = 42
MAX_BUCKET_SIZE = 2048
_LANES = 64
_LOW_LANE_MASKS = np.array([2**n - 1 for n in range(_LANES + 1)], np.uint64)
_QUERY_BATCH_SIZE = 2048


def compute_simhashes(
    column: pa.Array, shingle_words: int = SHINGLE_WORDS
) -> np.ndarray:
    """Compute each text's SimHash fingerprint as the bitwise majority of its shingle hashes.

    A text shorter than a shingle counts as one shingle. A text with no words has fingerprint zero.
    """
    texts = Texts.of(column).lowered()
    words = texts.words()
    is_whitespace = is_space(texts.data)
    keep_mask = ~is_whitespace
    keep_mask[words.ends] = True
    normalized = np.where(is_whitespace, np.uint8(SPACE), texts.data)[keep_mask]
    word_starts = lengths_to_offsets(words.ends - words.starts + 1)

    n_words = np.diff(words.offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    doc_idx = owners(n_shingles)
    shingle_starts = expand_ranges(words.offsets[:-1], n_shingles)
    shingle_ends = shingle_starts + np.minimum(n_words, shingle_words)[doc_idx]
    hashes = xxh64(
        normalized,
        word_starts[shingle_starts],
        word_starts[shingle_ends] - 1,
        HASH_SEED,
    )
    bit_counts = count_bits_by_group(
        hashes.view(np.uint8).reshape(-1, 8), doc_idx, len(column)
    )
    return np.packbits(2 * bit_counts > n_shingles[:, None], bitorder="little").view(
        np.int64
    )


def _unpack_bits(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(values.view(np.uint8), bitorder="little").reshape(-1, 64)


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose so that bit ``j`` of ``planes[b, k]`` is bit ``b`` of fingerprint ``64 * k + j``."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % _LANES))
    return (
        np.packbits(_unpack_bits(padded).T.ravel(), bitorder="little")
        .view(np.uint64)
        .reshape(64, -1)
    )


def find_hamming_matches(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with its block's active lanes and return matching (query, lane) indices.

    The distance counters are also bit-sliced. They are initialized to overflow when the distance
    exceeds ``radius``, which deactivates the lane. A block is skipped once it has no active lanes.
    """
    counter_bits = max(1, radius.bit_length())
    initial_count = 2**counter_bits - 1 - radius
    counters = [
        np.full(len(lane_masks), _LOW_LANE_MASKS[_LANES * (initial_count >> n & 1)])
        for n in range(counter_bits)
    ]
    query_idx = np.arange(len(lane_masks))
    for bit in range(0, 64, 2):
        even_diff, odd_diff = (
            planes[b, blocks] ^ (-(queries >> b & 1)).view(np.uint64)
            for b in (bit, bit + 1)
        )
        # A carry-save adder adds both planes to the lowest counter bit and produces a single carry.
        partial_sum = even_diff ^ odd_diff
        carry = even_diff & odd_diff | partial_sum & counters[0]
        counters[0] ^= partial_sum
        for digit in range(1, counter_bits):
            counters[digit], carry = counters[digit] ^ carry, counters[digit] & carry
        lane_masks = lane_masks & ~carry
        if not lane_masks.all():
            active = np.flatnonzero(lane_masks)
            query_idx, queries, blocks, lane_masks = (
                query_idx[active],
                queries[active],
                blocks[active],
                lane_masks[active],
            )
            counters = [digit[active] for digit in counters]
    match_idx, lane_idx = np.nonzero(_unpack_bits(lane_masks))
    return query_idx[match_idx], lane_idx


def find_bucket_roots(
    buckets: np.ndarray, fingerprints: np.ndarray, radius: int
) -> np.ndarray:
    """Return the first row of each row's component within its bucket. Rows must be sorted by bucket."""
    planes = to_bit_planes(fingerprints)
    roots = np.arange(len(buckets))
    bucket_starts = np.maximum.accumulate(np.where(is_run_start(buckets), roots, 0))
    query_rows = np.flatnonzero(bucket_starts < roots)
    for start in range(0, len(query_rows), _QUERY_BATCH_SIZE):
        batch_rows = query_rows[start : start + _QUERY_BATCH_SIZE]
        n_blocks = (batch_rows - 1) // _LANES - bucket_starts[batch_rows] // _LANES + 1
        row_idx, block_idx = np.repeat(batch_rows, n_blocks), expand_ranges(
            bucket_starts[batch_rows] // _LANES, n_blocks
        )
        low_mask, high_mask = (
            _LOW_LANE_MASKS[np.clip(bound - block_idx * _LANES, 0, _LANES)]
            for bound in (bucket_starts[row_idx], row_idx)
        )
        match_idx, lane_idx = find_hamming_matches(
            planes, fingerprints[row_idx], block_idx, high_mask & ~low_mask, radius
        )
        roots = merge_roots(
            roots, row_idx[match_idx], block_idx[match_idx] * _LANES + lane_idx
        )
    return roots


def _assign_buckets(
    fingerprints_df: DataFrame, radius: int, max_bucket: int
) -> DataFrame:
    """Assign distinct fingerprints to size-bounded buckets so any pair within ``radius`` shares one."""
    varying_bits_expr = "filter(sequence(0, 63), place -> getbit(varying, place) = 1)"
    band_bits_expr = (
        f"filter({varying_bits_expr}, (place, turn) -> turn % {radius + 1} = part)"
    )
    mask_expr = (
        f"aggregate({band_bits_expr}, 0L, (mask, place) -> mask | shiftleft(1L, place))"
    )
    band_masks_expr = f"transform(sequence(0, {radius}), part -> {mask_expr}) AS masks"
    initial_masks = (
        fingerprints_df.sparkSession.sql("SELECT -1L AS varying")
        .selectExpr(band_masks_expr)
        .first()[0]
    )

    pending_df = fingerprints_df.selectExpr(
        "fingerprint",
        "0L AS bucket",
        f"array({', '.join(f'{m}L' for m in initial_masks)}) AS masks",
    )
    assigned_df = pending_df.select("bucket", "fingerprint").limit(0)
    while True:
        members_df = pending_df.selectExpr("*", "explode(masks) AS mask").selectExpr(
            "xxhash64(bucket, mask, fingerprint & mask) AS bucket", "fingerprint"
        )
        members_df = stored(members_df, "buckets")
        # A bucket with more than 2^radius members has at least one varying bit for every band.
        oversized_df = (
            members_df.groupBy("bucket")
            .agg(
                *named(
                    n="count(*)", varying="bit_or(fingerprint) ^ bit_and(fingerprint)"
                )
            )
            .filter(f"n > {max(max_bucket, 2**radius)}")
        )
        oversized_df = stored(
            oversized_df.selectExpr("bucket", band_masks_expr), "large-buckets"
        )
        if oversized_df.isEmpty():
            return assigned_df.unionByName(members_df)
        assigned_df = assigned_df.unionByName(
            skew_aware_lookup_join(members_df, oversized_df, "bucket", "left_anti")
        )
        pending_df = skew_aware_lookup_join(members_df, oversized_df, "bucket", "inner")


def build_spanning_edges(
    fingerprints_df: DataFrame, radius: int = RADIUS, max_bucket: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Build edges (``a``, ``b``) with the same connected components as all pairs within ``radius``.

    Each bucket emits fewer edges than it has members, regardless of how many pairs match.
    """

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in rebatch_by_key(batches, "bucket", 256 * 1024):
            values = batch["fingerprint"].to_numpy()
            roots = values[
                find_bucket_roots(batch["bucket"].to_numpy(), values, radius)
            ]
            yield {"a": roots[roots != values], "b": values[roots != values]}

    members_df = _assign_buckets(
        fingerprints_df.select("fingerprint").distinct(), radius, max_bucket
    )
    partitioned_df = members_df.repartition("bucket").sortWithinPartitions(
        "bucket", "fingerprint"
    )
    return map_partitions(partitioned_df, generate_edges, "a long, b long")


def _assign_components(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    df = map_texts(
        docs.select(*named(document=document_key(), text="string(text)")),
        lambda batch: {"fingerprint": compute_simhashes(batch["text"], shingle_words)},
        "fingerprint long",
    )
    df = stored(df, "fingerprints")
    components_df = connected_components(build_spanning_edges(df, radius))
    df = skew_aware_lookup_join(
        df, components_df.withColumnRenamed("node", "fingerprint"), "fingerprint"
    )
    df = df.select(
        "document", "fingerprint", *named(component="nvl(component, fingerprint)")
    )
    return with_group_totals(
        stored(df, "components"),
        "component",
        spread_by="document",
        first=("min", "struct(document.doc_id IS NULL AS nameless, document)"),
        component_size=("sum", "1"),
    )


def simhash_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size``.

    A component contains all transitively connected documents. Its ID is the smallest ``doc_id``, or
    null if all are null. Texts with no words have fingerprint zero and are matched like any other.
    Duplicate rows each count toward the component size.
    """
    return _assign_components(docs, shingle_words, radius).selectExpr(
        "document.doc_id",
        "fingerprint",
        "first.document.doc_id AS component_id",
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep exactly one row per component, the one with the smallest ``doc_id``, with all its columns.

    Documents in singleton components pass through without a shuffle.
    """
    duplicates_df = _assign_components(docs, shingle_words, radius).filter(
        "component_size > 1"
    )
    keep_flags_df = duplicates_df.selectExpr(
        "document", "document = first.document AS stays"
    )
    keep_flags_df = stored(keep_flags_df.distinct(), "verdicts")
    keyed_df = wrap_in_struct(docs).select("row", *named(document=document_key("row.")))
    flagged_df = flag_candidates(keyed_df, keep_flags_df, "document")
    candidates_df = deduplicate_by_key(flagged_df.filter("suspect"), "document")
    retained_df = candidates_df.join(
        keep_flags_df.filter("NOT stays"), "document", "left_anti"
    )
    return flagged_df.filter("NOT suspect").unionByName(retained_df).select("row.*")
