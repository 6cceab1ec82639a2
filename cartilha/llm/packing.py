"""Pack pieces into bounded-length sequences using best-fit decreasing and local search.

Pieces are distributed round-robin into shards of bounded size, so each shard has a representative
sample of lengths. Each shard is packed with best-fit decreasing, then local search moves load from
emptier bins to fuller ones. Every move increases the sum of squared loads, which tends to empty the
least loaded bins.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_sort, collect_list, struct

from cartilha.functions.sql import named
from cartilha.llm.arrays import lengths_to_offsets, is_run_start, owners
from cartilha.llm.frames import wrap_in_struct, stored
from cartilha.llm.tasks import Columns, map_partitions, rebatch_by_key

PIECES_PER_SHARD = 8192
Bin = list[int]


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[Bin]:
    """Assign each piece, longest first, to the fullest bin with enough remaining capacity."""
    bins: list[Bin] = []
    free_space: list[tuple[int, int]] = []
    for piece in sorted(range(len(lengths)), key=lambda piece: -lengths[piece]):
        pos = bisect_left(free_space, (lengths[piece], 0))
        remaining, bin_id = (
            free_space.pop(pos) if pos < len(free_space) else (capacity, len(bins))
        )
        if bin_id == len(bins):
            bins.append([])
        bins[bin_id].append(piece)
        insort(free_space, (remaining - lengths[piece], bin_id))
    return bins


def _subsets_by_load(pieces: Bin, lengths: list[int]) -> dict[int, tuple[int, ...]]:
    """Map each load reachable with at most two pieces to the smallest subset that sums to it."""
    by_length: dict[int, Bin] = {}
    for piece in pieces:
        by_length.setdefault(lengths[piece], []).append(piece)
    candidates = [piece for group in by_length.values() for piece in group[:2]]
    pairs = {lengths[a] + lengths[b]: (a, b) for a, b in combinations(candidates, 2)}
    return pairs | {lengths[piece]: (piece,) for piece in candidates} | {0: ()}


def _rebalance_bins(bins: list[Bin], lengths: list[int], capacity: int) -> bool:
    """Move load out of underfull bins in place, emptiest first. Return whether any bin changed.

    Each move swaps one or two pieces for up to two pieces with a smaller total length.
    """
    bin_loads = [sum(lengths[piece] for piece in pieces) for pieces in bins]
    order = sorted(
        (i for i, load in enumerate(bin_loads) if load < capacity),
        key=bin_loads.__getitem__,
    )
    underfull = [bins[i] for i in order]
    loads = np.array([bin_loads[i] for i in order], np.int64)
    bin_subsets = [_subsets_by_load(pieces, lengths) for pieces in underfull]
    n_subsets = np.array([len(subsets) for subsets in bin_subsets], np.int64)
    dst_bins = owners(n_subsets)
    subset_offsets = lengths_to_offsets(n_subsets)
    subset_loads = np.array(
        [load for subsets in bin_subsets for load in subsets], np.int64
    )
    dst_loads = loads[dst_bins]
    headroom = subset_loads + capacity - dst_loads

    improved = False
    for src, pieces in enumerate(underfull[:-1]):
        candidates = slice(subset_offsets[src + 1], None)
        while pieces:
            subsets = _subsets_by_load(pieces, lengths)
            movable_loads = np.zeros(capacity + 1, np.int64)
            movable_loads[list(subsets)] = list(subsets)
            deltas = np.maximum(
                np.maximum.accumulate(movable_loads)[headroom[candidates]]
                - subset_loads[candidates],
                0,
            )
            gains = deltas * (dst_loads[candidates] + deltas - loads[src])
            best = gains.argmax()
            if gains[best] <= 0:
                break
            dst, load = dst_bins[candidates][best], subset_loads[candidates][best]
            outgoing, incoming = subsets[load + deltas[best]], bin_subsets[dst][load]
            pieces[:] = [piece for piece in pieces if piece not in outgoing] + list(
                incoming
            )
            underfull[dst][:] = [p for p in underfull[dst] if p not in incoming] + list(
                outgoing
            )
            loads[src] -= deltas[best]
            loads[dst] += deltas[best]
            # The destination bin's subsets are now stale, so exclude them until the next pass.
            headroom[subset_offsets[dst] : subset_offsets[dst + 1]] = 0
            improved = True
    return improved


def pack_lengths(lengths: list[int], capacity: int) -> list[Bin]:
    """Return bins of piece indices, refined until no swap helps or the lower bound is reached."""
    if lengths and not 0 <= min(lengths) <= max(lengths) <= capacity:
        raise ValueError(f"the length of a piece must lie between 0 and {capacity}")
    min_bins = max(
        1,
        -(-sum(lengths) // capacity),
        sum(2 * length > capacity for length in lengths),
    )
    bins = best_fit_decreasing(lengths, capacity)
    while len(bins) > min_bins and _rebalance_bins(bins, lengths, capacity):
        bins = [pieces for pieces in bins if pieces]
    return bins


def _pack_shard(batch: pa.RecordBatch, capacity: int, n_shards: int) -> Columns:
    lengths = batch["length"].to_numpy()
    bins = pack_lengths(lengths.tolist(), capacity)
    order = np.concatenate(bins)
    sizes = np.array([len(pieces) for pieces in bins])
    offsets = lengths_to_offsets(lengths[order])
    bin_ids = owners(sizes)
    return {
        "row": batch["row"].take(order),
        "sequence_id": bin_ids * n_shards + batch["shard"][0].as_py(),
        "offset": offsets[:-1] - offsets[lengths_to_offsets(sizes)[bin_ids]],
    }


def pack_pieces(
    pieces: DataFrame, capacity: int, shard_pieces: int = PIECES_PER_SHARD
) -> DataFrame:
    """Pack rows by ``length``, adding a ``sequence_id`` and an ``offset`` within that sequence.

    Offsets are contiguous from 0, and existing columns with either name are replaced. Null lengths
    count as zero. Rows are sharded by position rather than value, so duplicates cannot cause skew.
    """
    numbered = wrap_in_struct(pieces.drop("sequence_id", "offset")).select(
        "row",
        *named(
            length="bigint(nvl(row.length, 0))", number="monotonically_increasing_id()"
        ),
    )
    numbered = stored(numbered, "pieces")
    n_shards = max(1, -(-numbered.count() // shard_pieces))
    # The upper bits hold the partition ID. Hash it to vary each partition's starting shard.
    shard_expr = f"pmod(number + hash(number >> 33), {n_shards})"
    sharded = numbered.select("*", *named(shard=shard_expr)).repartition(
        n_shards, "shard"
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in rebatch_by_key(batches, "shard", 0):
            bounds = [
                *np.flatnonzero(is_run_start(batch["shard"].to_numpy())).tolist(),
                len(batch),
            ]
            for start, end in zip(bounds, bounds[1:], strict=False):
                yield _pack_shard(batch.slice(start, end - start), capacity, n_shards)

    ordered = sharded.sortWithinPartitions("shard", "number")
    packed = map_partitions(
        ordered, pack_partition, "sequence_id long, offset long", carried=["row"]
    )
    return packed.select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per sequence, with ``ids``, ``doc_ids`` and ``offsets``."""
    parts = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )
