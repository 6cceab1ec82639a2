"""An exact k-nearest-neighbour (kNN) self-join that avoids a cross join.

Space is partitioned into cells with roughly equal point counts, and Spark groups the points by
cell. The first pass finds each point's nearest neighbours in its own cell, which gives a search
radius that must contain any closer ones. The second pass queries the other cells within that
radius. An oversized cell is split into parts, and a cell that receives too many queries is
replicated across several tasks.
"""

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from cartilha.functions.sql import named
from cartilha.operators.grouping import top_n_per_group
from cartilha.operators.joins import lookup_join
from cartilha.sources.scratch import checkpoint_reliably

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Each task searches one cell, comparing its points one block at a time.
CELL_POINTS = 50_000
BLOCK_POINTS = 400
SAMPLE_PER_CELL = 32
# Bounds the sample size and the k-d tree sent to tasks. Beyond it, cells are split into parts.
MAX_CELLS = 2**15
# Tolerance for comparing squared distances, so rounding error never excludes a true neighbour.
_DISTANCE_TOLERANCE = 1e-9


class _KDPartitioner:
    """A k-d tree that partitions space by median splits along the principal axes of a sample.

    Node 1 is the root, node ``n`` has children ``2n`` and ``2n + 1``, and the leaves are cells.
    """

    def __init__(self, sample: np.ndarray, target_cells: float):
        self.depth = math.ceil(math.log2(max(min(target_cells, len(sample) / 2), 1)))
        centred = sample - sample.sum(axis=0) / max(len(sample), 1)
        self.rotation = np.linalg.eigh(centred.T @ centred)[1]
        self.axes, self.cuts = np.zeros(2**self.depth, int), np.zeros(2**self.depth)
        points_by_node = {1: sample @ self.rotation}
        for node in range(1, 2**self.depth):
            node_points = points_by_node.pop(node)
            self.axes[node] = axis = node_points.var(axis=0).argmax()
            low, high = np.array_split(node_points[node_points[:, axis].argsort()], 2)
            self.cuts[node] = (low[-1, axis] + high[0, axis]) / 2
            points_by_node[2 * node], points_by_node[2 * node + 1] = low, high

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the ID of the cell that contains each point."""
        rotated = points @ self.rotation
        node = np.ones(len(points), np.int64)
        for _ in range(self.depth):
            node = 2 * node + (
                rotated[np.arange(len(node)), self.axes[node]] > self.cuts[node]
            )
        return node

    def touched(
        self, points: np.ndarray, radius_sq: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each cell with the indices of the points whose search radius overlaps it."""
        rotated = points @ self.rotation
        stack = [(1, np.arange(len(points)), np.zeros_like(rotated))]
        while stack:
            node, indices, offsets = stack.pop()
            if node >= len(self.cuts):
                yield node, indices
                continue
            axis = self.axes[node]
            split_offset = rotated[indices, axis] - self.cuts[node]
            for child, offset in (
                (2 * node, split_offset),
                (2 * node + 1, -split_offset),
            ):
                child_offsets = offsets.copy()
                child_offsets[:, axis] = np.maximum(offsets[:, axis], offset)
                in_range = (child_offsets**2).sum(axis=1) <= radius_sq[
                    indices
                ] + _DISTANCE_TOLERANCE
                if in_range.any():
                    stack.append((child, indices[in_range], child_offsets[in_range]))


def _to_numpy_matrix(
    table: pa.Table | pa.RecordBatch, features: list[str]
) -> np.ndarray:
    return np.column_stack([table[feature].to_numpy() for feature in features])


def _squared_distances(queries: np.ndarray, block: np.ndarray) -> np.ndarray:
    queries = queries - block[0]
    block = block - block[0]
    return (
        (queries**2).sum(axis=1)[:, None]
        + (block**2).sum(axis=1)
        - 2 * queries @ block.T
    )


def _kth_smallest(squares: np.ndarray, k: int) -> np.ndarray:
    if squares.shape[1] < k:
        return np.full(len(squares), np.inf)
    return np.partition(squares, k - 1, axis=1)[:, k - 1]


def _find_candidate_pairs(
    queries: np.ndarray, radius_sq: np.ndarray, points: np.ndarray, k: int
) -> np.ndarray:
    """Return index pairs covering each query's ``k`` nearest points in its radius, with ties."""
    partitioner = _KDPartitioner(points, len(points) / BLOCK_POINTS)
    point_blocks, radius_sq, pairs = (
        partitioner.home(points),
        radius_sq.copy(),
        [np.empty((2, 0), int)],
    )

    def search_block(block: int, query_idx: np.ndarray) -> None:
        point_idx = np.flatnonzero(point_blocks == block)
        for start in range(0, len(query_idx) * bool(len(point_idx)), BLOCK_POINTS):
            batch_idx = query_idx[start : start + BLOCK_POINTS]
            dist_sq = _squared_distances(queries[batch_idx], points[point_idx])
            radius_sq[batch_idx] = np.minimum(
                radius_sq[batch_idx], _kth_smallest(dist_sq, k)
            )
            row, column = np.nonzero(
                dist_sq
                <= radius_sq[batch_idx, None] * (1 + _DISTANCE_TOLERANCE)
                + _DISTANCE_TOLERANCE
            )
            pairs.append(np.stack([batch_idx[row], point_idx[column]]))

    # Search each query's own block first, as it shrinks the search radius the most.
    query_blocks = partitioner.home(queries)
    for block in np.unique(query_blocks):
        search_block(block, np.flatnonzero(query_blocks == block))
    for block, query_idx in partitioner.touched(queries, radius_sq):
        search_block(block, query_idx[query_blocks[query_idx] != block])
    return np.concatenate(pairs, axis=1)


def _find_local_neighbours(
    queries: pa.Table, ref_points: pa.Table, features: list[str], k: int
) -> tuple[pa.Table, np.ndarray]:
    """Return each query's ``k`` nearest points within its radius, and its new squared radius."""
    query_coords = _to_numpy_matrix(queries, features)
    ref_coords = _to_numpy_matrix(ref_points, features)
    radius_sq = queries["reach"].to_numpy()
    query_idx, ref_idx = _find_candidate_pairs(query_coords, radius_sq, ref_coords, k)
    # Round off floating-point noise so that equidistant points tie.
    distance = np.linalg.norm(
        query_coords[query_idx] - ref_coords[ref_idx], axis=1
    ).round(12)
    neighbour_ids = ref_points["id"].to_numpy()[ref_idx]
    order = np.lexsort([neighbour_ids, distance, query_idx])
    rank = np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
    top_k = order[rank < k]
    kth = order[rank == k - 1]
    radius_sq = radius_sq.copy()
    radius_sq[query_idx[kth]] = distance[kth] ** 2 * (1 + _DISTANCE_TOLERANCE)
    columns = [
        queries["id"].take(query_idx[top_k]),
        neighbour_ids[top_k],
        distance[top_k],
    ]
    return pa.table(columns, names=["id", "neighbour", "distance"]), radius_sq


def _count_splits_per_cell(rows: DataFrame, name: str, most: int) -> DataFrame:
    """Count the splits each cell needs so that a split holds at most about ``most`` rows."""
    return checkpoint_reliably(
        rows.groupBy("cell").agg(*named(**{name: f"ceil(count(*) / {most})"}))
    )


def _find_knn_candidates(
    ref_points: DataFrame, features: list[str], k: int, cell_points: int
) -> DataFrame:
    """Find kNN candidates, including the point itself, for each point whose ``copy`` is 1."""
    sc = ref_points.sparkSession.sparkContext
    n_points = ref_points.count()
    cells_for_parallelism = min(sc.defaultParallelism, n_points / BLOCK_POINTS)
    n_cells = min(max(n_points / cell_points, cells_for_parallelism, 1), MAX_CELLS)
    sample = ref_points.sample(
        min(n_cells * SAMPLE_PER_CELL / max(n_points, 1), 1.0), seed=0
    ).toArrow()
    partitioner = _KDPartitioner(_to_numpy_matrix(sample, features), n_cells)

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "cell", pa.array(partitioner.home(_to_numpy_matrix(batch, features)))
            )

    def search_local_cell(part: pa.Table) -> pa.Table:
        queries = part.filter(part["copy"].to_numpy() == 1).select(["id", *features])
        unbounded = queries.append_column(
            "reach", pa.array(np.full(len(queries), np.inf))
        )
        neighbours, radius_sq = _find_local_neighbours(unbounded, part, features, k)
        searched_cell = (
            part["cell"][0].as_py() if part["n_parts"][0].as_py() == 1 else None
        )
        overlaps = partitioner.touched(_to_numpy_matrix(queries, features), radius_sq)
        routes = [
            [indices, np.full(len(indices), cell)]
            for cell, indices in overlaps
            if cell != searched_cell
        ]
        query_idx, cell = np.hstack([np.empty((2, 0), int), *routes])
        forwarded = (
            queries.take(query_idx)
            .append_column("reach", [radius_sq[query_idx]])
            .append_column("cell", [cell])
        )
        return pa.concat_tables([neighbours, forwarded], promote_options="default")

    part_keys = ["cell", "part"]
    result_schema = "id bigint, neighbour bigint, distance double"
    assigned = checkpoint_reliably(
        ref_points.mapInArrow(
            assign_cells, f"{ref_points.schema.toNullable().toDDL()}, cell bigint"
        )
    )
    part_counts = _count_splits_per_cell(assigned, "n_parts", 2 * cell_points)
    assigned = lookup_join(assigned, part_counts, ["cell"]).selectExpr(
        "*", "pmod(xxhash64(id), n_parts) AS part"
    )
    query_schema = ", ".join(f"{name} double" for name in [*features, "reach"])
    first_pass = checkpoint_reliably(
        assigned.groupBy(*part_keys).applyInArrow(
            search_local_cell, f"{result_schema}, {query_schema}, cell bigint"
        )
    )

    forwarded_queries = first_pass.filter("cell IS NOT NULL").drop(
        "neighbour", "distance"
    )
    replica_counts = _count_splits_per_cell(
        forwarded_queries, "n_turns", 2 * cell_points
    )
    salted_queries = lookup_join(
        forwarded_queries, replica_counts.join(part_counts, "cell"), ["cell"], "inner"
    ).selectExpr(
        *forwarded_queries.columns,
        "explode(sequence(0, n_parts - 1)) AS part",
        "pmod(hash(id), n_turns) AS turn",
    )
    replicated_points = lookup_join(
        assigned, replica_counts, ["cell"], "inner"
    ).selectExpr(
        "id", *features, *part_keys, "explode(sequence(0, n_turns - 1)) AS turn"
    )
    second_pass = salted_queries.groupBy(*part_keys, "turn").cogroup(
        replicated_points.groupBy(*part_keys, "turn")
    )
    second_pass = second_pass.applyInArrow(
        lambda left, right: _find_local_neighbours(left, right, features, k)[0],
        result_schema,
    )
    # Deduplicate: in a cell with several parts, a point's own part is searched in both passes.
    return second_pass.unionByName(
        first_pass.filter("cell IS NULL").select(*second_pass.columns)
    ).distinct()


def find_nearest_neighbours(
    points: DataFrame, features: list[str], k: int, cell_points: int = CELL_POINTS
) -> DataFrame:
    """Find the ``k`` nearest other points per ``id``, as ``place``, ``neighbour`` and ``distance``.

    Ties are broken by the smaller id. Among points with identical coordinates, only the first
    ``k + 1`` can therefore be neighbours of any point, and they all share a single search.
    """
    ref_points = checkpoint_reliably(
        top_n_per_group(points.select("id", *features), features, ["id"], k + 1, "copy")
    )
    candidates = _find_knn_candidates(ref_points, features, k + 1, cell_points)
    nearest = (
        top_n_per_group(candidates, ["id"], ["distance", "neighbour"], k + 1)
        .groupBy("id")
        .agg(*named(nearest="sort_array(collect_list(struct(distance, neighbour)))"))
    )
    nearest_by_coords = ref_points.join(nearest, "id").select(*features, "nearest")
    nearest_without_self = f"slice(filter(nearest, n -> n.neighbour != id), 1, {k})"
    return (
        lookup_join(points, nearest_by_coords, features, "inner")
        .selectExpr(
            *points.columns, f"posexplode({nearest_without_self}) AS (index, found)"
        )
        .selectExpr(
            *points.columns, "index + 1 AS place", "found.neighbour", "found.distance"
        )
    )
