"""K-means from many starts, in few passes over the data.

K-means needs many starts to find a good split, and each start needs many passes. So the starts
share their passes: they are all seeded, iterated and compared together, over all rows, on the
cluster.
"""

import sys
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from cartilha.functions.sql import literal, named
from cartilha.operators.regression import as_matrix, matrix_sum
from cartilha.operators.sampling import hashed_exponential_expr

# Tasks get this module's code with them, so executors need not have the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

N_INIT = 16
# A split is final once a pass moves no more than this share of the rows.
CONVERGENCE_TOLERANCE = 0.01
MAX_PASSES = 200


def squared_distance_expr(point: Sequence[str], centre: Sequence[float]) -> str:
    """The squared Euclidean distance of a point of expressions from a fixed one."""
    return " + ".join(
        f"pow({x} - {literal(c)}, 2)" for x, c in zip(point, centre, strict=True)
    )


def _squares(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    offsets = points[:, None] - centres
    return np.einsum("pca,pca->pc", offsets, offsets)


def _sample_next_centroids(
    matrix: DataFrame, starts: np.ndarray, turn: int
) -> np.ndarray:
    """For each start, a row drawn by its squared distance from the start's centres (k-means++).

    Every row waits a hashed exponential time, divided by that distance, and the earliest wins.
    There are no winners if every row is a centre.
    """
    width = len(matrix.columns)

    def earliest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            points, waits = np.hsplit(np.column_stack(batch.columns), [width])
            pulls = [
                _squares(points, c).min(axis=1) if len(c) else np.ones(len(batch))
                for c in starts
            ]
            with np.errstate(divide="ignore"):
                times = waits.T / pulls
            winners = points[times.argmin(axis=1)].tolist()
            yield pa.record_batch(
                {
                    "start": range(len(starts)),
                    "time": times.min(axis=1),
                    "point": winners,
                }
            )

    waits = [
        f"{hashed_exponential_expr(str(turn), str(n), *matrix.columns)} AS t{n}"
        for n in range(len(starts))
    ]
    timed = matrix.selectExpr("*", *waits)
    drawn = timed.mapInArrow(earliest, "start bigint, time double, point array<double>")
    first = (
        drawn.filter("time < double('inf')")
        .groupBy("start")
        .agg(*named(row="min(struct(time, point))"))
    )
    return np.array([row.point for _, row in sorted(first.collect())])


def _compute_cluster_stats(
    starts: np.ndarray, earlier: np.ndarray, points: np.ndarray
) -> np.ndarray:
    """Per start and cluster: the sum of its points, their number, the newcomers, and its cost."""
    sums = []
    for centres, before in zip(starts, earlier, strict=True):
        squares = _squares(points, centres)
        nearest = squares.argmin(axis=1)
        is_new = nearest != _squares(points, before).argmin(axis=1)
        figures = np.column_stack(
            [points, np.ones(len(points)), is_new, squares.min(axis=1)]
        )
        sums.append((nearest == np.arange(len(centres))[:, None]) @ figures)
    return np.array(sums)


def run_lloyd_iterations(matrix: DataFrame, starts: np.ndarray) -> np.ndarray:
    """Lloyd's iteration of all starts, until the cheapest has settled. Give that one's centres."""
    earlier = starts
    for n_passes in range(MAX_PASSES):
        sums = matrix_sum(matrix, partial(_compute_cluster_stats, starts, earlier))
        sizes, moved, costs = np.moveaxis(sums[..., -3:], -1, 0)
        best = costs.sum(axis=1).argmin()
        is_still = (
            n_passes and moved[best].sum() <= CONVERGENCE_TOLERANCE * sizes[best].sum()
        )
        if is_still and sizes[best].all():
            return starts[best]
        earlier = starts
        starts = sums[..., :-3] / np.maximum(sizes, 1)[..., None]
        if not sizes.all():
            # An emptied cluster starts again from a row that lies far from the other centres.
            fullest = starts[np.arange(len(starts)), sizes.argmax(axis=1)]
            others = np.where(sizes[..., None] > 0, starts, fullest[:, None])
            starts = np.where(
                sizes[..., None] > 0,
                starts,
                _sample_next_centroids(matrix, others, -1 - n_passes)[:, None],
            )
    raise ArithmeticError(f"the clusters did not settle in {MAX_PASSES} passes")


def fit_kmeans(rows: DataFrame, point: Sequence[str], k: int) -> str:
    """An expression for the cluster of a standardised point; there must be at least one row.

    There are ``k`` clusters, none of them empty, unless there are fewer distinct points.
    """
    matrix = as_matrix(rows, point)
    starts = np.empty((N_INIT, 0, len(point)))
    while starts.shape[1] < k and len(
        drawn := _sample_next_centroids(matrix, starts, starts.shape[1])
    ):
        starts = np.hstack([starts, drawn[:, None]])
    centres = run_lloyd_iterations(matrix, starts)
    distances = (
        f"struct({squared_distance_expr(point, c)}, {no})"
        for no, c in enumerate(centres)
    )
    return f"array_min(array({', '.join(distances)})).col2"
