"""Connected components, computed locally within a task or distributed across a cluster."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cartilha.functions.sql import named
from cartilha.llm.frames import stored
from cartilha.llm.tasks import Columns, map_partitions
from cartilha.operators.joins import skew_aware_lookup_join


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add edges to a union-find forest where each node points directly to its tree's lowest node."""
    while True:
        left, right = roots[left], roots[right]
        roots_differ = left != right
        if not roots_differ.any():
            return roots
        left = left[roots_differ]
        right = right[roots_differ]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents


def _build_star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Connect each node directly to the lowest-hash node of its component within the batch."""
    for batch in batches:
        endpoints, hashes = (
            np.concatenate([batch[f"{prefix}a"], batch[f"{prefix}b"]])
            for prefix in ("", "lot_")
        )
        _, first_indices, inverse = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indices]
        yield {
            "a": nodes[merge_roots(np.arange(len(nodes)), *inverse.reshape(2, -1))],
            "b": nodes,
        }


def _contract_edges(edges: DataFrame, seed: int) -> DataFrame:
    """Rewrite edges to shorten paths, preserving connectivity regardless of how they are batched.

    The hash is bijective on 64-bit integers, so node hashes never collide.
    """
    distinct_edges = edges.select(
        *named(a="bigint(least(a, b))", b="bigint(greatest(a, b))")
    ).distinct()
    hashed_edges = distinct_edges.select(
        "*", *named(lot_a=f"xxhash64({seed}, a)", lot_b=f"xxhash64({seed}, b)")
    )
    return stored(
        map_partitions(hashed_edges, _build_star_edges, "a long, b long"), "links"
    )


def _relabel_nodes(rows: DataFrame, column: str, names: DataFrame) -> DataFrame:
    label_lookup = names.selectExpr(f"node AS {column}", "component AS _name")
    joined = skew_aware_lookup_join(rows, label_lookup, column)
    return joined.selectExpr(
        f"* EXCEPT ({column}, _name)", f"coalesce(_name, {column}) AS {column}"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each integer ``node`` in the edges ``a``, ``b`` with its ``component`` representative.

    Each iteration hashes the nodes with a new seed and merges those whose neighbourhoods have the
    same lowest-hash node. This removes a constant fraction of the nodes for any graph topology, so
    it takes few iterations, each on less data. A component whose edges fall in one batch merges
    immediately. High-degree nodes are aggregated map-side and relabelled without shuffling their
    edges to a single partition. The result is materialised.
    """
    edges = _contract_edges(edges, 0)
    label_history = []
    while not label_history or not edges.isEmpty():
        seed = len(label_history)
        min_hash_node = f"if(xxhash64({seed}, a) < xxhash64({seed}, b), a, b)"
        labels = (
            edges.selectExpr(
                "explode(array(a, b)) AS node", f"{min_hash_node} AS winner"
            )
            .groupBy("node")
            .agg(*named(component=f"min_by(winner, xxhash64({seed}, winner))"))
        )
        label_history.append(labels := stored(labels, "merges"))
        relabelled_edges = _relabel_nodes(
            _relabel_nodes(edges, "a", labels), "b", labels
        ).filter("a != b")
        edges = _contract_edges(relabelled_edges, len(label_history))
    components = label_history.pop()
    for labels in reversed(label_history):
        components = stored(_relabel_nodes(labels, "component", components), "merges")
    return components
