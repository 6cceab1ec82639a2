import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from cartilha.llm import components, frames, jobs
from cartilha.llm.components import connected_components
from cartilha.llm.simhash import (
    find_bucket_roots,
    drop_near_duplicates,
    simhash_groups,
    build_spanning_edges,
)
from tests.llm.corpus import Doc, to_multiset, create_docs_df, lowered, words


def fingerprint(text: str | None) -> int:
    tokens = words(lowered(text))
    shingles = [tokens[n : n + 4] for n in range(max(len(tokens) - 3, bool(tokens)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    members = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if members[a] is not members[b]:
            members.update(dict.fromkeys(merged := members[a] | members[b], merged))
    return members


def find_hamming_components(fingerprints, radius: int = 4) -> dict:
    pairs = combinations(set(fingerprints), 2)
    return find_connected_components(
        fingerprints,
        [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= radius],
    )


def reference_simhash_dedup(docs: list[Doc]) -> list[tuple]:
    fingerprints = [(doc.doc_id, fingerprint(doc.text)) for doc in docs]
    clusters = find_hamming_components([fp for _, fp in fingerprints])
    rows = []
    for doc_id, fp in fingerprints:
        ids = [
            other_id for other_id, other_fp in fingerprints if other_fp in clusters[fp]
        ]
        rows.append((doc_id, fp, min(set(ids) - {None}, default=None), len(ids)))
    return rows


def generate_fingerprint_clusters(
    seed: int, n_clusters: int, cluster_size: int
) -> list[int]:
    """Generate fingerprints around random centres, both within and beyond the Hamming radius."""
    rng, fingerprints = random.Random(seed), set()
    for _ in range(n_clusters):
        centre = rng.getrandbits(64)
        for _ in range(cluster_size):
            flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randrange(7)))
            fingerprints.add((centre ^ flip_mask) - 2**63)
    return rng.sample(sorted(fingerprints), len(fingerprints))


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8])
def test_bit_sliced_comparison_links_only_same_bucket_rows_within_radius(radius):
    fingerprints = generate_fingerprint_clusters(radius, 4, 90)
    buckets = np.searchsorted([1, 70, 71, 200], np.arange(len(fingerprints)), "right")
    roots = find_bucket_roots(buckets, np.array(fingerprints), radius)
    actual = find_connected_components(
        fingerprints,
        [(fp, fingerprints[root]) for fp, root in zip(fingerprints, roots)],
    )
    for bucket in range(5):
        expected = find_hamming_components(
            np.array(fingerprints)[buckets == bucket].tolist(), radius
        )
        assert expected.items() <= actual.items()


def test_splitting_oversized_buckets_preserves_components(spark):
    fingerprints = generate_fingerprint_clusters(1, 3, 150)
    fingerprints_df = spark.createDataFrame(
        [(fp,) for fp in fingerprints], "fingerprint long"
    )
    edges = build_spanning_edges(fingerprints_df, max_bucket=30).distinct().collect()
    assert find_connected_components(fingerprints, edges) == find_hamming_components(
        fingerprints
    )


def test_connected_components_on_chain_and_star_graphs(spark):
    edges = (
        [(n, n + 1) for n in range(40)]
        + [(500, n) for n in range(100, 300)]
        + [(-1, -2)]
    )
    actual = dict(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    assert find_connected_components(
        actual, actual.items()
    ) == find_connected_components({n for edge in edges for n in edge}, edges)
    assert len(set(actual.values())) == 3


def test_simhash_groups_match_reference_on_edge_cases(spark, unusual_docs):
    actual = simhash_groups(create_docs_df(spark, unusual_docs)).collect()
    assert to_multiset(
        (doc_id, fp % 2**64, cluster_id, size)
        for doc_id, fp, cluster_id, size in actual
    ) == to_multiset(reference_simhash_dedup(unusual_docs))


def test_keeps_one_unmodified_row_per_component(spark, unusual_docs):
    docs_df = create_docs_df(spark, unusual_docs)
    deduped = drop_near_duplicates(docs_df).collect()
    expected = {
        row[:2] for row in reference_simhash_dedup(unusual_docs) if row[0] == row[2]
    }
    assert to_multiset(
        (row.doc_id, fingerprint(row.text)) for row in deduped
    ) == to_multiset(expected)
    assert to_multiset(deduped) <= to_multiset(docs_df)


def test_near_duplicates_report_on_typical_docs(spark, typical_data, typical_docs):
    expected = [
        (doc_id, f"{fp:016x}", cluster_id, size)
        for doc_id, fp, cluster_id, size in reference_simhash_dedup(typical_docs)
    ]
    assert to_multiset(jobs.near_duplicates(spark, typical_data)) == to_multiset(
        expected
    )


def test_connected_components_handles_high_degree_node(spark, as_on_a_cluster):
    edges_df = spark.range(1, 3001).selectExpr("if(id <= 2000, 0, -id) AS a", "id AS b")
    sizes_df = (
        connected_components(edges_df).groupBy("component").count().select("count")
    )
    assert to_multiset(sizes_df) == {(2001,): 1, (2,): 1000}


@pytest.mark.parametrize("batch_links", [60, 1000])
def test_chains_merge_across_batches_and_single_batch_takes_one_round(
    spark, settings, monkeypatch, batch_links
):
    labels = []

    def stored_spy(df, label):
        labels.append(label)
        return frames.stored(df, label)

    monkeypatch.setattr(components, "stored", stored_spy)
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_links})
    actual = connected_components(
        spark.range(200).selectExpr("id AS a", "id + 2 AS b")
    ).collect()
    assert sorted(row.node for row in actual) == list(range(202))
    assert len({row.component for row in actual}) == 2
    assert all((row.node - row.component) % 2 == 0 for row in actual)
    assert (labels.count("merges") == 1) == (batch_links > 200)
