from collections import Counter, defaultdict

import pytest

from cartilha.llm import jobs, mixing
from tests.llm.corpus import Doc, to_multiset, create_docs_df, generate_text, words


def reference_targets(docs: list[Doc]) -> dict:
    """Allocate the word budget by weight, redistributing any excess over each source's cap."""
    sizes = Counter()
    for _, text, source in {(doc.doc_id, doc.text or "", doc.source) for doc in docs}:
        sizes[source] += len(words(text))
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {source: (5, 2, 1)[n % 3] for n, source in enumerate(sources)}, {}
    while True:
        budget = sum(sizes.values()) - sum(capped.values())
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        targets = {
            source: budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if targets[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    sizes = [("a", 10), ("b", 100), ("c", 890), ("no weight", 0), (None, 0)]
    weights = [("a", 5.0), ("b", 2.0), ("c", 1.0), (None, 5.0)]
    targets_df = mixing.compute_source_targets(
        spark.createDataFrame(sizes, "source string, size long"),
        spark.createDataFrame(weights, "source string, weight double"),
    )
    actual = {row.source: row.target for row in targets_df.collect()}
    assert actual == {"a": 30, "b": 300, "c": 670, "no weight": 0, None: 0}


def test_every_schedule_prefix_approximates_source_weights(spark):
    block_counts = {"a": 1500, "b": 601, None: 299, "d": 1}
    counts_df = spark.createDataFrame(
        list(block_counts.items()), "source string, n_blocks long"
    )
    scheduled = Counter()
    for n, row in enumerate(
        sorted(mixing.build_source_schedule(counts_df).collect()), 1
    ):
        assert row.block == scheduled[row.source]
        scheduled[row.source] += 1
        assert all(
            abs(scheduled[source] - n * count / 2401) < 5
            for source, count in block_counts.items()
        )
    assert scheduled == block_counts


def test_mix_plan_fills_fixed_size_blocks_to_targets_on_edge_cases(spark, unusual_docs):
    docs_df = create_docs_df(spark, unusual_docs)
    sizes_df = mixing.compute_document_sizes(docs_df)
    expected = reference_targets(unusual_docs)
    targets_df = jobs.standard_targets(sizes_df)
    assert {row.source: row.target for row in targets_df.collect()} == pytest.approx(
        expected
    )

    plan_df = mixing.build_mix_plan(sizes_df, targets_df, block_words=50)
    block_sizes = defaultdict(Counter)
    words_used = Counter()
    for row in sorted(plan_df.collect(), key=lambda row: (row.slot, row.offset)):
        assert (row.offset, row.first_word) == (
            block_sizes[row.source][row.slot],
            words_used[row.member, row.epoch],
        )
        assert row.first_word + row.n_words <= row.size and row.epoch < 3
        block_sizes[row.source][row.slot] += row.n_words
        words_used[row.member, row.epoch] += row.n_words
    for source, target in expected.items():
        assert abs(block_sizes[source].total() - target) <= 0.5
        assert set(list(block_sizes[source].values())[:-1]) <= {50}

    mixed_rows = to_multiset(mixing.apply_mix_plan(docs_df, plan_df))
    assert (
        set(mixed_rows) <= set(to_multiset(docs_df))
        and max(mixed_rows.values(), default=3) == 3
    )


def test_mix_plan_depends_on_seed_but_not_partitioning(spark, settings):
    docs = [Doc(n, generate_text(n, 20), source="ab"[n % 2]) for n in range(60)]
    sizes_df = mixing.compute_document_sizes(create_docs_df(spark, docs))
    targets_df = jobs.standard_targets(sizes_df)
    baseline = to_multiset(mixing.build_mix_plan(sizes_df, targets_df, 32))
    assert (
        to_multiset(mixing.build_mix_plan(sizes_df, targets_df, 32, seed=1)) != baseline
    )
    settings({"spark.sql.shuffle.partitions": 3})
    assert (
        to_multiset(mixing.build_mix_plan(sizes_df.repartition(5), targets_df, 32))
        == baseline
    )


def test_source_mix_report_on_typical_docs(spark, typical_data, typical_docs):
    rows = jobs.source_mix(spark, typical_data).collect()
    targets = reference_targets(typical_docs)
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (d.doc_id, len(words(d.text))) for d in typical_docs
    )
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert {row.source_size for row in source_rows} == {
            sum(row.size for row in source_rows)
        }
        assert all(
            row.target == pytest.approx(target) and row.taken <= 3 * row.size
            for row in source_rows
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= 0.5
