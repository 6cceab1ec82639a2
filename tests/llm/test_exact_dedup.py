from collections import defaultdict

import duckdb

from cartilha.llm import jobs
from cartilha.llm.exact_dedup import drop_exact_duplicates, group_exact_duplicates
from tests.llm.corpus import Doc, to_multiset, create_docs_df, lowered, generate_text


def reference_exact_dedup(docs: list[Doc]) -> list[tuple]:
    rows, ids_by_text = [], defaultdict(list)
    for doc in docs:
        ids_by_text[lowered(doc.text)].append(doc.doc_id)
    for doc in docs:
        ids = ids_by_text[lowered(doc.text)]
        keep_id = max(set(ids) - {None}, default=None)
        rows.append((doc.doc_id, keep_id, len(ids), doc.doc_id == keep_id))
    return rows


def test_each_refinement_step_separates_distinct_texts(spark):
    prefix = generate_text(1, 100)
    texts = [
        prefix + "Abc",
        prefix + "aBC",
        prefix + "abd",
        "x" + prefix[1:] + "abc",
        "é",
        "É",
    ]
    actual = group_exact_duplicates(
        create_docs_df(spark, [Doc(n, text) for n, text in enumerate(texts)])
    )
    singletons = [(n, n, 1, True) for n in range(2, 6)]
    assert to_multiset(actual) == to_multiset(
        [(0, 1, 2, False), (1, 1, 2, True), *singletons]
    )


def test_grouping_matches_reference_on_edge_cases(spark, as_on_a_cluster, unusual_docs):
    assert to_multiset(
        group_exact_duplicates(create_docs_df(spark, unusual_docs))
    ) == to_multiset(reference_exact_dedup(unusual_docs))


def test_dedup_keeps_one_unmodified_row_per_group(spark, unusual_docs):
    docs = create_docs_df(spark, unusual_docs)
    deduplicated = drop_exact_duplicates(docs).collect()
    reference_pairs = zip(
        unusual_docs, reference_exact_dedup(unusual_docs), strict=True
    )
    expected = {
        (doc.doc_id, lowered(doc.text)) for doc, result in reference_pairs if result[3]
    }
    assert to_multiset(
        (row.doc_id, lowered(row.text)) for row in deduplicated
    ) == to_multiset(expected)
    assert to_multiset(deduplicated) <= to_multiset(docs)


def test_duplicates_report_matches_reference_sql(spark, typical_data):
    connection = duckdb.connect()
    connection.read_parquet(f"{typical_data}/documents.parquet").create_view(
        "documents"
    )
    expected = connection.sql(jobs.EXACT_DUPLICATES_SQL).fetchall()
    assert to_multiset(jobs.exact_duplicates(spark, typical_data)) == to_multiset(
        expected
    )
