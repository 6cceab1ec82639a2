from collections import Counter

import pytest

import corpus_pipeline
from cartilha.llm import jobs
from cartilha.llm.frames import stored
from tests.llm.corpus import Doc, to_multiset, create_docs_df, words
from tests.llm.test_exact_dedup import reference_exact_dedup as exact_verdicts
from tests.llm.test_mixing import reference_targets
from tests.llm.test_packing import reference_pieces, check_contiguous_fills
from tests.llm.test_simhash import reference_simhash_dedup as components


def run_stages(spark, df, data_dir: str) -> list[list]:
    results = []
    for name, stage in corpus_pipeline.STAGES:
        df = stored(stage(spark, df, data_dir), name)
        results.append(df.collect())
    return results


def test_each_stage_processes_previous_stage_output(spark, typical_data, typical_docs):
    *stage_outputs, pieces = run_stages(
        spark, jobs.documents_table(spark, typical_data), typical_data
    )
    non_toxic, exact_deduped, near_deduped, mixed = (
        [Doc(*row) for row in rows] for rows in stage_outputs
    )

    toxic_ids = {
        row.doc_id
        for row in jobs.toxicity_scores(spark, typical_data).collect()
        if row.predicted
    }
    assert toxic_ids and to_multiset(non_toxic) == to_multiset(
        doc for doc in typical_docs if doc.doc_id not in toxic_ids
    )
    assert to_multiset(exact_deduped) == to_multiset(
        d for d, row in zip(non_toxic, exact_verdicts(non_toxic)) if row[3]
    )
    assert to_multiset(near_deduped) == to_multiset(
        d
        for d, row in zip(exact_deduped, components(exact_deduped))
        if row[0] == row[2]
    )
    assert len(near_deduped) < len(exact_deduped) < len(non_toxic)

    assert set(mixed) < set(near_deduped) and max(Counter(mixed).values()) in (2, 3)
    for source, target in reference_targets(near_deduped).items():
        max_doc_words = max(
            len(words(doc.text)) for doc in near_deduped if doc.source == source
        )
        sampled_words = sum(
            len(words(doc.text)) for doc in mixed if doc.source == source
        )
        assert sampled_words == pytest.approx(target, abs=max_doc_words / 2 + 1)

    assert to_multiset(row[:5] for row in pieces) == to_multiset(
        reference_pieces(mixed)
    )
    assert max(check_contiguous_fills(pieces).values()) <= 4096
    pipeline_rows = corpus_pipeline.run(spark, typical_data).collect()
    assert to_multiset(row[:5] for row in pipeline_rows) == to_multiset(
        row[:5] for row in pieces
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases(spark, typical_data, unusual_docs, name, stage):
    docs_df = create_docs_df(spark, unusual_docs)
    result_df = stage(spark, docs_df, typical_data)
    if name == "best_fit_packing":
        assert to_multiset(row[:5] for row in result_df.collect()) == to_multiset(
            reference_pieces(unusual_docs)
        )
    else:
        rows = set(to_multiset(result_df))
        assert result_df.dtypes == docs_df.dtypes
        assert rows <= set(to_multiset(docs_df)) and bool(rows) == bool(unusual_docs)
