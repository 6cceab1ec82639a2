"""Tests for the operators' shuffle behavior and idempotency under task retries."""

import re

import pytest
from pyspark import TaskContext

import corpus_pipeline
from cartilha.llm import jobs, repeats, simhash, tasks
from tests.llm.corpus import Doc, to_multiset, create_docs_df, generate_text
from tests.support import get_final_plan


@pytest.mark.parametrize(
    "stage, n_joins",
    [(corpus_pipeline.without_copies, 0), (corpus_pipeline.mixed, 1)],
)
def test_native_stage_shuffles_text_once(
    spark, typical_data, as_on_a_cluster, stage, n_joins
):
    plan = get_final_plan(
        stage(spark, jobs.documents_table(spark, typical_data), typical_data)
    )
    plan_above_text_scan = plan[: plan.rindex("text#")]
    assert plan_above_text_scan.count("Exchange hashpartitioning") == 1
    assert plan_above_text_scan.count("SortMergeJoin") == n_joins
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "module, operator",
    [(repeats, repeats.remove_repeats), (simhash, simhash.simhash_groups)],
)
def test_task_retries_do_not_change_results(spark, monkeypatch, module, operator):
    def flaky_map_partitions(df, partition_fn, *args):
        def fail_first_attempt(batches):
            yield from partition_fn(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("lost")

        return tasks.map_partitions(df, fail_first_attempt, *args)

    docs_df = create_docs_df(
        spark, [Doc(n, f"{generate_text(n % 7, 200)} {n}") for n in range(30)]
    )
    expected = to_multiset(operator(docs_df).selectExpr("to_json(struct(*))"))
    monkeypatch.setattr(module, "map_partitions", flaky_map_partitions)
    assert to_multiset(operator(docs_df).selectExpr("to_json(struct(*))")) == expected
