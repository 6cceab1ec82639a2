"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from cartilha.operators.joins import (
    skew_aware_left_join,
    lookup_join,
    skew_aware_lookup_join,
)
from cartilha.plans.analysis.standings import attainment_transitions
from cartilha.plans.layers.census import census_by_state
from cartilha.plans.layers.gold import get_municipal_table
from cartilha.plans.pupils.indicators import assessment_participation
from cartilha.plans.quality.audit import audit_silver
from cartilha.sources.queue import Queue
from cartilha.streaming.events import get_accepted_events
from cartilha.streaming.live_tables import EVENT_CONTEXT_COLUMNS, with_school_context
from tests.support import get_final_plan, make_sheet_row, write_tables


@pytest.fixture
def kilobytes_count_as_skew(settings, as_on_a_cluster):
    settings(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.files.maxPartitionBytes": "64k",
        }
    )


def create_skewed_df(spark):
    df = spark.range(0, 60_000, numPartitions=8)
    return df.selectExpr("if(id % 3 = 0, 0, id) AS k", "md5(string(id)) AS filler")


def test_lookup_join_against_aggregate_splits_hot_key(spark, kilobytes_count_as_skew):
    counts_df = spark.range(1000).selectExpr("id div 2 AS k").groupBy("k").count()
    assert "skew=true" in get_final_plan(
        lookup_join(create_skewed_df(spark), counts_df, ["k"])
    )


def get_largest_task_share(df) -> float:
    partition_sizes = [n for _, n in df.groupBy(spark_partition_id()).count().collect()]
    return max(partition_sizes) / sum(partition_sizes)


def test_skew_aware_lookup_join_splits_hot_key_below_aqe_threshold(
    spark, as_on_a_cluster
):
    skewed_df = create_skewed_df(spark).select("k")
    lookup_df = spark.range(1000).selectExpr("id AS k", "id")
    assert get_largest_task_share(lookup_join(skewed_df, lookup_df, ["k"])) > 0.33
    assert (
        get_largest_task_share(skew_aware_lookup_join(skewed_df, lookup_df, "k")) < 0.15
    )


def test_skew_aware_left_join_splits_hot_key_on_either_side(
    spark, kilobytes_count_as_skew
):
    keys_df = spark.range(1000).selectExpr("id AS k")
    assert (
        get_largest_task_share(
            skew_aware_left_join(keys_df, create_skewed_df(spark), "k")
        )
        < 0.2
    )
    assert (
        get_largest_task_share(
            skew_aware_left_join(create_skewed_df(spark), keys_df, "k")
        )
        < 0.2
    )


def test_many_to_many_join_of_small_inputs_uses_multiple_tasks(spark):
    left_df = spark.range(0, 20_000, numPartitions=1).selectExpr("id % 2 AS k")
    joined_df = skew_aware_left_join(
        left_df, spark.range(10).selectExpr("id % 1 AS k", "id AS v"), "k"
    )
    assert joined_df.selectExpr("spark_partition_id()").distinct().count() > 1


def test_both_gold_joins_handle_skew_from_exact_duplicates(
    spark, tmp_path, kilobytes_count_as_skew
):
    municipality_codes = [i if i % 3 else 0 for i in range(30_000)]
    data_dir = write_tables(
        tmp_path,
        aeeb_ts_municipio=[
            {"co_municipio": code, "id_tipo_rede": 3} for code in range(30_000)
        ],
        metas_municipios=[
            make_sheet_row(
                "2025", "1", "AV", str(code), "Vila", "MUNICIPAL", *["70"] * 10
            )
            for code in municipality_codes
        ],
        censo_escola=[{"co_entidade": 1, "co_municipio": 0, "in_fund_ai": 1}],
    )
    result = (
        get_municipal_table(spark, data_dir)
        .select("*", spark_partition_id().alias("task"))
        .toArrow()
    )
    assert max(result["task"].value_counts().field("counts").to_pylist()) < 0.1 * len(
        result
    )


def test_enrichment_handles_skew_from_redeliveries(spark, as_on_a_cluster):
    events_df = create_skewed_df(spark).selectExpr(
        "string(k) AS message_id",
        "'update' AS event_type",
        "timestamp_seconds(k) AS event_ts",
        "k AS co_municipio",
        "70D AS pc_alfabetizado",
        "60D AS meta_2025",
    )
    context_exprs = [f"1 AS {column}" for column in EVENT_CONTEXT_COLUMNS]
    context_df = spark.range(1000).selectExpr("id AS co_municipio", *context_exprs)
    assert get_largest_task_share(with_school_context(events_df, context_df)) < 0.2


def test_gold_reads_and_shuffles_each_table_once(spark, typical_data, as_on_a_cluster):
    plan = get_final_plan(get_municipal_table(spark, typical_data))
    # The census needs a second shuffle to count distinct schools.
    assert (plan.count("FileScan"), plan.count("Exchange")) == (3, 4)


def test_census_scan_uses_column_pruning_and_predicate_pushdown(
    spark, typical_data, settings
):
    settings({"spark.sql.maxMetadataStringLength": 1000})
    plan = get_final_plan(census_by_state(spark, typical_data))
    assert "Or(EqualTo(in_fund_ai,1),GreaterThan(qt_mat_fund_ai,0))" in plan
    assert re.search(r"ReadSchema: struct<(.*)>", plan)[1].count(":") == 8


def test_analysis_without_school_context_skips_census_scan(spark, typical_data):
    assert "co_entidade" not in get_final_plan(
        attainment_transitions(spark, typical_data)
    )


def test_students_are_filtered_and_partially_deduplicated_before_shuffle(
    spark, typical_data, settings
):
    settings({"spark.sql.maxMetadataStringLength": 1000})
    plan = get_final_plan(assessment_participation(spark, typical_data))
    assert re.search(r"WindowGroupLimit .* Partial", plan)
    assert "EqualTo(nu_ano_avaliacao,2025)" in plan and "tx_resposta" not in plan


def test_row_level_checks_share_one_scan_per_table(spark, typical_data):
    n_tables, n_key_checks = 5, 3
    plan = (
        audit_silver(spark, typical_data)._jdf.queryExecution().sparkPlan().toString()
    )
    assert plan.count("FileScan") == n_tables + n_key_checks


def test_payload_is_parsed_once_despite_downstream_filters(spark, typical_data):
    events_df = get_accepted_events(Queue.of(spark, typical_data).read())
    plan = get_final_plan(
        events_df.filter("meta_2025 > 1 AND event_ts IS NOT NULL").select("sg_uf")
    )
    assert plan.count("ArrayType(StructType(StructField(event_id") == 1
    assert "Python" not in plan
