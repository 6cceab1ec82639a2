from itertools import accumulate

from cartilha.llm import frames


def test_saturated_bloom_filter_has_false_positives_but_no_false_negatives(
    spark, monkeypatch
):
    df = spark.range(1000)
    keys_df = spark.range(0, 1000, 25)
    assert frames.flag_candidates(df, keys_df, "id").filter("suspect").count() == 40
    monkeypatch.setattr(frames, "SIEVE_WORDS", 1)
    candidate_ids = {
        row.id
        for row in frames.flag_candidates(df, keys_df, "id").filter("suspect").collect()
    }
    assert candidate_ids > set(range(0, 1000, 25))


def test_group_totals_spread_hot_key_across_partitions(spark, as_on_a_cluster):
    df = spark.range(3000).selectExpr("id", "if(id < 2000, 0, id) AS key")
    with_totals = frames.with_group_totals(
        df, "key", "id", size=("sum", "1"), last=("max", "id")
    )
    rows = with_totals.selectExpr("*", "spark_partition_id() AS task").collect()
    assert all((r.size, r.last) == ((1, r.id) if r.key else (2000, 1999)) for r in rows)
    assert len({row.task for row in rows if row.key == 0}) > 3


def test_cumulative_weight_accumulates_across_slices(spark):
    df = spark.range(500).selectExpr(
        "id % 2 AS side", "xxhash64(id) AS draw", "id AS weight"
    )
    rows = sorted(
        frames.with_cumulative_weight(df, ["side"], ["draw"], "weight").collect()
    )
    for group in rows[:250], rows[250:]:
        prefix_sums = accumulate((row.weight for row in group[:-1]), initial=0)
        assert [row.before for row in group] == list(prefix_sums)


def test_count_threshold_respects_row_limit(spark):
    counts = spark.sql("SELECT explode(array(9, 5, 5, 5, 1)) AS n")
    assert [frames.find_count_threshold(counts, limit) for limit in (0, 3, 4, 5)] == [
        10,
        6,
        2,
        0,
    ]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    single_partition, multi_partition = (
        frames.sample_distinct_keys(spark.range(0, 5000, 1, n), "id", 40)
        for n in (1, 7)
    )
    assert (
        single_partition.count() == 40
        and single_partition.collect() == multi_partition.collect()
    )
