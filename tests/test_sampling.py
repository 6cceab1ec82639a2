import re
from collections import Counter

from cartilha.operators.sampling import sample_rows
from cartilha.streaming.publisher import sample_n
from tests.support import create_df, stated, collect_tuples


def test_sample_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(1000).selectExpr("id % 700 AS k")
    sampled_rows = collect_tuples(sample_rows(df, 15, seed=1))
    assert len(sampled_rows) == 15
    assert collect_tuples(sample_rows(df.repartition(3), 15, seed=1)) == sampled_rows
    assert set(collect_tuples(sample_rows(df, 15, seed=2))) != set(sampled_rows)


def test_returns_all_rows_when_sample_size_exceeds_row_count(spark):
    rows = [(1, None), (1, None), (None, 1), (None, None)]
    assert Counter(
        collect_tuples(sample_rows(create_df(spark, "a int, b int", rows), 15, 1))
    ) == Counter(rows)


def test_duplicates_are_sampled_proportionally(spark):
    df = spark.range(30_000).selectExpr("if(id % 3 = 0, -1, id) AS k")
    sampled_keys = [k for (k,) in collect_tuples(sample_rows(df, 1200, seed=7))]
    assert abs(sampled_keys.count(-1) - 400) < 60
    assert abs(sum(k >= 15_000 for k in sampled_keys) - 400) < 60


def test_rows_are_sampled_uniformly(spark):
    df = create_df(spark, "k int", [(1,), (1,), (2,), (None,)])
    counts = Counter(
        k for seed in range(24) for (k,) in collect_tuples(sample_rows(df, 3, seed))
    )
    assert (
        abs(counts[1] - 36) <= 6
        and abs(counts[2] - 18) <= 5
        and abs(counts[None] - 18) <= 5
    )


def test_small_sample_shuffles_few_rows(spark, capsys):
    sample_df = sample_rows(
        spark.range(300_000).selectExpr("if(id % 3 = 0, -1, id) AS k"), 15, 1
    )
    assert len(sample_df.collect()) == 15
    sample_df.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([\d.E+]+)", capsys.readouterr().out
    )
    assert 0 < max(map(float, shuffle_row_counts)) < 1000


def test_sampled_municipalities_come_from_gold(spark, any_data):
    sample_df = sample_n(spark, any_data)
    gold_rows = collect_tuples(
        stated(any_data, "gold_indicador_municipio"), *sample_df.columns
    )
    eligible = Counter(row for row in gold_rows if row[3] is not None)
    sampled = Counter(collect_tuples(sample_df))
    assert sampled <= eligible and sampled.total() == min(15, eligible.total())
