import numpy as np
import pytest

from cartilha.operators import distributions
from cartilha.plans.profiles.bronze import (
    approx_distinct_profile,
    approx_proficiency_quantiles,
    distinct_estimates,
)
from tests.support import assert_same_rows, run_duckdb_query, create_df, collect_tuples


def column(spark, *values):
    return create_df(spark, "g string, v double", [("a", value) for value in values])


def test_histogram_includes_max_value_in_last_bin(spark):
    histogram_df = distributions.histogram(
        column(spark, 0.0, 0.9, 3.0, 3.0, None), "v", bins=3
    )
    assert_same_rows(
        histogram_df, [(1, 0.0, 1.0, 2), (2, 1.0, 2.0, 0), (3, 2.0, 3.0, 2)]
    )


def test_constant_column_has_one_bin_and_empty_density(spark):
    constant_df = column(spark, 7.0, 7.0, None)
    assert collect_tuples(distributions.histogram(constant_df, "v")) == [
        (1, 7.0, 7.0, 2)
    ]
    assert distributions.density(constant_df, "v").isEmpty()


def test_stddev_of_single_value_is_null(spark):
    assert collect_tuples(
        distributions.summary_stats(column(spark, 7.0, None), "v")
    ) == [(1, 7.0, 7.0, None)]


def test_value_on_iqr_fence_is_not_an_outlier(spark):
    df = column(spark, -9.0, 0.1, 0.1, 0.2, 0.2, 0.2, 0.3, 0.6, 0.61)
    stats_df = distributions.box_plot_stats(df, "g", "v")
    assert_same_rows(stats_df, [("a", 9, 0.1, 0.2, 0.3, 0.1, 0.6, 1, 1)])


def test_approximate_quantile_rank_error_is_within_one_percent(spark, any_data):
    reference = run_duckdb_query(
        any_data,
        "SELECT co_uf, tp_dependencia, list(vl_proficiencia_lp) FROM aeeb_ts_aluno"
        " WHERE vl_proficiencia_lp IS NOT NULL GROUP BY ALL",
    )
    scores_by_group = {
        (state, network): np.array(values)
        for state, network, values in collect_tuples(reference)
    }
    actual = collect_tuples(approx_proficiency_quantiles(spark, any_data))
    assert len(actual) == 5 * len(scores_by_group)
    for state, network, percentile, n, value in actual:
        scores = scores_by_group[state, network]
        assert n == len(scores) and value in scores
        assert (scores < value).sum() <= (percentile + 1) / 100 * n + 1
        assert (scores <= value).sum() >= (percentile - 1) / 100 * n - 1


def test_distinct_estimates_are_within_five_percent(spark, any_data):
    exact_counts = run_duckdb_query(
        any_data,
        "SELECT if(grouping(co_uf), 'pais', 'uf'), co_uf, count(*), count(DISTINCT id_aluno),"
        " count(DISTINCT co_entidade), count(DISTINCT co_municipio)"
        " FROM aeeb_ts_aluno GROUP BY ROLLUP (co_uf)",
    )
    expected = {
        row[:3]: pytest.approx(row[3:], rel=0.05)
        for row in collect_tuples(exact_counts)
    }
    actual = collect_tuples(approx_distinct_profile(spark, any_data))
    assert {row[:3]: row[3:] for row in actual} == expected


def test_distinct_estimates_are_unaffected_by_duplicates_and_row_order(spark):
    students_df = spark.range(100_000).selectExpr(
        "id % 2 AS co_uf",
        "id AS id_aluno",
        "id div 3 AS co_entidade",
        "id div 9 AS co_municipio",
    )
    expected, actual = map(
        distinct_estimates, [students_df, students_df.union(students_df).repartition(5)]
    )
    assert_same_rows(actual.drop("n_rows"), collect_tuples(expected.drop("n_rows")))
