"""Compare range-partitioned operators with plain Python, using groups that span partitions."""

import random
from itertools import groupby

import numpy as np
import pytest

from cartilha.operators import distributions
from cartilha.operators.ordering import (
    RankSpec,
    with_running_total,
    runs,
    with_global_row_number,
    with_ranks,
)
from tests.support import assert_same_rows, create_df, collect_tuples

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    groups = rng.choices(["hot", "a", "b", None], [6, 1, 1, 1], k=600)
    return [
        (n, g, rng.choice([5.0, rng.randrange(200) / 8])) for n, g in enumerate(groups)
    ]


@pytest.fixture
def table(spark, rows):
    return create_df(spark, "id int, g string, v double", rows)


def test_running_total(table, rows):
    def sum_before(group, end_id):
        return sum(v for n, g, v in rows if g == group and n < end_id)

    expected = [
        (n, g, v, sum_before(g, n), sum_before(g, len(rows))) for n, g, v in rows
    ]
    assert_same_rows(with_running_total(table, ["g"], ["id"], "v"), expected)


def test_global_row_numbers_are_consecutive(table, rows):
    sorted_rows = sorted(rows, key=lambda row: (-row[2], row[0]))
    expected = [(*row, row_number) for row_number, row in enumerate(sorted_rows, 1)]
    assert_same_rows(with_global_row_number(table, "place", "-v", "id"), expected)


def test_ties_share_a_rank(table, rows):
    ranked_df = with_ranks(
        table, overall=RankSpec("v"), in_group=RankSpec("v", within=("g",))
    )
    expected = [
        (
            n,
            1 + sum(w < v for *_, w in rows),
            600,
            1 + sum(h == g and w < v for _, h, w in rows),
        )
        for n, g, v in rows
    ]
    assert_same_rows(
        collect_tuples(ranked_df, "id", "overall", "overall_of", "in_group"), expected
    )


@pytest.mark.parametrize("change_chance", [0, 0.01, 0.5])
def test_runs_are_merged_across_partitions(spark, change_chance):
    rng, events, expected = random.Random(5), [], []
    for key, length in [(1, 3), (2, 500), (3, 1), (4, 40)]:
        states = (
            np.cumsum([rng.random() < change_chance for _ in range(length)]) % 2 == 0
        )
        events += [(key, time, bool(state)) for time, state in enumerate(states)]
        start = 0
        for run_number, (state, run) in enumerate(groupby(states), 1):
            end = start + len(list(run))
            expected.append(
                (
                    key,
                    run_number,
                    state,
                    start,
                    end if end < length else None,
                    end - start,
                )
            )
            start = end
    rng.shuffle(events)
    assert_same_rows(
        runs(create_df(spark, "k int, t int, s boolean", events), "k", "t", "s"),
        expected,
    )


def test_quantiles_are_exact(table, rows):
    actual_df = distributions.exact_quantiles(
        table, ["g"], "v", low=0.0, odd=0.137, top=1.0
    )
    values_by_group = {g: [v for _, h, v in rows if h == g] for _, g, _ in rows}
    expected = [
        (g, len(v), *np.quantile(v, [0, 0.137, 1]).tolist())
        for g, v in values_by_group.items()
    ]
    assert_same_rows(actual_df, expected)
