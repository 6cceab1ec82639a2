import pytest

from cartilha.operators.changes import find_changed_keys
from cartilha.operators.joins import (
    coalesce_merge,
    skew_aware_left_join,
    lookup_join,
    count_orphans,
    skew_aware_lookup_join,
    upsert,
)
from tests.support import assert_same_rows, create_df, collect_tuples


@pytest.fixture(params=["small", "large"])
def either_plan(request):
    if request.param == "large":
        request.getfixturevalue("as_on_a_cluster")


def test_lookup_join_matches_null_keys_only_when_enabled(spark, either_plan):
    df = create_df(spark, "k int", [(1,), (1,), (2,), (None,)])
    lookup_df = create_df(spark, "k int, v string", [(1, "one"), (None, "none")])
    non_null_key_rows = [(1, "one"), (1, "one"), (2, None)]
    assert_same_rows(
        lookup_join(df, lookup_df, ["k"]), [*non_null_key_rows, (None, None)]
    )
    assert_same_rows(
        lookup_join(df, lookup_df, ["k"], nulls_match=True),
        [*non_null_key_rows, (None, "none")],
    )


@pytest.mark.parametrize(
    "how, nulls_match",
    [("left", False), ("inner", True), ("left_semi", False), ("left_anti", True)],
)
def test_skew_aware_lookup_join_matches_plain_lookup_join(
    spark, either_plan, how, nulls_match
):
    df = spark.range(6000).selectExpr("id", "array(NULL, 1, -1, id)[int(id % 4)] AS k")
    lookup_df = spark.range(100).selectExpr("nullif(id, 0) AS k", "-id AS v")
    expected_df = lookup_join(df, lookup_df, ["k"], how, nulls_match)
    assert_same_rows(
        skew_aware_lookup_join(df, lookup_df, "k", how, nulls_match),
        collect_tuples(expected_df),
    )


def test_left_join_fans_out_duplicate_keys_and_keeps_unmatched_rows(spark, either_plan):
    left_df = create_df(
        spark, "k int, a string", [(1, "x"), (1, "x"), (2, "y"), (None, "z")]
    )
    right_df = create_df(
        spark, "k int, b int", [(1, 10), (1, None), (3, 30), (None, 40)]
    )
    expected = [(1, "x", 10), (1, "x", None)] * 2 + [(2, "y", None), (None, "z", None)]
    assert_same_rows(skew_aware_left_join(left_df, right_df, "k"), expected)


def test_skew_aware_join_matches_plain_join_with_hot_keys_on_either_side(
    spark, as_on_a_cluster
):
    def make_keyed_df(value_column, key_counts):
        return create_df(
            spark,
            f"k int, {value_column} int",
            [(k, n) for k in key_counts for n in range(key_counts[k])],
        )

    left_df = make_keyed_df("a", {None: 1200, 1: 1200, 2: 2, 3: 2, 4: 1200, 6: 1})
    right_df = make_keyed_df("b", {None: 1200, 1: 2, 2: 1200, 3: 2, 5: 1200})
    lookup_df = make_keyed_df("c", {None: 1, 1: 1, 2: 1, 6: 1})
    expected_df = left_df.join(right_df, "k", "left").join(lookup_df, "k", "left")
    assert_same_rows(
        skew_aware_left_join(left_df, right_df, "k", lookup_df),
        collect_tuples(expected_df),
    )


def test_null_child_keys_are_orphans_even_with_null_parent_keys(spark):
    child_df = create_df(spark, "k int", [(1,), (2,), (2,), (None,)])
    parent_df = create_df(spark, "k int", [(1,), (1,), (None,)])
    assert_same_rows(count_orphans(child_df, parent_df, "k"), [(2, 2), (None, 1)])


def test_coalesce_merge_fills_nulls_per_column(spark, either_plan):
    preferred_df = create_df(
        spark, "k int, a int, b int", [(1, 60, None), (1, None, 7)]
    )
    fallback_df = create_df(spark, "k int, a int, b int", [(1, 50, 55), (2, None, 3)])
    merged_df = coalesce_merge(preferred_df, fallback_df, "k")
    assert_same_rows(merged_df, [(1, 60, 55), (1, 50, 7), (2, None, 3)])


def test_upsert_replaces_all_rows_for_matching_keys(spark, either_plan):
    schema = "k int, label string, v int"
    target_df = create_df(
        spark, schema, [(1, None, 1), (1, None, 2), (1, "a", 3), (1, "a", 3)]
    )
    updates_df = create_df(spark, schema, [(1, None, None), (2, "a", 9)])
    expected = [(1, "a", 3), (1, "a", 3), (1, None, None), (2, "a", 9)]
    assert_same_rows(upsert(target_df, updates_df, ["k", "label"]), expected)


def test_changed_keys_compares_each_column_as_a_set(spark):
    schema = "k int, a double, b string"
    old_rows = [
        (1, 1.0, "x"),
        (2, 1.0, "x"),
        (2, 2.0, "y"),
        (3, 1.0, "x"),
        (4, 0.0, None),
    ]
    old_rows += [(5, 1.0, "x")]
    new_rows = [
        (1, 1.0, "x"),
        (1, 1.0, "x"),
        (2, 1.0, "y"),
        (2, 2.0, "x"),
        (3, 1.0, "x"),
    ]
    new_rows += [(3, None, "X"), (4, -0.0, None), (None, None, None)]
    changes_df = find_changed_keys(
        create_df(spark, schema, old_rows), create_df(spark, schema, new_rows), ["k"]
    )
    expected = [
        (3, "changed", "a,b", 1, 2),
        (5, "removed", None, 1, 0),
        (None, "added", None, 0, 1),
    ]
    assert_same_rows(changes_df, expected)
