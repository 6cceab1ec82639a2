"""Per-group operators. Each reduces its groups before the shuffle to avoid skew from hot keys."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from cartilha.functions.sql import (
    explode_structs,
    identifier,
    literal,
    named,
    named_struct,
)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows of each group by the SQL sort expressions, numbered from 1.

    Catalyst also applies the limit map-side, so a task shuffles at most ``n`` rows per group.
    """
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)}"
    ranked = rows.selectExpr("*", f"row_number() OVER ({window}) AS {rank_col}")
    return ranked.filter(f"{rank_col} <= {n}")


def first_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row of each group by the SQL sort expressions."""
    return top_n_per_group(rows, keys, order_by, 1, "_place").drop("_place")


def deduplicate_and_drop_conflicts(rows: DataFrame, key: str) -> DataFrame:
    """Deduplicate to one row per key, dropping keys that have conflicting rows."""
    value_cols = ", ".join(
        identifier(column) for column in rows.columns if column != key
    )
    min_max = named(
        _least=f"min(struct({value_cols}))", _greatest=f"max(struct({value_cols}))"
    )
    return (
        rows.groupBy(key)
        .agg(*min_max)
        .filter("_least = _greatest")
        .select(key, "_least.*")
    )


def find_duplicate_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the duplicate keys with their total and distinct row counts."""
    versions = rows.groupBy(*rows.columns).agg(*named(_copies="count(*)"))
    counts = versions.groupBy(*keys).agg(
        *named(n_rows="sum(_copies)", n_versions="count(*)")
    )
    return counts.filter("n_rows > 1")


def exact_means(
    rows: DataFrame,
    keys: Sequence[str],
    means: Mapping[str, str],
    decimals: int,
    counts: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute rounded ``means`` and conditional ``counts`` per group, independent of row order.

    Values are summed as decimals, which is exact. So that any double fits, they are bucketed by
    magnitude (powers of 1e9), and the few per-bucket sums are then added in sorted order.
    """
    counts, buckets, partial_aggs, mean_aggs = counts or {}, {}, {}, {}
    for name, value in means.items():
        bucket = f"_order_{name}"
        total = f"_sum_{name}"
        n = f"_n_{name}"
        buckets[bucket] = f"int(log10(greatest(abs({value}), 1))) div 9"
        partial_aggs[total] = (
            f"sum(CAST({value} / pow(1e9, {bucket}) AS DECIMAL(28, 16)))"
        )
        partial_aggs[n] = f"count({value})"
        sorted_sums = f"sort_array(collect_list(struct({bucket} AS order, nvl({total}, 0) AS total)))"
        contribution = f"double(part.total) / sum({n}) * pow(1e9, part.order)"
        mean_aggs[name] = (
            f"if(max({bucket}) = 0, double(round(try_divide(sum({total}), sum({n})), {decimals})),"
            f" round(aggregate({sorted_sums}, 0D, (mean, part) -> mean + {contribution}), {decimals}))"
        )
    count_aggs = {name: f"count_if({condition})" for name, condition in counts.items()}
    by_bucket = (
        rows.select("*", *named(**buckets))
        .groupBy(*keys, *buckets)
        .agg(*named(**partial_aggs, **count_aggs))
    )
    return by_bucket.groupBy(*keys).agg(
        *named(**mean_aggs, **{name: f"sum({name})" for name in counts})
    )


def aggregate_by_levels(
    rows: DataFrame,
    level: str,
    grouping_sets: Mapping[str, Sequence[str]],
    **measures: str,
) -> DataFrame:
    """Aggregate over several named grouping sets at once, labelled in the ``level`` column.

    A grouping set without keys produces a row even if the input is empty. It is seeded with one
    row of nulls, so the measures must ignore nulls.
    """
    keys = list(
        dict.fromkeys(
            key for level_keys in grouping_sets.values() for key in level_keys
        )
    )
    group_structs = [
        named_struct(
            **{level: literal(name)},
            **{k: f"_{k}" if k in level_keys else "NULL" for k in keys},
        )
        for name, level_keys in grouping_sets.items()
    ]
    expanded = rows.withColumnsRenamed({k: f"_{k}" for k in keys}).select(
        "*", explode_structs(group_structs)
    )
    seeds = [
        rows.sparkSession.sql(f"SELECT {literal(name)} AS {level}")
        for name, level_keys in grouping_sets.items()
        if not level_keys
    ]
    return (
        union_by_name([expanded, *seeds]).groupBy(level, *keys).agg(*named(**measures))
    )
