"""Running totals, ranks and consecutive runs over groups of any size.

A window function processes each group in a single task. These operators first range-partition the
rows into evenly sized partitions by sort order, regardless of group boundaries. Windows run within
each partition, and one summary row per partition and group provides the offset for the next.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from cartilha.functions.sql import explode_structs, literal, named, named_struct
from cartilha.operators.joins import lookup_join
from cartilha.sources.scratch import checkpoint_reliably


def _range_partition(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    # Range boundaries are sampled, so checkpoint before two branches of the plan depend on them.
    partitioned = df.repartitionByRange(*order_by)
    return checkpoint_reliably(
        partitioned.selectExpr("*", "spark_partition_id() AS _slice")
    )


def _over_clause(partition_by: Sequence[str], order_by: Sequence[str] = ()) -> str:
    clauses = {"PARTITION BY": partition_by, "ORDER BY": order_by}
    return "OVER ({})".format(
        " ".join(f"{k} {', '.join(v)}" for k, v in clauses.items() if v)
    )


def with_running_total(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str], weight: str = "1"
) -> DataFrame:
    """Add ``before``, the summed weight of the group's preceding rows, and the group ``total``.

    The ``order_by`` columns must uniquely identify each row within its group.
    """
    partitioned = _range_partition(df, [*group_cols, *order_by])
    partition_cols = [*group_cols, "_slice"]
    local_sum = f"sum({weight}) {_over_clause(partition_cols, order_by)} - {weight}"
    if partitioned.rdd.getNumPartitions() == 1:
        # AQE coalesced the rows into a single partition, so no offsets are needed.
        group_total = f"sum({weight}) {_over_clause(partition_cols)}"
        return partitioned.selectExpr(
            *df.columns, f"{local_sum} AS before", f"{group_total} AS total"
        )
    # These windows see one row per range partition, bounded by the number of shuffle partitions.
    offsets = (
        partitioned.groupBy(*partition_cols)
        .agg(*named(_weight=f"sum({weight})"))
        .selectExpr(
            *partition_cols,
            f"sum(_weight) {_over_clause(group_cols, ['_slice'])} - _weight AS _offset",
            f"sum(_weight) {_over_clause(group_cols)} AS total",
        )
    )
    joined = lookup_join(
        partitioned.selectExpr("*", f"{local_sum} AS _local"),
        offsets,
        partition_cols,
        nulls_match=True,
    )
    return joined.selectExpr(*df.columns, "_offset + _local AS before", "total")


def with_global_row_number(df: DataFrame, name: str, *order_by: str) -> DataFrame:
    """Number all rows from 1 by ascending ``order_by``, which must uniquely identify each row."""
    sort_keys = {f"_order_{i}": expression for i, expression in enumerate(order_by)}
    running_counts = with_running_total(
        df.select("*", *named(**sort_keys)), [], list(sort_keys)
    )
    return running_counts.selectExpr(*df.columns, f"before + 1 AS {name}")


class RankSpec(NamedTuple):
    """A rank ordered by ascending ``value`` and partitioned by ``within``, including nulls."""

    value: str
    within: tuple[str, ...] = ()


def with_ranks(df: DataFrame, **rank_specs: RankSpec) -> DataFrame:
    """Add each rank as ``NAME`` and its group size as ``NAME_of``. Ties behave as in SQL ``RANK``.

    Only the distinct values are sorted, for all ranks at once, and the ranks are then joined back.
    """
    df = checkpoint_reliably(df)
    group_cols = list(
        dict.fromkeys(column for spec in rank_specs.values() for column in spec.within)
    )
    rank_structs = [
        named_struct(
            _rank=literal(name),
            **{
                column: column if column in spec.within else "NULL"
                for column in group_cols
            },
            _value=spec.value,
        )
        for name, spec in rank_specs.items()
    ]
    keys = ["_rank", *group_cols]
    counts = (
        df.select(explode_structs(rank_structs))
        .groupBy(*keys, "_value")
        .agg(*named(n="count(*)"))
    )
    running_counts = checkpoint_reliably(
        with_running_total(counts, keys, ["_value"], "n")
    )
    for name, spec in rank_specs.items():
        rank_lookup = running_counts.filter(f"_rank = {literal(name)}").selectExpr(
            *spec.within,
            f"_value AS {spec.value}",
            f"before + 1 AS {name}",
            f"total AS {name}_of",
        )
        df = lookup_join(df, rank_lookup, [*spec.within, spec.value], nulls_match=True)
    return df


def runs(df: DataFrame, key: str, time_col: str, state_col: str) -> DataFrame:
    """Collapse each key's consecutive rows with the same state into periods (gaps and islands).

    Expects one row per key and ``time_col`` value. Returns ``period_no`` (from 1), ``valid_from``,
    ``valid_to`` (null for the current period) and ``n_rows``.
    """
    partition_cols = [key, "_slice"]
    local_window = _over_clause(partition_cols, [time_col])
    key_window = _over_clause([key], ["_slice"])
    partitioned = _range_partition(df.select(key, time_col, state_col), [key, time_col])
    local_runs = checkpoint_reliably(
        partitioned.selectExpr(
            "*", f"int(NOT {state_col} <=> lag({state_col}) {local_window}) AS _turns"
        )
        .selectExpr("*", f"sum(_turns) {local_window} AS _piece")
        .groupBy(*partition_cols, "_piece", state_col)
        .agg(*named(**{time_col: f"min({time_col})"}, n_rows="count(*)"))
        .selectExpr("*", f"lead({time_col}) {local_window} AS _until")
    )
    boundaries = local_runs.groupBy(*partition_cols).agg(
        *named(
            _pieces="count(*)",
            _start=f"min({time_col})",
            _first=f"min_by({state_col}, _piece)",
            _last=f"max_by({state_col}, _piece)",
        )
    )
    # If a partition starts in the previous partition's last state, the same period continues.
    offsets = boundaries.selectExpr(
        "*", f"int(_first <=> lag(_last) {key_window}) AS _goes_on"
    ).selectExpr(
        *partition_cols,
        f"sum(_pieces - _goes_on) {key_window} - _pieces AS _offset",
        f"lead(_start) {key_window} AS _next_start",
    )
    return (
        lookup_join(local_runs, offsets, partition_cols, nulls_match=True)
        .groupBy(key, *named(period_no="_offset + _piece"), state_col)
        .agg(
            *named(
                valid_from=f"min({time_col})",
                valid_to=f"max_by(coalesce(_until, _next_start), {time_col})",
                n_rows="sum(n_rows)",
            )
        )
    )
