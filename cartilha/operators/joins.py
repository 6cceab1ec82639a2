"""Skew-resistant equi-joins that avoid sending all rows of a hot key to one task.

Spark broadcasts a side that is under the session's broadcast threshold. Above it, adaptive query
execution (AQE) splits skewed partitions, but only if both sides come directly from a shuffle, and
never on the nullable side of an outer join. AQE also measures compressed bytes, which understates
skew from duplicate rows. ``lookup_join`` produces a plan that AQE can split, and the skew-aware
joins detect hot keys by counting rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, desc, expr, when

from cartilha.functions.sql import identifier, named
from cartilha.operators.planning import (
    broadcast_limit,
    estimated_bytes,
    repartition_if_small,
)
from cartilha.sources.scratch import checkpoint_reliably

_FAN_OUT_TASK_BYTES = 32 * 1024
# A key with more rows than this across both sides is hot. Only the top MAX_HOT_KEYS are joined
# separately, which bounds the broadcast size; any other key holds under 0.5% of the rows.
HOT_KEY_ROWS = 1000
MAX_HOT_KEYS = 200


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a lookup table that has one row per key."""
    aliases = {key: f"_lookup_{key}" for key in keys}
    key_pairs = [(identifier(key), identifier(alias)) for key, alias in aliases.items()]
    equality_op = "<=>" if nulls_match else "="
    conditions = [
        f"{left_key} {equality_op} {right_key}" for left_key, right_key in key_pairs
    ]
    # The lookup table is often aggregated by the same keys, and the join would reuse that
    # partitioning. A redundant join key forces a separate shuffle, which AQE can split.
    conditions.append("hash({}) = hash({})".format(*key_pairs[0]))
    joined = df.join(
        lookup_df.withColumnsRenamed(aliases), expr(" AND ".join(conditions)), how
    )
    return joined.drop(*aliases.values())


def _find_hot_keys(left: DataFrame, right: DataFrame, key: str) -> dict[object, int]:
    """Map the hottest keys to their row counts in ``right``. Only the key column is read."""
    all_keys = left.selectExpr(key, "0 AS theirs").unionByName(
        right.selectExpr(key, "1 AS theirs")
    )
    counts = all_keys.groupBy(key).agg(*named(n="count(*)", n_other="sum(theirs)"))
    hot_keys = (
        counts.filter(f"n > {HOT_KEY_ROWS}").orderBy(desc("n"), key).limit(MAX_HOT_KEYS)
    )
    return {row[key]: row.n_other for row in hot_keys.collect()}


def null_safe_isin(expression: str, values: Sequence[object]) -> Column:
    """Test whether a SQL expression is in ``values``, using null-safe equality."""
    in_values = expr(expression).isin([value for value in values if value is not None])
    return when(expr(expression).isNull(), None in values).otherwise(in_values)


def skew_aware_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Run a ``lookup_join`` without shuffling hot-key rows. Both sides should be cheap to reread.

    If the lookup table is too large to broadcast, only its rows for the hot keys are broadcast.
    """

    def join_on_key(left: DataFrame, right: DataFrame) -> DataFrame:
        return lookup_join(left, right, [key], how, nulls_match)

    if estimated_bytes(lookup_df) <= broadcast_limit(df.sparkSession):
        return join_on_key(df, broadcast(lookup_df))
    hot_keys = list(_find_hot_keys(df, lookup_df.limit(0), key))
    if not hot_keys:
        return join_on_key(df, lookup_df)
    is_hot = null_safe_isin(key, hot_keys)
    hot_joined = join_on_key(df.filter(is_hot), broadcast(lookup_df.filter(is_hot)))
    return join_on_key(df.filter(~is_hot), lookup_df).unionByName(hot_joined)


def _salted_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join by salting ``right`` and replicating ``left`` for every salt value.

    The salt comes from row position, so even duplicate rows are spread across partitions.
    """
    n_salts = min(
        int(left.sparkSession.conf.get("spark.sql.shuffle.partitions")), HOT_KEY_ROWS
    )
    salted = right.selectExpr(
        "*", f"int(monotonically_increasing_id() % {n_salts}) AS _salt"
    )
    replicated = left.selectExpr("*", f"explode(sequence(0, {n_salts - 1})) AS _salt")
    left_partitioned, right_partitioned = (
        side.repartition(n_salts, key, "_salt")
        for side in (replicated, checkpoint_reliably(salted))
    )
    return left_partitioned.join(right_partitioned, [key, "_salt"]).drop("_salt")


def skew_aware_left_join(
    left: DataFrame, right: DataFrame, key: str, *lookup_dfs: DataFrame
) -> DataFrame:
    """Left join on a key that may be duplicated or hot on either side, then join ``lookup_dfs``.

    Rows with non-hot keys are shuffled only once across all these joins.
    """
    if estimated_bytes(right) <= broadcast_limit(left.sparkSession):
        # A broadcast join fans rows out within their existing partitions, so repartition first.
        joined = repartition_if_small(left, task_bytes=_FAN_OUT_TASK_BYTES).join(
            broadcast(right), key, "left"
        )
        for lookup_df in lookup_dfs:
            joined = lookup_join(joined, lookup_df, [key])
        return joined

    right = right.filter(f"{identifier(key)} IS NOT NULL")
    hot_keys = _find_hot_keys(left, right, key)
    is_hot = null_safe_isin(key, list(hot_keys))
    joined = left.filter(~is_hot)
    for lookup_df in right.filter(~is_hot), *lookup_dfs:
        joined = joined.join(lookup_df, key, "left")
    if not hot_keys:
        return joined

    can_broadcast = null_safe_isin(
        key, [value for value, n_right in hot_keys.items() if n_right <= HOT_KEY_ROWS]
    )
    hot_joined = left.filter(can_broadcast).join(
        broadcast(right.filter(can_broadcast)), key, "left"
    )
    if max(hot_keys.values()) > HOT_KEY_ROWS:
        hot_joined = hot_joined.unionByName(
            _salted_join(
                *(side.filter(is_hot & ~can_broadcast) for side in (left, right)), key
            )
        )
    for lookup_df in lookup_dfs:
        hot_joined = hot_joined.join(broadcast(lookup_df.filter(is_hot)), key, "left")
    return joined.unionByName(hot_joined)


def count_orphans(
    child_df: DataFrame, parent_df: DataFrame, key: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count, per key, the child rows whose foreign key is null or has no matching parent."""
    counts = child_df.groupBy(*group_cols, key).agg(*named(n_rows="count(*)"))
    orphans = counts.join(parent_df.select(key).distinct(), key, "left_anti")
    return orphans.select(*group_cols, key, "n_rows")


def coalesce_merge(preferred: DataFrame, fallback: DataFrame, key: str) -> DataFrame:
    """Fill nulls in ``preferred`` from the ``fallback`` row with the same key.

    Every key must have exactly one fallback row. A key missing from ``preferred`` appears once,
    with its fallback values.
    """
    value_cols = [column for column in fallback.columns if column != key]
    renamed_fallback = fallback.withColumnsRenamed(
        {column: f"_fallback_{column}" for column in value_cols}
    )
    coalesced = {
        column: f"coalesce({identifier(column)}, {identifier(f'_fallback_{column}')})"
        for column in value_cols
    }
    return skew_aware_left_join(renamed_fallback, preferred, key).select(
        key, *named(**coalesced)
    )


def upsert(existing: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert ``updates``, replacing all existing rows with the same keys (compared null-safely)."""
    unchanged = lookup_join(
        existing, updates.select(*keys).distinct(), keys, "left_anti", nulls_match=True
    )
    return unchanged.unionByName(updates)
