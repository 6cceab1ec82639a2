"""Change detection between two versions of a table that may contain duplicate keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from cartilha.functions.sql import (
    explode_structs,
    identifier,
    literal,
    named,
    named_struct,
)
from cartilha.operators.grouping import union_by_name
from cartilha.operators.joins import lookup_join
from cartilha.sources.scratch import checkpoint_reliably

_COUNTS_PER_SIDE = {"n_old": "sum(n_old)", "n_new": "sum(n_new)"}
_MISSING_ON_ONE_SIDE = "(least(n_old, n_new) = 0)"


def _find_changed_columns(
    df: DataFrame, keys: Sequence[str], dtypes: Mapping[str, str]
) -> DataFrame:
    """List, per key, the columns with a value that appears in only one of the two versions."""
    value_cols = {
        dtype: f"_value_{i}" for i, dtype in enumerate(dict.fromkeys(dtypes.values()))
    }
    unpivot_structs = [
        named_struct(
            _column=str(i),
            **{
                col: identifier(name) if col_type == dtype else "NULL"
                for col_type, col in value_cols.items()
            },
        )
        for i, (name, dtype) in enumerate(dtypes.items())
    ]
    changed_names_sql = ", ".join(
        f"if(bool_or(_column = {i}), {literal(name)}, NULL)"
        for i, name in enumerate(dtypes)
    )
    return (
        df.select(*keys, *_COUNTS_PER_SIDE, explode_structs(unpivot_structs))
        .groupBy(*keys, "_column", *value_cols.values())
        .agg(*named(**_COUNTS_PER_SIDE))
        .filter(_MISSING_ON_ONE_SIDE)
        .groupBy(*keys)
        .agg(*named(changed_columns=f"concat_ws(',', {changed_names_sql})"))
    )


def find_changed_keys(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per 'added', 'removed' or 'changed' key, with its old and new row counts.

    A column has changed for a key if its set of values, including null, differs between versions.
    Whole rows are compared first, so only keys with differing rows need to be unpivoted.
    """
    old_tagged = old_df.selectExpr("*", "1 AS n_old", "0 AS n_new")
    new_tagged = new_df.selectExpr("*", "0 AS n_old", "1 AS n_new")
    row_counts = checkpoint_reliably(
        union_by_name([old_tagged, new_tagged])
        .groupBy(*old_df.columns)
        .agg(*named(**_COUNTS_PER_SIDE))
    )
    agg_exprs = named(**_COUNTS_PER_SIDE, _differs=f"bool_or({_MISSING_ON_ONE_SIDE})")
    diff_keys = checkpoint_reliably(
        row_counts.groupBy(*keys).agg(*agg_exprs).filter("_differs")
    )

    common_keys = diff_keys.filter(f"NOT {_MISSING_ON_ONE_SIDE}").select(*keys)
    candidate_rows = lookup_join(
        row_counts, common_keys, keys, "left_semi", nulls_match=True
    )
    dtypes = {name: dtype for name, dtype in old_df.dtypes if name not in keys}
    changes = lookup_join(
        diff_keys,
        _find_changed_columns(candidate_rows, keys, dtypes),
        keys,
        nulls_match=True,
    )
    return changes.filter(
        f"{_MISSING_ON_ONE_SIDE} OR changed_columns IS NOT NULL"
    ).selectExpr(
        *keys,
        "CASE WHEN n_old = 0 THEN 'added' WHEN n_new = 0 THEN 'removed' ELSE 'changed' END"
        " AS change_type",
        "changed_columns",
        *_COUNTS_PER_SIDE,
    )
