"""Select, rename and cast raw columns to match a target schema."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from cartilha.functions.parsing import to_double, to_integer
from cartilha.functions.sql import (
    explode_structs,
    identifier,
    literal,
    named,
    named_struct,
)


@dataclass(frozen=True)
class Field:
    """An output column definition: its name, source column and Spark data type."""

    name: str
    source: str
    kind: str
    decimal_comma: bool = False


def safe_cast_expr(
    expr: str, from_type: str, to_type: str, decimal_comma: bool = False
) -> str:
    """Build a SQL cast from ``from_type`` to ``to_type`` that returns null for invalid values."""
    if from_type == to_type:
        return expr
    if (from_type, to_type) == ("string", "bigint"):
        return to_integer(expr)
    if (from_type, to_type) == ("string", "double"):
        return to_double(expr, decimal_comma=decimal_comma)
    cast = f"try_cast({expr} AS {to_type})"
    # Casting to bigint truncates fractions, which could turn a corrupt code into another valid one.
    return f"CASE WHEN {cast} = {expr} THEN {cast} END" if to_type == "bigint" else cast


def _build_cast_exprs(raw_df: DataFrame, fields: Sequence[Field]) -> dict[Field, str]:
    dtypes = {name.lower(): dtype for name, dtype in raw_df.dtypes}
    missing_cols = [
        field.source for field in fields if field.source.lower() not in dtypes
    ]
    if missing_cols:
        raise ValueError(f"the raw table lacks the columns {', '.join(missing_cols)}")
    return {
        f: safe_cast_expr(
            identifier(f.source), dtypes[f.source.lower()], f.kind, f.decimal_comma
        )
        for f in fields
    }


def conform_schema(raw_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Select, rename and cast ``fields``, giving the same schema regardless of the source types."""
    exprs = _build_cast_exprs(raw_df, fields)
    return raw_df.selectExpr(
        *(f"{exprs[field]} AS {identifier(field.name)}" for field in fields)
    )


def count_cast_failures(raw_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Count the non-null values that :func:`conform_schema` nulls out, per column and raw text."""
    unpivot_structs = [
        named_struct(
            coluna=literal(field.name),
            raw_text=f"CASE WHEN {expr} IS NULL THEN string({identifier(field.source)}) END",
        )
        for field, expr in _build_cast_exprs(raw_df, fields).items()
        if field.kind != "string"
    ]
    failures = raw_df.select(explode_structs(unpivot_structs)).filter(
        "raw_text IS NOT NULL"
    )
    return failures.groupBy("coluna", "raw_text").agg(*named(n_cells="count(*)"))


def data_row_filter(
    marker_col: str, header_marker: str, key_col: str, *key_headers: str
) -> str:
    """Build a SQL predicate that drops a sheet's repeated headers, totals, notes and blank rows.

    Rows are identified by content, not position. Headers have ``header_marker`` in ``marker_col``
    or one of ``key_headers`` in ``key_col``. The other non-data rows have a null ``marker_col``
    or a null or empty ``key_col``.
    """
    excluded_keys = ", ".join(map(literal, ("", *key_headers)))
    return f"{marker_col} != {literal(header_marker)} AND {key_col} NOT IN ({excluded_keys})"
