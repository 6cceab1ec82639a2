"""Small helpers for writing columns as Spark SQL strings."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def identifier(name: str) -> str:
    """Quote a column or table name."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | int | float | None) -> str:
    """Format a Python value as a SQL literal; a float becomes a double, not a decimal."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, float):
        return f"double('{float(value)!r}')"
    return "NULL" if value is None else str(value)


def named(**expressions: str) -> list[Column]:
    """Convert ``name="expression"`` pairs to aliased columns for ``select`` or ``agg``."""
    return [expr(f"{sql} AS {identifier(name)}") for name, sql in expressions.items()]


def named_struct(**fields: str) -> str:
    """Build a struct expression with the given fields."""
    pairs = ", ".join(f"{literal(name)}, {sql}" for name, sql in fields.items())
    return f"named_struct({pairs})"


def explode_structs(structs: list[str]) -> Column:
    """Explode each input row into one output row per struct."""
    return expr(f"inline(array({', '.join(structs)}))")


def all_not_null(*columns: str) -> str:
    """Build a predicate that is true when all the columns are non-null.

    Unlike ``dropna``, this is pushed down to the Parquet scan, and Catalyst's constraint inference
    time does not double with each column.
    """
    return "({})".format(
        " AND ".join(f"{identifier(column)} IS NOT NULL" for column in columns)
    )
