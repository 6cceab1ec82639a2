"""Helpers for writing small test datasets and comparing query results."""

import math
from collections.abc import Iterable, Mapping
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cartilha import crosscheck
from cartilha.sources import layouts
from cartilha.sources.tables import create_report_df

LAYOUTS = layouts.BRONZE_LAYOUTS | {
    "landing_lines": layouts.LANDING_LINES,
    "queue_messages": layouts.QUEUE_MESSAGES,
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    layouts.QUEUE_MESSAGES["attrs"]: pa.struct(
        [(name, pa.string()) for name in ("event_type", "sg_uf", "fonte")]
    ),
}
get_sql_statements = cache(crosscheck.statements)


def write_table(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows to Parquet using the table's schema, filling missing columns with nulls."""
    layout = LAYOUTS[table]
    assert all(row.keys() <= layout.keys() for row in rows)
    schema = pa.schema(
        [(column, _ARROW_TYPES[dtype]) for column, dtype in layout.items()]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path, row_group_size=2000)


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    """Write every table to a data directory; unspecified tables are written empty."""
    assert tables.keys() <= LAYOUTS.keys()
    for table in LAYOUTS:
        write_table(output_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(output_dir)


def write_files(output_dir: Path, files: Mapping[str, bytes]) -> str:
    for path, content in files.items():
        (output_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / path).write_bytes(content)
    return str(output_dir)


def to_landing_lines(
    files: Mapping[str, bytes], first: int = 1, step: int = 1
) -> list[dict]:
    """Split file contents into ``landing_lines`` rows."""
    return [
        {"file_path": path, "line_no": first + step * index, "line_bytes": line}
        for path, content in files.items()
        for index, line in enumerate(content.removesuffix(b"\n").split(b"\n"))
    ]


def read_landing_files(data_dir: str) -> dict[str, bytes]:
    """Reconstruct the files stored in a data directory's ``landing_lines`` table."""
    lines = (
        pq.read_table(f"{data_dir}/landing_lines.parquet")
        .sort_by("line_no")
        .to_pylist()
    )
    files: dict[str, bytearray] = {}
    for line in lines:
        files.setdefault(line["file_path"], bytearray()).extend(
            line["line_bytes"] + b"\n"
        )
    return {path: bytes(content) for path, content in files.items()}


def make_sheet_row(*cells: str | None) -> dict:
    return {f"string_field_{index}": cell for index, cell in enumerate(cells)}


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    return create_report_df(spark, list(rows), schema)


def collect_tuples(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples with UTC timestamps, optionally selecting only the given columns."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    """Run a SQL query in DuckDB against the tables in a data directory."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table in LAYOUTS:
            connection.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return connection.sql(sql).to_arrow_table()


@cache
def stated(data_dir: str, name: str) -> pa.Table:
    """Run the library's named cross-check query in DuckDB and return the result."""
    return run_duckdb_query(data_dir, get_sql_statements()[name])


def _sort_key(row: tuple) -> tuple:
    non_floats = [(cell is None, cell) for cell in row if not isinstance(cell, float)]
    return (
        [cell is None for cell in row],
        non_floats,
        [round(c, 6) for c in row if isinstance(c, float)],
    )


def _cells_equal(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=tolerance)
    return left == right


def assert_same_rows(
    actual: DataFrame | list[tuple], expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that the rows match, ignoring order but counting duplicates."""
    actual_rows = sorted(
        collect_tuples(actual) if isinstance(actual, DataFrame) else actual,
        key=_sort_key,
    )
    expected_rows = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        cell_pairs = zip(actual_row, expected_row, strict=True)
        assert all(
            _cells_equal(*pair, tolerance) for pair in cell_pairs
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_same_table(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, column types and rows match."""
    actual_table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    actual_schema, expected_schema = (
        [(f.name, str(f.type)) for f in table.schema]
        for table in (actual_table, expected)
    )
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    assert_same_rows(collect_tuples(actual_table), collect_tuples(expected))


def get_final_plan(df: DataFrame) -> str:
    """Execute a query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
