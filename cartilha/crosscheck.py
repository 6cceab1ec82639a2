"""Independent DuckDB reference queries for validating job output.

``NAME.sql`` is stored next to the job ``NAME`` and reads the raw tables as views. A query may
reference another query's result by name, and may use the macros defined below.
"""

import re
from pathlib import Path

_DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_SPACE = r"[ \t\n\r\f\v]*"
_SQL_MACROS = {
    "AS_INTEGER": (
        f"TRY_CAST(regexp_extract({{0}}, '^{_SPACE}([+-]?[0-9]+){_SPACE}$', 1) AS BIGINT)"
    ),
    "AS_DOUBLE": (
        f"nullif(nullif(TRY_CAST(regexp_extract({{0}}, '^{_SPACE}({_DECIMAL}){_SPACE}$', 1)"
        " AS DOUBLE), 'inf'::DOUBLE), '-inf'::DOUBLE)"
    ),
    "ROUND_HALF_UP": "round(({0})::DOUBLE::VARCHAR::DECIMAL(38, 11), {1})::VARCHAR::DOUBLE",
}
_MACRO_PATTERN = re.compile(rf"({'|'.join(_SQL_MACROS)})\{{([^{{}};]*)(?:; *(\d+))?\}}")
_TABLE_REF_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def statements(*more_folders: Path) -> dict[str, str]:
    """Return every reference query by name, with macros expanded and dependencies as CTEs."""
    queries = {
        file.stem: _MACRO_PATTERN.sub(
            lambda match: _SQL_MACROS[match[1]].format(match[2], match[3]),
            file.read_text("utf-8"),
        )
        for folder in (Path(__file__).parent, *more_folders)
        for file in folder.rglob("*.sql")
    }

    def resolve_dependencies(name: str) -> list[str]:
        inputs = [
            table
            for table in _TABLE_REF_PATTERN.findall(queries[name])
            if table in queries
        ]
        return [
            *(
                dependency
                for table in inputs
                for dependency in resolve_dependencies(table)
            ),
            name,
        ]

    def build_query(name: str) -> str:
        ctes = ",\n".join(
            f"{cte} AS (\n{queries[cte]})"
            for cte in dict.fromkeys(resolve_dependencies(name))
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_query(name) for name in queries}
