"""Strict CSV parsing and validation of landing lines.

A file's first line is its header and every other non-empty line is a record. A record is malformed
if it has invalid bytes for the source's charset, an unclosed quote, or a different field count
from its file's header. Lines are validated here because Spark's CSV reader tolerates the first two
and assumes a single field count per source.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame

from cartilha.functions.csv_text import (
    Dialect,
    has_content,
    strip_byte_order_mark,
    strip_carriage_return,
)
from cartilha.functions.parsing import is_decimal, to_double, to_integer
from cartilha.functions.sql import identifier, literal, named
from cartilha.operators.planning import repartition_if_small, with_column_evaluated_once
from cartilha.sources.landing import INDEX_BYTES_EXPR, Landing, join_index
from cartilha.sources.layouts import Layout
from cartilha.sources.scratch import checkpoint_reliably

_SOURCE_NAME_EXPR = "substring_index(file_path, '/', 1)"
# Spark trims these characters like whitespace when casting to an integer.
_CONTROL_CHAR_PATTERN = literal(r"[\x00-\x08\x0E-\x1F\x7F]")


@dataclass(frozen=True)
class CsvSource:
    """The CSV files in landing folder ``name`` that match ``pattern``.

    ``layout`` defines column names and types by position; without it, the schema is inferred.
    If ``header`` is false, the first line is a record but still sets the expected field count.
    If ``required_names`` is given, columns are resolved by name from each file's header, which
    must contain those names; the layout then only provides types.
    """

    name: str
    dialect: Dialect
    layout: Layout | None = None
    pattern: str = "*.csv"
    header: bool = True
    required_names: tuple[str, ...] | None = None

    @property
    def files(self) -> str:
        return f"{self.name}/{self.pattern}"


def _per_source_expr(
    sources: Sequence[CsvSource], build_expr: Callable[[CsvSource], str]
) -> str:
    """Combine per-source SQL expressions into one, so that the sources can share a scan."""
    sources_by_expr: dict[str, list[str]] = {}
    for source in sources:
        sources_by_expr.setdefault(build_expr(source), []).append(literal(source.name))
    if len(sources_by_expr) == 1:
        return next(iter(sources_by_expr))
    cases = (
        f"WHEN table_name IN ({', '.join(names)}) THEN {sql}"
        for sql, names in sources_by_expr.items()
    )
    return f"CASE {' '.join(cases)} END"


def _validate_lines(lines_df: DataFrame, sources: Sequence[CsvSource]) -> DataFrame:
    """Add each line's field count, ``n_found``, and its first rejection ``reason``, if any."""
    outline_expr = _per_source_expr(sources, lambda s: s.dialect.outline("line"))
    open_quote_expr = _per_source_expr(
        sources, lambda s: s.dialect.has_open_quote("outline")
    )
    field_count_expr = _per_source_expr(
        sources, lambda s: s.dialect.field_count("outline")
    )
    outlined_df = lines_df.selectExpr("*", f"{outline_expr} AS outline")
    n_found_expr = (
        f"CASE WHEN decodes AND NOT {open_quote_expr} THEN {field_count_expr} END"
    )
    return with_column_evaluated_once(outlined_df, "n_found", n_found_expr).selectExpr(
        "*",
        "CASE WHEN NOT decodes THEN 'bad_encoding' WHEN n_found IS NULL THEN 'open_quote'"
        " WHEN n_found != n_expected THEN 'field_count' END AS reason",
    )


class Delivery:
    """A reader for the landing lines of CSV sources. File headers are checkpointed once."""

    def __init__(self, landing: Landing, sources: Sequence[CsvSource]):
        self.landing = landing
        self.sources = list(sources)
        self._files = checkpoint_reliably(self._headers())
        size_aggs = named(n_bytes="sum(n_bytes)", index_bytes=INDEX_BYTES_EXPR)
        source_sizes = self._files.groupBy("table_name").agg(*size_aggs).collect()
        self._line_bytes = {row.table_name: row.n_bytes for row in source_sizes}
        self._index_bytes = sum(row.index_bytes for row in source_sizes)

    def has_files(self, source: CsvSource) -> bool:
        return source.name in self._line_bytes

    def records(self, *sources: CsvSource, numbered: bool = False) -> DataFrame:
        """Return each record's ``text`` or rejection ``reason`` for ``sources`` (default: all).

        ``line_no`` orders the records of a file, and is the exact line number if ``numbered``.
        """
        sources = sources or self.sources
        text_expr = _per_source_expr(
            sources, lambda s: s.dialect.decode("binary(line)")
        )
        columns = [
            "file_path",
            "line_no",
            "table_name",
            "reason",
            "n_expected",
            "n_found",
        ]
        validated_df = _validate_lines(self._record_lines(sources, numbered), sources)
        return validated_df.selectExpr(
            *columns, f"CASE WHEN reason IS NULL THEN {text_expr} END AS text"
        )

    def sound_records(self, source: CsvSource) -> DataFrame:
        """Return each record's ``text`` without validation. The source must be known to be valid."""
        text_expr = source.dialect.decode("binary(line)")
        return self._record_lines([source]).selectExpr(
            "file_path", f"{text_expr} AS text"
        )

    def header_names(self) -> DataFrame:
        """Return each file's header fields as ``names``, trimmed and lowercased (ASCII only)."""
        normalized_expr = (
            f"translate(trim(name), '{ascii_uppercase}', '{ascii_lowercase}')"
        )
        return self._files.selectExpr(
            "file_path",
            "table_name",
            f"transform(names, name -> {normalized_expr}) AS names",
        )

    def named_cells(self, source: CsvSource, names: Sequence[str]) -> DataFrame:
        """Return records with ``cells``: the field at each name's first match in the file header."""
        positions_sql = ", ".join(
            f"int(array_position(names, {literal(name)})) - 1" for name in names
        )
        index_df = self.header_names().selectExpr(
            "file_path", f"array({positions_sql}) AS places"
        )
        index_bytes = self._index_bytes * (1 + len(names) // 24)
        records_df = join_index(
            self.records(source), index_df, ["file_path"], index_bytes
        )
        fields_df = with_column_evaluated_once(
            records_df, "fields", source.dialect.fields("text")
        )
        return with_column_evaluated_once(
            fields_df,
            "cells",
            "transform(places, place -> nullif(get(fields, place), ''))",
        )

    def column_names(self) -> DataFrame:
        """Return the header fields of each source's first file, numbered from 1."""
        first_header_df = self._files.groupBy("table_name").agg(
            *named(names="min_by(names, file_path)")
        )
        fields_df = first_header_df.selectExpr(
            "table_name", "posexplode(names) AS (position, name)"
        )
        return fields_df.selectExpr(
            "table_name", "position + 1 AS column_no", "nullif(name, '') AS column_name"
        )

    def column_profile(self) -> DataFrame:
        """Infer each column's narrowest type and count malformed records per source in one pass.

        Rows with a ``reason`` count malformed records; the others describe a column. Lines are
        grouped by shape first, so only distinct shapes are validated and split into fields.
        """
        shape_expr = _per_source_expr(self.sources, lambda s: s.dialect.shape("line"))
        fields_expr = _per_source_expr(self.sources, lambda s: s.dialect.fields("line"))
        group_keys = ["table_name", "n_expected", "decodes", *named(line=shape_expr)]
        shapes_df = self._record_lines(self.sources).groupBy(*group_keys).count()
        cells_df = _validate_lines(shapes_df, self.sources).selectExpr(
            "table_name",
            "reason",
            "count",
            f"posexplode_outer(CASE WHEN reason IS NULL THEN {fields_expr} END) AS (position, cell)",
        )
        type_rank_expr = (
            f"CASE WHEN cell = '' THEN NULL WHEN cell = '0' OR {to_integer('cell')} IS NOT NULL"
            f" THEN 1 WHEN {is_decimal('cell')} THEN 2 ELSE 3 END"
        )
        return cells_df.groupBy(
            "table_name", "reason", *named(column_no="position + 1")
        ).agg(
            *named(
                inferred_type=f"elt(coalesce(max({type_rank_expr}), 3), 'bigint', 'double', 'string')",
                n_values="sum(if(cell != '', count, 0))",
                n_records="sum(count)",
            )
        )

    def _record_lines(
        self, sources: Sequence[CsvSource], numbered: bool = False
    ) -> DataFrame:
        lines_df = self.landing.lines(
            *(source.files for source in sources), numbered=numbered
        )
        lines_df = lines_df.filter(has_content("line_bytes"))
        n_bytes = sum(self._line_bytes.get(source.name, 0) for source in sources)
        files_df = self._files.drop("names")
        valid_encoding_expr = _per_source_expr(
            sources, lambda s: s.dialect.decodes("line_bytes")
        )
        # Decoding is deferred, because quotes, delimiters and digits are ASCII in both charsets.
        line_expr = f"string({strip_carriage_return('line_bytes')})"
        return (
            join_index(
                repartition_if_small(lines_df, n_bytes),
                files_df,
                ["file_path"],
                self._index_bytes,
            )
            .filter("NOT line_no <=> header_line_no")
            .select("*", *named(decodes=valid_encoding_expr, line=line_expr))
        )

    def _headers(self) -> DataFrame:
        line_expr = strip_byte_order_mark(strip_carriage_return("line_bytes"))
        text_expr = _per_source_expr(
            self.sources, lambda s: s.dialect.decode(line_expr)
        )
        fields_expr = _per_source_expr(self.sources, lambda s: s.dialect.fields("text"))
        is_header_expr = _per_source_expr(self.sources, lambda s: str(s.header))
        return (
            self.landing.first_lines(*(source.files for source in self.sources))
            .selectExpr("*", f"{_SOURCE_NAME_EXPR} AS table_name")
            .selectExpr("*", f"{text_expr} AS text")
            .selectExpr(
                "file_path",
                "table_name",
                "n_bytes",
                f"CASE WHEN {is_header_expr} THEN line_no END AS header_line_no",
                f"array_size({fields_expr}) AS n_expected",
                f"transform({fields_expr}, name -> if({is_header_expr}, name, '')) AS names",
            )
        )


def parse_records(
    records: DataFrame, dialect: Dialect, layout: Layout, *extra: str
) -> DataFrame:
    """Parse records into the layout's typed columns, followed by the ``extra`` expressions.

    Fields that are empty, missing or invalid for their type become null. Fields beyond the
    layout's last column are dropped.
    """
    names = [identifier(name) for name in layout]
    # A single struct cast compiles to methods small enough for the JVM to optimize; per-column
    # casts on a wide file do not. Doubles stay strings here, because the cast would accept NaN.
    cast_types = ["string" if dtype == "double" else dtype for dtype in layout.values()]
    struct_fields = ", ".join(
        f"{name}: {dtype}" for name, dtype in zip(names, cast_types)
    )
    cast_expr = (
        f"try_cast({dialect.text_struct('line', layout)} AS STRUCT<{struct_fields}>)"
    )
    # For strict integer parsing, lines with control characters are parsed again with those masked.
    masked_expr = f"regexp_replace(text, {_CONTROL_CHAR_PATTERN}, '?')"
    variants_expr = f"if(text RLIKE {_CONTROL_CHAR_PATTERN}, array(text, {masked_expr}), array(text))"
    parsed_df = with_column_evaluated_once(
        records, "readings", f"transform({variants_expr}, line -> {cast_expr})"
    ).selectExpr("*", "readings[0] AS fields", "element_at(readings, -1) AS strict")
    templates_by_type = {"double": to_double("fields.{0}"), "bigint": "strict.{0}"}
    columns = [
        f"{templates_by_type.get(dtype, 'fields.{0}').format(name)} AS {name}"
        for name, dtype in zip(names, layout.values())
    ]
    return parsed_df.selectExpr(*columns, *extra)
