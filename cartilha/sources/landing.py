"""Read landing files as a table of raw lines: ``file_path``, ``line_no`` and ``line_bytes``.

Working on lines lets files of any size be validated and parsed in parallel, and lets errors report
the offending line. Paths are relative to the landing folder, as in ``SOURCE/NAME.csv``.
Files are selected by case-sensitive globs, in which only ``**`` matches across folders.
"""

import logging
import re
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from cartilha.functions.csv_text import has_content
from cartilha.functions.sql import literal, named
from cartilha.operators.grouping import top_n_per_group
from cartilha.operators.joins import lookup_join
from cartilha.operators.planning import broadcast_limit, limit_per_partition
from cartilha.sources import layouts
from cartilha.sources.files import Location, as_glob, block_reader
from cartilha.sources.scratch import checkpoint_reliably
from cartilha.sources.tables import create_report_df

log = logging.getLogger(__name__)

# Aggregate that estimates an index's in-memory size: path length plus fixed overhead per entry.
INDEX_BYTES_EXPR = "coalesce(sum(octet_length(file_path) + 96), 0)"
_MAX_INDEX_BYTES = 256 * 1024 * 1024
_SCHEMA = layouts.to_ddl(layouts.LANDING_LINES)
_WILDCARD_TO_REGEX = {"**": ".*", "*": "[^/]*", "?": "[^/]"}
_WILDCARD_PATTERN = re.compile(r"(\*\*|\*|\?)")
_HAS_CONTENT = has_content("line_bytes")
# Estimated size of an archived line, and the margin for blank lines when reading a file's head.
_BYTES_PER_LINE = 40
_SPARE_LINES = 100
_WHOLE_FILE_SPLIT_SIZE = "1t"
# Zero-based row index within a partition.
_ROW_INDEX_IN_PARTITION = f"monotonically_increasing_id() % {2**33}"


def join_index(
    lines_df: DataFrame, index_df: DataFrame, join_keys: list[str], index_bytes: int
) -> DataFrame:
    """Join lines to a file or block index, broadcasting the index if ``index_bytes`` allows.

    The threshold is far above Spark's default, because the alternative shuffles all the raw data.
    """
    can_broadcast = (
        broadcast_limit(lines_df.sparkSession) >= 0 and index_bytes <= _MAX_INDEX_BYTES
    )
    return lookup_join(
        lines_df, broadcast(index_df) if can_broadcast else index_df, join_keys, "inner"
    )


def _glob_to_regex(pattern: str) -> str:
    return "".join(
        _WILDCARD_TO_REGEX.get(part) or re.escape(part)
        for part in _WILDCARD_PATTERN.split(pattern)
    )


def path_matches(*patterns: str) -> str:
    """Build a SQL predicate that tests whether ``file_path`` matches any of the globs."""
    # The prefix check is redundant, but it lets Parquet skip other sources' row groups.
    predicates = (
        "startswith(file_path, {}) AND file_path RLIKE {}".format(
            literal(_WILDCARD_PATTERN.split(pattern)[0]),
            literal(rf"(?s)\A{_glob_to_regex(pattern)}\z"),
        )
        for pattern in patterns
    )
    return f"({' OR '.join(predicates)})"


class TableLanding:
    """Landing files archived in a table with one row per line."""

    def __init__(self, lines_df: DataFrame):
        self.spark = lines_df.sparkSession
        self._lines = lines_df

    def lines(self, *patterns: str, numbered: bool = False) -> DataFrame:
        """Return the lines of the matching files. Line numbers are always exact."""
        return self._lines.filter(path_matches(*patterns))

    def unreadable(self, *patterns: str) -> dict[str, int]:
        """Return an empty dict, since archived files are readable regardless of their names."""
        return {}

    def first_lines(self, *patterns: str) -> DataFrame:
        """Return each file's first line and the estimated file size, ``n_bytes``."""
        lines_df = self.lines(*patterns)
        file_aggs = named(
            line_no="min(line_no)", n_bytes=f"count(*) * {_BYTES_PER_LINE}"
        )
        files_df = checkpoint_reliably(lines_df.groupBy("file_path").agg(*file_aggs))
        max_first_line_no, index_bytes = files_df.selectExpr(
            "nvl(max(line_no), 0)", INDEX_BYTES_EXPR
        ).collect()[0]
        # Predicate pushdown on line_no lets the scan skip nearly all the data.
        head_df = lines_df.filter(f"line_no <= {max_first_line_no}")
        return join_index(head_df, files_df, ["file_path", "line_no"], index_bytes)

    def first_records(self, pattern: str, n: int) -> DataFrame:
        """Return each file's first ``n`` non-empty lines after the header, with ``record_no``.

        Only the leading lines' content is read, with a fallback to a full scan if a file needs more.
        """
        lines_df = self.lines(pattern)
        line_limit = n + _SPARE_LINES
        line_range_aggs = named(first_no="min(line_no)", last_no="max(line_no)")
        files_df = checkpoint_reliably(
            lines_df.groupBy("file_path").agg(*line_range_aggs)
        )

        def select_first_records(df: DataFrame) -> DataFrame:
            # Take one extra line, because the first is usually the header.
            head_df = top_n_per_group(
                df.filter(_HAS_CONTENT), ["file_path"], ["line_no"], n + 1
            )
            records_df = head_df.join(files_df, "file_path").filter(
                "line_no > first_no"
            )
            return top_n_per_group(
                records_df, ["file_path"], ["line_no"], n, "record_no"
            )

        records_df = checkpoint_reliably(
            select_first_records(lines_df.filter(f"line_no <= {line_limit}"))
        )
        complete_df = records_df.filter(f"record_no = {n}").select("file_path")
        incomplete_df = files_df.filter(f"last_no > {line_limit}").join(
            complete_df, "file_path", "left_anti"
        )
        return records_df if incomplete_df.isEmpty() else select_first_records(lines_df)

    def listing(self, pattern: str) -> DataFrame:
        """Return each file's ``size_bytes`` and ``n_rows`` (non-empty lines after the first line)."""
        file_aggs = named(
            size_bytes="sum(length(line_bytes) + 1L)",
            n_rows=f"count_if({_HAS_CONTENT}) - int(min_by({_HAS_CONTENT}, line_no))",
        )
        return self.lines(pattern).groupBy("file_path").agg(*file_aggs)


class Folder:
    """Landing files read in place: all files under ``path``, or only those in ``include_paths``.

    Nothing is copied, and files that match no pattern are not opened.
    """

    def __init__(
        self, spark: SparkSession, path: str, include_paths: Sequence[str] | None = None
    ):
        self.spark = spark
        self.location = Location(spark, path)
        paths = [self.location.path] if include_paths is None else include_paths
        self._globs = list(map(as_glob, paths))

    def lines(self, *patterns: str, numbered: bool = False) -> DataFrame:
        """Return the matching files' lines, numbered from 1 with gaps between a file's blocks.

        ``numbered`` makes the numbers consecutive, which costs an extra scan to count block lines.
        """
        lines_df = self._scan(
            patterns, self.spark.conf.get("spark.sql.files.maxPartitionBytes")
        )
        if not numbered:
            return lines_df.selectExpr(
                "file_path", "2 * block_start + place AS line_no", "line_bytes"
            )
        block_keys = ["file_path", "block_start"]
        offset_expr = "sum(count) OVER (PARTITION BY file_path ORDER BY block_start) - count AS before"
        index_df = checkpoint_reliably(
            lines_df.groupBy(*block_keys).count().selectExpr(*block_keys, offset_expr)
        )
        lines_df = join_index(
            lines_df,
            index_df,
            block_keys,
            index_df.selectExpr(INDEX_BYTES_EXPR).collect()[0][0],
        )
        return lines_df.selectExpr(
            "file_path", "before + place AS line_no", "line_bytes"
        )

    def unreadable(self, *patterns: str) -> dict[str, int]:
        """Return the sizes of matching files that Spark skips as hidden (leading ``_`` or ``.``)."""
        path_regex = re.compile("|".join(map(_glob_to_regex, patterns)), re.DOTALL)
        return {
            path: size
            for path, size in self._hidden.items()
            if path_regex.fullmatch(path)
        }

    def first_lines(self, *patterns: str) -> DataFrame:
        """Return each file's first line and the file size, ``n_bytes``."""
        return self._openings(patterns, 0).selectExpr(
            "* EXCEPT (record_no)", "1L AS line_no"
        )

    def first_records(self, pattern: str, n: int) -> DataFrame:
        """Return each file's first ``n`` non-empty lines after the header, with ``record_no``."""
        return self._openings([pattern], n).filter("record_no > 0")

    def listing(self, pattern: str) -> DataFrame:
        """Return each file's size and, if readable, its non-empty line count after the first line."""
        counts_df = (
            self.lines(pattern)
            .filter(f"line_no > 1 AND {_HAS_CONTENT}")
            .groupBy("file_path")
            .count()
        )
        files_df = self.spark.read.load(
            self._globs, "binaryFile", recursiveFileLookup=True
        )
        files_df = files_df.select(
            *named(file_path=self.relative_path(), size_bytes="length")
        )
        hidden_files = list(self.unreadable(pattern).items())
        hidden_files = create_report_df(
            self.spark, hidden_files, "file_path string, size_bytes bigint"
        )
        return (
            files_df.filter(path_matches(pattern))
            .join(counts_df, "file_path", "left")
            .selectExpr("file_path", "size_bytes", "coalesce(count, 0) AS n_rows")
            .unionByName(hidden_files, allowMissingColumns=True)
        )

    def relative_path(self) -> str:
        """Build a SQL expression for a scanned file's path relative to this folder."""
        prefix_regex = literal(
            rf"^[^/]*(?://[^/]*)?(?:/[^/]+){{{self.location.depth()}}}/"
        )
        return f"url_decode(replace(regexp_replace(_metadata.file_path, {prefix_regex}, ''), '+', '%2B'))"

    @cached_property
    def _hidden(self) -> dict[str, int]:
        return self.location.glob("{[_.]*,*/[_.]*,[_.]*/*}")

    def _scan(self, patterns: Sequence[str], block_bytes: str) -> DataFrame:
        """Read one block per task, adding each line's 1-based position in its block as ``place``."""
        for path in self.unreadable(*patterns):
            log.warning(
                "cannot read %s until its name no longer starts with _ or .", path
            )
        reader = block_reader(self.spark, block_bytes)
        text_df = reader.options(lineSep="\n", recursiveFileLookup=True).text(
            self._globs
        )
        return (
            text_df.selectExpr(
                f"{self.relative_path()} AS file_path",
                "_metadata.file_block_start AS block_start",
                "_metadata.file_size AS n_bytes",
                "binary(value) AS line_bytes",
            )
            .filter(path_matches(*patterns))
            .selectExpr("*", f"{_ROW_INDEX_IN_PARTITION} + 1 AS place")
        )

    def _openings(self, patterns: Sequence[str], n: int) -> DataFrame:
        """Read each file's first line and next ``n`` non-empty lines without scanning the rest."""
        lines_df = self._scan(patterns, _WHOLE_FILE_SPLIT_SIZE).filter(
            f"place = 1 OR {_HAS_CONTENT}"
        )
        head_df = limit_per_partition(lines_df, n + 1).filter("block_start = 0")
        return head_df.selectExpr(
            "file_path",
            "n_bytes",
            "line_bytes",
            f"int({_ROW_INDEX_IN_PARTITION}) AS record_no",
        )


Landing = TableLanding | Folder


def open_landing(spark: SparkSession, data_dir: str) -> Landing:
    """A data folder's delivery: its ``landing`` folder, or else ``landing_lines.parquet``."""
    folder = Folder(spark, f"{data_dir}/landing")
    if folder.location.exists():
        return folder
    return TableLanding(
        spark.read.schema(_SCHEMA).parquet(f"{data_dir}/landing_lines.parquet")
    )
