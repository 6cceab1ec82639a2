"""Small synthetic corpora for the tests."""

import random
import re
from collections import Counter
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = {
    "north": "th er on an re he in ed nd ha st".split(),
    "south": "ció os la ñu que rr ado ja mi bo".split(),
    "east": "жи ла ко ны ст ро ве чу да".split(),
}
# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = (
    "row key n size score kept length digest suspect member start offset _salt".split()
)
_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


class Doc(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "north"
    source: str | None = "web"
    n_chars: int | None = None


def lowered(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, n_words: int = 60, lang: str = "north") -> str:
    """Generate sentences of random words built from the language's syllables."""
    rng = random.Random(seed)
    parts = []
    starts_sentence = True
    for _ in range(n_words):
        word = "".join(rng.choices(SYLLABLES[lang], k=rng.choice([1, 1, 2, 3, 4])))
        separator = rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1])[0]
        parts.append((word.capitalize() if starts_sentence else word) + separator)
        starts_sentence = "." in separator
    return "".join(parts).rstrip()


def make_edge_case_docs() -> list[Doc]:
    """Build docs with nulls in every column, blank and huge texts, ties, duplicate rows and IDs."""
    return [
        *(Doc(n, generate_text(n, 30 + 7 * n), source=f"s{n % 3}") for n in range(12)),
        *(Doc(n, generate_text(n, 80, "south"), "south", "é") for n in range(12, 16)),
        Doc(20, None),
        Doc(21, ""),
        Doc(22, " \t\n\v\f\r"),
        Doc(23, "12345 !!! \x00 ..."),
        Doc(24, "x"),
        Doc(25, "Émile İstanbul 漢字 😀 J̌ ΣΑΣ end", None, None),
        Doc(26, generate_text(26, 30_000)),
        Doc(27, "a" * 40_000),
        Doc(28, "tick tock " * 900),
        Doc(29, generate_text(3, 51).upper()),
        Doc(-5, generate_text(4, 58), None, None),
        Doc(2**62, generate_text(5, 65)),
        Doc(6, generate_text(6, 72), source="s0"),
        Doc(6, generate_text(600)),
        Doc(None, generate_text(7, 79)),
        Doc(None, generate_text(700)),
        Doc(None, None, None, None),
    ]


def create_docs_df(
    spark: SparkSession, docs: list[Doc], add_conflicting_columns: bool = True
) -> DataFrame:
    """Create a three-partition DataFrame, by default with extra columns to test name collisions."""
    table = pa.Table.from_pylist([doc._asdict() for doc in docs], SCHEMA)
    extra_columns = (
        [f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS]
        if add_conflicting_columns
        else []
    )
    return spark.createDataFrame(table).repartition(3).selectExpr("*", *extra_columns)


def to_multiset(rows) -> Counter:
    """Convert rows to a multiset of tuples for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))
