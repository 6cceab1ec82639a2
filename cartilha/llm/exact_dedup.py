"""Exact deduplication in stages: compare length, then prefix, then full text.

Texts are duplicates if they match after ASCII lowercasing. The first scan stores each document's
length and prefix hash. Documents with a unique length are ruled out, then those with a unique
prefix, and a second scan hashes the full text of the remaining candidates only.
All steps use the DataFrame API.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame

from cartilha.functions.sql import identifier, named
from cartilha.llm.frames import (
    wrap_in_struct,
    ensure_parallelism,
    deduplicate_by_key,
    flag_candidates,
    stored,
    with_group_totals,
)

PREFIX_CHARS = 128


def normalise_case(text_expr: str) -> str:
    """Return a SQL expression that lowercases ASCII letters and treats null as an empty string."""
    text_expr = f"coalesce({text_expr}, '')"
    translate_expr = f"translate({text_expr}, '{ascii_uppercase}', '{ascii_lowercase}')"
    return f"if(octet_length({text_expr}) = char_length({text_expr}), lower({text_expr}), {translate_expr})"


def _find_duplicate_keys(keys: DataFrame, key: str) -> DataFrame:
    return keys.groupBy(key).count().filter("count > 1")


def _with_candidate_digests(docs: DataFrame, prefix_chars: int) -> DataFrame:
    """Wrap rows in a struct, flag duplicate candidates as ``suspect`` and add their ``digest``."""
    length_expr = "coalesce(octet_length(row.text), 0)"
    prefix_hash_expr = (
        f"xxhash64({length_expr}, {normalise_case(f'left(row.text, {prefix_chars})')})"
    )
    keyed = wrap_in_struct(docs).select(
        "row", *named(length=length_expr, opening=prefix_hash_expr)
    )
    keys = stored(keyed.drop("row"), "openings")
    length_candidates = flag_candidates(
        keys, _find_duplicate_keys(keys, "length"), "length"
    ).filter("suspect")
    flagged = flag_candidates(
        keyed, _find_duplicate_keys(length_candidates, "opening"), "opening"
    )
    digest_expr = f"if(suspect, unhex(sha2({normalise_case('row.text')}, 256)), NULL)"
    return flagged.select("row", "suspect", *named(digest=digest_expr))


def group_exact_duplicates(
    docs: DataFrame, carry: Sequence[str] = (), prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the ``carry`` columns per row.

    Each duplicate group keeps its largest id, or a null id if it has no other. Null and empty
    texts form one group. Identical rows are counted separately and get the same ``kept`` value.
    Text is not shuffled.
    """
    struct_fields = ", ".join(
        f"row.{identifier(column)}" for column in ["doc_id", *carry]
    )
    hashed = _with_candidate_digests(ensure_parallelism(docs), prefix_chars)
    rows = stored(
        hashed.selectExpr(f"struct({struct_fields}) AS row", "digest"), "digests"
    )
    unique_rows = rows.filter("digest IS NULL").select(
        "*", *named(keep_id="row.doc_id", group_size="1L")
    )
    grouped = with_group_totals(
        rows.filter("digest IS NOT NULL"),
        "digest",
        spread_by="row.doc_id",
        keep_id=("max", "row.doc_id"),
        group_size=("sum", "1"),
    )
    return unique_rows.unionByName(grouped).selectExpr(
        "row.doc_id",
        "keep_id",
        "group_size",
        "row.doc_id <=> keep_id AS kept",
        *(f"row.{identifier(column)}" for column in carry),
    )


def drop_exact_duplicates(
    docs: DataFrame, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Keep exactly one full row per ``group_exact_duplicates`` group, even if rows are identical.

    Only texts from candidate groups are shuffled, one per group per task.
    """
    rows = _with_candidate_digests(docs, prefix_chars)
    deduplicated = deduplicate_by_key(
        rows.filter("suspect"), "digest", "row.doc_id DESC NULLS LAST"
    )
    return rows.filter("NOT suspect").unionByName(deduplicated).select("row.*")
