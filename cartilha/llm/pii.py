"""Detect personal data (PII) with validated regex patterns and a trained sequence tagger.

Four PII kinds have strict patterns. A conditional random field (CRF) labels the tokens of each line
using shape and context features, and adds what the patterns miss: mistyped card numbers,
credentials, and any other kinds in its training data. Span offsets are in code points, with an
exclusive end.
"""

import re
from bisect import bisect_left
from collections.abc import Callable, Iterable
from itertools import accumulate
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, xxhash64

from cartilha.functions.sql import literal
from cartilha.llm.arrays import (
    GOLDEN_RATIO_64,
    read_leading_bytes,
    is_run_start,
    shift_values,
    find_true_runs,
)
from cartilha.llm.crf import Crf, fit_crf
from cartilha.llm.frames import sample_distinct_keys
from cartilha.llm.tasks import Columns, map_texts
from cartilha.llm.texts import LINE_FEED, Texts, build_byte_class_table, decode_texts

MAX_EXAMPLES = 3000
SAMPLED_DOCUMENTS = 10_000
SPANS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"
)
_FEATURE_BITS = 18
_EXCERPT_CHARS = 160
# Viterbi runs one step per token of the longest line, so large batches amortise the cost.
_SLICE_BYTES = 2 * 1024 * 1024


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    by_pattern: bool


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character in digits]


def _is_ip_address(text: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in text.split("."))


def _is_card_number(text: str) -> bool:
    number = _extract_digits(text)
    luhn = sum(number[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in number[-2::-2]
    )
    return 14 <= len(number) <= 19 and luhn % 10 == 0


class PiiPattern(NamedTuple):
    """A regex whose matches must pass ``check``. Texts with no ``needs`` character are skipped."""

    kind: str
    needs: str
    regex: re.Pattern
    check: Callable[[str], object] = bool


# The first two patterns avoid rescanning a non-matching run, so they stay linear in its length.
PATTERNS = (
    PiiPattern(
        "email",
        "@",
        re.compile(r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
        lambda text: "@" in text,
    ),
    PiiPattern(
        "ip", digits, re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}"), _is_ip_address
    ),
    PiiPattern("card", digits, re.compile(r"[0-9](?:[ -]?[0-9])+"), _is_card_number),
    PiiPattern(
        "phone",
        "+",
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda text: 10 <= len(_extract_digits(text)) <= 15,
    ),
)
# Looser patterns, used only for weak labelling. A capture group, if present, defines the span.
HINT_PATTERNS = (
    PiiPattern("card", digits, re.compile(r"\b[0-9]{4}(?:[ -]?[0-9]{4}){3}\b")),
    PiiPattern(
        "phone",
        digits,
        re.compile(r"(?:\([0-9]{3}\) |\b[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}\b"),
    ),
    PiiPattern(
        "secret",
        "=:",
        re.compile(r"""(?i)(?:password|secret|token|key) ?[=:] ?["']?(\w{8,})"""),
    ),
    PiiPattern("secret", "K", re.compile(r"\bAKIA[0-9A-Z]{16}\b")),
)
PII_KINDS = [pattern.kind for pattern in PATTERNS]


def find_pattern_spans(
    column: pa.Array, patterns: Iterable[PiiPattern] = PATTERNS
) -> list[list[Span]]:
    """Return each text's validated matches, sorted by start offset and then by pattern order."""
    data, offsets = Texts.of(column)
    row_spans: list[list[Span]] = [[] for _ in range(len(column))]
    patterns = list(patterns)
    trigger_bytes = "".join(pattern.needs for pattern in patterns).encode()
    positions = np.flatnonzero(
        build_byte_class_table({trigger_bytes: 1}, other=0).take(data)
    )
    for kind, trigger_chars, regex, is_valid in patterns:
        trigger_positions = positions[
            np.isin(data[positions], list(trigger_chars.encode()))
        ]
        rows = np.unique(np.searchsorted(offsets, trigger_positions, "right") - 1)
        for row, text in zip(rows, decode_texts(column.take(rows)), strict=True):
            matches = (match for match in regex.finditer(text) if is_valid(match[0]))
            row_spans[row] += (
                Span(kind, *match.span(regex.groups), True) for match in matches
            )
    return [sorted(spans, key=lambda span: span.start) for spans in row_spans]


def with_added(spans: list[Span], more: list[Span]) -> list[Span]:
    """Merge sorted ``spans`` with the spans in ``more`` that do not overlap any of them."""
    starts = [span.start for span in spans]
    max_ends = list(accumulate((span.end for span in spans), max, initial=0))
    new_spans = [
        span for span in more if max_ends[bisect_left(starts, span.end)] <= span.start
    ]
    return sorted(spans + new_spans, key=lambda span: span.start)


_LETTERS = ascii_lowercase.encode() + bytes(range(0x80, 0x100))
_SHAPES = build_byte_class_table(
    {_LETTERS: ord("a"), ascii_uppercase.encode(): ord("A"), digits.encode(): ord("0")}
)
_BYTE_CLASS_FLAGS = build_byte_class_table(
    {b"a": 1, b"A": 2, b"0": 4, b"@": 8, b".": 16, b"-": 32}, other=64
)
# Separators delimit tokens. A token must start and end with a core byte, which trims punctuation.
_SEPARATOR, _INNER, _CORE = range(3)
_BYTE_ROLES = build_byte_class_table(
    {b" \t\n\v\f\r=:,;|\"'<>[]{}": _SEPARATOR, b"aA0+()": _CORE}, other=_INNER
)


class TokenizedLines:
    """A batch of texts tokenized line by line, with feature extraction for the tagger."""

    def __init__(self, column: pa.Array):
        self.texts = Texts.of(column)
        self._shapes = _SHAPES.take(self.texts.data)
        roles = _BYTE_ROLES.take(self._shapes)
        starts, ends = find_true_runs(roles == _CORE)
        is_token_start = is_run_start(
            np.cumsum(roles == _SEPARATOR, dtype=np.int32)[starts]
        )
        self.starts = starts[is_token_start]
        self.ends = ends[shift_values(is_token_start, -1, True)]
        line_breaks = np.searchsorted(
            self.starts, np.flatnonzero(self.texts.data == LINE_FEED)
        )
        lengths = np.diff(line_breaks, prepend=0)
        self.lengths = lengths[lengths > 0]

    def features(self) -> np.ndarray:
        """Return hashed features, with one row per template and one column per token."""
        data = self.texts.data
        starts = self.starts
        ends = self.ends
        shape_changes = is_run_start(self._shapes)
        run_ids = np.cumsum(shape_changes, dtype=np.int32)
        runs = self._shapes[shape_changes]
        start_run = run_ids[starts] - 1
        end_run = run_ids[ends - 1]
        shape = read_leading_bytes(runs, start_run, end_run - start_run)
        bounds = np.stack([start_run, end_run], axis=1).ravel()
        flags = np.bitwise_or.reduceat(_BYTE_CLASS_FLAGS.take(runs), bounds)[
            ::2
        ].astype(np.uint64)
        length = ends - starts
        flags_and_length = flags << np.uint64(8) | np.minimum(
            length, 20 + length // 8
        ).astype(np.uint64)
        word = read_leading_bytes(self.texts.lowered().data, starts, length)

        def hash_neighbour(values: np.ndarray, shift: int) -> np.ndarray:
            line_boundaries = np.cumsum(self.lengths) - (
                self.lengths if shift > 0 else 1
            )
            shifted = shift_values(values, shift) * GOLDEN_RATIO_64
            shifted[line_boundaries] = 0
            return shifted

        delimiter = read_leading_bytes(
            data, ends, np.maximum(shift_values(starts, -1) - ends, 0)
        )
        templates = [
            flags,
            flags_and_length,
            shape,
            read_leading_bytes(self._shapes, starts, length),
            word & np.uint64(0xFFFFFF) | flags_and_length << np.uint64(24),
            hash_neighbour(word, 1) + flags,
            hash_neighbour(delimiter, 1) + flags,
            hash_neighbour(shape, 1) + shape,
            hash_neighbour(shape, -1) + shape,
        ]
        salts = np.arange(len(templates), dtype=np.uint64)[:, None] << np.uint64(59)
        hashed = (
            np.stack(templates) * GOLDEN_RATIO_64 >> np.uint64(5) ^ salts
        ) * GOLDEN_RATIO_64
        return (hashed >> np.uint64(64 - _FEATURE_BITS)).view(np.int64)

    def characters_before(self, *byte_offsets: np.ndarray) -> list[np.ndarray]:
        """Convert byte offsets within the batch to code point offsets."""
        continuations = np.flatnonzero(self.texts.data & 0xC0 == 0x80)
        return [
            offsets - np.searchsorted(continuations, offsets)
            for offsets in byte_offsets
        ]


class Tagger(NamedTuple):
    """A BIO tagger. ``labels`` maps label IDs to (kind, is_continuation); 0 is the outside tag."""

    labels: list[tuple[str, bool]]
    crf: Crf

    def spans(self, column: pa.Array) -> list[list[Span]]:
        lines = TokenizedLines(column)
        labels = self.crf.decode(lines.features(), lines.lengths)
        tagged = np.flatnonzero(labels)
        offsets = lines.texts.offsets
        rows = np.searchsorted(offsets, lines.starts[tagged], "right") - 1
        starts, ends, text_starts = lines.characters_before(
            lines.starts[tagged], lines.ends[tagged], offsets[rows]
        )
        adjacent_mask = np.diff(tagged, prepend=-2) == 1
        row_spans: list[list[Span]] = [[] for _ in range(len(column))]
        columns = (
            rows,
            labels[tagged],
            starts - text_starts,
            ends - text_starts,
            adjacent_mask,
        )
        for row, label, start, end, adjacent in zip(
            *(c.tolist() for c in columns), strict=True
        ):
            kind, is_continuation = self.labels[label]
            if (
                is_continuation
                and adjacent
                and row_spans[row]
                and row_spans[row][-1].kind == kind
            ):
                start = row_spans[row].pop().start
            row_spans[row].append(Span(kind, start, end, False))
        return row_spans


def fit_tagger(labelled: DataFrame, max_examples: int = MAX_EXAMPLES) -> Tagger:
    """Train a tagger on short ``text`` rows labelled with ``spans`` (``kind``, ``start``, ``end``).

    Uses at most ``max_examples`` distinct rows, sampled by hash. Null spans are treated as empty,
    and a tagger trained without any spans predicts none.
    """
    examples = labelled.filter("text IS NOT NULL").select("text", "spans").distinct()
    table = examples.orderBy(xxhash64("text", "spans")).limit(max_examples).toArrow()
    lines = TokenizedLines(table["text"].combine_chunks())
    starts, ends, text_starts = lines.characters_before(
        lines.starts, lines.ends, lines.texts.offsets
    )
    label_to_id = {("", False): 0}
    labels = np.zeros(len(starts), np.int64)
    for text_start, spans in zip(text_starts, table["spans"].to_pylist(), strict=False):
        for span in spans or []:
            first_token = np.searchsorted(ends, text_start + span["start"], "right")
            for token in range(
                first_token, np.searchsorted(starts, text_start + span["end"])
            ):
                labels[token] = label_to_id.setdefault(
                    (span["kind"], bool(token > first_token)), len(label_to_id)
                )
    shape = 2**_FEATURE_BITS, len(label_to_id)
    return Tagger(
        list(label_to_id), fit_crf(lines.features(), labels, lines.lengths, shape)
    )


def build_weak_labels(
    docs: DataFrame, n_documents: int = SAMPLED_DOCUMENTS
) -> DataFrame:
    """Build weakly labelled training data from a sample of ``n_documents`` unlabelled documents.

    Takes an excerpt around each document's first digit, ``@`` or ``AKIA``, and the opening words of
    one in eight of the other documents. Excerpts are labelled with the strict and hint patterns.
    """
    sample = docs.join(
        broadcast(sample_distinct_keys(docs, "doc_id", n_documents)), "doc_id", "semi"
    )
    candidates = sample.selectExpr("text", "regexp_instr(text, '[0-9@]|AKIA') AS clue")
    excerpt_expr = (
        f"substr(text, greatest(clue - {_EXCERPT_CHARS // 3}, 1), {_EXCERPT_CHARS})"
    )
    trailing_word_regex = literal(r"(?s)(?<=.{100})\s\S*$")
    excerpts = candidates.filter("clue > 0 OR pmod(xxhash64(text), 8) = 0").selectExpr(
        f"regexp_replace({excerpt_expr}, {trailing_word_regex}, '') AS text"
    )

    def label_batch(batch: pa.RecordBatch) -> Columns:
        strict, loose = (
            find_pattern_spans(batch["text"], patterns)
            for patterns in (PATTERNS, HINT_PATTERNS)
        )
        return {"text": batch["text"], "spans": list(map(with_added, strict, loose))}

    return map_texts(excerpts, label_batch, f"text string, spans {SPANS_SCHEMA}")


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind}>"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def find_personal_data(
    docs: DataFrame, tagger: Tagger, redact: bool = False
) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``, sorted by start offset.

    Keeps all pattern spans, plus any tagger spans that do not overlap them. Null or empty texts
    have no spans. If ``redact`` is set, also returns ``text`` with each span replaced by
    ``<kind>``. Rows are not deduplicated.
    """
    tagger_bc = docs.sparkSession.sparkContext.broadcast(tagger)

    def detect_pii(batch: pa.RecordBatch) -> Columns:
        column = batch["text"]
        spans = list(
            map(with_added, find_pattern_spans(column), tagger_bc.value.spans(column))
        )
        return {
            "spans": spans,
            "text": redact and list(map(_redact_spans, decode_texts(column), spans)),
        }

    texts = docs.selectExpr("doc_id", "make_valid_utf8(string(text)) AS text")
    return map_texts(
        texts,
        detect_pii,
        f"spans {SPANS_SCHEMA}" + ", text string" * redact,
        _SLICE_BYTES,
    )
