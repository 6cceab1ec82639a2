"""Strict number and timestamp parsers that return null for malformed input instead of failing.

Spark's casts alone are too lenient. They accept ``NaN``, ``1d`` and ``0x1p3`` as doubles, and a
``NaN`` result would then compare as meeting every target.
"""

from cartilha.functions.sql import literal

INTEGER = r"[+-]?\d++"
DECIMAL = r"[+-]?(?:\d++{point}?\d*+|{point}\d++)(?:[eE][+-]?\d++)?"
ISO_OFFSET = r"Z|[+-]\d\d(?::?\d\d)?"
ISO_CANONICAL = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d++)?"
# Any calendar, week or ordinal date and time of day, with or without separators. Capture groups:
# year; month, day; week, weekday; day of the year; hour, minute, second, fraction; offset.
ISO_ANY = (
    r"(\d{4})-?(?:(\d\d)-?(\d\d)|W(\d\d)-?([1-7])|(\d{3}))"
    rf"T(\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d++))?)?)?({ISO_OFFSET})?"
)
MICROS_PER_DAY = 86_400_000_000


def _matches_pattern(text: str, pattern: str, padded: bool = False) -> str:
    padding = r"\s*+" if padded else ""
    anchored_pattern = rf"\A{padding}(?:{pattern}){padding}\z"
    return f"{text} RLIKE {literal(anchored_pattern)}"


def to_integer(text: str, padded: bool = True) -> str:
    """Parse optionally signed ASCII digits as BIGINT; ``padded`` allows surrounding whitespace."""
    return f"CASE WHEN {_matches_pattern(text, INTEGER, padded)} THEN try_cast({text} AS BIGINT) END"


def is_decimal(text: str, padded: bool = True, decimal_comma: bool = False) -> str:
    """Check for decimal or scientific notation; ``decimal_comma`` also allows ``71,9``."""
    return _matches_pattern(
        text, DECIMAL.format(point="[.,]" if decimal_comma else r"\."), padded
    )


def to_double(text: str, padded: bool = True, decimal_comma: bool = False) -> str:
    """Parse a finite double in the notation that :func:`is_decimal` accepts."""
    normalised = f"replace({text}, ',', '.')" if decimal_comma else text
    # Modulo infinity leaves a finite number unchanged and turns an overflow into NaN.
    finite = f"nanvl(try_cast({normalised} AS DOUBLE) % double('inf'), NULL)"
    return f"CASE WHEN {is_decimal(text, padded, decimal_comma)} THEN {finite} END"


def _normalise_iso_timestamp(text: str) -> str:
    """Convert any ISO-8601 timestamp to a format Spark can cast; invalid dates cast to null."""
    groups = " ".join(f"${group}" for group in range(1, 12))
    parts = f"split(regexp_replace({text}, {literal(ISO_ANY)}, '{groups}'), ' ')"
    jan_4 = "make_date(int(p[0]), 1, 4)"
    week_date = f"({jan_4} + (7 * int(p[3]) + int(p[4]) - 8 - weekday({jan_4})))"
    ordinal_date = f"({jan_4} + (int(p[5]) - 4))"
    date = (
        "CASE WHEN p[1] != '' THEN concat_ws('-', p[0], p[1], p[2])"
        f" WHEN p[3] != '' THEN if(weekofyear({week_date}) = int(p[3]), string({week_date}), NULL)"
        f" WHEN year({ordinal_date}) = int(p[0]) THEN string({ordinal_date}) END"
    )
    time = "p[6], ':', rpad(p[7], 2, '0'), ':', rpad(p[8], 2, '0'), '.', rpad(p[9], 6, '0')"
    offset = "if(p[10] = '', 'Z', p[10])"
    return f"transform(array({parts}), p -> concat({date}, 'T', {time}, {offset}))[0]"


def to_timestamp(text: str) -> str:
    """Parse an ISO-8601 timestamp. No offset means UTC, regardless of the session time zone."""
    expr_by_pattern = {
        f"{ISO_CANONICAL}(?:{ISO_OFFSET})": text,
        ISO_CANONICAL: f"concat({text}, 'Z')",
        ISO_ANY: _normalise_iso_timestamp(text),
    }
    cases = " ".join(
        f"WHEN {_matches_pattern(text, pattern)} THEN {expr}"
        for pattern, expr in expr_by_pattern.items()
    )
    return f"try_cast(CASE {cases} END AS TIMESTAMP)"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros = f"unix_micros({timestamp})"
    midnight = f"{micros} - pmod({micros}, {MICROS_PER_DAY})"
    return f"date_from_unix_date(int(({midnight}) div {MICROS_PER_DAY}))"
