"""Pure Python reference parsers for landing files and messages, used to verify the library."""

import csv
import json
import math
import re
from datetime import datetime, timezone

from cartilha.sources.layouts import Layout

NUMBER_PATTERN = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", re.ASCII)


def typed(text: str | None, kind: str):
    if not text or kind == "string":
        return text or None
    if not NUMBER_PATTERN.fullmatch(text.strip()):
        return None
    if kind == "double":
        return float(text) if math.isfinite(float(text)) else None
    is_integer = text.strip().lstrip("+-").isdigit() and -(2**63) <= int(text) < 2**63
    return int(text) if is_integer else None


def split_line(line: bytes, source: str) -> list[str] | str:
    """Split a CSV line into fields, or return the rejection reason if it cannot be parsed."""
    charset, delimiter = (
        ("utf-8", ",") if source.startswith("metas_") else ("latin-1", ";")
    )
    try:
        text = line.removesuffix(b"\r").decode(charset)
    except UnicodeDecodeError:
        return "bad_encoding"
    # An unclosed quote consumes the sentinel line, so the reader yields only one row.
    fields, *remaining_rows = csv.reader([text, "next"], delimiter=delimiter)
    return (fields or [""]) if remaining_rows else "open_quote"


def read_source(files: dict[str, bytes], source: str, layout: Layout):
    """Return valid records as (file name, row) and rejected ones as (path, line number, reason)."""
    valid, rejected = [], []
    for path in filter(re.compile(rf"{source}/[^/]*\.csv").fullmatch, files):
        header, *lines = files[path].removeprefix(b"\xef\xbb\xbf").split(b"\n")
        for line_no, line in enumerate(lines, 2):
            if line in (b"", b"\r"):
                continue
            fields = split_line(line, source)
            if isinstance(fields, str):
                rejected.append((path, line_no, fields))
            elif len(fields) != len(split_line(header, source)):
                rejected.append((path, line_no, "field_count"))
            else:
                row = map(typed, fields + [None] * len(layout), layout.values())
                valid.append((path.split("/")[1], dict(zip(layout, row))))
    return valid, rejected


def _reject_json_constant(constant: str):
    raise ValueError(constant)


def _parse_event_value(value, kind: str):
    if value is None:
        return None
    if isinstance(value, (list, dict)):
        raise ValueError(value)
    text = value if isinstance(value, str) else json.dumps(value)
    if kind == "string":
        return text
    if kind == "timestamp" and "T" in text:
        timestamp = datetime.fromisoformat(text)
        return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)
    if kind == "timestamp" or text != text.strip() or typed(text, kind) is None:
        raise ValueError(value)
    return typed(text, kind)


def parse_event(payload: bytes, message_id: str, fields: Layout) -> dict | str:
    """Parse a payload into an event, or return the rejection reason."""
    try:
        body = json.loads(
            payload.decode(), parse_float=str, parse_constant=_reject_json_constant
        )
    except UnicodeDecodeError:
        return "bad_utf8"
    except ValueError:
        return "bad_json"
    if not isinstance(body, dict):
        return "not_object"
    body.setdefault("fonte", "simulador_streaming")
    try:
        event = {
            key: _parse_event_value(body.get(key), kind) for key, kind in fields.items()
        }
    except ValueError:
        return "bad_type"
    return event | {"event_id": event["event_id"] or message_id}
