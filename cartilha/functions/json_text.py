"""Strict JSON validation on top of ``from_json``.

By default, ``from_json`` stops after the first value and ignores trailing content. To detect that,
the text is parsed inside an envelope, as the first of two array elements. The second is a random
sentinel that producers cannot know; it stays in position only if the text is exactly one JSON value.

The parser also rejects valid JSON that is deeply nested or has a very long number or key. Such text
is validated against the grammar token by token, then flattened into a form the parser accepts.
"""

from collections.abc import Iterable, Mapping
from uuid import uuid4

from cartilha.functions.sql import identifier, literal

_SENTINEL_KEY = f"seal_{uuid4().hex}"
_TAG = "="
_STRING_OR_NUMBER = r'"((?:[^"\\]++|\\.)*+)"|(-?\d[\d.eE+-]*+)'
_OBJECT_START = r"\A\s*\{"
_MAX_STRING_LEN_OPTION = f"'maxStringLen', '{2**31 - 1}'"
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',"
    f" 'columnNameOfCorruptRecord', 'corrupt', {_MAX_STRING_LEN_OPTION})"
)
# Payload and key sizes, in bytes, that are guaranteed to stay within the parser's limits.
_SAFE_BYTES, _SAFE_KEY = 1000, 10_000
_STRING = r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_SCALAR = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?|true|false|null"
# The grammar is a pushdown automaton. This maps each state that expects a value (start of input,
# start of an array, after an array comma, after an object colon) to the state after that value.
_STATE_AFTER_VALUE = {"$": ".", "a": "b", "c": "b", "w": "x"}
# Maps state + token to the new top of the stack. Token s is a string and v is any other scalar.
_STATE_TRANSITIONS = {
    state + token: pushed_state + next_state
    for state, next_state in _STATE_AFTER_VALUE.items()
    for token, pushed_state in {"s": "", "v": "", "[": "a", "{": "o"}.items()
} | {
    "a]": "",
    "b]": "",
    "b,": "c",
    "o}": "",
    "os": "k",
    "k:": "w",
    "x}": "",
    "x,": "y",
    "ys": "k",
}


def _extract_members(text: str) -> str:
    """Extract an object's raw keys and values, with nested values emptied and numbers quoted.

    The result is an empty array for any other JSON value, and null for invalid JSON.
    """
    token_pattern = literal(rf"{_STRING}|{_SCALAR}|[\[\]{{}}:,]|(?s:[^ \t\n\r].*+)")
    scalar_pattern, string_pattern = (
        literal(rf"\A(?:{pattern})\z") for pattern in (_SCALAR, _STRING)
    )
    token_type = f"CASE WHEN t RLIKE {string_pattern} THEN 's' WHEN t RLIKE {scalar_pattern} THEN 'v' ELSE upper(t) END"
    transitions = ", ".join(
        literal(part) for entry in _STATE_TRANSITIONS.items() for part in entry
    )
    next_stack = f"try_element_at(map({transitions}), left(at.stack, 1) || {token_type}) || substr(at.stack, 2)"
    value = """if(t IN ('[', '{'), '[]', if(t RLIKE '^[-0-9]', '"' || t || '"', t))"""
    empty_members = "slice(array(struct('' AS key, '' AS value)), 1, 0)"
    member = f"array(struct(at.key AS key, {value} AS value))"
    return f"""aggregate(
        regexp_extract_all({text}, {token_pattern}, 0),
        struct('$' AS stack, '' AS key, {empty_members} AS found),
        (at, t) -> struct(
            {next_stack} AS stack,
            if(at.stack IN ('o.', 'y.'), t, at.key) AS key,
            if(at.stack = 'w.', at.found || {member}, at.found) AS found),
        at -> if(at.stack = '.', at.found, NULL))"""


def normalise_for_parser(text: str) -> str:
    """Flatten the text if the parser rejects it, preserving its validity and top-level fields."""
    safe_members = (
        f"filter({_extract_members(text)}, m -> octet_length(m.key) < {_SAFE_KEY})"
    )
    body = f"array_join(transform({safe_members}, m -> m.key || ':' || m.value), ',')"
    template = f"if({text} RLIKE {literal(_OBJECT_START)}, '{{%s}}', '[%s]')"
    needs_flattening = (
        f"octet_length({text}) > {_SAFE_BYTES} AND json_object_keys({text}) IS NULL"
    )
    return f"if({needs_flattening}, coalesce(replace({template}, '%s', {body}), ''), {text})"


def object_keys(text: str) -> str:
    """Return the top-level keys of a JSON object of any size."""
    keys_json = f"'[' || array_join({_extract_members(text)}.key, ',') || ']'"
    unescaped_keys = (
        f"from_json({keys_json}, 'ARRAY<STRING>', map({_MAX_STRING_LEN_OPTION}))"
    )
    return f"coalesce(json_object_keys({text}), {unescaped_keys})"


def _parse_with_sentinel(text: str, element_type: str, sentinel: str) -> str:
    prefix = literal(f'{{"{_SENTINEL_KEY}":[')
    suffix = literal(f",{sentinel}]}}")
    schema = literal(f"{_SENTINEL_KEY} ARRAY<{element_type}>, corrupt STRING")
    return f"from_json(concat({prefix}, {text}, {suffix}), {schema}, {_STRICT_JSON_OPTIONS})"


def parse_object(text: str, keys: Iterable[str]) -> str:
    """Parse the given top-level keys as strings. Pass the result to :func:`object_fields`."""
    fields = ", ".join(f"{identifier(key)}: STRING" for key in [*keys, _SENTINEL_KEY])
    return _parse_with_sentinel(text, f"STRUCT<{fields}>", f'{{"{_SENTINEL_KEY}":""}}')


def object_fields(parsed: str) -> str:
    """Return the struct of parsed fields, or null unless the text was exactly one JSON object."""
    is_valid = f"{parsed}.corrupt IS NULL AND get({parsed}.{_SENTINEL_KEY}, 1).{_SENTINEL_KEY} IS NOT NULL"
    return f"CASE WHEN {is_valid} THEN get({parsed}.{_SENTINEL_KEY}, 0) END"


def is_json(text: str) -> str:
    """Check whether the text is exactly one JSON value of any type."""
    parsed = _parse_with_sentinel(text, "STRING", f'"{_SENTINEL_KEY}"')
    return f"({parsed}.corrupt IS NULL AND get({parsed}.{_SENTINEL_KEY}, 1) <=> '{_SENTINEL_KEY}')"


def parse_tagged(text: str, parsed_fields: Mapping[str, str]) -> str:
    """Reparse the payload if any value in ``parsed_fields`` is ambiguous; otherwise return null.

    ``from_json`` returns the same text for an array or object as for a string that looks like one,
    and it reformats some numbers. Those rare payloads are parsed again with each string and number
    converted to a tagged string. Pass the result to :func:`is_nested` and :func:`raw_field_text`.
    """
    is_ambiguous = " OR ".join(
        f"""left({value}, 1) IN ('[', '{{', '"') OR contains({value}, '.') OR {value} = '0'"""
        for value in parsed_fields.values()
    )
    tagged = f"""regexp_replace({text}, {literal(_STRING_OR_NUMBER)}, '"{_TAG}$1$2"')"""
    schema = ", ".join(f"{identifier(_TAG + key)} STRING" for key in parsed_fields)
    return f"CASE WHEN {is_ambiguous} THEN from_json({tagged}, {literal(schema)}, map({_MAX_STRING_LEN_OPTION})) END"


def is_nested(tagged: str, key: str) -> str:
    """Check whether the key's value is an array or an object."""
    return f"left({tagged}.{identifier(_TAG + key)}, 1) IN ('[', '{{')"


def raw_field_text(tagged: str, key: str, parsed_value: str) -> str:
    """Return the key's value as text, preserving the payload's original number formatting."""
    value = f"{tagged}.{identifier(_TAG + key)}"
    return f"if(startswith({value}, '{_TAG}'), substring({value}, 2), {parsed_value})"


def has_key(text: str, key: str) -> str:
    """Check whether a JSON object has the top-level key, even if its value is null."""
    return f"array_contains(json_object_keys({text}), {literal(key)})"
