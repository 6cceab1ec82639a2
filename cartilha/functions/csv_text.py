"""SQL expressions to decode, validate and split a raw line of a delimited file."""

import codecs
import re
from collections.abc import Iterable
from dataclasses import dataclass

from cartilha.functions.sql import identifier, literal

DELIMITERS = (",", ";", "|", "\t")
# Contents of a quoted field: any characters, with quotes escaped by doubling.
_INSIDE_QUOTES = '(?:[^"]++|"")*+'


def strip_carriage_return(line: str) -> str:
    """Strip the trailing carriage return that some tools add from the line's bytes."""
    return (
        f"if(endswith({line}, X'0D'), substring({line}, 1, length({line}) - 1), {line})"
    )


def strip_byte_order_mark(line: str) -> str:
    """Strip a leading UTF-8 byte order mark from the line's bytes."""
    return f"if(startswith({line}, X'EFBBBF'), substring({line}, 4), {line})"


def has_content(line: str) -> str:
    """Check whether the line is non-empty, ignoring its line ending."""
    return f"(length({line}) > 0 AND {line} != X'0D')"


@dataclass(frozen=True)
class Dialect:
    """A CSV file's charset (UTF-8 or ISO-8859-1, under any alias) and delimiter."""

    charset: str = "UTF-8"
    delimiter: str = ","

    def __post_init__(self) -> None:
        if codecs.lookup(self.charset).name not in ("utf-8", "iso8859-1"):
            raise ValueError(
                f"charset must be UTF-8 or ISO-8859-1, not {self.charset!r}"
            )
        if self.delimiter not in DELIMITERS:
            raise ValueError(
                f"delimiter must be one of {DELIMITERS}, not {self.delimiter!r}"
            )

    @property
    def _is_utf8(self) -> bool:
        return codecs.lookup(self.charset).name == "utf-8"

    def decodes(self, line: str) -> str:
        """Check whether the bytes are valid in the charset. Every byte is valid ISO-8859-1."""
        return f"is_valid_utf8(string({line}))" if self._is_utf8 else "true"

    def decode(self, line: str) -> str:
        """Decode the bytes to text, replacing invalid sequences with U+FFFD."""
        if self._is_utf8:
            return f"make_valid_utf8(string({line}))"
        return f"decode({line}, 'ISO-8859-1')"

    def outline(self, text: str) -> str:
        """Mask quoted fields so that every remaining delimiter is a field separator."""
        quoted_pattern = literal(
            f'(?<![^{re.escape(self.delimiter)}])"{_INSIDE_QUOTES}"'
        )
        return f"""if(contains({text}, '"'), regexp_replace({text}, {quoted_pattern}, 'x'), {text})"""

    def has_open_quote(self, masked_line: str) -> str:
        """Check whether a line masked by :meth:`outline` has an unterminated quoted field."""
        opening_quote = literal(self.delimiter + '"')
        return f"""(startswith({masked_line}, '"') OR contains({masked_line}, {opening_quote}))"""

    def field_count(self, masked_line: str) -> str:
        """Count the fields in a line masked by :meth:`outline`, including empty ones."""
        without_delimiters = f"replace({masked_line}, {literal(self.delimiter)})"
        return f"(octet_length({masked_line}) - octet_length({without_delimiters}) + 1)"

    def shape(self, text: str) -> str:
        """Replace the line's numbers and words with placeholders, as in ``0;0.0;x;;"x;x"``.

        Quotes, delimiters and field types are preserved, but most lines reduce to the same shape.
        """
        word_pattern = literal(
            rf'\p{{Alpha}}\p{{Alpha}}[^{re.escape(self.delimiter)}"]*'
        )
        # Only runs of more than 18 digits can overflow an integer, so only those are preserved.
        digit_pattern = literal(r"\d(?:\d{0,17}+(?!\d)|(?<=(\d))(\d+))")
        return f"regexp_replace(regexp_replace({text}, {word_pattern}, 'x'), {digit_pattern}, '0$1$2')"

    def fields(self, text: str) -> str:
        """Split the line into a variable-length array of unquoted fields."""
        sep_pattern = re.escape(self.delimiter)
        field_pattern = literal(
            f'((?:"{_INSIDE_QUOTES}")?+[^{sep_pattern}]*+){sep_pattern}'
        )
        raw_fields = f"regexp_extract_all(concat({text}, {literal(self.delimiter)}), {field_pattern}, 1)"
        quoted_pattern = literal(f'^"({_INSIDE_QUOTES})"')
        unescaped = f"""replace(regexp_extract(f, {quoted_pattern}), '""', '"')"""
        unquoted = f"concat({unescaped}, regexp_replace(f, {quoted_pattern}, ''))"
        parsed_fields = (
            f"""transform({raw_fields}, f -> if(startswith(f, '"'), {unquoted}, f))"""
        )
        return f"""if(contains({text}, '"'), {parsed_fields}, split({text}, {literal(sep_pattern)}))"""

    def text_struct(self, text: str, names: Iterable[str]) -> str:
        """Parse the leading :meth:`fields` into a struct, with null for empty or missing fields.

        ``from_csv`` is faster than splitting, but it misparses a stray quote, as in ``"a"b``, and
        treats U+FFFF as the end of the line. Those rare lines have their fields requoted first.
        """
        sep_pattern = re.escape(self.delimiter)
        delimiter = literal(self.delimiter)
        well_formed_pattern = literal(
            rf'\A(?:(?:"{_INSIDE_QUOTES}"|[^"\uFFFF{sep_pattern}]*+)(?:{sep_pattern}|\z))*+\z'
        )
        has_special_chars = f"""(contains({text}, '"') OR contains({text}, '\uffff'))"""
        quoted = f"""transform({self.fields(text)}, f -> concat('"', replace(f, '"', '""'), '"'))"""
        requoted = f"array_join({quoted}, {delimiter})"
        line = f"if({has_special_chars} AND {text} NOT RLIKE {well_formed_pattern}, {requoted}, {text})"
        schema = literal(", ".join(f"{identifier(name)} STRING" for name in names))
        # Lines never contain a line feed, so a quote can only be escaped by another quote.
        escape_options = """'escape', '"', 'charToEscapeQuoteEscaping', '\\n'"""
        return f"from_csv({line}, {schema}, map('sep', {delimiter}, {escape_options}, 'emptyValue', ''))"
