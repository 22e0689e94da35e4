"""Parsing and formatting for delimited text stored in a column rather than a file."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substr,
    transform,
    when,
)

# All quantifiers are possessive, which avoids backtracking and stack growth regardless of
# record length.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'


def separator_pattern(separator: str) -> str:
    """Escape a single-character separator for use inside or outside a regex character class."""
    if len(separator) != 1:
        raise ValueError(f"The separator must be one character, not {separator!r}.")
    return rf"\x{{{ord(separator):x}}}"


def _field_pattern(separator: str) -> str:
    """Build a regex for a quoted or unquoted field. A CR is part of the field unless followed by LF."""
    unquoted_pattern = rf"[^{separator_pattern(separator)}\r\n]*+"
    return rf'(?:"{_QUOTED_TEXT}")?+{unquoted_pattern}(?:\r(?!\n){unquoted_pattern})*+'


def csv_records(content: Column) -> Column:
    """Split CSV text into records, dropping the byte order mark, line terminators and empty lines.

    Line breaks inside quoted fields are preserved.
    """
    record_pattern = rf"(?!\r?\n|\z){_field_pattern(',')}(?:,{_field_pattern(',')})*+"
    return regexp_extract_all(content, lit(rf"(?:\A﻿)?+({record_pattern})"), 1)


def ends_within_quotes(
    line: Column, separator: str = ",", starts_in_quotes: bool = False
) -> Column:
    """Return whether a line ends inside a quoted field, so its record continues on the next line.

    The regex skips from quote to quote. A quote only opens a quoted field at the start of that field.
    """
    literal_quote = rf'(?<=[^{separator_pattern(separator)}])"'
    unclosed_quote = rf'(?:[^"]*+(?:{literal_quote}|"{_QUOTED_TEXT}"))*+[^"]*+"'
    if starts_in_quotes:
        return ~line.contains('"') | line.rlike(
            rf'\A{_QUOTED_TEXT}(?:\z|"{unclosed_quote})'
        )
    return line.contains('"') & line.rlike(rf"\A{unclosed_quote}")


def extract_raw_fields(record: Column, separator: str = ",") -> Column:
    """Split a record into raw fields, preserving their quotes.

    ``from_csv`` is not used because it ends a record at U+FFFF and then misparses the next one.
    """
    pattern = f"({_field_pattern(separator)}){separator_pattern(separator)}"
    matches = regexp_extract_all(concat(record, lit(separator)), lit(pattern), 1)
    return when(record.contains('"'), matches).otherwise(
        split_fields(record, separator)
    )


def field_count(record: Column, separator: str = ",") -> Column:
    """Count the fields ``extract_raw_fields`` would return, by removing quoted text before splitting."""
    quoted_pattern = rf'"(?<![^{separator_pattern(separator)}]"){_QUOTED_TEXT}"'
    stripped = when(
        record.contains('"'), regexp_replace(record, quoted_pattern, "")
    ).otherwise(record)
    return size(split_fields(stripped, separator))


def unquoted(field: Column) -> Column:
    """Unquote a field from ``extract_raw_fields``; null if it is empty."""
    quote = lit('"')
    unescaped = replace(substr(field, lit(2), length(field) - 2), lit('""'), quote)
    text = when(field.startswith(quote) & field.endswith(quote), unescaped).otherwise(
        field
    )
    return when(~field.isin("", '""'), text)


def parse_csv_fields(record: Column, separator: str = ",") -> Column:
    """Parse a record into unquoted fields, with null for empty fields."""
    return transform(extract_raw_fields(record, separator), unquoted)


def physical_lines(content: Column) -> Column:
    """Split ``content`` into lines, ignoring quoting. A trailing newline does not add an empty line."""
    return regexp_extract_all(
        content, lit(r"(?!\z)((?:[^\r\n]++|\r(?!\n))*+)(?:\r?\n)?"), 1
    )


def split_fields(line: Column, separator: str = ",") -> Column:
    """Split ``line`` on every separator, ignoring quoting."""
    # Java's split has a fast path for a single or escaped character, which avoids compiling a regex per row.
    return split(line, re.escape(separator))


def join_fields(fields: Column, separator: str) -> Column:
    """Join an array into a record, quoting only fields that contain the separator, a quote, CR or LF."""
    needs_quotes = rf'[{separator_pattern(separator)}"\r\n]'
    quote = lit('"')
    escaped_quote = lit('""')
    empty = lit("")

    def format_field(field: Column) -> Column:
        quoted = concat(quote, replace(field, quote, escaped_quote), quote)
        return when(field.rlike(needs_quotes), quoted).otherwise(coalesce(field, empty))

    return concat_ws(separator, transform(fields, format_field))
