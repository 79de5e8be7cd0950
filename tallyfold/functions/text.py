"""String expressions for line endings, CSV parsing and code normalization."""

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    split,
    substr,
    translate,
    trim,
    upper,
    when,
)

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Matches one RFC 4180 field. Possessive quantifiers give linear time and avoid stack overflows.
_CSV_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def unix_newlines(text: Column) -> Column:
    """Replace every CRLF, and then every remaining CR, with LF."""
    line_feed = lit("\n")
    return replace(replace(text, lit("\r\n"), line_feed), lit("\r"), line_feed)


def strip_byte_order_mark(text: Column) -> Column:
    return when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def fully_matches(text: Column, pattern: str) -> Column:
    """Test whether the pattern matches the whole string. ``$`` would allow a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def plain_fields(line: Column) -> Column:
    """Split a line on every comma, treating quotes as literal characters."""
    return split(line, ",")


def csv_fields(line: Column) -> Column:
    """Split a line into RFC 4180 fields, keeping their quotes. Malformed quoting returns null."""
    return when(~line.contains('"'), plain_fields(line)).when(
        fully_matches(line, f"{_CSV_FIELD}(?:,{_CSV_FIELD})*+"),
        regexp_extract_all(concat(line, lit(",")), lit(f"({_CSV_FIELD}),"), 1),
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a ``csv_fields`` element and unescape doubled quotes."""
    content = substr(field, lit(2), length(field) - 2)
    unescaped = replace(content, lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)


def to_delimited_line(values: Iterable[Column], null_value: str = "None") -> Column:
    """Join values with commas, unquoted. Nulls become ``null_value`` to keep fields aligned."""
    return concat_ws(
        ",", *[coalesce(v.cast("string"), lit(null_value)) for v in values]
    )


def normalize_code(text: Column) -> Column:
    """Trim spaces, uppercase ASCII letters and convert empty strings to null.

    Non-ASCII letters keep their case, since uppercasing them can make distinct names collide.
    """
    trimmed = trim(text)
    is_ascii = octet_length(text) == length(text)
    return (
        when(trimmed == "", None)
        .when(is_ascii, upper(trimmed))
        .otherwise(translate(trimmed, ascii_lowercase, ascii_uppercase))
    )
