"""Column expressions for splitting and parsing CSV records when the column count is not known in advance."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    left,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

from recordlake.functions.dates import parse_calendar_date
from recordlake.functions.numbers import DECIMAL, INTEGER

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_QUOTED = rf'"{_QUOTED_CONTENT}"'
_FIELD_AND_COMMA = rf"((?:{_QUOTED})?+[^,]*+),"
_CLOSED_FIELD = rf'(?:{_QUOTED}|(?!"))[^,\n]*+'

# Accepted format for each numeric type.
_NUMERIC_PATTERNS = {"bigint": INTEGER, "int": INTEGER, "double": DECIMAL}


def split_fields(line: Column) -> Column:
    """Split a record into unquoted, untrimmed fields. Quoted fields may contain commas, newlines and doubled quotes.

    Text after a closing quote is part of the field. A field with an unclosed quote is left unchanged.
    """
    fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_AND_COMMA), 1)
    return when(line.contains('"'), transform(fields, _unquote)).otherwise(
        split(line, ",", -1)
    )


def ends_in_quotes(line: Column) -> Column:
    """Check whether the line ends inside a quoted field. Only a quote at the start of a field opens one."""
    return line.contains('"') & line.rlike(
        rf'\A(?:{_CLOSED_FIELD},)*+"{_QUOTED_CONTENT}\z'
    )


def stays_in_quotes(line: Column) -> Column:
    """:func:`ends_in_quotes` for a line that begins inside a quoted field."""
    return ~line.contains('"') | ends_in_quotes(concat(lit('"'), line))


def closes_before_text(line: Column) -> Column:
    """For a line that starts inside a quoted field, check whether that field has text after its closing quote."""
    return line.contains('"') & line.rlike(rf'\A{_QUOTED_CONTENT}"(?!,|\r?\z)')


def remove_unclosed_quote(line: Column) -> Column:
    """Remove the unclosed quote from a line for which :func:`ends_in_quotes` is true."""
    return regexp_replace(line, rf'\A((?:{_CLOSED_FIELD},)*+)"', "$1")


def first_record(file_prefix: Column) -> Column:
    """Extract the first record from a file's leading text, or null if no line feed terminates it within that text."""
    record = regexp_extract(
        file_prefix, rf"\A(?:\r?\n)*+((?:{_CLOSED_FIELD},)*+{_CLOSED_FIELD})\n", 1
    )
    return nullif(strip_carriage_return(record), lit(""))


def strip_carriage_return(record: Column) -> Column:
    """Remove the trailing carriage return left by a CRLF line ending."""
    return when(record.endswith("\r"), left(record, length(record) - 1)).otherwise(
        record
    )


def field_at(fields: Column, index: int) -> Column:
    """Return the field at ``index``, or null if it is empty or missing."""
    return nullif(get(fields, index), lit(""))


def parse_field(text: Column, data_type: str) -> Column:
    """Parse a field strictly as ``data_type``, or return null. A plain cast would accept ``7d`` or ``2025-3``."""
    if data_type == "string":
        return text
    if data_type == "date":
        return parse_calendar_date(text)
    return when(text.rlike(_NUMERIC_PATTERNS[data_type]), text.try_cast(data_type))


def _unquote(field: Column) -> Column:
    content, suffix = (
        regexp_extract(field, rf'(?s)\A"({_QUOTED_CONTENT})"(.*)', group)
        for group in (1, 2)
    )
    unquoted = concat(replace(content, lit('""'), lit('"')), suffix)
    return when(
        field.startswith('"') & field.rlike(rf"\A{_QUOTED}"), unquoted
    ).otherwise(field)
