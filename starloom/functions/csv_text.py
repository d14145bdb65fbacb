"""Column expressions for parsing the CSV dialect used by the exports.

Fields are comma-delimited. A double-quoted field may contain commas, line breaks and doubled quotes.
Backslash is not an escape character.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    concat,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    when,
)
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

from starloom.functions.dates import (
    ISO_TIMESTAMP_REGEX,
    try_parse_with_pattern,
    try_parse_timestamp,
)

# Field values that are parsed as null, whether quoted or unquoted.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)
INFERRED_TYPES = ("bigint", "double", "string")

# Possessive quantifiers avoid backtracking and stack growth on long input.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|[^",\r\n]*+)'
_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_INTEGER = r"\A *+[+-]?[0-9]++ *+\z"
_DECIMAL = r"(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


@dataclass(frozen=True)
class CsvStyle:
    """CSV parsing options that vary between exports.

    ``decimal_integers`` accepts integers formatted like ``4.0``. ``timestamp_pattern`` is a Spark datetime
    pattern, such as ``dd/MM/yyyy HH:mm:ss``; if unset, timestamps must be in year-first format.
    """

    skip_blank_lines: bool = True
    decimal_integers: bool = False
    timestamp_pattern: str | None = None


def is_blank(record: Column) -> Column:
    """Check whether a record is empty or contains only spaces and tabs."""
    return (record < "!") & record.rlike(r"\A[ \t]*+\z")


def opens_quoted_field(line: Column) -> Column:
    """Check whether the first line of a record ends inside a quoted field."""
    return line.rlike(rf'\A(?:{_FIELD},)*+"{_QUOTED_TEXT}\z')


def continues_quoted_field(line: Column) -> Column:
    """Check whether a line that starts inside a quoted field is well formed and also ends inside one."""
    return line.rlike(rf'\A{_QUOTED_TEXT}(?:",(?:{_FIELD},)*+"{_QUOTED_TEXT})?\z')


def closes_quoted_field(line: Column) -> Column:
    """Check whether a line that starts inside a quoted field is well formed and ends the record."""
    return line.rlike(rf'\A{_QUOTED_TEXT}"(?:,{_FIELD})*+\r?\z')


def split_fields(record: Column) -> Column:
    """Split a record into an array of fields, preserving quotes. Return null if the quoting is malformed."""
    is_simple = ~(record.contains('"') | record.contains("\n") | record.contains("\r"))
    extracted_fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_FIELD}),"), 1
    )
    return when(is_simple, split(record, ",")).when(
        record.rlike(_RECORD), extracted_fields
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes and unescape doubled quotes in a field from ``split_fields``."""
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def parse_field(field: Column) -> Column:
    """Unquote a field from ``split_fields``, or return null if it is a missing-value token."""
    null_tokens = [*MISSING_TOKENS, *(f'"{token}"' for token in MISSING_TOKENS)]
    too_long = octet_length(field) > max(map(len, null_tokens))
    return when(
        too_long | ~array_contains(split(lit(",".join(null_tokens)), ","), field),
        unquote(field),
    )


def type_rank(text: Column) -> Column:
    """Return the ``INFERRED_TYPES`` index of the narrowest type that fits ``text``, ignoring surrounding spaces."""
    return (
        when(text.rlike(_INTEGER) & text.try_cast("bigint").isNotNull(), 0)
        .when(text.rlike(rf"\A *+[+-]?{_DECIMAL} *+\z"), 1)
        .when(text.isNotNull(), 2)
    )


def inferred_type(widest_rank: Column, has_records: Column) -> Column:
    """Return a column's inferred type name. Default to double if all values are null, or string with no records."""
    return lit(list(INFERRED_TYPES))[
        coalesce(widest_rank, when(has_records, 1).otherwise(2))
    ]


def try_parse_as(
    text: Column, data_type: DataType, style: CsvStyle = CsvStyle()
) -> Column:
    """Parse ``text`` as ``data_type``, returning null if it is invalid."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, TimestampNTZType):
        pattern = style.timestamp_pattern
        return (
            try_parse_with_pattern(text, pattern)
            if pattern
            else try_parse_timestamp(text, ISO_TIMESTAMP_REGEX)
        )
    if isinstance(data_type, IntegralType) and style.decimal_integers:
        text = regexp_replace(text, r"(?<=[0-9])\.0*+ *+\z", "")
    if isinstance(data_type, FractionalType):
        # A plain cast would also accept Java literals such as 5d and 0x1p3.
        text = when(
            text.rlike(rf"\A *+[+-]?(?:{_DECIMAL}|(?i:inf|infinity)) *+\z"), text
        )
    return text.try_cast(data_type.simpleString())
