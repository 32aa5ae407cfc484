"""Expressions that parse CSV text into fields and typed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

# Field values that are treated as missing.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "NULL",
    "null",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long lines.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_NUMBER_PATTERN = r"\A[+-]?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?\z"


def split_fields(line: Column) -> Column:
    """Split an RFC 4180 line into unquoted fields, or return null if its quoting is malformed.

    ``from_csv`` is unsuitable here: it silently repairs malformed quoting and needs the field count in advance.
    """

    def unquote(field: Column) -> Column:
        unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(field.startswith('"'), unescaped).otherwise(field)

    raw_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    fast_path = when(~line.contains('"'), split(line, ","))
    return fast_path.when(line.rlike(_LINE_PATTERN), transform(raw_fields, unquote))


def null_if_missing(field: Column) -> Column:
    """Replace missing-value tokens with null."""
    return when(~field.isin(*MISSING_TOKENS), field)


def parse_strict(text: Column, data_type: str) -> Column:
    """Cast ``text`` to ``data_type``, or return null if invalid. Rejects whitespace-padded and overflowing numbers."""
    value = text.try_cast(data_type)
    if data_type == "bigint":
        return when(text.rlike(_INTEGER_PATTERN), value)
    if data_type == "double":
        return when(text.rlike(_NUMBER_PATTERN) & (F.abs(value) < float("inf")), value)
    return value
