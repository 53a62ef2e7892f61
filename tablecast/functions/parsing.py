"""Strict parsing of strings into typed values.

Spark's casts are lenient: they trim whitespace and accept ``2024-6-1`` as a date. Input data must
match the agreed format exactly, so every conversion here validates the format before casting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    when,
)

_INTEGER = r"-?[0-9]++"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TYPE_PATTERNS = {
    "int": _INTEGER,
    "bigint": _INTEGER,
    "double": _INTEGER + r"(?:\.[0-9]++)?",
    "date": _DATE,
    "timestamp_ntz": _DATE + r" [0-2][0-9]:[0-5][0-9]:[0-5][0-9]",
}

# Possessive quantifiers never backtrack, so long fields match in linear time with no stack growth.
_QUOTED = r'(?:[^"]++|"")*+'
# An unquoted field may contain paired quotes as literal text.
_UNQUOTED = r'(?:[^",]++(?:"[^",]*+"[^",]*+)*+)?+'
_CSV_LINE = rf'\A(?:(?:"{_QUOTED}"|{_UNQUOTED}),)++\z'
_CSV_FIELD = rf'\G(?:"(?=[^"]*+",))?+((?<=")[^"]*+|"{_QUOTED}|{_UNQUOTED})"?,'


def matches_type_format(text: Column, type_name: str) -> Column:
    """Check whether ``text`` fully matches the type's format, without checking its range."""
    return text.rlike(rf"\A{TYPE_PATTERNS[type_name]}\z")


def parse_as(text: Column, type_name: str) -> Column:
    """Cast ``text`` to the given type, returning null if malformed, invalid or out of range."""
    if type_name == "string":
        return text
    return when(matches_type_format(text, type_name), text.try_cast(type_name))


def parse_csv_fields(line: Column) -> Column:
    """Split a CSV line into fields and strip enclosing quotes. Return null on malformed quoting.

    A field containing escaped quotes keeps its opening quote as a marker for :func:`csv_value`.
    """
    terminated = concat(line, lit(","))
    return when(~line.contains('"'), split(line, ",")).when(
        terminated.rlike(_CSV_LINE), regexp_extract_all(terminated, lit(_CSV_FIELD), 1)
    )


def csv_value(field: Column) -> Column:
    """Unescape quotes in a field from :func:`parse_csv_fields`, returning null if it is empty."""
    unescaped = replace(substr(field, lit(2)), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).when(field != "", field)
