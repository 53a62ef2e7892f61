"""Splitting, extracting and recoding text. Nothing is trimmed or case-folded."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    create_map,
    get,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    substring_index,
    try_element_at,
)


def split_part(text: Column, separator: str, index: int) -> Column:
    """Return the part at zero-based ``index``, or an empty string if it is out of range."""
    if len(separator) != 1 or index < 0:
        return F.split_part(text, lit(separator), lit(index + 1))
    # Unlike F.split_part, this avoids compiling a regex for every row.
    padded = concat(text, lit(separator * index))
    return substring_index(leading_parts(padded, separator, index + 1), separator, -1)


def leading_parts(text: Column, separator: str, count: int) -> Column:
    """Return the first ``count`` parts, still joined by the separator."""
    return substring_index(text, separator, count)


def token_count(text: Column) -> Column:
    """Count tokens delimited by single spaces, including empty tokens."""
    return octet_length(text) - octet_length(replace(text, lit(" "))) + 1


def extract_first_group(text: Column, pattern: str) -> Column:
    """Extract capture group 1 of the first match. It may be empty; null means no match."""
    return get(regexp_extract_all(text, lit(pattern), 1), 0)


def recode(value: Column, replacements: Mapping[str, str]) -> Column:
    """Map values using ``replacements``, leaving unmapped values and nulls unchanged."""
    mapping = create_map(*[lit(item) for pair in replacements.items() for item in pair])
    return coalesce(try_element_at(mapping, value), value)
