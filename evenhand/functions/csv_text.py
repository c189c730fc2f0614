"""The CSV dialect of uploads and reports: commas, doubled quotes, padding and ``NA`` for null."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    split,
    transform,
    trim,
    when,
)

NULL_TEXT = "NA"

# Matches unquoted and quoted segments up to the next comma outside quotes.
_FIELD_PATTERN = r'[^",]*+(?:"[^"]*+"[^",]*+)*+'
# A line needs no cleaning if it contains none of these after being wrapped in commas.
_NEEDS_CLEANING_MARKERS = ('"', "\t", ", ", " ,", ",,", f",{NULL_TEXT},")


def _trim(text: Column) -> Column:
    # Trimming a set of characters is several times slower than trimming spaces, and rarely needed.
    return when(text.contains("\t"), btrim(text, lit(" \t"))).otherwise(trim(text))


def _null_if_missing(text: Column) -> Column:
    return when((text != "") & (text != NULL_TEXT), text)


def is_blank(line: Column) -> Column:
    """Check whether the line is empty or contains only whitespace."""
    return ~line.rlike(r"\S")


def has_unclosed_quote(line: Column) -> Column:
    """Check whether the line has an unclosed quote."""
    return (octet_length(line) - octet_length(replace(line, lit('"')))) % 2 == 1


def has_field_count(line: Column, count: int) -> Column:
    """Check for balanced quotes and exactly ``count`` fields, without extracting them."""
    return line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{count - 1}}}\z")


def clean_text(text: Column) -> Column:
    """Trim spaces and tabs, returning null if the result is empty or ``NA``."""
    return _null_if_missing(_trim(text))


def _unquote(field: Column) -> Column:
    inner = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"') & field.endswith('"'), _trim(inner)).otherwise(
        field
    )


def is_tidy(line: Column) -> Column:
    """Check that the line has no quoted, padded or missing fields."""
    wrapped = concat(lit(","), line, lit(","))
    return ~reduce(or_, map(wrapped.contains, _NEEDS_CLEANING_MARKERS))


def split_fields(line: Column) -> Column:
    """Split the line into unquoted, cleaned fields; null if it has an unclosed quote.

    ``from_csv`` would accept an unclosed quote and needs the number of fields in advance.
    """
    plain = transform(split(line, ","), _trim)
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"))
    unquoted = transform(transform(raw_fields, _trim), _unquote)
    fields = when(~line.contains('"'), plain).when(~has_unclosed_quote(line), unquoted)
    # Higher-order functions are interpreted per element, so clean lines take a fast path.
    return when(is_tidy(line), split(line, ",")).otherwise(
        transform(fields, _null_if_missing)
    )
