"""Parse and encode raw values as numbers, categories and classes. Nulls always propagate."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, lit, nullif, when

from evenhand.defaults import THRESHOLD

# Stricter than a cast, which also accepts 'NaN', 'Infinity', '1d' and hexadecimal.
_DECIMAL_PATTERN = r"\A[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\z"


def encode_binary(column: Column, positive_value: str) -> Column:
    """Encode an exact match of ``positive_value`` as 1 and any other value as 0."""
    return (column == positive_value).cast("int")


def restrict_to_levels(column: Column, levels: Sequence[str]) -> Column:
    """Replace values that are not in ``levels`` with null."""
    return when(column.isin(*levels), column)


def encode_ordinal(column: Column, levels: Sequence[str]) -> Column:
    """Return the value's 1-based index in ``levels``, or null if it is not found."""
    return nullif(array_position(lit(list(levels)), column), lit(0)).cast("int")


def is_decimal(text: Column) -> Column:
    """Check whether the text is a decimal number with an optional sign and exponent."""
    return text.rlike(_DECIMAL_PATTERN)


def _as_double(text: Column) -> Column:
    return when(is_decimal(text), text).try_cast("double")


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a double; null on invalid input or overflow."""
    number = _as_double(text)
    return when(F.abs(number) < math.inf, number)


def parse_whole(text: Column) -> Column:
    """Parse an integer string as an exact bigint; null on invalid input or 64-bit overflow."""
    return when(text.rlike(r"\A[+-]?+\d++\z"), text).try_cast("bigint")


def cast_integer(column: Column) -> Column:
    """Truncate a number or numeric string toward zero; null on invalid input or 32-bit overflow."""
    return _as_double(column.cast("string")).try_cast("int")


def predicted_class(probability: Column, threshold: float = THRESHOLD) -> Column:
    """Return 1 if the probability is at or above the threshold and 0 if it is below."""
    return (probability >= threshold).cast("int")
