"""Rates stored as numerator and denominator, so legal thresholds are checked without rounding."""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least, try_divide, when

from evenhand.defaults import FOUR_FIFTHS


def _to_decimal(count: Column) -> Column:
    """Cast a count to decimal so multiplying two counts cannot overflow or lose precision."""
    return count.cast("decimal(19,0)")


class Rate(NamedTuple):
    """A rate with numerator ``hits`` and denominator ``total``."""

    hits: Column
    total: Column

    @property
    def value(self) -> Column:
        """The rate as a double; null if the total is 0."""
        return try_divide(self.hits, self.total)

    def over(self, other: Rate) -> Column:
        """Divide this rate by ``other``; null if either is undefined or ``other`` is 0."""
        return try_divide(self.value, other.value)

    def falls_short_of(self, other: Rate, threshold: Fraction = FOUR_FIFTHS) -> Column:
        """Check whether the exact ratio (:meth:`over`) is below ``threshold``; null if undefined."""
        lhs = _to_decimal(self.hits) * _to_decimal(other.total) * threshold.denominator
        rhs = _to_decimal(other.hits) * _to_decimal(self.total) * threshold.numerator
        return when((self.total > 0) & (other.hits > 0), lhs < rhs)


def rate_difference(first: Rate, second: Rate) -> Column:
    """Return the absolute difference between two rates; null if either is undefined."""
    return F.abs(first.value - second.value)


def impact_ratio(first: Rate, second: Rate) -> Column:
    """Divide the lower rate by the higher; null if either is undefined or both are 0."""
    return least(first.over(second), second.over(first))


def adverse_impact(
    first: Rate, second: Rate, threshold: Fraction = FOUR_FIFTHS
) -> Column:
    """Check whether the exact :func:`impact_ratio` is below ``threshold``; null if undefined."""
    return greatest(
        first.falls_short_of(second, threshold), second.falls_short_of(first, threshold)
    )
