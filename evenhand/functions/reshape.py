"""Helpers for reshaping expressions into columns, rows or arrays."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column
from pyspark.sql.functions import array, explode, inline, lit, struct


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key."""
    return [column.alias(name) for name, column in columns.items()]


def prevent_filter_pushdown(column: Column) -> Column:
    """Wrap an expensive expression so downstream filters do not re-evaluate it.

    The optimizer inlines a projection's expressions into filters pushed down through it, but it
    does not inline the output of a generator.
    """
    return explode(array(column))


def sum_arrays(column: Column) -> Column:
    """Sum equal-length arrays element-wise across rows, as doubles subject to rounding error."""
    return vector_to_array(Summarizer.sum(array_to_vector(column)))


def unpivot_entries(key_col: str, rows: Mapping[str, Mapping[str, Column]]) -> Column:
    """Generate one row per entry, with its key in ``key_col`` followed by its named expressions."""
    structs = [
        struct(lit(key).alias(key_col), *alias_columns(row))
        for key, row in rows.items()
    ]
    return inline(array(*structs))
