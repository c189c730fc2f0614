"""Helpers for selecting and tagging columns, filtering rows and unioning DataFrames."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import NumericType


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise a ValueError listing any ``columns`` that are missing from the DataFrame."""
    missing_cols = [name for name in columns if name not in df.columns]
    if missing_cols:
        raise ValueError(f"Missing columns {missing_cols}; the table has {df.columns}.")


def drop_columns(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Drop columns, failing on unknown names so a typo cannot leak an identifier into a model."""
    require_columns(df, columns)
    return df.drop(*columns)


def numeric_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return numeric column names, omitting the keys and encoded categoricals in ``exclude``."""
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    return [name for name in numeric_cols if name not in exclude]


def prepend_tag_columns(df: DataFrame, **tags: object) -> DataFrame:
    """Prepend literal columns, such as a report's dataset or model name."""
    return df.select(*[lit(value).alias(name) for name, value in tags.items()], "*")


def filter_cohort(df: DataFrame, **filters: object) -> DataFrame:
    """Filter to rows where each named column equals the given value or is in the given list."""
    for name, value in filters.items():
        is_sequence = isinstance(value, (list, tuple))
        df = df.filter(
            col(name).isin(*value) if is_sequence else col(name).eqNullSafe(value)
        )
    return df


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
