"""Encode raw records and identify incomplete or invalid ones."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, expr, lit

from evenhand.datasets import Dataset
from evenhand.functions.encoding import restrict_to_levels, encode_binary
from evenhand.functions.reshape import unpivot_entries
from evenhand.operators.columns import numeric_columns, require_columns
from evenhand.operators.ordering import with_running_totals


def _prepared_value(dataset: Dataset, name: str) -> Column:
    if name in dataset.binary:
        return encode_binary(col(name), dataset.binary[name])
    if dataset.categories.get(name):
        return restrict_to_levels(col(name), dataset.categories[name])
    return col(name)


def prepare(
    raw_df: DataFrame, dataset: Dataset, keep: Sequence[str] = ("record_id",)
) -> DataFrame:
    """Encode a raw table as ``dataset``, the ``keep`` columns, the predictors and ``outcome``.

    All rows are preserved. Identifier columns are dropped unless listed in ``keep``. If the
    dataset defines its privileged group by a condition, ``protected_group`` is also added.
    """
    require_columns(raw_df, [*keep, *(field.name for field in dataset.fields)])
    prepared_df = raw_df.select(
        lit(dataset.name).alias("dataset"),
        *keep,
        *[_prepared_value(dataset, name).alias(name) for name in dataset.predictors],
        _prepared_value(dataset, dataset.decision).alias("outcome"),
    )
    if dataset.privileged:
        return prepared_df.withColumn(
            dataset.group, expr(dataset.privileged).cast("int")
        )
    return prepared_df


def is_labelled(label: str = "outcome") -> Column:
    """Return whether the outcome is 0 or 1. The result is never null."""
    return col(label).isNotNull() & col(label).isin(0, 1)


def is_complete(predictors: Sequence[str], label: str = "outcome") -> Column:
    """Return whether a record is labelled and has no null predictors. The result is never null."""
    return reduce(
        operator.and_, [col(p).isNotNull() for p in predictors], is_labelled(label)
    )


def count_incomplete_values(raw_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Count the null and invalid values that make records incomplete, per gender and column."""
    checks = {
        name: _prepared_value(dataset, name).isNotNull() for name in dataset.predictors
    }
    outcome = _prepared_value(dataset, dataset.decision)
    checks[dataset.decision] = outcome.isNotNull() & outcome.isin(0, 1)
    counts_df = raw_df.groupBy(_prepared_value(dataset, "gender").alias("_group")).agg(
        count("*").alias("n_records"),
        count_if(~reduce(operator.and_, checks.values())).alias("n_incomplete"),
        *[count(name).alias(f"{name}_filled") for name in checks],
        *[
            count_if(is_valid).alias(f"{name}_usable")
            for name, is_valid in checks.items()
        ],
    )
    column_stats = {
        name: {
            "n_records": col("n_records"),
            "n_null": col("n_records") - col(f"{name}_filled"),
            "n_invalid": col(f"{name}_filled") - col(f"{name}_usable"),
        }
        for name in checks
    }
    group = col("_group").alias("gender")
    return counts_df.select(
        group, unpivot_entries("column_name", column_stats), "n_incomplete"
    )


def count_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per column and non-null ``category``. ``number`` is the numeric sort key."""
    numeric_cols = numeric_columns(df)
    values = {
        name: {
            "number": (col(name) if name in numeric_cols else lit(None)).cast("double"),
            "category": col(name).cast("string"),
        }
        for name in columns
    }
    return (
        df.select(unpivot_entries("column_name", values))
        .filter(col("category").isNotNull())
        .groupBy("column_name", "number", "category")
        .agg(count("*").alias("n_records"))
    )


def index_levels(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Assign a 1-based index to each column's levels from :func:`count_levels`.

    Numbers sort by value and strings by code point. Columns of any cardinality are supported.
    """
    partition_cols = [*by, "column_name"]
    ranked_df = with_running_totals(
        counts_df.withColumn("levels", lit(1)),
        partition_cols,
        ["number", "category"],
        ["levels"],
    )
    level_no = (col("levels_before") + 1).alias("level_no")
    return ranked_df.select(*partition_cols, "category", level_no, "n_records")
