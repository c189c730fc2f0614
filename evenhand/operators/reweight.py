"""Bias mitigation by reweighting: every (group, outcome) cell gets the same total weight."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from evenhand.functions.reshape import unpivot_entries
from evenhand.operators.joins import join_group_summary


def compute_cell_counts(
    df: DataFrame, by: Sequence[str] = (), group: str = "gender", label: str = "outcome"
) -> DataFrame:
    """Count the rows in each observed (group, outcome) cell, treating null as a distinct value."""
    return df.groupBy(*by, group, label).agg(count("*").alias("n_records"))


def with_cell_weights(cells_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``n_cells`` and ``weight`` to cell counts: N/(K*n) for N rows, K cells and cell size n.

    Row weights sum to N. They balance the outcomes as well as the groups, so training with them
    is not guaranteed to reduce the disparity between groups.
    """
    window = Window.partitionBy(*by)
    n_cells = count("*").over(window)
    weight = F.sum("n_records").over(window) / (n_cells * col("n_records"))
    return cells_df.withColumns({"n_cells": n_cells.cast("int"), "weight": weight})


def reweight(
    df: DataFrame,
    by: Sequence[str] = (),
    group: str = "gender",
    label: str = "outcome",
    key: str = "record_id",
) -> DataFrame:
    """Add ``n_cells`` and ``weight`` to each row based on its (group, outcome) cell."""
    cells_df = with_cell_weights(compute_cell_counts(df, by, group, label), by)
    return join_group_summary(
        df, cells_df, [*by, group, label], "n_records", [key]
    ).drop("n_records")


def compute_weighted_balance(
    df: DataFrame,
    variables: Sequence[str],
    by: Sequence[str] = (),
    group: str = "gender",
    label: str = "outcome",
) -> DataFrame:
    """Compute each variable's mean per group, before and after reweighting. Expects complete rows.

    Weights are constant within a cell, so a single pass of per-cell sums is enough.
    """
    cells_df = df.groupBy(*by, group, label).agg(
        count("*").alias("n_records"), *[F.sum(v).alias(f"{v}_sum") for v in variables]
    )
    weight = col("weight")
    group_stats_df = (
        with_cell_weights(cells_df, by)
        .groupBy(*by, group)
        .agg(
            F.sum("n_records").alias("n_records"),
            F.sum(col("n_records") * weight).alias("weight_sum"),
            *[F.sum(f"{v}_sum").alias(f"{v}_plain") for v in variables],
            *[
                F.sum(col(f"{v}_sum") * weight).alias(f"{v}_weighted")
                for v in variables
            ],
        )
    )
    means = {
        v: {
            "n_records": col("n_records"),
            "weight_sum": col("weight_sum"),
            "plain_mean": col(f"{v}_plain") / col("n_records"),
            "weighted_mean": col(f"{v}_weighted") / col("weight_sum"),
        }
        for v in variables
    }
    return group_stats_df.select(*by, group, unpivot_entries("variable", means))
