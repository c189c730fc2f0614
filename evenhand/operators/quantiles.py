"""Percentiles for groups of any size: exact (distributed sort) or approximate (single pass)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    percentile_approx,
    posexplode,
    sequence,
)

from evenhand.operators.ordering import with_running_totals


def rank_values(df: DataFrame, by: Sequence[str], value: str = "value") -> DataFrame:
    """Return each group's distinct non-null values with counts ``n``, ``n_before``, ``n_total``."""
    counts_df = df.dropna(subset=[value]).groupBy(*by, value).agg(count("*").alias("n"))
    return with_running_totals(counts_df, by, [value], ["n"])


def compute_exact_percentiles(
    ranked_df: DataFrame, by: Sequence[str], value: str = "value"
) -> DataFrame:
    """Compute the quantile ``x`` for each ``percent_no`` (0 to 100) from :func:`rank_values`.

    Each quantile is linearly interpolated at position (n-1)*p in the sorted values. This avoids
    Spark's built-in ``percentile``, which collects all of a group's distinct values in one task.
    """
    start_index = col("n_before")
    end_index = col("n_before") + col("n")
    percent_per_rank = 100 / greatest(col("n_total") - 1, lit(1))
    candidate_percentiles = sequence(
        greatest(floor((start_index - 1) * percent_per_rank), lit(0)).cast("int"),
        least(ceil(end_index * percent_per_rank), lit(100)).cast("int"),
    )
    lower_index = expr("(n_total - 1) * percent_no div 100")
    fraction = (col("n_total") - 1) * col("percent_no") % 100 / 100
    low, high = F.min(value), F.max(value)
    return (
        ranked_df.withColumn("percent_no", explode(candidate_percentiles))
        .filter((lower_index >= start_index - 1) & (lower_index < end_index))
        .groupBy(*by, "percent_no")
        .agg((low + F.max(fraction) * (high - low)).alias("x"))
    )


def compute_approx_percentiles(
    df: DataFrame, by: Sequence[str], value: str = "value", accuracy: int = 5000
) -> DataFrame:
    """Estimate the quantile ``x`` for each ``percent_no``.

    The relative rank error is about ``1 / accuracy``. ``n_values``, the minimum and the maximum
    are exact.
    """
    inner_percentiles = percentile_approx(value, lit(np.arange(1, 100) / 100), accuracy)
    sketches_df = (
        df.dropna(subset=[value])
        .groupBy(*by)
        .agg(
            count("*").alias("n_values"),
            concat(array(F.min(value)), inner_percentiles, array(F.max(value))).alias(
                "quantiles"
            ),
        )
    )
    percentiles_df = sketches_df.select(
        *by, "n_values", posexplode("quantiles").alias("percent_no", "x")
    )
    return percentiles_df.select(*by, "percent_no", "n_values", "x")
