"""ROC curves: exact (one point per distinct score) or approximate (single-pass quantile sketch)."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    floor,
    inline,
    lag,
    lit,
    percentile_approx,
    rint,
    sequence,
    struct,
    try_divide,
    when,
)

from evenhand.operators.ordering import with_running_totals, sum_preceding
from evenhand.operators.quality import CLASS_COUNTS, count_by_score


def _roc_point(
    threshold: Column, positives_below: Column, negatives_below: Column
) -> Column:
    positives = col("n_positive_total")
    negatives = col("n_negative_total")
    return struct(
        threshold.alias("threshold"),
        try_divide(positives - positives_below, positives).alias("sensitivity"),
        try_divide(negatives_below, negatives).alias("specificity"),
    )


def compute_roc_curve(
    scored_df: DataFrame,
    by: Sequence[str],
    label: str = "outcome",
    score: str = "probability",
) -> DataFrame:
    """Compute ``sensitivity`` and ``specificity`` per group at each distinct score and at +/-inf.

    A score at or above the ``threshold`` counts as positive. A metric is null if the class it
    depends on is absent.
    """
    ranked_df = with_running_totals(
        count_by_score(scored_df, by, label, score), by, [score], CLASS_COUNTS
    )
    counts, counts_below, totals = (
        [col(name + suffix) for name in CLASS_COUNTS]
        for suffix in ("", "_before", "_total")
    )
    points = array(
        when(sum(counts_below) == 0, _roc_point(lit(-math.inf), *counts_below)),
        _roc_point(col(score), *counts_below),
        when(
            sum(counts_below) + sum(counts) == sum(totals),
            _roc_point(lit(math.inf), *totals),
        ),
    )
    return ranked_df.select(*by, inline(points)).filter(col("threshold").isNotNull())


def _approx_count_by_score(
    scored_df: DataFrame, by: Sequence[str], label: str, score: str, resolution: int
) -> DataFrame:
    """Estimate counts per score from ``resolution`` evenly spaced quantiles of each class."""
    quantile_levels = lit((np.arange(resolution) + 0.5) / resolution)
    sketches_df = scored_df.groupBy(*by, label).agg(
        (count("*") / resolution).alias("mass"),
        percentile_approx(score, quantile_levels, 10 * resolution).alias("scores"),
    )
    return (
        sketches_df.withColumn(score, explode("scores"))
        .groupBy(*by, score)
        .agg(
            F.sum(col("mass") * col(label)).alias("n_positive"),
            F.sum(col("mass") * (1 - col(label))).alias("n_negative"),
        )
    )


def compute_approx_roc_curve(
    scored_df: DataFrame,
    by: Sequence[str],
    label: str = "outcome",
    score: str = "probability",
    resolution: int = 1000,
) -> DataFrame:
    """Estimate each group's ROC curve at its score percentiles, with ``n_scores`` and ``auc``.

    Only fixed-size sketches are shuffled. The error in the rates and AUC is at most about
    ``1 / resolution``.
    """
    group_window = Window.partitionBy(*by)
    ranked_df = _approx_count_by_score(
        scored_df, by, label, score, resolution
    ).withColumns(
        {
            **{
                f"{name}_before": sum_preceding(name, by, [score])
                for name in CLASS_COUNTS
            },
            **{
                f"{name}_total": F.sum(name).over(group_window) for name in CLASS_COUNTS
            },
        }
    )
    counts, counts_below, totals = (
        [col(name + suffix) for name in CLASS_COUNTS]
        for suffix in ("", "_before", "_total")
    )
    concordant_pairs = F.sum(
        col("n_positive") * (col("n_negative_before") + col("n_negative") / 2)
    )
    # Each percentile's threshold is the lowest score whose cumulative percentage reaches it.
    cumulative_percent = floor(
        F.round(100 * (sum(counts_below) + sum(counts)) / sum(totals), 6)
    ).cast("int")
    return (
        ranked_df.withColumns(
            {
                "auc": try_divide(
                    concordant_pairs.over(group_window), math.prod(totals)
                ),
                "first_percent": lag(cumulative_percent, 1, -1).over(
                    group_window.orderBy(score)
                )
                + 1,
            }
        )
        .filter(col("first_percent") <= cumulative_percent)
        .withColumn("point", _roc_point(col(score), *counts_below))
        .select(
            *by,
            explode(sequence("first_percent", cumulative_percent)).alias("percent_no"),
            rint(sum(totals)).cast("bigint").alias("n_scores"),
            "point.*",
            "auc",
        )
    )
