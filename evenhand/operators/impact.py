"""Selection rates and disparate impact in recorded decisions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    grouping,
    max_by,
    min_by,
    struct,
    try_divide,
    when,
)

from evenhand.cluster import materialize
from evenhand.defaults import COMPARED_GROUPS
from evenhand.functions.rates import Rate, adverse_impact, rate_difference, impact_ratio
from evenhand.operators.joins import join_group_summary
from evenhand.operators.ordering import with_running_totals

PAIR_COUNTS = ("n_0", "selected_0", "n_1", "selected_1")

# Rates of smaller groups are too noisy to compare.
MIN_GROUP_SIZE = 30


def compute_selection_rates(
    df: DataFrame, group_cols: Sequence[str], label: str = "outcome"
) -> DataFrame:
    """Compute ``n_records``, ``n_decided``, ``n_selected`` and ``selection_rate`` per group.

    The rate excludes undecided records, whose label is null.
    """
    counts_df = df.groupBy(*group_cols).agg(
        count("*").alias("n_records"),
        count(label).alias("n_decided"),
        count_if(col(label) == 1).alias("n_selected"),
    )
    return counts_df.withColumn("selection_rate", _selection_rate().value)


def _selection_rate(struct_col: str | None = None) -> Rate:
    prefix = f"{struct_col}." if struct_col else ""
    return Rate(col(f"{prefix}n_selected"), col(f"{prefix}n_decided"))


def with_disparate_impact(rates_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add the ratio of the lowest to the highest selection rate, and an adverse impact flag.

    Takes the output of :func:`compute_selection_rates` for a small number of groups. Both columns
    are null if there are fewer than two rates or no records are selected.
    """
    window = Window.partitionBy(*by)
    counts = struct("n_selected", "n_decided")
    is_comparable = count("selection_rate").over(window) >= 2
    extremes = {
        "_lowest": when(is_comparable, min_by(counts, "selection_rate").over(window)),
        "_highest": max_by(counts, "selection_rate").over(window),
    }
    min_rate = _selection_rate("_lowest")
    max_rate = _selection_rate("_highest")
    return rates_df.withColumns(extremes).select(
        *rates_df.columns,
        min_rate.over(max_rate).alias("disparate_impact"),
        min_rate.falls_short_of(max_rate).alias("adverse_impact"),
    )


def with_ratio_to_best(
    rates_df: DataFrame, by: Sequence[str], min_size: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Compare each rate from :func:`compute_selection_rates` with the highest rate.

    Scales to any number of groups. Only groups with at least ``min_size`` decisions are eligible
    and get ``ratio_to_best`` and ``adverse_impact``. If at least two are eligible, every row gets
    the lowest ratio as ``disparate_impact``.
    """
    is_eligible = col("n_decided") >= min_size
    rate = when(is_eligible, col("selection_rate"))
    rates_df = materialize(rates_df)
    summary_df = rates_df.groupBy(*by).agg(
        count("*").alias("_n_groups"),
        max_by(struct("n_selected", "n_decided"), rate).alias("_best"),
        when(count(rate) >= 2, try_divide(F.min(rate), F.max(rate))).alias("_lowest"),
    )
    group_rate = _selection_rate()
    best_rate = _selection_rate("_best")
    return join_group_summary(
        rates_df, summary_df, by, "_n_groups", rates_df.columns
    ).select(
        *rates_df.columns,
        when(is_eligible, group_rate.over(best_rate)).alias("ratio_to_best"),
        when(is_eligible, group_rate.falls_short_of(best_rate)).alias("adverse_impact"),
        col("_lowest").alias("disparate_impact"),
    )


def compute_pair_counts(
    df: DataFrame,
    by: Sequence[str | Column],
    group: str = "gender",
    label: str = "outcome",
    pair: Sequence[object] = COMPARED_GROUPS,
) -> DataFrame:
    """Count decided and selected rows for two groups in separate columns. Supports streaming."""
    aggs = []
    for i, group_value in enumerate(pair):
        in_group = col(group) == group_value
        aggs.append(count_if(in_group).alias(f"n_{i}"))
        aggs.append(count_if(in_group & (col(label) == 1)).alias(f"selected_{i}"))
    decided_df = df.filter(col(group).isin(*pair) & col(label).isNotNull())
    return decided_df.groupBy(*by).agg(*aggs)


def _sum_pair_counts() -> list[Column]:
    return [F.sum(name).alias(name) for name in PAIR_COUNTS]


def with_pair_impact(counts_df: DataFrame) -> DataFrame:
    """Add ``disparate_impact``, ``adverse_impact`` and ``rate_gap`` to pair counts."""
    rates = [Rate(col(f"selected_{i}"), col(f"n_{i}")) for i in (0, 1)]
    return counts_df.withColumns(
        {
            "disparate_impact": impact_ratio(*rates),
            "adverse_impact": adverse_impact(*rates),
            "rate_gap": rate_difference(*rates),
        }
    )


def with_subtotals(
    counts_df: DataFrame, by: Sequence[str], detail_col: str
) -> DataFrame:
    """Add rows that roll up pair counts over ``detail_col``, flagged by ``is_subtotal``."""
    grouped = counts_df.groupingSets([[*by, detail_col], list(by)], *by, detail_col)
    return grouped.agg(
        (grouping(detail_col) == 1).alias("is_subtotal"), *_sum_pair_counts()
    )


def with_cumulative_impact(
    counts_df: DataFrame, by: Sequence[str], period_col: str
) -> DataFrame:
    """Add ``n_to_date`` and ``impact_to_date`` to pair counts that have one row per period."""
    window = Window.partitionBy(*by).orderBy(period_col)
    rate_0, rate_1 = (
        Rate(F.sum(f"selected_{i}").over(window), F.sum(f"n_{i}").over(window))
        for i in (0, 1)
    )
    return counts_df.withColumns(
        {
            "n_to_date": rate_0.total + rate_1.total,
            "impact_to_date": impact_ratio(rate_0, rate_1),
        }
    )


def bin_by_score_quantile(
    counts_df: DataFrame, cohort_cols: Sequence[str], score: str, bands: int = 10
) -> DataFrame:
    """Aggregate pair counts per cohort and score into equal-frequency score bands.

    Bands are numbered from 1 and shared across cohorts. Tied scores fall in the same band.
    """
    totals_df = counts_df.withColumn("n", col("n_0") + col("n_1"))
    ranked_df = with_running_totals(totals_df, [], [score, *cohort_cols], ["n"])
    return (
        ranked_df.withColumn(
            "n_lower", F.min("n_before").over(Window.partitionBy(score))
        )
        .groupBy(
            *cohort_cols,
            expr(f"int(1 + {bands:d} * n_lower div n_total)").alias("band"),
        )
        .agg(
            F.min(score).alias("min_score"),
            F.max(score).alias("max_score"),
            *_sum_pair_counts(),
        )
    )
