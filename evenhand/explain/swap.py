"""Counterfactual test of how directly models depend on the protected attribute."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if, when

from evenhand.defaults import COMPARED_GROUPS, THRESHOLD
from evenhand.models.base import Model, unpivot_scores, with_scores


def compute_swap_effect(
    background: DataFrame,
    models: Mapping[str, Model],
    group_col: str = "gender",
    groups: Sequence[object] = COMPARED_GROUPS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Score the records of two groups before and after swapping their group values.

    Returns, per model and original group, the mean probability before and after the swap and the
    number of records that gain or lose a positive decision.
    """
    first, second = groups
    in_first = col(group_col) == first
    swapped = with_scores(
        background.filter(col(group_col).isin(*groups)), models, "before"
    ).withColumns(
        {
            "_original": when(in_first, first).otherwise(second),
            group_col: when(in_first, second).otherwise(first),
        }
    )
    scored = with_scores(swapped, models, "after")
    positive_before = col("before") >= threshold
    positive_after = col("after") >= threshold
    return (
        unpivot_scores(scored, ["_original"], models, ["before", "after"])
        .groupBy("model", col("_original").alias(group_col))
        .agg(
            count("*").alias("n_records"),
            avg("before").alias("mean_probability"),
            avg("after").alias("mean_swapped"),
            count_if(positive_after & ~positive_before).alias("n_gained"),
            count_if(positive_before & ~positive_after).alias("n_lost"),
        )
    )
