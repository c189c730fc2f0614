"""Means and correlations, each computed in a single pass that shuffles only partial aggregates."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    every,
    get,
    isnull,
    lit,
    posexplode,
    signum,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from evenhand.defaults import COMPARED_GROUPS
from evenhand.functions.reshape import unpivot_entries


def unpivot_variables(
    df: DataFrame, id_cols: Sequence[str], variables: Sequence[str]
) -> DataFrame:
    """Unpivot the variables to ``id_cols``, ``variable`` and ``value``, dropping null values."""
    values = {name: {"value": col(name).cast("double")} for name in variables}
    return df.select(*id_cols, unpivot_entries("variable", values)).filter(
        col("value").isNotNull()
    )


def compute_group_means(
    df: DataFrame, by: Sequence[str], variables: Sequence[str]
) -> DataFrame:
    """Compute the mean of each variable per group.

    ``mean_known`` ignores nulls, while ``mean_strict`` is null if any value is null.
    """
    group_stats_df = df.groupBy(*by).agg(
        count("*").alias("n_records"),
        *[count(v).alias(f"{v}_known") for v in variables],
        *[avg(v).alias(f"{v}_mean") for v in variables],
    )
    means = {
        v: {
            "n_records": col("n_records"),
            "n_known": col(f"{v}_known"),
            "mean_known": col(f"{v}_mean"),
            "mean_strict": when(
                col(f"{v}_known") == col("n_records"), col(f"{v}_mean")
            ),
        }
        for v in variables
    }
    return group_stats_df.select(*by, unpivot_entries("variable", means))


def _correlation(x: str, y: str) -> Column:
    # Detect constant columns by min and max, since rounding can leave their variance just above 0.
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    stddev_product = stddev_pop(x) * stddev_pop(y)
    return when(
        both_vary, _clip_correlation(try_divide(covar_pop(x, y), stddev_product))
    )


def _clip_correlation(correlation: Column) -> Column:
    return when(F.abs(correlation) > 1, signum(correlation)).otherwise(correlation)


def _compute_pairwise_sums(df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Compute the sums needed to correlate each ordered pair, per observed null pattern."""
    # Shift values by a reference row to avoid losing precision when means are large and
    # variances are small.
    offsets = df.select(*variables).dropna().first() or [0] * len(variables)
    shifted = {
        v: col(v).cast("double") - float(offset)
        for v, offset in zip(variables, offsets)
    }
    products = {}
    for x, y in combinations_with_replacement(variables, 2):
        products[x, y] = products[y, x] = F.sum(shifted[x] * shifted[y])
    variable_stats = [
        struct(
            lit(name).alias("name"),
            F.sum(value).alias("total"),
            products[name, name].alias("squares"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
        )
        for name, value in shifted.items()
    ]
    null_patterns_df = df.groupBy(*[isnull(name) for name in variables]).agg(
        count("*").alias("n"),
        array(*variable_stats).alias("singles"),
        array(*[products[x, y] for x in variables for y in variables]).alias(
            "products"
        ),
    )
    pairs_df = null_patterns_df.select(
        "n", "singles", posexplode("products").alias("cell", "product")
    )
    return pairs_df.select(
        get("singles", (col("cell") / len(variables)).cast("int")).alias("first"),
        get("singles", col("cell") % len(variables)).alias("second"),
        "n",
        "product",
    )


def compute_correlation_matrix(df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation for each ordered pair of variables ``x``, ``y``.

    ``corr_known`` uses the ``n_pairs`` rows where both are non-null, while ``corr_strict`` is null
    if either variable has any nulls. Both are null for a constant variable. Rows are aggregated
    once per null pattern, then each pair combines the patterns in which both are non-null.
    """
    is_complete_pair = col("product").isNotNull()

    def mask_incomplete(name: str) -> Column:
        return when(is_complete_pair, col(name))

    def sum_squared_deviations(side: str) -> Column:
        sum_squares = (
            F.sum(mask_incomplete(f"{side}.squares"))
            - F.sum(mask_incomplete(f"{side}.total")) ** 2 / n_pairs
        )
        return when(
            F.min(mask_incomplete(f"{side}.low"))
            < F.max(mask_incomplete(f"{side}.high")),
            sum_squares,
        )

    n_pairs = F.sum(mask_incomplete("n"))
    co_moment = (
        F.sum("product")
        - F.sum(mask_incomplete("first.total"))
        * F.sum(mask_incomplete("second.total"))
        / n_pairs
    )
    correlation = try_divide(
        co_moment,
        sqrt(sum_squared_deviations("first") * sum_squared_deviations("second")),
    )
    pairs_df = (
        _compute_pairwise_sums(df, variables)
        .groupBy(col("first.name").alias("x"), col("second.name").alias("y"))
        .agg(
            coalesce(n_pairs, lit(0)).alias("n_pairs"),
            correlation.alias("corr_known"),
            every(is_complete_pair).alias("_always_known"),
        )
        .withColumn("corr_known", _clip_correlation(col("corr_known")))
    )
    corr_strict = when(col("_always_known"), col("corr_known"))
    return pairs_df.withColumn("corr_strict", corr_strict).drop("_always_known")


def compute_proxy_strength(
    df: DataFrame,
    by: Sequence[str],
    predictors: Sequence[str],
    group: str = "gender",
    label: str = "outcome",
    compared_groups: Sequence[object] = COMPARED_GROUPS,
) -> DataFrame:
    """Compute each predictor's correlation with the protected group and with the outcome.

    A predictor correlated with both can bias a model even if the group is not a model input.
    """
    long_df = unpivot_variables(
        df.dropna(subset=[group, label]), [*by, group, label], predictors
    )
    return long_df.groupBy(*by, col("variable").alias("predictor")).agg(
        count("*").alias("n_records"),
        *[
            avg(when(col(group) == group_value, col("value"))).alias(f"mean_{index}")
            for index, group_value in enumerate(compared_groups)
        ],
        _correlation("value", group).alias(f"corr_{group}"),
        _correlation("value", label).alias(f"corr_{label}"),
    )
