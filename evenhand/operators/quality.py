"""Model evaluation metrics (accuracy, F1, AUC) and best-model selection.

The input has one row per scored record, with an outcome of 0 or 1 and a non-null probability.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc_nulls_last,
    row_number,
    sqrt,
    try_divide,
    when,
)

from evenhand.defaults import BASELINE_LOGIT, MITIGATED_MODELS, THRESHOLD
from evenhand.functions.confusion import ConfusionMatrix
from evenhand.functions.encoding import encode_ordinal
from evenhand.functions.reshape import alias_columns
from evenhand.operators.ordering import (
    RANGE_BUCKET_COL,
    one_task_per_slice,
    sum_preceding,
    with_range_buckets,
)

CLASS_COUNTS = ("n_positive", "n_negative")


def confusion_at_threshold(
    label: str = "outcome", score: str = "probability", threshold: float = THRESHOLD
) -> ConfusionMatrix:
    """Return aggregate expressions for a group's confusion matrix at the given threshold."""
    return ConfusionMatrix.counting(col(label) == 1, col(score) >= threshold)


def count_by_score(
    scored_df: DataFrame,
    by: Sequence[str],
    label: str = "outcome",
    score: str = "probability",
    extra_aggs: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute ``n_positive``, ``n_negative`` and ``extra_aggs`` per group and distinct score."""
    return scored_df.groupBy(*by, score).agg(
        count_if(col(label) == 1).alias("n_positive"),
        count_if(col(label) == 0).alias("n_negative"),
        *alias_columns(extra_aggs or {}),
    )


def _merge_score_ranges(
    ranges_df: DataFrame,
    by: Sequence[str],
    order_col: str,
    sum_exprs: Mapping[str, Column],
) -> DataFrame:
    """Merge consecutive score ranges, accumulating class counts and concordant pairs.

    Each positive forms a concordant pair with every negative in a lower range.
    """
    concordant_pairs = col("_wins") + col("n_positive").cast("double") * col("_beaten")
    sum_exprs = {
        "_wins": concordant_pairs,
        **{name: col(name) for name in CLASS_COUNTS},
        **sum_exprs,
    }
    return (
        ranges_df.withColumn("_beaten", sum_preceding("n_negative", by, [order_col]))
        .groupBy(*by)
        .agg(*[F.sum(expr).alias(name) for name, expr in sum_exprs.items()])
    )


def compute_auc_from_counts(
    counts_df: DataFrame,
    by: Sequence[str],
    score: str = "probability",
    extra_sums: Mapping[str, Column] | None = None,
    low_cardinality: bool = False,
    edges: Sequence[float] | None = None,
) -> DataFrame:
    """Compute class counts, ``extra_sums`` and ``auc`` per group from :func:`count_by_score`.

    AUC is the fraction of positive-negative pairs in which the positive scores higher, with ties
    counted as half. It is null if only one class is present. Pairs are counted within score range
    buckets and then across buckets; set ``low_cardinality`` to skip bucketing when groups have few
    distinct scores. Passing the bucket ``edges`` saves a shuffle. They affect only how evenly
    tasks are loaded, never the result.
    """
    n_pairs = col("n_positive").cast("double") * col("n_negative")
    ranges_df, order_col, sum_exprs = (
        counts_df.withColumn("_wins", n_pairs / 2),
        score,
        extra_sums or {},
    )
    if not low_cardinality:
        bucketed_df = one_task_per_slice(
            with_range_buckets(ranges_df, by, [score], edges)
        )
        ranges_df = _merge_score_ranges(
            bucketed_df, [*by, RANGE_BUCKET_COL], score, sum_exprs
        )
        order_col, sum_exprs = RANGE_BUCKET_COL, {name: col(name) for name in sum_exprs}
    totals_df = _merge_score_ranges(ranges_df, by, order_col, sum_exprs)
    return totals_df.withColumn("auc", try_divide("_wins", n_pairs)).drop("_wins")


def compute_roc_auc(
    scored_df: DataFrame,
    by: Sequence[str],
    label: str = "outcome",
    score: str = "probability",
) -> DataFrame:
    """Compute ``n_positive``, ``n_negative`` and the exact ``auc`` per group."""
    return compute_auc_from_counts(
        count_by_score(scored_df, by, label, score), by, score
    )


def build_scorecard_from_counts(
    counts_df: DataFrame,
    by: Sequence[str],
    score: str = "probability",
    threshold: float = THRESHOLD,
    extra_sums: Mapping[str, Column] | None = None,
    edges: Sequence[float] | None = None,
) -> DataFrame:
    """Compute :func:`build_scorecard` metrics and ``extra_sums`` from :func:`count_by_score`."""
    score_confusion = ConfusionMatrix.of_tally(
        *map(col, CLASS_COUNTS), col(score) >= threshold
    )
    scorecard_df = compute_auc_from_counts(
        counts_df,
        by,
        score,
        {**score_confusion.to_columns(), **(extra_sums or {})},
        edges=edges,
    )
    confusion = ConfusionMatrix.from_columns()
    metrics = confusion.measures()
    return scorecard_df.withColumns(
        {
            "n_scores": confusion.total,
            **{m: metrics[m].value for m in ("accuracy", "f1")},
        }
    )


def build_scorecard(
    scored_df: DataFrame,
    by: Sequence[str],
    label: str = "outcome",
    score: str = "probability",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Compute per-group ``n_scores``, class and confusion counts, ``accuracy``, ``f1``, ``auc``."""
    return build_scorecard_from_counts(
        count_by_score(scored_df, by, label, score), by, score, threshold
    )


def flag_best_model(
    scorecard_df: DataFrame,
    by: Sequence[str],
    eligible_models: Sequence[str] = MITIGATED_MODELS,
) -> DataFrame:
    """Add ``is_best`` to flag each group's top eligible model by AUC, then F1, then accuracy.

    The selected model's metrics are slightly optimistic, since they were also used to select it.
    """
    model_order = encode_ordinal(col("model"), eligible_models)
    metric_order = [desc_nulls_last(metric) for metric in ("auc", "f1", "accuracy")]
    rank_window = Window.partitionBy(*by).orderBy(
        model_order.isNull(), *metric_order, model_order
    )
    return scorecard_df.withColumn(
        "is_best", model_order.isNotNull() & (row_number().over(rank_window) == 1)
    )


def get_baseline_value(
    column: str, by: Sequence[str], baseline: str = BASELINE_LOGIT
) -> Column:
    """Return the baseline model's value of ``column`` in the same group, or null if absent.

    Expects one row per model in each group.
    """
    return F.max(when(col("model") == baseline, col(column))).over(
        Window.partitionBy(*by)
    )


def compute_cohort_errors(
    scored_df: DataFrame,
    by: Sequence[str],
    cohort_cols: Sequence[str],
    label: str = "outcome",
    score: str = "probability",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Compute each cohort's error counts, RMSE, error rate and ratio to its group's error rate."""
    confusion = confusion_at_threshold(label, score, threshold)
    cohorts_df = scored_df.groupBy(*by, *cohort_cols).agg(
        count("*").alias("n_scores"),
        confusion.fp.alias("fp"),
        confusion.fn.alias("fn"),
        rmse(label, score).alias("rmse"),
    )
    n_errors = col("fp") + col("fn")
    group_window = Window.partitionBy(*by)
    cohort_rate = n_errors / col("n_scores")
    group_rate = F.sum(n_errors).over(group_window) / F.sum("n_scores").over(
        group_window
    )
    rates = {
        "error_rate": cohort_rate,
        "error_ratio": try_divide(cohort_rate, group_rate),
    }
    return cohorts_df.select(
        *by, *cohort_cols, "n_scores", "fp", "fn", *alias_columns(rates), "rmse"
    )


def rmse(label: str = "outcome", score: str = "probability") -> Column:
    """Return an aggregate expression for the root mean squared error of the scores."""
    residual = col(label) - col(score)
    return sqrt(avg(residual * residual))
