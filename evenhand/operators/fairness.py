"""Model fairness metrics across protected groups.

The input has one row per scored record, with a 0/1 outcome and a non-null probability. Undefined
metrics, such as the rate of a group with no rows, are null.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    explode,
    greatest,
    lit,
    log,
    rint,
    sequence,
    try_divide,
    when,
)

from evenhand.defaults import (
    BASELINE_LOGIT,
    COMPARED_GROUPS,
    FOUR_FIFTHS,
    PRIVILEGED_GROUP,
    THRESHOLD,
)
from evenhand.functions.confusion import ConfusionMatrix
from evenhand.functions.rates import Rate, adverse_impact, rate_difference, impact_ratio
from evenhand.functions.reshape import unpivot_entries, alias_columns
from evenhand.operators.joins import join_null_safe
from evenhand.operators.quality import (
    confusion_at_threshold,
    get_baseline_value,
    build_scorecard_from_counts,
    count_by_score,
)
from evenhand.operators.ranking import auc_of_few_groups

GAP_METRICS = ("demographic_parity", "equalized_odds")
FAIRNESS_METRICS = (*GAP_METRICS, "disparate_impact_ratio")
CHECKED_MEASURES = ("tpr", "fpr", "ppv", "accuracy", "positive_rate")


def _pair_confusion_aggs(
    group: str,
    label: str,
    predicted: Column,
    pair: Sequence[object],
    weight: Column | int = 1,
) -> dict[str, Column]:
    aggs = {}
    for i, group_value in enumerate(pair):
        actual = when(col(group) == group_value, col(label) == 1)
        aggs.update(
            ConfusionMatrix.counting(actual, predicted, weight).to_columns(f"_{i}")
        )
    return aggs


def _with_fairness_metrics(counts_df: DataFrame) -> DataFrame:
    """Replace two groups' confusion counts with the fairness metrics derived from them."""
    first, second = (ConfusionMatrix.from_columns(f"_{i}").measures() for i in (0, 1))
    selection_rates = first["positive_rate"], second["positive_rate"]
    metrics = {
        "rate_0": selection_rates[0].value,
        "rate_1": selection_rates[1].value,
        "demographic_parity": rate_difference(*selection_rates),
        "equalized_odds": greatest(
            *[rate_difference(first[m], second[m]) for m in ("tpr", "fpr")]
        ),
        "disparate_impact_ratio": impact_ratio(*selection_rates),
        "adverse_impact": adverse_impact(*selection_rates),
    }
    count_cols = [f"{field}_{i}" for field in ConfusionMatrix._fields for i in (0, 1)]
    return counts_df.withColumns(metrics).drop(*count_cols)


def compute_fairness_metrics(
    scored_df: DataFrame,
    by: Sequence[str],
    group: str = "gender",
    label: str = "outcome",
    score: str = "probability",
    threshold: float = THRESHOLD,
    pair: Sequence[object] = COMPARED_GROUPS,
) -> DataFrame:
    """Compute fairness metrics between two groups. ``n_scores`` counts the rows of all groups.

    - ``rate_0`` and ``rate_1`` are the groups' positive prediction rates.
    - ``demographic_parity`` is the absolute difference between those rates.
    - ``disparate_impact_ratio`` is the lower rate divided by the higher.
    - ``adverse_impact`` flags a ratio below four fifths.
    - ``equalized_odds`` is the larger non-null gap in true-positive or false-positive rate.
    """
    aggs = _pair_confusion_aggs(group, label, col(score) >= threshold, pair)
    return _with_fairness_metrics(
        scored_df.groupBy(*by).agg(F.count("*").alias("n_scores"), *alias_columns(aggs))
    )


def compute_fairness_from_counts(
    counts_df: DataFrame,
    by: Sequence[str],
    group: str = "gender",
    label: str = "outcome",
    pair: Sequence[object] = COMPARED_GROUPS,
) -> DataFrame:
    """Compute fairness metrics from pre-aggregated rows with a ``prediction`` and a count ``n``.

    Matches :func:`compute_fairness_metrics`, plus ``n_selected`` and ``accuracy`` over all groups.
    """
    predicted = col("prediction") == 1
    n = col("n")
    overall = ConfusionMatrix.counting(col(label) == 1, predicted, n).measures()
    return _with_fairness_metrics(
        counts_df.groupBy(*by).agg(
            F.sum(n).alias("n_scores"),
            overall["positive_rate"].hits.alias("n_selected"),
            overall["accuracy"].value.alias("accuracy"),
            *alias_columns(_pair_confusion_aggs(group, label, predicted, pair, n)),
        )
    )


def compute_quality_and_fairness(
    scored_df: DataFrame,
    by: Sequence[str],
    group: str = "gender",
    label: str = "outcome",
    score: str = "probability",
    threshold: float = THRESHOLD,
    pair: Sequence[object] = COMPARED_GROUPS,
    edges: Sequence[float] | None = None,
) -> DataFrame:
    """Compute the scorecard, fairness metrics and both groups' mean scores in a single pass.

    See :func:`evenhand.operators.quality.compute_auc_from_counts` for ``edges``.
    """
    count_aggs, sum_exprs, mean_exprs = {}, {}, {}
    for i, group_value in enumerate(pair):
        for outcome in (0, 1):
            condition = (col(group) == group_value) & (col(label) == outcome)
            count_aggs[f"_n_{i}_{outcome}"] = count_if(condition)
        n_pos = col(f"_n_{i}_1")
        n_neg = col(f"_n_{i}_0")
        matrix = ConfusionMatrix.of_tally(n_pos, n_neg, col(score) >= threshold)
        mean_col = f"mean_probability_{i}"
        sum_exprs.update(
            {**matrix.to_columns(f"_{i}"), mean_col: col(score) * (n_pos + n_neg)}
        )
        mean_exprs[mean_col] = try_divide(
            mean_col, ConfusionMatrix.from_columns(f"_{i}").total
        )
    counts_df = count_by_score(scored_df, by, label, score, count_aggs)
    scorecard_df = build_scorecard_from_counts(
        counts_df, by, score, threshold, sum_exprs, edges
    )
    return _with_fairness_metrics(scorecard_df.withColumns(mean_exprs))


def compute_auc_and_fairness(
    scored_df: DataFrame,
    by: Sequence[str],
    group: str = "gender",
    label: str = "outcome",
    score: str = "probability",
    threshold: float = THRESHOLD,
    pair: Sequence[object] = COMPARED_GROUPS,
) -> DataFrame:
    """Compute ``n_scores``, ``auc``, fairness metrics and both groups' mean scores.

    Suited to a few models with very many scores each: rows are scanned twice but not shuffled.
    """
    aggs = {"n_scores": F.count("*")}
    for i, group_value in enumerate(pair):
        in_group = col(group) == group_value
        indicators = (
            when(in_group & (col(label) == y), 1).otherwise(0) for y in (1, 0)
        )
        cells = ConfusionMatrix.of_tally(
            *indicators, col(score) >= threshold
        ).to_columns(f"_{i}")
        aggs.update({name: F.sum(count) for name, count in cells.items()})
        aggs[f"mean_probability_{i}"] = avg(when(in_group, col(score)))
    metrics_df = _with_fairness_metrics(
        scored_df.groupBy(*by).agg(*alias_columns(aggs))
    )
    return join_null_safe(
        metrics_df, auc_of_few_groups(scored_df, by, label, score), by
    )


def sweep_thresholds(
    scored_df: DataFrame,
    by: Sequence[str],
    group: str = "gender",
    label: str = "outcome",
    score: str = "probability",
    pair: Sequence[object] = COMPARED_GROUPS,
) -> DataFrame:
    """Run :func:`compute_fairness_from_counts` at every ``cutoff_pct`` from 0 to 100.

    Scores are pre-aggregated by the highest cutoff they meet, so only the counts are exploded.
    """
    rounded_pct = rint(col(score) * 100)
    max_cutoff = rounded_pct - (col(score) < rounded_pct / 100).cast("int")
    counts_df = (
        scored_df.groupBy(*by, group, label, max_cutoff.alias("_reached"))
        .agg(F.count("*").alias("n"))
        .withColumn("cutoff_pct", explode(sequence(lit(0), lit(100))))
        .withColumn("prediction", (col("_reached") >= col("cutoff_pct")).cast("int"))
    )
    return compute_fairness_from_counts(
        counts_df, [*by, "cutoff_pct"], group, label, pair
    )


def reduction_pct(
    metric: str, by: Sequence[str], baseline: str = BASELINE_LOGIT
) -> Column:
    """Return the percentage reduction in a gap from the baseline; negative if the gap grows.

    Null on the baseline's own row and where the baseline has no gap.
    """
    base = get_baseline_value(metric, by, baseline)
    return when(col("model") != baseline, try_divide(100 * (base - col(metric)), base))


def compute_bias_reduction(
    metrics_df: DataFrame,
    by: Sequence[str],
    gaps: Sequence[str] = GAP_METRICS,
    baseline: str = BASELINE_LOGIT,
) -> DataFrame:
    """Compare each model's gaps from :func:`compute_fairness_metrics` with the baseline's."""
    unpivoted_df = metrics_df.select(
        *by,
        "model",
        unpivot_entries(
            "metric", {name: {"mitigated_gap": col(name)} for name in gaps}
        ),
    )
    partition_cols = [*by, "metric"]
    return unpivoted_df.select(
        *by,
        "model",
        "metric",
        get_baseline_value("mitigated_gap", partition_cols, baseline).alias(
            "baseline_gap"
        ),
        "mitigated_gap",
        reduction_pct("mitigated_gap", partition_cols, baseline).alias("reduction_pct"),
    ).filter(col("model") != baseline)


def compute_group_error_rates(
    scored_df: DataFrame,
    by: Sequence[str],
    group: str = "gender",
    label: str = "outcome",
    score: str = "probability",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Compute confusion counts, ``positive_rate``, ``tpr`` and ``fpr`` per protected group."""
    matrix = confusion_at_threshold(label, score, threshold)
    measures = matrix.measures()
    rates = {name: measures[name].value for name in ("positive_rate", "tpr", "fpr")}
    return scored_df.groupBy(*by, group).agg(
        *alias_columns({**matrix.to_columns(), **rates})
    )


def compute_fairness_from_error_rates(
    error_rates_df: DataFrame,
    by: Sequence[str],
    group: str = "gender",
    pair: Sequence[object] = COMPARED_GROUPS,
) -> DataFrame:
    """Derive fairness metrics from :func:`compute_group_error_rates` without rescanning scores."""
    matrix = ConfusionMatrix.from_columns()
    aggs = {"n_scores": F.sum(matrix.total)}
    for i, group_value in enumerate(pair):
        group_counts = [
            F.sum(when(col(group) == group_value, n).otherwise(0)) for n in matrix
        ]
        aggs.update(ConfusionMatrix(*group_counts).to_columns(f"_{i}"))
    return _with_fairness_metrics(error_rates_df.groupBy(*by).agg(*alias_columns(aggs)))


def compute_ratios_to_privileged(
    error_rates_df: DataFrame,
    by: Sequence[str],
    group: str = "gender",
    privileged: object = PRIVILEGED_GROUP,
    min_ratio: Fraction = FOUR_FIFTHS,
) -> DataFrame:
    """Compute each non-null group's ratio to the privileged group for all twelve measures.

    Takes the output of :func:`compute_group_error_rates`. ``passed`` is true if ``ratio`` is
    between ``min_ratio`` and ``1 / min_ratio`` inclusive.
    """
    rate_fields = {
        name: rate._asdict()
        for name, rate in ConfusionMatrix.from_columns().measures().items()
    }
    window = Window.partitionBy(*by, "metric")
    group_rate = Rate(col("hits"), col("total"))
    ref_rate = Rate(
        *[F.max(when(col(group) == privileged, n)).over(window) for n in group_rate]
    )
    passed = when(
        group_rate.over(ref_rate).isNotNull(),
        ~adverse_impact(group_rate, ref_rate, min_ratio),
    )
    return (
        error_rates_df.dropna(subset=[group])
        .select(*by, group, unpivot_entries("metric", rate_fields))
        .select(
            *by,
            group,
            "metric",
            group_rate.value.alias("group_value"),
            ref_rate.value.alias("privileged_value"),
            group_rate.over(ref_rate).alias("ratio"),
            passed.alias("passed"),
        )
    )


def check_fairness(
    error_rates_df: DataFrame,
    by: Sequence[str],
    group: str = "gender",
    privileged: object = PRIVILEGED_GROUP,
    min_ratio: Fraction = FOUR_FIFTHS,
) -> DataFrame:
    """Filter :func:`compute_ratios_to_privileged` to unprivileged groups and checked measures."""
    ratios_df = compute_ratios_to_privileged(
        error_rates_df, by, group, privileged, min_ratio
    )
    return ratios_df.filter(
        (col(group) != privileged) & col("metric").isin(*CHECKED_MEASURES)
    )


def parity_loss(
    error_rates_df: DataFrame,
    by: Sequence[str],
    group: str = "gender",
    privileged: object = PRIVILEGED_GROUP,
) -> DataFrame:
    """Sum the unprivileged groups' absolute log ratios to the privileged group, per measure.

    The loss is 0 at perfect parity, and null if any ratio is 0 or undefined.
    """
    is_unprivileged = col(group) != privileged
    abs_log_ratio = when(is_unprivileged & (col("ratio") > 0), F.abs(log("ratio")))
    n_groups = count_if(is_unprivileged)
    loss = when(F.count(abs_log_ratio) == n_groups, F.sum(abs_log_ratio))
    ratios_df = compute_ratios_to_privileged(error_rates_df, by, group, privileged)
    return ratios_df.groupBy(*by, "metric").agg(
        n_groups.alias("n_groups"), loss.alias("parity_loss")
    )


def build_fairness_profile(
    error_rates_df: DataFrame,
    by: Sequence[str],
    group: str = "gender",
    privileged: object = PRIVILEGED_GROUP,
) -> DataFrame:
    """Report confusion counts, value, ratio, check result and parity loss per group and measure.

    Null groups are excluded. ``passed`` is null for measures that :func:`check_fairness` skips.
    """
    ratios_df = compute_ratios_to_privileged(error_rates_df, by, group, privileged)
    joined_df = join_null_safe(ratios_df, error_rates_df, [*by, group])
    losses_df = parity_loss(error_rates_df, by, group, privileged)
    passed = when(col("metric").isin(*CHECKED_MEASURES), col("passed")).alias("passed")
    return join_null_safe(joined_df, losses_df, [*by, "metric"]).select(
        *by,
        group,
        "metric",
        *ConfusionMatrix._fields,
        "group_value",
        "ratio",
        passed,
        "parity_loss",
    )


def count_decision_flips(
    scored_df: DataFrame,
    by: Sequence[str],
    group: str = "gender",
    label: str = "outcome",
    score: str = "probability",
    threshold: float = THRESHOLD,
    baseline: str = BASELINE_LOGIT,
    key: str = "record_id",
) -> DataFrame:
    """Count predictions that differ from the baseline's, per model and protected group.

    Each flip is either gained (now positive) or lost (now negative), and either corrected (now
    matches the label) or broken (no longer matches it).
    """
    pred = col("_now")
    baseline_pred = col("_before")
    actual = col(label) == 1
    return (
        scored_df.withColumn("_now", col(score) >= threshold)
        .withColumn("_before", get_baseline_value("_now", [*by, key], baseline))
        .filter((col("model") != baseline) & baseline_pred.isNotNull())
        .groupBy(*by, "model", group)
        .agg(
            F.count("*").alias("n_pairs"),
            count_if(pred & ~baseline_pred).alias("n_gained"),
            count_if(baseline_pred & ~pred).alias("n_lost"),
            count_if((pred != baseline_pred) & (pred == actual)).alias("n_corrected"),
            count_if((pred != baseline_pred) & (baseline_pred == actual)).alias(
                "n_broken"
            ),
        )
    )
