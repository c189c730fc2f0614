"""Tests for bias, quality and fairness metrics against known expected values."""

from math import inf

import pytest
from pyspark.sql.functions import col, rand, when

from evenhand.operators import fairness, impact, quality, reweight, roc
from evenhand.operators.fairness import FAIRNESS_METRICS
from evenhand.queries import evaluation
from evenhand.queries.inputs import load_logged_scores
from tests import brute_force
from tests.compare import assert_rows


@pytest.fixture(scope="module")
def ten(table):
    genders = [0, 0, 0, 0, 1, 1, 1, 1, 1, 1]
    outcomes = [1, 0, 0, 0, 1, 1, 1, 1, 0, 0]
    probabilities = [0.4, 0.6, 0.3, 0.1, 0.9, 0.8, 0.6, 0.4, 0.7, 0.2]
    schema = "record_id long, gender int, outcome int, probability double"
    return table(schema, zip(range(10), genders, outcomes, probabilities))


@pytest.fixture
def scores_with(table):
    """Return a factory that builds scores from (TP, FP, FN, TN) counts per model and gender."""
    confusion_cells = [(1, 0.9), (0, 0.9), (1, 0.1), (0, 0.1)]

    def build_scores(**counts_by_model):
        rows = [
            (model, gender, *cell)
            for model, counts_by_gender in counts_by_model.items()
            for gender, counts in enumerate(counts_by_gender)
            for cell, count in zip(confusion_cells, counts)
            for _ in range(count)
        ]
        return table("model string, gender int, outcome int, probability double", rows)

    return build_scores


@pytest.mark.parametrize(
    ("groups", "ratio", "adverse"),
    [
        ([(578, 991), (577, 1009)], 0.980461, False),
        ([(237, 762), (228, 738)], 0.993311, False),
        ([(1, 4), (4, 6), (1, 2)], 0.375, True),
        ([(1, 4)], None, None),
        ([(0, 4), (0, 6)], None, None),
    ],
)
def test_disparate_impact_of_decisions(table, groups, ratio, adverse):
    rows = [
        (group, int(i < hired))
        for group, (hired, n) in enumerate(groups)
        for i in range(n)
    ]
    rates_df = impact.compute_selection_rates(
        table("sex int, hired int", rows), ["sex"], label="hired"
    )
    impact_df = impact.with_disparate_impact(rates_df).select(
        "disparate_impact", "adverse_impact"
    )
    assert_rows(impact_df, [(ratio, adverse)] * len(groups))


def test_cell_weights(ten):
    weights_df = reweight.with_cell_weights(reweight.compute_cell_counts(ten)).select(
        "gender", "outcome", "weight"
    )
    assert_rows(
        weights_df, [(0, 0, 0.833333), (0, 1, 2.5), (1, 0, 1.25), (1, 1, 0.625)]
    )


def test_weights_sum_to_row_count_with_empty_cell(ten):
    weighted_df = reweight.reweight(ten.where("record_id > 0"))
    totals_df = weighted_df.groupBy("gender", "outcome", "n_cells").sum("weight")
    assert_rows(totals_df, [(0, 0, 3, 3.0), (1, 0, 3, 3.0), (1, 1, 3, 3.0)])


def test_scorecard_auc_gives_ties_half_credit(ten):
    assert_rows(
        quality.build_scorecard(ten, []).select("accuracy", "f1", "auc"),
        [(0.6, 0.6, 0.78)],
    )
    assert_rows(
        quality.compute_roc_auc(ten, ["gender"]), [(0, 1, 3, 0.666667), (1, 4, 2, 0.75)]
    )
    assert_rows(quality.compute_roc_auc(ten.where("outcome = 1"), []), [(5, 0, None)])


def test_auc_pair_count_does_not_overflow_long(table):
    large_count = 10**12
    schema = "probability double, n_positive long, n_negative long"
    counts_df = table(
        schema,
        [(0.2, large_count, 3 * large_count), (0.8, 3 * large_count, large_count)],
    )
    assert_rows(quality.compute_auc_from_counts(counts_df, []).select("auc"), [(0.75,)])


def test_roc_curve_has_one_point_per_distinct_score_plus_endpoints(ten):
    thresholds = [-inf, 0.1, 0.2, 0.3, 0.4, 0.6, 0.7, 0.8, 0.9, inf]
    sensitivity = [1.0, 1.0, 1.0, 1.0, 1.0, 0.6, 0.4, 0.4, 0.2, 0.0]
    specificity = [0.0, 0.0, 0.2, 0.4, 0.6, 0.6, 0.8, 1.0, 1.0, 1.0]
    assert_rows(
        roc.compute_roc_curve(ten, []), list(zip(thresholds, sensitivity, specificity))
    )


def test_best_model_excludes_baseline_and_applies_tiebreakers(table):
    rows = [
        ("by f1", "baseline_logit", 0.99, 0.99, 0.99),
        ("by f1", "mitigated_xgb", 0.906, 0.817, 0.9),
        ("by f1", "mitigated_rf", 0.906, 0.828, 0.889),
        ("nulls last", "mitigated_logit", None, 0.9, 0.9),
        ("nulls last", "mitigated_xgb", 0.1, 0.1, 0.1),
        ("by order", "mitigated_xgb", 0.5, None, 0.5),
        ("by order", "mitigated_logit", 0.5, None, 0.5),
        ("nobody eligible", "baseline_logit", 0.9, 0.9, 0.9),
    ]
    scorecard_df = table(
        "trial string, model string, auc double, f1 double, accuracy double", rows
    )
    best_models_df = (
        quality.flag_best_model(scorecard_df, ["trial"])
        .where("is_best")
        .select("trial", "model")
    )
    assert dict(best_models_df.collect()) == {
        "by f1": "mitigated_rf",
        "nulls last": "mitigated_xgb",
        "by order": "mitigated_logit",
    }


def test_reweighting_can_widen_one_gap_and_narrow_the_other(scores_with):
    scored_df = scores_with(
        baseline_logit=[(52, 21, 15, 142), (60, 13, 13, 135)],
        mitigated_logit=[(57, 31, 10, 132), (64, 32, 9, 116)],
    )
    metrics_df = fairness.compute_quality_and_fairness(scored_df, ["model"])
    assert_rows(
        metrics_df.select("model", "accuracy", "f1", *FAIRNESS_METRICS),
        [
            ("baseline_logit", 0.862528, 0.783217, 0.012925, 0.045798, 0.960870),
            ("mitigated_logit", 0.818182, 0.746914, 0.051780, 0.026032, 0.880797),
        ],
    )
    reduction_df = fairness.compute_bias_reduction(metrics_df, []).select(
        "metric", "reduction_pct"
    )
    assert_rows(
        reduction_df,
        [("demographic_parity", -300.6088), ("equalized_odds", 43.1592)],
        1e-4,
    )


def test_reweighting_can_narrow_both_gaps(scores_with):
    scored_df = scores_with(
        baseline_logit=[(158, 107, 11, 10), (177, 135, 1, 2)],
        mitigated_logit=[(79, 61, 90, 56), (91, 66, 87, 71)],
    )
    reduction_df = fairness.compute_bias_reduction(
        fairness.compute_fairness_metrics(scored_df, ["model"]), []
    )
    expected = [
        ("demographic_parity", 0.063903, 0.008902, 86.0691),
        ("equalized_odds", 0.070872, 0.043780, 38.2258),
    ]
    assert_rows(reduction_df.drop("model"), expected, 1e-4)


def test_undefined_fairness_metrics_are_null(scores_with):
    scored_df = scores_with(
        one_gender=[(1, 1, 1, 1)],
        no_actual_positives=[(0, 1, 0, 3), (2, 1, 0, 1)],
        nobody_selected=[(0, 0, 1, 1), (0, 0, 2, 1)],
    )
    assert_rows(
        fairness.compute_fairness_metrics(scored_df, ["model"]).select(
            "model", *FAIRNESS_METRICS
        ),
        [
            ("one_gender", None, None, None),
            ("no_actual_positives", 0.5, 0.25, 1 / 3),
            ("nobody_selected", 0.0, 0.0, None),
        ],
    )


def test_fairness_ratio_bounds_are_inclusive(scores_with):
    tp_counts = {"lowest": 16, "too_low": 15, "highest": 25, "too_high": 26}
    scored_df = scores_with(
        **{name: [(n, 0, 30 - n, 0), (20, 0, 10, 0)] for name, n in tp_counts.items()}
    )
    checks_df = fairness.check_fairness(
        fairness.compute_group_error_rates(scored_df, ["model"]), ["model"]
    )
    passed = dict(checks_df.where("metric = 'tpr'").select("model", "passed").collect())
    assert passed == {
        "lowest": True,
        "too_low": False,
        "highest": True,
        "too_high": False,
    }


def assert_close_to_exact_roc(curve, scored_pdf):
    curve = curve.sort_values("percent_no")
    probability = scored_pdf.probability
    is_positive = scored_pdf.outcome == 1
    assert list(curve.percent_no) == list(range(101))
    assert curve.threshold.is_monotonic_increasing
    assert set(curve.n_scores) == {len(scored_pdf)}
    assert (
        abs(curve.auc - brute_force.auc(scored_pdf.outcome, probability)).max() < 0.002
    )
    for point in curve.itertuples():
        below_threshold = probability < point.threshold
        assert below_threshold.mean() <= point.percent_no / 100 + 0.002
        assert (probability <= point.threshold).mean() >= point.percent_no / 100 - 0.002
        assert point.sensitivity == pytest.approx(
            1 - below_threshold[is_positive].mean(), abs=0.002
        )
        assert point.specificity == pytest.approx(
            below_threshold[~is_positive].mean(), abs=0.002
        )


def test_approx_roc_curves_within_tolerance_on_logged_scores(spark, data_dir):
    scores_by_model = (
        load_logged_scores(spark, data_dir).toPandas().groupby(["dataset", "model"])
    )
    curves = (
        evaluation.approx_roc_curve(spark, data_dir)
        .toPandas()
        .groupby(["dataset", "model"])
    )
    assert curves.groups.keys() == scores_by_model.groups.keys()
    for model, curve in curves:
        assert_close_to_exact_roc(curve, scores_by_model.get_group(model))


def test_approx_roc_curve_handles_class_imbalance_and_tied_scores(spark):
    outcome = (col("id") % 100 == 0).cast("int")
    probability = when(col("id") % 3 == 0, 0.5).otherwise(
        (rand(1) + outcome * 0.3) / 1.3
    )
    scored_df = spark.range(40_000).withColumns(
        {"outcome": outcome, "probability": probability}
    )
    assert_close_to_exact_roc(
        roc.compute_approx_roc_curve(scored_df, []).toPandas(), scored_df.toPandas()
    )
