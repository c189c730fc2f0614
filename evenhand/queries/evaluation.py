"""Model quality and fairness queries, based on logged scores or stored model parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from evenhand.cluster import new_scratch_path, spread
from evenhand.datasets import APPLICATIONS, CANDIDATES
from evenhand.defaults import LOGIT_MODELS, MITIGATED_MODELS, PRIVILEGED_GROUP
from evenhand.models.base import score_models, with_residuals
from evenhand.operators import fairness, quality, roc
from evenhand.operators.columns import union_by_name
from evenhand.operators.fairness import FAIRNESS_METRICS
from evenhand.operators.ordering import compute_range_boundaries
from evenhand.operators.scores import get_latest_scores, with_predictions
from evenhand.plans import release
from evenhand.plans.fairness import fairness_records, write_fairness
from evenhand.plans.stage import run_stage
from evenhand.queries.inputs import all_labels, load_logged_scores
from evenhand.sources.tables import read_table

_MODEL_KEY = ["dataset", "model"]


def attach_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each record to its latest logged score per model, keeping unscored records."""
    scores_df = get_latest_scores(read_table(spark, data_dir, "model_scores"))
    return with_predictions(all_labels(spark, data_dir), scores_df).select(
        "dataset",
        "record_id",
        "model",
        "gender",
        "outcome",
        "probability",
        "prediction",
    )


def score_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each record's probability, prediction and residual with its dataset's stored models."""
    columns = ["dataset", "record_id", "model", "probability", "prediction", "residual"]
    return union_by_name(
        with_residuals(
            score_models(spread(model_set.records), model_set.models)
        ).select(*columns)
        for model_set in release.load_model_sets(spark, data_dir)
    )


def model_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, F1 and exact AUC per logged model, and flag the best mitigated model."""
    scorecard_df = quality.build_scorecard(
        load_logged_scores(spark, data_dir), _MODEL_KEY
    )
    return quality.flag_best_model(scorecard_df, ["dataset"]).select(
        *_MODEL_KEY, "tp", "fp", "fn", "tn", "accuracy", "f1", "auc", "is_best"
    )


def best_model_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the mitigated model that best predicts each company's decisions."""
    scored_df = load_logged_scores(
        spark, data_dir, [APPLICATIONS], MITIGATED_MODELS, ["company"]
    )
    scorecard_df = quality.flag_best_model(
        quality.build_scorecard(scored_df, ["company", "model"]), ["company"]
    )
    return scorecard_df.filter("is_best").select(
        "company", "model", "n_scores", "auc", "f1", "accuracy"
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC curve for each logged model."""
    return roc.compute_roc_curve(load_logged_scores(spark, data_dir), _MODEL_KEY)


def roc_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC curve for each logged model and non-null gender."""
    scored_df = load_logged_scores(spark, data_dir).dropna(subset=["gender"])
    return roc.compute_roc_curve(scored_df, [*_MODEL_KEY, "gender"])


def approx_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 101-point ROC curve and approximate AUC per logged model, without sorting scores."""
    return roc.compute_approx_roc_curve(load_logged_scores(spark, data_dir), _MODEL_KEY)


def auc_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute AUC per logged model and gender, with the gap to the privileged group."""
    scored_df = load_logged_scores(spark, data_dir).dropna(subset=["gender"])
    privileged_auc = F.max(when(col("gender") == PRIVILEGED_GROUP, col("auc")))
    auc_gap = col("auc") - privileged_auc.over(Window.partitionBy(*_MODEL_KEY))
    return quality.compute_roc_auc(scored_df, [*_MODEL_KEY, "gender"]).withColumn(
        "auc_gap", auc_gap
    )


def errors_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's error metrics by education, recruitment strategy and gender."""
    categorical_cols = list(CANDIDATES.categories)
    scored_df = load_logged_scores(
        spark, data_dir, [CANDIDATES], details=categorical_cols
    )
    return quality.compute_cohort_errors(
        scored_df, ["model"], [*categorical_cols, "gender"]
    )


def accuracy_fairness_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logged model's quality, fairness and accuracy change from the baseline."""
    boundaries = compute_range_boundaries(
        read_table(spark, data_dir, "model_scores"), "probability"
    )
    metrics_df = fairness.compute_quality_and_fairness(
        load_logged_scores(spark, data_dir), _MODEL_KEY, edges=boundaries
    )
    accuracy_change = col("accuracy") - quality.get_baseline_value(
        "accuracy", ["dataset"]
    )
    return metrics_df.select(
        *_MODEL_KEY,
        "accuracy",
        "f1",
        "auc",
        *FAIRNESS_METRICS,
        accuracy_change.alias("accuracy_change"),
    )


def decision_flips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count positive predictions gained or lost relative to the baseline, per model and gender."""
    return fairness.count_decision_flips(
        load_logged_scores(spark, data_dir), ["dataset"]
    )


def group_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion matrix counts and error rates per logged model and gender."""
    return fairness.compute_group_error_rates(
        load_logged_scores(spark, data_dir), _MODEL_KEY
    )


def bias_reduction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logged model's percentage reduction of the baseline's parity and odds gaps."""
    metrics_df = fairness.compute_fairness_metrics(
        load_logged_scores(spark, data_dir), _MODEL_KEY
    )
    return fairness.compute_bias_reduction(metrics_df, ["dataset"])


def fairness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether five metrics per gender are within 0.8 to 1.25 times the privileged group's."""
    return fairness.check_fairness(group_error_rates(spark, data_dir), _MODEL_KEY)


def parity_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute parity loss against the privileged group for twelve metrics, summed over genders."""
    return fairness.parity_loss(group_error_rates(spark, data_dir), _MODEL_KEY)


def fairness_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fairness metrics and the four-fifths rule result per company and logged model."""
    scored_df = load_logged_scores(spark, data_dir, [APPLICATIONS], details=["company"])
    metrics_df = fairness.compute_fairness_metrics(scored_df, ["company", "model"])
    return metrics_df.select(
        "company", "model", "n_scores", *FAIRNESS_METRICS, "adverse_impact"
    )


def fairness_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logged model's accuracy and fairness at thresholds from 0 to 1."""
    sweep_df = fairness.sweep_thresholds(
        load_logged_scores(spark, data_dir), _MODEL_KEY
    )
    return sweep_df.select(
        *_MODEL_KEY, "cutoff_pct", "n_selected", "accuracy", *FAIRNESS_METRICS
    )


def evaluate_model_fairness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored logistic models' fairness reports; return metrics and bias reduction."""
    model_sets = release.load_model_sets(spark, data_dir, LOGIT_MODELS)
    reports = release.evaluate_fairness(
        spark, model_sets, new_scratch_path(spark, "fairness")
    )
    return reports.report("metrics").join(
        reports.report("bias_reduction"), _MODEL_KEY, "left"
    )


def store_fairness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back the counts, metrics, ratios, checks and parity loss for each gender."""
    model_sets = release.load_model_sets(spark, data_dir, LOGIT_MODELS)
    reports = release.evaluate_fairness(
        spark, model_sets, new_scratch_path(spark, "fairness")
    )
    return reports.report("profile")


def fairness_report_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the logged logistic models' fairness report and return it as JSON records."""
    scored_df = load_logged_scores(spark, data_dir, models=LOGIT_MODELS)
    output_dir = new_scratch_path(spark, "fairness")
    run_stage(
        spark, output_dir, lambda version_dir: write_fairness(scored_df, version_dir)
    )
    return fairness_records(spark, output_dir)
