"""Queries that run individual pipeline steps so their output can be inspected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, expr, get

from evenhand.cluster import new_scratch_path
from evenhand.datasets import APPLICATIONS, CANDIDATES, Dataset
from evenhand.defaults import MITIGATED_BOOSTING, MITIGATED_MODELS
from evenhand.functions.encoding import (
    cast_integer,
    restrict_to_levels,
    encode_binary,
    encode_ordinal,
)
from evenhand.functions.reshape import unpivot_entries, alias_columns
from evenhand.models.base import with_residuals
from evenhand.models.recipe import build_terms, learn_levels
from evenhand.operators import fairness, impact, quality, reweight
from evenhand.operators.columns import drop_columns, filter_cohort, union_by_name
from evenhand.operators.sampling import get_first_rows
from evenhand.plans import audit
from evenhand.plans.model_set import score_model_sets
from evenhand.plans.release import load_model_sets
from evenhand.queries.inputs import (
    all_labels,
    fit_dataset_recipe,
    load_logged_scores,
    union_dataset_reports,
    load_prepared_tables,
)
from evenhand.sources.csv_files import read_csv, write_csv
from evenhand.sources.tables import read_records, read_table, read_upload_lines
from evenhand.sources.uploads import get_valid_lines

_MODEL_KEY = ["dataset", "model"]


def _count_by_value(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).agg(count("*").alias("n_records"))


def reimport_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the candidates to CSV and read them back with schema inference."""
    path = new_scratch_path(spark, "export")
    write_csv(read_table(spark, data_dir, "candidates"), path)
    return read_csv(spark, path)


def binary_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the binary code for each raw gender and decision value; 'male' encodes as 0."""
    codes = {
        name: {"raw": col(name), "code": encode_binary(col(name), positive_label)}
        for name, positive_label in APPLICATIONS.binary.items()
    }
    applications = read_table(spark, data_dir, "applications")
    return _count_by_value(applications.select(unpivot_entries("column_name", codes)))


def education_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the level and code for each raw education value; unknown values map to null."""
    raw = col("education_level")
    levels = APPLICATIONS.categories["education_level"]
    codes = {
        "raw": raw,
        "level": restrict_to_levels(raw, levels),
        "code": encode_ordinal(raw, levels),
    }
    return _count_by_value(
        read_table(spark, data_dir, "applications").select(*alias_columns(codes))
    )


def integer_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed value of each raw string in the uploaded candidates' integer columns."""
    lines = get_valid_lines(read_upload_lines(spark, data_dir), CANDIDATES)
    raw_fields = {
        field.name: {"raw": get("fields", position)}
        for position, field in enumerate(CANDIDATES.fields)
        if field.dtype == "int"
    }
    counts = _count_by_value(lines.select(unpivot_entries("column_name", raw_fields)))
    return counts.withColumn("number", cast_integer(col("raw")))


def anonymous_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the applicant, university, employer and job identifiers from the raw applications."""
    return drop_columns(
        read_table(spark, data_dir, "applications"), APPLICATIONS.identifiers
    )


def prepared_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both datasets' prepared records, filling missing predictor columns with null."""

    def cast_categories_to_string(dataset: Dataset, records: DataFrame) -> DataFrame:
        return records.withColumns(
            {c: col(c).cast("string") for c in dataset.categories}
        )

    return union_dataset_reports(spark, data_dir, cast_categories_to_string)


def numeric_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the candidates' numeric columns for computing means and correlations."""
    return audit.numeric_view(CANDIDATES, read_records(spark, data_dir, CANDIDATES))


def interview_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both datasets' interview scores into one column, with dataset and gender."""
    return audit.focus_scores(load_prepared_tables(spark, data_dir))


def selected_women(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to gender 0 and outcome 1, the denominator of that gender's true-positive rate."""
    return filter_cohort(all_labels(spark, data_dir), gender=0, outcome=1)


def cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records by dataset, gender and outcome."""
    return reweight.compute_cell_counts(all_labels(spark, data_dir), ["dataset"])


def selection_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the selection rate per dataset and gender over records with a known outcome."""
    return impact.compute_selection_rates(
        all_labels(spark, data_dir), ["dataset", "gender"]
    )


def disparate_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each dataset's min/max selection rate ratio and apply the four-fifths rule."""
    return audit.impact_summary(
        audit.label_impact(load_prepared_tables(spark, data_dir))
    )


def means_side_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute means per dataset and gender in wide format, with null for missing columns."""

    def compute_means(dataset: Dataset, records: DataFrame) -> DataFrame:
        columns = [avg(name).alias(name) for name in (*dataset.measures, "outcome")]
        return records.groupBy("dataset", "gender").agg(*columns)

    return union_dataset_reports(spark, data_dir, compute_means)


def encoded_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidates' predictors, one-hot encoding categories without their first level."""
    records = read_records(spark, data_dir, CANDIDATES)
    terms = build_terms(
        CANDIDATES.predictors, learn_levels(records, CANDIDATES.categories)
    )
    return records.select(
        "record_id", *[expr(term.raw_sql).alias(term.name) for term in terms]
    )


def varying_candidate_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the candidates and drop terms with zero variance over the complete records."""
    records = read_records(spark, data_dir, CANDIDATES)
    terms = fit_dataset_recipe(CANDIDATES, records).kept_terms
    return records.select(
        "record_id", *[expr(term.raw_sql).alias(term.name) for term in terms]
    )


def scaled_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale all candidates' terms by the means and standard deviations of the complete records."""
    records = read_records(spark, data_dir, CANDIDATES)
    return records.select(
        "record_id", *alias_columns(fit_dataset_recipe(CANDIDATES, records).scaled())
    )


def _compute_logged_metric(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    metric = quality.confusion_at_threshold().measures()[name]
    return (
        load_logged_scores(spark, data_dir)
        .groupBy(*_MODEL_KEY)
        .agg(metric.value.alias(name))
    )


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logged model's classification accuracy."""
    return _compute_logged_metric(spark, data_dir, "accuracy")


def f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logged model's F1 score for outcome 1."""
    return _compute_logged_metric(spark, data_dir, "f1")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logged model's exact area under the ROC curve."""
    return quality.compute_roc_auc(load_logged_scores(spark, data_dir), _MODEL_KEY)


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each dataset's best mitigated model based on the logged scores."""
    scorecard = quality.build_scorecard(
        load_logged_scores(spark, data_dir, models=MITIGATED_MODELS), _MODEL_KEY
    )
    best_models = quality.flag_best_model(scorecard, ["dataset"]).filter("is_best")
    return best_models.select(*_MODEL_KEY, "auc", "f1", "accuracy")


def _compute_logged_fairness(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    metrics = fairness.compute_fairness_metrics(
        load_logged_scores(spark, data_dir), _MODEL_KEY
    )
    return metrics.select(*_MODEL_KEY, *columns)


def demographic_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logged model's selection rates by gender and their absolute difference."""
    return _compute_logged_fairness(
        spark, data_dir, "rate_0", "rate_1", "demographic_parity"
    )


def equalized_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the larger of the TPR and FPR gaps between genders for each logged model."""
    return _compute_logged_fairness(spark, data_dir, "equalized_odds")


def disparate_impact_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the four-fifths rule to each logged model's predictions."""
    return _compute_logged_fairness(
        spark, data_dir, "disparate_impact_ratio", "adverse_impact"
    )


def fairness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all three fairness metrics for each logged model."""
    return _compute_logged_fairness(
        spark, data_dir, "n_scores", *fairness.FAIRNESS_METRICS
    )


def background_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the boosted model's scores and residuals on its explanation background data."""
    return with_residuals(
        score_model_sets(load_model_sets(spark, data_dir, [MITIGATED_BOOSTING]))
    )


def explained_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record from each dataset that the break-down report explains."""
    model_sets = load_model_sets(spark, data_dir, names=())
    return union_by_name(
        get_first_rows(model_set.background, ["dataset"]) for model_set in model_sets
    )
