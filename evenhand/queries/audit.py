"""Queries that audit recorded decisions for bias and profile the underlying distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, when

from evenhand.cluster import spread
from evenhand.datasets import APPLICATIONS, CANDIDATES
from evenhand.functions.encoding import encode_binary
from evenhand.functions.reshape import unpivot_entries
from evenhand.functions.utc import month_start
from evenhand.operators import impact, profile
from evenhand.operators.columns import union_by_name
from evenhand.operators.density import kernel_density
from evenhand.operators.impact import PAIR_COUNTS
from evenhand.operators.quantiles import compute_approx_percentiles
from evenhand.plans import audit
from evenhand.queries.inputs import (
    union_dataset_reports,
    load_prepared_tables,
    create_study_from_tables,
)
from evenhand.sources.tables import read_records, read_table


def audit_label_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all label audit reports; return the selection rates and disparate impact by gender."""
    return create_study_from_tables(spark, data_dir).audit().report("selection_rates")


def group_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of each numeric column, including the outcome, per dataset and gender."""
    return union_dataset_reports(spark, data_dir, audit.means_by_group)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between each dataset's numeric columns."""
    return union_dataset_reports(spark, data_dir, audit.correlations)


def interview_score_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact kernel density of interview scores per dataset and gender."""
    return audit.focus_density(load_prepared_tables(spark, data_dir))


def _unpivot_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_by_name(
        profile.unpivot_variables(
            spread(records), ["dataset", "gender"], dataset.measures
        )
        for dataset, records in load_prepared_tables(spark, data_dir)
    )


def approx_predictor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of each numeric predictor per gender using fixed-size sketches."""
    return compute_approx_percentiles(
        _unpivot_measures(spark, data_dir), ["dataset", "gender", "variable"]
    )


def approx_predictor_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the binned kernel density of each numeric predictor per gender."""
    unpivoted_df = _unpivot_measures(spark, data_dir)
    return kernel_density(unpivoted_df, ["dataset", "variable"], bins_per_bandwidth=16)


def impact_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the four-fifths rule to each company's decisions, overall and per job."""
    job_key = ["company", "job_applied"]
    counts_df = impact.compute_pair_counts(
        read_records(spark, data_dir, APPLICATIONS, job_key), job_key
    )
    rollup_df = impact.with_subtotals(counts_df, ["company"], "job_applied")
    return impact.with_pair_impact(rollup_df).select(
        when(col("is_subtotal"), "company").otherwise("job").alias("scope"),
        *job_key,
        *PAIR_COUNTS,
        "disparate_impact",
        "adverse_impact",
    )


def impact_by_job_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly and cumulative disparate impact for each job."""
    records = read_records(spark, data_dir, APPLICATIONS, ["job_applied", "applied_at"])
    month = month_start(col("applied_at")).alias("month_start")
    counts_df = impact.compute_pair_counts(
        records.dropna(subset=["applied_at"]), ["job_applied", month]
    )
    monthly_df = impact.with_pair_impact(counts_df).drop("adverse_impact", "rate_gap")
    return impact.with_cumulative_impact(monthly_df, ["job_applied"], "month_start")


def impact_by_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute selection rates and disparate impact for raw attributes of any cardinality."""
    attributes = ["gender", "education_level", "university", "job_applied"]
    decision_col = APPLICATIONS.decision
    labelled_df = read_table(spark, data_dir, "applications").dropna(
        subset=[decision_col]
    )
    unpivoted_df = labelled_df.select(
        encode_binary(col(decision_col), APPLICATIONS.binary[decision_col]).alias(
            "outcome"
        ),
        unpivot_entries(
            "attribute", {name: {"group_value": col(name)} for name in attributes}
        ),
    )
    rates_df = impact.compute_selection_rates(
        unpivoted_df, ["attribute", "group_value"]
    )
    return impact.with_ratio_to_best(rates_df, ["attribute"]).drop(
        "n_decided", "adverse_impact"
    )


def impact_by_gender_and_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hiring rates by gender and 10-year age band to the highest per recruitment strategy."""
    labelled_df = read_records(spark, data_dir, CANDIDATES).dropna(subset=["outcome"])
    binned_df = labelled_df.withColumn(
        "age_band", (floor(col("age") / 10) * 10).try_cast("int")
    )
    rates_df = impact.compute_selection_rates(
        binned_df, ["recruitment_strategy", "gender", "age_band"]
    )
    return (
        impact.with_ratio_to_best(rates_df, ["recruitment_strategy"])
        .drop("n_decided", "disparate_impact")
        .withColumnsRenamed({"n_selected": "n_hired", "selection_rate": "hiring_rate"})
    )


def impact_within_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute disparate impact per education level and interview score decile."""
    cohort_key = ["education_level", "interview_score"]
    records = read_records(spark, data_dir, APPLICATIONS).dropna(subset=cohort_key)
    counts_df = impact.compute_pair_counts(records, cohort_key)
    deciles_df = impact.bin_by_score_quantile(
        counts_df, ["education_level"], "interview_score", bands=10
    )
    report_df = impact.with_pair_impact(deciles_df).drop("adverse_impact", "rate_gap")
    return report_df.withColumnRenamed("band", "score_decile")


def gender_proxies_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each numeric predictor with gender and with the outcome, per company."""
    records = read_records(spark, data_dir, APPLICATIONS, ["company"])
    return profile.compute_proxy_strength(records, ["company"], APPLICATIONS.measures)
