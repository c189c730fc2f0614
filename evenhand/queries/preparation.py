"""Queries for loading, validating, encoding and splitting records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from evenhand.cluster import new_scratch_path
from evenhand.datasets import APPLICATIONS, CANDIDATES, DATASETS
from evenhand.functions.encoding import encode_ordinal
from evenhand.operators import sampling
from evenhand.operators.columns import drop_columns, union_by_name, prepend_tag_columns
from evenhand.operators.prepare import (
    count_incomplete_values,
    count_levels,
    index_levels,
)
from evenhand.plans.preparation import read_split, write_split
from evenhand.queries.inputs import all_labels, stored, create_study_from_uploads
from evenhand.sources.csv_files import read_report, write_report
from evenhand.sources.tables import read_records, read_table, read_upload_lines
from evenhand.sources.uploads import (
    infer_column_types,
    load_records,
    get_malformed_lines,
)


def prepare_and_split_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, encode, split and store the uploads; count records by dataset, outcome and split."""
    study = create_study_from_uploads(spark, data_dir)
    split_df = union_by_name(
        study.split_records(d).select("dataset", "outcome", "split") for d in DATASETS
    )
    return split_df.groupBy("dataset", "outcome", "split").agg(
        count("*").alias("n_records")
    )


def load_application_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load uploaded applications as typed rows and quarantine malformed lines."""
    lines = read_upload_lines(spark, data_dir)
    return load_records(
        lines, APPLICATIONS, new_scratch_path(spark, "quarantine"), keyed=False
    )


def load_candidate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store uploaded candidates with surrogate keys and quarantine malformed lines."""
    lines = read_upload_lines(spark, data_dir)
    records = load_records(lines, CANDIDATES, new_scratch_path(spark, "quarantine"))
    return stored(records, "candidates")


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarantined lines by uploaded file and rejection reason."""
    lines = read_upload_lines(spark, data_dir)
    malformed = union_by_name(
        get_malformed_lines(lines, dataset) for dataset in DATASETS
    )
    by_reason = malformed.groupBy("dataset", "file_id", col("problem").alias("reason"))
    return by_reason.agg(count("*").alias("n_lines"))


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each uploaded file's column types to detect text in numeric columns."""
    return infer_column_types(read_upload_lines(spark, data_dir))


def prepare_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the applications with gender, education and decision encoded, without identifiers."""
    education_code = encode_ordinal(
        col("education_level"), APPLICATIONS.categories["education_level"]
    )
    prepared = read_records(spark, data_dir, APPLICATIONS).select(
        "record_id",
        "gender",
        "education_level",
        education_code.alias("education_code"),
        *APPLICATIONS.measures,
        col("outcome").alias(APPLICATIONS.decision),
    )
    return stored(prepared, "prepared")


def export_applications_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw applications to CSV and read them back."""
    path = new_scratch_path(spark, "export")
    write_report(
        drop_columns(read_table(spark, data_dir, "applications"), ["applied_at"]), path
    )
    return read_report(spark, path)


def category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the levels of the categorical columns, including high-cardinality columns."""
    categorical_columns = [
        (APPLICATIONS, ["university", "company", "job_applied"]),
        (CANDIDATES, list(CANDIDATES.categories)),
    ]
    counts = union_by_name(
        prepend_tag_columns(
            count_levels(read_table(spark, data_dir, d.table), columns), dataset=d.name
        )
        for d, columns in categorical_columns
    )
    return index_levels(counts, ["dataset"])


def incomplete_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and invalid values that exclude training rows, by dataset, gender and column."""
    return union_by_name(
        prepend_tag_columns(
            count_incomplete_values(read_table(spark, data_dir, d.table), d),
            dataset=d.name,
        )
        for d in DATASETS
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a reproducible, exact 70/30 split stratified by dataset and outcome."""
    records = all_labels(spark, data_dir).drop("gender")
    split_df = sampling.stratified_split(records, ["dataset", "outcome"])
    path = new_scratch_path(spark, "split")
    write_split(split_df, path)
    return read_split(split_df, path)


def stable_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split roughly 70/30 by applicant, keeping assignments stable as the table grows."""
    applications = read_table(spark, data_dir, "applications").select(
        "record_id", "applicant_id"
    )
    return sampling.stable_split(applications, unit="applicant_id")
