"""Shared input helpers for the queries."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from evenhand.cluster import run_concurrently, new_scratch_path
from evenhand.datasets import DATASETS, Dataset
from evenhand.defaults import ALL_MODELS, NUM_TREES
from evenhand.models.learners import build_model_suite
from evenhand.models.recipe import Recipe, fit_recipe, learn_levels
from evenhand.operators.columns import filter_cohort, union_by_name
from evenhand.operators.prepare import is_complete
from evenhand.operators.scores import get_latest_scores, with_outcomes
from evenhand.plans.preparation import TableSource, UploadSource
from evenhand.plans.study import Study
from evenhand.sources.tables import read_records, read_table, read_upload_lines


def load_prepared_tables(
    spark: SparkSession, data_dir: str
) -> list[tuple[Dataset, DataFrame]]:
    """Return each dataset paired with its prepared records."""
    return [(dataset, read_records(spark, data_dir, dataset)) for dataset in DATASETS]


def union_dataset_reports(
    spark: SparkSession,
    data_dir: str,
    build_report: Callable[[Dataset, DataFrame], DataFrame],
) -> DataFrame:
    """Build a report from each dataset's prepared records concurrently and union the results."""
    tables = load_prepared_tables(spark, data_dir)
    return union_by_name(
        run_concurrently(spark, lambda table: build_report(*table), tables)
    )


def all_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``dataset``, ``record_id``, ``gender`` and ``outcome`` of every record."""
    columns = ["dataset", "record_id", "gender", "outcome"]
    return union_by_name(
        records.select(*columns) for _, records in load_prepared_tables(spark, data_dir)
    )


def load_logged_scores(
    spark: SparkSession,
    data_dir: str,
    datasets: Sequence[Dataset] = DATASETS,
    models: Sequence[str] | None = None,
    details: Sequence[str] = (),
) -> DataFrame:
    """Load the latest logged scores valid for evaluation, with gender, outcome and ``details``."""
    score_log_df = read_table(spark, data_dir, "model_scores")
    score_log_df = filter_cohort(
        score_log_df, dataset=[dataset.name for dataset in datasets]
    )
    if models is not None:
        score_log_df = filter_cohort(score_log_df, model=list(models))
    records = union_by_name(
        read_records(spark, data_dir, dataset, keep=dataset.identifiers).select(
            "dataset", "record_id", "gender", "outcome", *details
        )
        for dataset in datasets
    )
    return with_outcomes(get_latest_scores(score_log_df), records)


def fit_dataset_recipe(dataset: Dataset, records: DataFrame) -> Recipe:
    """Fit a recipe, using all records for category levels and only complete records for scaling."""
    complete_df = records.filter(is_complete(dataset.predictors))
    return fit_recipe(
        complete_df, dataset.predictors, learn_levels(records, dataset.categories)
    )


def create_study_from_tables(
    spark: SparkSession,
    data_dir: str,
    models: Sequence[str] = ALL_MODELS,
    trees: int = NUM_TREES,
) -> Study:
    """Create a study from the tables in ``data_dir``, splitting only their complete records."""
    source = TableSource(spark, data_dir)
    root = new_scratch_path(spark, "study")
    return Study(
        spark,
        source,
        root,
        learners=build_model_suite(models, trees),
        split_complete_only=True,
    )


def create_study_from_uploads(
    spark: SparkSession, data_dir: str, trees: int = NUM_TREES
) -> Study:
    """Create a study from the uploaded CSV files."""
    source = UploadSource(read_upload_lines(spark, data_dir))
    return Study(
        spark,
        source,
        new_scratch_path(spark, "study"),
        learners=build_model_suite(trees=trees),
    )


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame as Parquet to a new scratch directory and read it back."""
    path = new_scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
