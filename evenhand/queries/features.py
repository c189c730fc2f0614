"""Queries for training inputs: bias-mitigating sample weights and the preprocessing recipe."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from evenhand.cluster import run_concurrently, new_scratch_path, create_small_table
from evenhand.datasets import APPLICATIONS, DATASETS, Dataset
from evenhand.models.learners import feature_table
from evenhand.models.recipe import Recipe
from evenhand.operators import reweight
from evenhand.operators.prepare import is_complete
from evenhand.operators.requests import parse_requests, scale_requests
from evenhand.queries.inputs import (
    all_labels,
    fit_dataset_recipe,
    union_dataset_reports,
    stored,
)
from evenhand.sources.tables import read_records, read_requests

# Maps each term in the applications recipe to its feature table column.
_FEATURE_COLUMNS = {
    "gender": "z_gender",
    "education_level_Masters": "z_masters",
    **{name: f"z_{name}" for name in APPLICATIONS.measures},
}


def cell_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the record count and balancing weight of each (gender, outcome) cell."""
    counts_df = reweight.compute_cell_counts(all_labels(spark, data_dir), ["dataset"])
    return reweight.with_cell_weights(counts_df, ["dataset"]).drop("n_cells")


def reweight_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each record the weight of its (gender, outcome) cell."""
    return reweight.reweight(all_labels(spark, data_dir), ["dataset"]).drop("n_cells")


def reweight_within_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight labelled applications to balance the (gender, outcome) cells within each company."""
    records = read_records(spark, data_dir, APPLICATIONS, ["company"])
    labelled_df = records.dropna(subset=["gender", "outcome"])
    return reweight.reweight(
        labelled_df.select("record_id", "company", "gender", "outcome"), ["company"]
    )


def reweighted_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each gender's selection rate and predictor means before and after reweighting."""

    def compute_balance(dataset: Dataset, records: DataFrame) -> DataFrame:
        complete_df = records.filter(is_complete(dataset.predictors))
        return reweight.compute_weighted_balance(
            complete_df, [*dataset.measures, "outcome"], ["dataset"]
        )

    return union_dataset_reports(spark, data_dir, compute_balance)


def _fit_and_reload_recipes(spark: SparkSession, data_dir: str) -> dict[str, Recipe]:
    def fit_and_reload(dataset: Dataset) -> tuple[str, Recipe]:
        recipe_dir = new_scratch_path(spark, "recipe")
        fit_dataset_recipe(dataset, read_records(spark, data_dir, dataset)).save(
            spark, recipe_dir
        )
        return dataset.name, Recipe.load(spark, recipe_dir)

    return dict(run_concurrently(spark, fit_and_reload, DATASETS))


def fit_recipe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save each dataset's recipe; return its terms, ``kept`` flags and scaling parameters."""
    terms = [
        (dataset, term.name, term.kept, term.center, term.spread)
        for dataset, recipe in _fit_and_reload_recipes(spark, data_dir).items()
        for term in recipe.terms
    ]
    schema = "dataset string, term string, kept boolean, center double, spread double"
    return create_small_table(spark, terms, schema)


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the encoded, scaled and weighted applications that all learners train on."""
    records = read_records(spark, data_dir, APPLICATIONS)
    complete_df = records.filter(is_complete(APPLICATIONS.predictors))
    features_df = feature_table(complete_df, fit_dataset_recipe(APPLICATIONS, records))
    scaled_cols = [
        (col(term) if term in features_df.columns else lit(None).cast("double")).alias(
            column
        )
        for term, column in _FEATURE_COLUMNS.items()
    ]
    return stored(
        features_df.select("record_id", "outcome", "weight", *scaled_cols), "features"
    )


def apply_recipe_to_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the terms of each request record using the saved recipe for its route."""
    requests_df = read_requests(spark, data_dir).select("request_id", "body")
    records = parse_requests(requests_df).filter(col("error").isNull()).distinct()
    scaled_df = scale_requests(records, _fit_and_reload_recipes(spark, data_dir))
    return scaled_df.select("request_id", "record_no", "term", "route", "scaled_value")
