"""Queries for publishing models and scoring logged prediction requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, broadcast, col, lit, when

from evenhand.cluster import new_scratch_path
from evenhand.datasets import DATASETS
from evenhand.defaults import MITIGATED_FOREST, MITIGATED_MODELS, NUM_TREES
from evenhand.models.store import ServingLocation
from evenhand.operators import requests
from evenhand.operators.fairness import FAIRNESS_METRICS, compute_fairness_metrics
from evenhand.plans import release
from evenhand.plans.model_set import ModelSet, score_model_sets
from evenhand.plans.serving import respond, score_request_table
from evenhand.queries.inputs import create_study_from_tables
from evenhand.sources.tables import read_requests


def parse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse logged requests into typed records. A malformed request produces an error row."""
    bodies = read_requests(spark, data_dir).select("request_id", "body")
    return requests.parse_requests(bodies).distinct()


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each logged request with its route's stored random forest and write the responses."""
    serving_models = release.load_serving_models(spark, data_dir)
    output_path = new_scratch_path(spark, "responses")
    return score_request_table(
        read_requests(spark, data_dir), serving_models, output_path
    )


def score_requests_with_fairness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score requests and attach model fairness metrics for reviewing questionable predictions."""
    model_sets = release.load_model_sets(spark, data_dir, [MITIGATED_FOREST])
    serving_models = {
        s.dataset.name: forest for s in model_sets for forest in s.models.values()
    }
    response_columns = ["prediction", "probability", "error"]
    responses = respond(
        read_requests(spark, data_dir), serving_models, ["route", *response_columns]
    )
    metrics_by_route = broadcast(
        compute_fairness_metrics(score_model_sets(model_sets), ["dataset"])
    )
    join_condition = (col("route") == col("dataset")) & col("error").isNull()
    return responses.join(metrics_by_route, join_condition, "left").select(
        "request_id", "record_no", *response_columns, *FAIRNESS_METRICS
    )


def request_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful responses and errors by type, per caller and month."""
    parsed = requests.parse_requests(read_requests(spark, data_dir))
    responses = requests.predict_requests(
        parsed, release.load_serving_models(spark, data_dir)
    )
    return requests.summarise_responses(responses)


def publish_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each dataset's best stored model, and score its records with the published copy."""
    serving = ServingLocation(spark, new_scratch_path(spark, "serving"))
    model_sets = release.load_model_sets(spark, data_dir, MITIGATED_MODELS)
    best_models = release.publish(model_sets, serving)

    def with_published_model(model_set: ModelSet) -> ModelSet:
        return model_set._replace(
            models=dict(serving.load([model_set.dataset.name]).values())
        )

    rescored = score_model_sets(map(with_published_model, model_sets))
    means = rescored.groupBy("dataset").agg(
        avg("probability").alias("mean_probability")
    )
    return best_models.join(means, "dataset").select(
        "dataset",
        "model",
        col("n_scores").alias("n_records"),
        *("auc", "f1", "accuracy", "mean_probability"),
    )


def serve_trained_model(
    spark: SparkSession, data_dir: str, trees: int = NUM_TREES
) -> DataFrame:
    """Train the mitigated models, publish each dataset's best, and score all requests with it."""
    study = create_study_from_tables(spark, data_dir, MITIGATED_MODELS, trees)
    study.publish()
    published = study.serving.load(dataset.name for dataset in DATASETS)
    serving_models = {route: entry.model for route, entry in published.items()}
    model_name = lit(None).cast("string")
    for route, entry in published.items():
        is_scored_by_route = (col("route") == route) & col("error").isNull()
        model_name = when(is_scored_by_route, entry.name).otherwise(model_name)
    columns = ["route", "error", model_name.alias("model"), "probability", "prediction"]
    return respond(read_requests(spark, data_dir), serving_models, columns)
