"""Jobs that run on the stored models of a previous release, without retraining."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from evenhand.cluster import run_concurrently
from evenhand.datasets import DATASETS, Dataset, get_protected_group_name
from evenhand.defaults import ALL_MODELS, MITIGATED_FOREST
from evenhand.models.base import Model
from evenhand.models.store import ServingLocation
from evenhand.operators.quality import build_scorecard
from evenhand.plans.explanation import write_explanations
from evenhand.plans.fairness import write_fairness
from evenhand.plans.model_set import ModelSet, score_model_sets
from evenhand.plans.serving import publish_best
from evenhand.plans.stage import StageOutput, run_stage
from evenhand.sources.model_tables import StoredModels
from evenhand.sources.tables import read_records


def load_model_sets(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str] = ALL_MODELS,
    datasets: Sequence[Dataset] = DATASETS,
    extra_columns: Sequence[str] = (),
) -> list[ModelSet]:
    """Load the named stored models and all records for each dataset."""
    store = StoredModels(spark, data_dir, names)
    return [
        ModelSet(
            d,
            store.inputs(d),
            store.models(d),
            read_records(spark, data_dir, d, extra_columns),
        )
        for d in datasets
    ]


def load_serving_models(
    spark: SparkSession, data_dir: str, model_name: str = MITIGATED_FOREST
) -> dict[str, Model]:
    """Load the named stored model for each serving route, skipping routes that lack it."""
    store = StoredModels(spark, data_dir, [model_name])
    return {d.name: model for d in DATASETS for model in store.models(d).values()}


def evaluate_fairness(
    spark: SparkSession, model_sets: Sequence[ModelSet], output_dir: str
) -> StageOutput:
    """Write the fairness reports for the models of all datasets."""
    scored_df = score_model_sets(model_sets)
    group_name = get_protected_group_name(s.dataset for s in model_sets)
    return run_stage(
        spark,
        output_dir,
        lambda version_dir: write_fairness(scored_df, version_dir, group_name),
    )


def explain(
    spark: SparkSession, model_sets: Sequence[ModelSet], output_dir: str
) -> StageOutput:
    """Write the explanation reports for each dataset."""

    def write_reports(version_dir: str) -> None:
        run_concurrently(
            spark,
            lambda s: write_explanations(s, f"{version_dir}/{s.dataset.name}"),
            model_sets,
        )

    return run_stage(spark, output_dir, write_reports)


def publish(model_sets: Sequence[ModelSet], serving: ServingLocation) -> DataFrame:
    """Evaluate the models, then publish and report the best mitigated model for each dataset."""
    models = {model_set.dataset.name: model_set.models for model_set in model_sets}
    scorecard_df = build_scorecard(score_model_sets(model_sets), ["dataset", "model"])
    return publish_best(
        scorecard_df, lambda dataset, name: models[dataset][name], serving
    )
