"""Release full-depth forests as a table of leaves and score records against a release."""

from __future__ import annotations

from collections.abc import Mapping

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pandas_udf, struct, when

from evenhand.cluster import run_concurrently, create_small_table
from evenhand.defaults import MITIGATED_FOREST, NUM_TREES
from evenhand.functions.reshape import alias_columns
from evenhand.models.export import LEAVES_SCHEMA
from evenhand.models.learners import Forest, TrainingSet
from evenhand.models.recipe import Recipe
from evenhand.operators.columns import filter_cohort, union_by_name, prepend_tag_columns
from evenhand.plans.stage import StageOutput, run_stage
from evenhand.sources.model_tables import read_kernel

FULL_DEPTH = 30
_LEAF_SCORE_SCHEMA = "struct<n_reached: int, depth: int, probability: double>"


def release_forests(
    spark: SparkSession,
    training_sets: Mapping[str, TrainingSet],
    output_path: str,
    trees: int = NUM_TREES,
    leaves_per_tree: int = 1024,
    min_leaf_size: int = 25,
) -> StageOutput:
    """Fit a reweighted forest for each dataset and overwrite the release at ``output_path``.

    A release contains ``model_leaves``, with a bound for every split on the path to a leaf, and
    each dataset's recipe under the dataset name. Instead of limiting depth, the minimum leaf size
    scales with the record count, capping each tree at about ``leaves_per_tree`` leaves.
    """

    def fit_dataset_leaves(indexed_name: tuple[int, str]) -> DataFrame:
        index, name = indexed_name
        training_set = training_sets[name]
        leaf_size = max(training_set.size // leaves_per_tree, min_leaf_size)
        forest = Forest(
            weighted=True, trees=trees, depth=FULL_DEPTH, min_leaf_size=leaf_size
        )
        empty_df = create_small_table(spark, [], LEAVES_SCHEMA)
        leaves_df = forest.fit_leaves(training_set) if training_set.size else empty_df
        return prepend_tag_columns(
            leaves_df, dataset=name, model=MITIGATED_FOREST
        ).selectExpr(
            f"shiftleft({index * trees}L + tree_no, 32) + leaf_no AS leaf_id",
            *("dataset", "model", "tree_no", "bounds", "leaf_value"),
        )

    def write_release(stage_dir: str) -> None:
        leaf_dfs = run_concurrently(spark, fit_dataset_leaves, enumerate(training_sets))
        union_by_name(leaf_dfs).write.parquet(f"{stage_dir}/model_leaves")
        for name, training_set in training_sets.items():
            training_set.recipe.save(spark, f"{stage_dir}/{name}")

    return run_stage(spark, output_path, write_release)


def score_with_release(
    release: StageOutput, dataset: str, records: DataFrame
) -> DataFrame:
    """Add each record's leaf count ``n_reached``, maximum leaf ``depth`` and ``probability``.

    All three are null if the recipe rejects the record or the dataset has no forest.
    """
    recipe = Recipe.load(release.spark, f"{release.path}/{dataset}")
    leaves_df = filter_cohort(release.table("model_leaves"), dataset=dataset)
    kernel, depths = read_kernel(leaves_df, boosted=False)
    leaf_score = lit(None).cast(_LEAF_SCORE_SCHEMA)
    if kernel:

        @pandas_udf(_LEAF_SCORE_SCHEMA)
        def score_batch(inputs: pd.DataFrame) -> pd.DataFrame:
            return kernel.trace(inputs, depths)

        leaf_score = when(
            recipe.accepts(), score_batch(struct(*alias_columns(recipe.inputs())))
        )
    return records.withColumn("_traced", leaf_score).select(
        *records.columns, "_traced.*"
    )
