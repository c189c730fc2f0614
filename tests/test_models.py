"""Tests for preprocessing recipes, models built from stored parameters, and persistence."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from evenhand.datasets import CANDIDATES, DATASETS
from evenhand.models.recipe import MAX_LEVELS, Recipe, fit_recipe, learn_levels
from evenhand.models.stored import Axis, Box, Leaf, TreeModel
from evenhand.operators.roc import compute_roc_curve
from evenhand.plans.release import load_model_sets
from evenhand.queries import steps
from evenhand.sources.model_tables import StoredModels
from tests import brute_force
from tests.compare import assert_rows, assert_same_table

SCHEMA = "score double, fixed int, code int, town string"


@pytest.fixture(scope="module")
def recipe(table):
    train_df = table(SCHEMA, [(1.0, 5, 10, "a"), (2.0, 5, 2, "it's"), (6.0, 5, 2, "a")])
    levels = learn_levels(train_df, {"code": None, "town": ("a", "it's", "unseen")})
    return fit_recipe(train_df, train_df.columns, levels)


@pytest.fixture(scope="module")
def stored(spark, data_dir):
    return StoredModels(spark, data_dir)


def test_recipe_drops_reference_levels_and_constants(recipe):
    assert recipe.levels["code"] == ("2", "10")
    assert {term.name: (term.center, term.spread) for term in recipe.terms} == {
        "score": pytest.approx((3, 7**0.5)),
        "fixed": (None, None),
        "code_10": pytest.approx((1 / 3, 3**-0.5)),
        "town_it's": pytest.approx((1 / 3, 3**-0.5)),
        "town_unseen": (None, None),
    }


def test_saved_recipe_nulls_only_terms_with_invalid_input(
    spark, table, recipe, tmp_path
):
    recipe.save(spark, str(tmp_path))
    loaded = Recipe.load(spark, str(tmp_path))
    assert loaded == recipe
    invalid_df = table(SCHEMA, [(3.0, 5, 7, "unseen"), (None, 5, 10, None)])
    expected = [(0.0, None, -(3**-0.5)), (None, 2 * 3**-0.5, None)]
    assert_rows(invalid_df.select(*loaded.scaled().values()), expected)
    assert loaded.conform(invalid_df).isEmpty()


def test_learn_levels_rejects_high_cardinality_column(spark):
    with pytest.raises(ValueError, match="too many to encode"):
        learn_levels(spark.range(MAX_LEVELS + 1), {"id": None})


def test_cardinality_limit_applies_per_column(spark):
    df = spark.range(4).selectExpr("id % 3 AS a", "id % 3 AS b", "id AS c")
    assert learn_levels(df, dict.fromkeys("ab"), 3) == dict.fromkeys(
        "ab", ("0", "1", "2")
    )
    with pytest.raises(ValueError, match="c has over 3 levels"):
        learn_levels(df, dict.fromkeys("abc"), 3)


def test_candidates_are_encoded_pruned_and_scaled(spark, odd_dir):
    records = brute_force.load_complete_records(odd_dir, CANDIDATES).set_index(
        "record_id"
    )
    terms = brute_force.build_design_matrix(records, CANDIDATES)
    stages = (
        steps.encoded_candidates,
        steps.varying_candidate_terms,
        steps.scaled_candidates,
    )
    encoded, pruned, scaled = (
        query(spark, odd_dir).toPandas().set_index("record_id").loc[terms.index]
        for query in stages
    )
    assert (encoded.pop("recruitment_strategy_100") == 0).all()
    pd.testing.assert_frame_equal(encoded[terms.columns], terms)
    pd.testing.assert_frame_equal(pruned, terms, check_like=True)
    pd.testing.assert_frame_equal(
        scaled, (terms - terms.mean()) / terms.std(), check_like=True
    )


def test_scores_leaves_not_separable_by_single_split(table):
    nonseparable_leaves = [
        Leaf.from_bounds(0.1, [("x", "", None, 2), ("y", "", None, 1)]),
        Leaf.from_bounds(0.2, [("x", "", 2, None), ("y", "", None, 2)]),
        Leaf.from_bounds(0.3, [("x", "", 1, None), ("y", "", 2, None)]),
        Leaf.from_bounds(0.4, [("x", "", None, 1), ("y", "", 1, None)]),
        Leaf.from_bounds(
            0.5, [("x", "", 1, None), ("x", "", None, 2), ("y", "", 1, 2)]
        ),
    ]
    single_leaf_tree = [Leaf.from_bounds(0.0, [])]
    forest = TreeModel(
        Recipe(("x", "y"), {}), (nonseparable_leaves, single_leaf_tree), boosted=False
    )
    points_df = table("x int, y int", [(x, y) for x in range(3) for y in range(3)])
    expected = np.array([0.1, 0.4, 0.4, 0.1, 0.5, 0.3, 0.2, 0.2, 0.3]) / 2

    np.testing.assert_allclose(forest.score(points_df).toPandas().probability, expected)
    kernel = forest.kernel()
    np.testing.assert_allclose(
        kernel.rescore(*kernel.split(points_df.toPandas())["y"]), expected
    )


@pytest.mark.parametrize("dataset", DATASETS, ids=lambda dataset: dataset.table)
def test_kernel_scores_match_reference_predictions(data_dir, stored, dataset):
    reference = brute_force.ReferenceScorer(data_dir, dataset)
    for name, model in stored.models(dataset).items():
        kernel = model.kernel()
        expected = reference.predict(name, reference.background)
        for feature_part, remainder in kernel.split(
            reference.background[dataset.predictors]
        ).values():
            np.testing.assert_allclose(
                kernel.rescore(feature_part, remainder), expected, rtol=1e-12
            )


def test_scores_full_size_stored_ensemble(table):
    rng = np.random.default_rng(4)
    predictors = ("a", "b", "c", "d")

    def grow_tree(box, depth):
        if not depth:
            return [Leaf(rng.normal() / 20, box)]
        axis = Axis(predictors[rng.integers(4)])
        threshold = rng.uniform(*np.clip(box[axis], 0, 1))
        return [
            leaf
            for child in box.halves(axis, threshold)
            for leaf in grow_tree(child, depth - 1)
        ]

    model = TreeModel(
        Recipe(predictors, {}), [grow_tree(Box(), 6) for _ in range(300)], boosted=True
    )
    points = rng.uniform(size=(3000, 4))
    x = dict(zip(map(Axis, predictors), points.T))
    log_odds = np.zeros(len(points))
    for value, box in model.leaves:
        in_bounds = [
            (low <= x[axis]) & (x[axis] < high) for axis, (low, high) in box.items()
        ]
        log_odds += value * np.logical_and.reduce(in_bounds)

    records_df = table("a double, b double, c double, d double", [*points, [None] * 4])
    scores = model.score(records_df).toPandas().probability
    np.testing.assert_allclose(scores, [*brute_force.logistic(log_odds), np.nan])


def test_loads_and_scores_release_with_192_000_leaves(spark, data_dir, tmp_path):
    # 300 trees, each splitting one predictor into 640 intervals. The first and last are unbounded.
    spark.range(192_000).selectExpr(
        "id AS leaf_id",
        "'dataset2' AS dataset",
        "'mitigated_rf' AS model",
        "int(id % 300) AS tree_no",
        "double(id DIV 300) AS step",
        "array(named_struct('feature', 'distance_from_company', 'category', '', "
        "'low', nullif(step, 0), 'high', nullif(step + 1, 640))) AS bounds",
        "step / 640 AS leaf_value",
    ).write.parquet(f"{tmp_path}/model_leaves.parquet")
    for name in ("model_terms", "candidates"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{data_dir}/{name}.parquet")
    [model_set] = load_model_sets(spark, str(tmp_path), ["mitigated_rf"], [CANDIDATES])
    scored_pdf = model_set.models["mitigated_rf"].score(model_set.background).toPandas()
    expected = np.floor(scored_pdf.distance_from_company).clip(0, 639) / 640
    np.testing.assert_allclose(scored_pdf.probability, expected, atol=1e-12)


def test_sql_and_kernel_scoring_produce_same_ties_and_roc_curves(
    spark, odd_dir, monkeypatch
):
    def compute_curves():
        model_names = ["mitigated_rf", "mitigated_xgb"]
        [model_set] = load_model_sets(spark, odd_dir, model_names, [CANDIDATES])
        return compute_roc_curve(model_set.scored(), ["model"]).toArrow()

    sql_curves = compute_curves()
    monkeypatch.setattr("evenhand.models.stored._MAX_LEAVES_IN_SQL", 0)
    assert_same_table(compute_curves(), sql_curves)
