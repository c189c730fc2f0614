"""Load previously released models from the ``model_terms`` and ``model_leaves`` tables."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import replace
from functools import cached_property
from itertools import groupby, islice

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession

from evenhand.cluster import run_concurrently
from evenhand.datasets import Dataset
from evenhand.defaults import ALL_MODELS, LOGIT_MODELS, MITIGATED_BOOSTING
from evenhand.models.base import Model
from evenhand.models.kernels import LeafKernel
from evenhand.models.recipe import Recipe, Term
from evenhand.models.stored import Leaf, LogisticModel, TreeModel
from evenhand.operators.columns import filter_cohort
from evenhand.sources.tables import read_table


def _group_rows_by(rows: Iterable[Row], column: str) -> dict[object, list[Row]]:
    groups = defaultdict(list)
    for row in rows:
        groups[row[column]].append(row)
    return groups


def _build_logistic_model(rows: Sequence[Row], recipe: Recipe) -> LogisticModel:
    intercepts = [row for row in rows if row.feature == "intercept"]
    slopes = [row for row in rows if row.feature != "intercept"]
    terms = tuple(
        Term(row.feature, row.category or None, row.center, row.spread)
        for row in slopes
    )
    return LogisticModel(
        recipe=replace(recipe, terms=terms),
        intercept=sum(
            row.coefficient * (1 - row.center) / row.spread for row in intercepts
        ),
        coefficients=tuple(row.coefficient for row in slopes),
    )


def read_ensemble(leaves: DataFrame, recipe: Recipe, boosted: bool) -> TreeModel:
    """Build a tree ensemble from one model's leaf rows.

    The rows collected to the driver are model parameters, so they do not grow with the scoring data.
    """
    rows = leaves.select("tree_no", "leaf_id", "bounds", "leaf_value").toArrow()
    rows = rows.sort_by([("tree_no", "ascending"), ("leaf_id", "ascending")])
    paths = rows["bounds"].combine_chunks()
    depths = paths.value_lengths().to_numpy()
    bounds = zip(*[field.to_pylist() for field in paths.flatten().flatten()])
    leaf_specs = zip(
        rows["tree_no"].to_pylist(), rows["leaf_value"].to_pylist(), depths
    )
    trees = tuple(
        tuple(
            Leaf.from_bounds(value, list(islice(bounds, depth)))
            for _, value, depth in tree
        )
        for _, tree in groupby(leaf_specs, lambda leaf: leaf[0])
    )
    return TreeModel(recipe, trees, boosted)


def read_kernel(
    leaves: DataFrame, boosted: bool
) -> tuple[LeafKernel | None, np.ndarray]:
    """Return a scoring kernel for one model's leaves (None if empty) and each leaf's depth.

    Bounds are kept in arrays because a deep forest has millions of them.
    """
    rows = leaves.select("tree_no", "leaf_id", "bounds", "leaf_value").toArrow()
    tree_ids = rows["tree_no"].to_numpy()
    depths = pc.list_value_length(rows["bounds"]).to_numpy()
    if not len(rows):
        return None, depths
    order = np.lexsort((rows["leaf_id"].to_numpy(), tree_ids))
    leaf_indices = order.argsort().repeat(depths)
    features, levels, lows, highs = pc.list_flatten(rows["bounds"]).flatten()
    levels = levels.fill_null("")
    lows = lows.to_numpy()
    highs = highs.to_numpy()
    bounds = {}
    for feature in features.unique():
        feature_mask = pc.equal(features, feature)
        for level in levels.filter(feature_mask).unique():
            bound_indices = np.flatnonzero(
                pc.and_(feature_mask, pc.equal(levels, level)).to_numpy()
            )
            intervals = np.full((len(rows), 2), [-np.inf, np.inf])
            np.fmax.at(
                intervals[:, 0], leaf_indices[bound_indices], lows[bound_indices]
            )
            np.fmin.at(
                intervals[:, 1], leaf_indices[bound_indices], highs[bound_indices]
            )
            bounds[feature.as_py(), level.as_py() or None] = intervals
    values = rows["leaf_value"].to_numpy()[order]
    values_by_tree = np.split(values, np.flatnonzero(np.diff(tree_ids[order])) + 1)
    return LeafKernel(values_by_tree, bounds, boosted), depths[order]


class StoredModels:
    """Loader for the named stored models. Each ensemble is read separately, on demand."""

    def __init__(
        self, spark: SparkSession, data_dir: str, names: Sequence[str] = ALL_MODELS
    ):
        self._spark = spark
        self._data_dir = data_dir
        self._names = names
        # Small enough to collect: one row per coefficient.
        terms = read_table(spark, data_dir, "model_terms").collect()
        self._terms = _group_rows_by(
            sorted(terms, key=lambda row: row.term_id), "dataset"
        )

    @cached_property
    def _leaves(self) -> DataFrame:
        return read_table(self._spark, self._data_dir, "model_leaves")

    def inputs(self, dataset: Dataset) -> Recipe:
        """Return the predictors and category levels shared by a dataset's stored models."""
        terms = _group_rows_by(
            (row for row in self._terms[dataset.name] if row.category), "feature"
        )
        levels = {
            name: tuple(dict.fromkeys(row.category for row in terms[name]))
            for name in dataset.categories
        }
        return Recipe(tuple(dataset.predictors), levels)

    def models(self, dataset: Dataset) -> dict[str, Model]:
        """Return a dataset's models keyed by name, omitting any that are not stored."""
        recipe = self.inputs(dataset)
        terms = _group_rows_by(self._terms[dataset.name], "model")

        def load(name: str) -> Model | None:
            if name in terms:
                return _build_logistic_model(terms[name], recipe)
            if name in LOGIT_MODELS:
                return None
            leaves = filter_cohort(self._leaves, dataset=dataset.name, model=name)
            ensemble = read_ensemble(leaves, recipe, name == MITIGATED_BOOSTING)
            return ensemble if ensemble.trees else None

        loaded = zip(self._names, run_concurrently(self._spark, load, self._names))
        return {name: model for name, model in loaded if model}
