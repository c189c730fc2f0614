"""A dataset's models and the held-out records used to evaluate and explain them."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from evenhand.cluster import spread
from evenhand.datasets import Dataset, get_protected_group_name
from evenhand.models.base import Model, score_models
from evenhand.models.recipe import Recipe
from evenhand.models.stored import Box, Leaf, TreeModel
from evenhand.operators.columns import union_by_name
from evenhand.operators.prepare import is_labelled


class ModelSet(NamedTuple):
    """Models that share an ``inputs`` recipe, together with prepared held-out records."""

    dataset: Dataset
    inputs: Recipe
    models: Mapping[str, Model]
    records: DataFrame

    @property
    def background(self) -> DataFrame:
        """The records that the models can score and whose outcome is 0 or 1."""
        return self.inputs.conform(self.records.filter(is_labelled()))

    def or_blank(self, model_names: Sequence[str]) -> ModelSet:
        """Return this set, or a placeholder if it has no models.

        The placeholder produces empty reports with the usual schema.
        """
        if self.models:
            return self
        placeholder_model = TreeModel(
            self.inputs, ((Leaf(0.5, Box()),),), boosted=False
        )
        empty_df = self.records.filter(lit(False))
        return self._replace(
            models=dict.fromkeys(model_names, placeholder_model), records=empty_df
        )

    def scored(self) -> DataFrame:
        """Return one row per background record and model for the quality and fairness operators."""
        group = col(self.dataset.group).cast("int")
        return score_models(spread(self.background), self.models).select(
            "dataset", "model", "record_id", group, "outcome", "probability"
        )


def score_model_sets(model_sets: Iterable[ModelSet]) -> DataFrame:
    """Score each set's background records and union them with a common protected group column."""
    model_sets = list(model_sets)
    group = get_protected_group_name(model_set.dataset for model_set in model_sets)
    return union_by_name(
        s.scored().withColumnRenamed(s.dataset.group, group) for s in model_sets
    )
