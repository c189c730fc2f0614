"""Model interface and shared helpers for scoring, serving and explainability."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, stack, when

from evenhand.functions.encoding import predicted_class
from evenhand.models.kernels import Kernel
from evenhand.models.recipe import Recipe
from evenhand.operators.prepare import is_labelled


class ConvergenceWarning(UserWarning):
    """One or more fits reached the iteration limit before their coefficients converged."""

    def __init__(self, n_fits: int, max_steps: int):
        super().__init__(
            f"{n_fits} logistic fit(s) did not converge in {max_steps} steps."
        )


class Model(ABC):
    """Binary classifier that predicts the probability of outcome 1 from its recipe's predictors."""

    recipe: Recipe
    coarsens = False

    @abstractmethod
    def score(self, records: DataFrame, output_col: str = "probability") -> DataFrame:
        """Add a probability column without a shuffle. Records the recipe rejects get null."""

    def coarsen(self, feature: str, column: str) -> Column:
        """Map predictor values that the model treats as equivalent to one representative value.

        If ``coarsens`` is true, explainers deduplicate records on these values before scoring.
        """
        return col(column)

    def kernel(self) -> Kernel | None:
        """Return a kernel for fast scoring of perturbed valid records, or None if unsupported."""
        return None


@dataclass(frozen=True)
class CustomModel(Model):
    """Adapter for auditing or explaining a user function that adds a ``probability`` column."""

    recipe: Recipe
    predict: Callable[[DataFrame], DataFrame]

    def score(self, records: DataFrame, output_col: str = "probability") -> DataFrame:
        probability = when(self.recipe.accepts(), col("probability"))
        return self.predict(records).select(
            *records.columns, probability.alias(output_col)
        )


def with_scores(
    records: DataFrame, models: Mapping[str, Model], output_col: str
) -> DataFrame:
    """Add a probability column per model for :func:`unpivot_scores` to stack as ``output_col``."""
    for index, model in enumerate(models.values()):
        records = model.score(records, f"_{output_col}_{index}")
    return records


def unpivot_scores(
    scored_df: DataFrame,
    id_cols: Sequence[str],
    models: Mapping[str, Model],
    output_cols: Sequence[str],
) -> DataFrame:
    """Unpivot the ``output_cols`` from :func:`with_scores` to one row per record and ``model``."""
    if not models:
        scores = [lit(0.0).alias(output_col) for output_col in output_cols]
        return scored_df.select(*id_cols, lit("").alias("model"), *scores).filter(
            lit(False)
        )
    stack_args = []
    for index, name in enumerate(models):
        stack_args += [
            lit(name),
            *[col(f"_{output_col}_{index}") for output_col in output_cols],
        ]
    return scored_df.select(
        *id_cols, stack(lit(len(models)), *stack_args).alias("model", *output_cols)
    )


def score_models(records: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Score all models in one pass, returning a ``probability`` row per record and ``model``."""
    scored_df = with_scores(records, models, "probability")
    return unpivot_scores(scored_df, records.columns, models, ["probability"])


def with_residuals(scored_df: DataFrame, label_col: str = "outcome") -> DataFrame:
    """Add ``prediction`` and, for outcomes of 0 or 1, ``residual`` (outcome minus probability)."""
    probability = col("probability")
    residual = when(is_labelled(label_col), col(label_col) - probability)
    return scored_df.withColumns(
        {"prediction": predicted_class(probability), "residual": residual}
    )
