"""Train classifiers, optionally with sample weights for bias mitigation."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace

import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exp,
    expr,
    greatest,
    lit,
    log1p,
    rint,
    when,
)

from evenhand import defaults
from evenhand.cluster import run_concurrently, materialize
from evenhand.functions.draws import seeded_hash
from evenhand.functions.reshape import alias_columns
from evenhand.models.bagging import grow_forest
from evenhand.models.base import Model
from evenhand.models.boosting import grow_boosted
from evenhand.models.export import assemble_trees, export_leaves
from evenhand.models.grouped_logit import fit_logits_together
from evenhand.models.recipe import Levels, Recipe, Term, fit_recipe
from evenhand.models.stored import LogisticModel, TreeModel
from evenhand.operators.reweight import reweight

# Training makes many passes, so limit the task count on small tables to reduce overhead.
# Beyond _BASE_TASKS, add one task per _ROWS_PER_EXTRA_TASK rows.
_ROWS_PER_TASK = 20_000
_BASE_TASKS = 8
_ROWS_PER_EXTRA_TASK = 250_000
# Quantize sample weights for trees so that sums are exact regardless of task completion order.
_WEIGHT_STEP = 2.0**-16


def feature_table(
    train_df: DataFrame, recipe: Recipe, group_col: str = "gender"
) -> DataFrame:
    """Return ``record_id``, ``outcome``, ``weight`` and the scaled terms of complete records."""
    weighted_df = reweight(train_df, group=group_col)
    return weighted_df.select(
        "record_id", "outcome", "weight", *alias_columns(recipe.scaled())
    )


def _task_count(n_rows: int) -> int:
    return min(
        n_rows // _ROWS_PER_TASK + 1, _BASE_TASKS + n_rows // _ROWS_PER_EXTRA_TASK
    )


def _repartition_and_sort(df: DataFrame, n_partitions: int) -> DataFrame:
    """Repartition by ``record_id`` and sort within partitions.

    MLlib samples by row position, so the layout must depend only on the data, not on the session.
    """
    return materialize(
        df.repartition(n_partitions, "record_id").sortWithinPartitions("record_id")
    )


@dataclass(frozen=True)
class TrainingSet:
    """A fitted recipe and weighted records, computed once and shared across learners."""

    recipe: Recipe
    records: DataFrame
    size: int

    @classmethod
    def build(
        cls,
        train_df: DataFrame,
        predictors: Sequence[str],
        levels: Levels,
        group_col: str = "gender",
    ) -> TrainingSet:
        """Fit feature scaling and compute sample weights from complete training records."""
        recipe = fit_recipe(train_df, predictors, levels)
        n_rows = train_df.count()
        records = reweight(train_df, group=group_col).select(
            "record_id", "outcome", "weight", *predictors
        )
        return cls(recipe, _repartition_and_sort(records, _task_count(n_rows)), n_rows)

    def without(self, excluded: Collection[str]) -> TrainingSet:
        """Return a copy whose recipe omits ``excluded``, with the same records and weights."""
        return replace(self, recipe=self.recipe.without(excluded))

    def instances(self, weighted: bool) -> DataFrame:
        """Return the records as MLlib ``features``, ``label`` and ``weight`` columns."""
        terms = array(*self.recipe.scaled().values())
        return self.records.select(
            array_to_vector(terms.cast("array<double>")).alias("features"),
            col("outcome").cast("double").alias("label"),
            (col("weight") if weighted else lit(1.0)).alias("weight"),
        )

    def for_trees(self) -> TrainingSet:
        """Return a copy with quantized weights and no feature scaling.

        Trees are scale-invariant, and rounding errors from scaling could shift a split threshold.
        """
        quantized_weight = rint(col("weight") / _WEIGHT_STEP) * _WEIGHT_STEP
        records = self.records.withColumn("weight", quantized_weight)
        return TrainingSet(self.recipe.unscaled(), records, self.size)

    def tree_rows(self, weighted: bool, seed: int) -> DataFrame:
        """Return each record's seeded hash (``lot``), ``label``, ``weight`` and unscaled terms."""
        unscaled = self.for_trees()
        return unscaled.records.select(
            seeded_hash(
                seed, "trees", "record_id", "outcome", *self.recipe.predictors
            ).alias("lot"),
            col("outcome").cast("int").alias("label"),
            (col("weight") if weighted else lit(1.0)).alias("weight"),
            *[
                expr(t.raw_sql).alias(f"term_{i}")
                for i, t in enumerate(unscaled.recipe.terms)
            ],
        )

    def log_loss(self, model: LogisticModel, weighted: bool) -> float:
        """Compute the mean negative log-likelihood of a model fitted to these records."""
        terms = model.recipe.scaled().values()
        log_odds = sum(
            (c * x for c, x in zip(model.coefficients, terms)), lit(model.intercept)
        )
        neg_margin = when(col("outcome") == 1, -log_odds).otherwise(log_odds)
        loss = greatest(neg_margin, lit(0.0)) + log1p(exp(-F.abs(neg_margin)))
        weight = col("weight") if weighted else lit(1.0)
        return self.records.agg(F.sum(weight * loss) / F.sum(weight)).first()[0]


@dataclass(frozen=True)
class Logit:
    """Unpenalised logistic regression on all predictors except those in ``hidden``."""

    weighted: bool
    hidden: tuple[str, ...] = ()
    max_steps: int = 50

    def fit(self, training: TrainingSet) -> LogisticModel:
        """Fit maximum-likelihood coefficients with Newton's method, using one pass per step.

        Emits a ConvergenceWarning if ``max_steps`` is exhausted, e.g. on separable data.
        """
        return _fit_logits(training, [self])[0]


def _fit_logits(
    training: TrainingSet, learners: Sequence[Logit]
) -> list[LogisticModel]:
    terms = training.recipe.kept_terms
    exprs = [
        "double(outcome)",
        "double(weight)",
        "1D",
        *[term.scaled_sql for term in terms],
    ]
    df = training.records.selectExpr(*[f"{sql} AS _{i}" for i, sql in enumerate(exprs)])
    label_idx, weight_idx, ones_idx, *term_indices = range(len(exprs))
    index_by_term = dict(zip(terms, term_indices))
    recipes = [training.without(learner.hidden).recipe for learner in learners]
    col_indices = [
        [
            label_idx,
            weight_idx if learner.weighted else ones_idx,
            ones_idx,
            *map(index_by_term.get, recipe.kept_terms),
        ]
        for learner, recipe in zip(learners, recipes)
    ]
    fits = fit_logits_together(
        df, col_indices, [learner.max_steps for learner in learners]
    )
    return [
        LogisticModel(recipe, float(coefs[0]), tuple(coefs[1:].tolist()))
        for recipe, coefs in zip(recipes, fits)
    ]


@dataclass(frozen=True)
class Forest:
    """A random forest that considers sqrt(number of terms) candidate terms at each split."""

    weighted: bool
    trees: int = 300
    depth: int = 8
    min_leaf_size: int = 10
    seed: int = defaults.SEED

    def _grow(self, training: TrainingSet) -> pd.DataFrame:
        df = training.tree_rows(self.weighted, self.seed)
        n_rows = training.size
        return grow_forest(
            df, n_rows, self.trees, self.depth, self.min_leaf_size, self.seed
        )

    def fit(self, training: TrainingSet) -> TreeModel:
        """Train all trees together, one level per pass."""
        return assemble_trees(self._grow(training), training.recipe, boosted=False)

    def fit_leaves(self, training: TrainingSet) -> DataFrame:
        """Fit the forest and return its ``tree_no``, ``leaf_no``, ``bounds`` and ``leaf_value``."""
        spark = training.records.sparkSession
        if not training.recipe.kept_terms:
            # Training requires at least one term, even a constant one that cannot be split on.
            constant_term = replace(training.recipe.terms[0], center=0.0, spread=1.0)
            training = replace(
                training, recipe=replace(training.recipe, terms=(constant_term,))
            )
        return export_leaves(spark, self._grow(training), training.recipe)

    def impurity_importance(self, training: TrainingSet) -> dict[Term, float]:
        """Fit the forest and return each term's normalized mean decrease in impurity."""
        terms = training.recipe.kept_terms
        if not terms:
            return {}
        splits = self._grow(training).query("gain > 0")
        normalized_gain = splits["gain"] / splits.groupby("tree")["gain"].transform(
            "sum"
        )
        importances = (
            normalized_gain.groupby(splits["term"]).sum() / normalized_gain.sum()
        )
        return {term: float(importances.get(i, 0)) for i, term in enumerate(terms)}


@dataclass(frozen=True)
class Boosting:
    """Gradient-boosted trees with logistic loss.

    With ``overlap``, training is pipelined: a tree's upper splits are chosen while the previous few
    trees are still being built, so it takes one pass per tree instead of one per tree level.
    """

    weighted: bool
    trees: int = 300
    depth: int = 6
    learning_rate: float = 0.05
    min_leaf_size: int = 20
    seed: int = defaults.SEED
    overlap: bool = True

    def fit(self, training: TrainingSet) -> TreeModel:
        """Train each tree on all records, completing the trees sequentially."""
        df = training.tree_rows(self.weighted, self.seed)
        tree_params = self.trees, self.depth, self.min_leaf_size
        nodes = grow_boosted(
            df, training.size, *tree_params, self.learning_rate, self.overlap
        )
        return assemble_trees(nodes, training.recipe, boosted=True)


Learner = Logit | Forest | Boosting


def build_model_suite(
    names: Sequence[str] = defaults.ALL_MODELS,
    trees: int = defaults.NUM_TREES,
    forest_depth: int = Forest.depth,
    forest_leaf_size: int = Forest.min_leaf_size,
    boosting_leaf_size: int = Boosting.min_leaf_size,
) -> dict[str, Learner]:
    """Build the study's learners: an unweighted logistic baseline and three reweighted models."""
    suite = {
        defaults.BASELINE_LOGIT: Logit(weighted=False),
        defaults.MITIGATED_LOGIT: Logit(weighted=True),
        defaults.MITIGATED_FOREST: Forest(True, trees, forest_depth, forest_leaf_size),
        defaults.MITIGATED_BOOSTING: Boosting(
            True, trees, min_leaf_size=boosting_leaf_size
        ),
    }
    return {name: suite[name] for name in names}


def fit_models(
    training: TrainingSet, learners: Mapping[str, Learner]
) -> dict[str, Model]:
    """Fit the learners concurrently, sharing passes across logistic regressions.

    Returns an empty dict if the training set is empty.
    """
    if not training.size:
        return {}
    if not training.recipe.kept_terms:
        # With no usable terms, every learner reduces to an intercept-only model.
        learners = {name: Logit(learner.weighted) for name, learner in learners.items()}
    # Subclasses may override fit(), so exclude them from the shared passes.
    logit_names = [name for name, learner in learners.items() if type(learner) is Logit]
    batches = [logit_names, *[[name] for name in learners if name not in logit_names]]

    def fit_batch(names: Sequence[str]) -> dict[str, Model]:
        if names is logit_names:
            return dict(
                zip(names, _fit_logits(training, [learners[name] for name in names]))
            )
        return {name: learners[name].fit(training) for name in names}

    models = ChainMap(
        *run_concurrently(
            training.records.sparkSession, fit_batch, filter(None, batches)
        )
    )
    return {name: models[name] for name in learners}
