"""Models defined by stored parameters: logistic coefficients, or tree leaves and their bounds.

Each compiles to a single column expression, so scoring is a projection that needs no join.
"""

from __future__ import annotations

import math
import sys
import threading
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, expr, pandas_udf, struct, try_divide, when

from evenhand.functions import sql_text
from evenhand.functions.reshape import alias_columns
from evenhand.models.base import Model
from evenhand.models.kernels import LeafKernel, LinearKernel
from evenhand.models.recipe import Recipe, input_sql

# Whole-stage codegen puts all trees into one Java method, which is too large to JIT-compile and
# runs about 20x slower. A projection that contains a lambda is split into many small methods
# instead, so the sum over trees starts with a zero expressed using a lambda.
_ZERO_WITH_LAMBDA = "aggregate(array(0D), 0D, (total, zero) -> zero)"

# Above this, planning and compiling the expression is slower than scoring batches in NumPy.
_MAX_LEAVES_IN_SQL = 2000

# Ensures that concurrent reports share one kernel instead of each building their own.
_kernel_lock = threading.Lock()


def _logistic(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _balanced_sum(exprs: Sequence[str]) -> Column:
    """Sum SQL expressions as a balanced tree, which stays shallow with hundreds of operands."""
    mid = len(exprs) // 2
    return (
        _balanced_sum(exprs[:mid]) + _balanced_sum(exprs[mid:])
        if mid
        else expr(exprs[0])
    )


@dataclass(frozen=True)
class LogisticModel(Model):
    """A logistic regression with a coefficient for each kept term of its recipe."""

    recipe: Recipe
    intercept: float
    coefficients: tuple[float, ...]

    @property
    def named_coefficients(self) -> dict[str, float]:
        """The intercept and each term's coefficient, keyed by name."""
        names = [term.name for term in self.recipe.kept_terms]
        return {"intercept": self.intercept, **dict(zip(names, self.coefficients))}

    def score(self, records: DataFrame, output_col: str = "probability") -> DataFrame:
        products = [
            f"{sql_text.number(coefficient)} * {term.scaled_sql}"
            for coefficient, term in zip(
                self.coefficients, self.recipe.kept_terms, strict=True
            )
        ]
        probability = _logistic(
            _balanced_sum([sql_text.number(self.intercept), *products])
        )
        return records.withColumn(output_col, when(self.recipe.accepts(), probability))

    def kernel(self) -> LinearKernel:
        terms = [
            (term.feature, term.level, term.center, coefficient / term.spread)
            for coefficient, term in zip(self.coefficients, self.recipe.kept_terms)
        ]
        return LinearKernel(self.intercept, terms)


class Axis(NamedTuple):
    """A split feature: a numeric predictor, or the indicator of a categorical level."""

    feature: str
    level: str | None = None


class Box(dict[Axis, tuple[float, float]]):
    """A feature-space region with ``low <= x < high`` on each axis. Missing axes are unbounded."""

    def __missing__(self, axis: Axis) -> tuple[float, float]:
        return -math.inf, math.inf

    def narrow(
        self, axis: Axis, low: float | None = None, high: float | None = None
    ) -> None:
        """Intersect this box in place with the given bounds; None means unbounded."""
        current_low, current_high = self[axis]
        self[axis] = (
            current_low if low is None or low < current_low else low,
            current_high if high is None or high > current_high else high,
        )

    def halves(self, axis: Axis, threshold: float) -> tuple[Box, Box]:
        """Split this box into the regions ``x < threshold`` and ``x >= threshold``."""
        left, right = Box(self), Box(self)
        left.narrow(axis, high=threshold)
        right.narrow(axis, low=threshold)
        return left, right


class Leaf(NamedTuple):
    """A tree leaf: its predicted value and the region it covers."""

    value: float
    box: Box

    @classmethod
    def from_bounds(cls, value: float, bounds: Sequence[Sequence]) -> Leaf:
        """Build a leaf from the intersection of (feature, level, low, high) bounds."""
        box = Box()
        for feature, level, low, high in bounds:
            box.narrow(Axis(feature, level or None), low, high)
        return cls(value, box)

    def to_bounds(self) -> list[tuple]:
        """Serialize the box to the format accepted by :meth:`from_bounds`."""
        return [
            (*axis, low if low > -math.inf else None, high if high < math.inf else None)
            for axis, (low, high) in self.box.items()
        ]


def _cuts(leaves: Sequence[Leaf]) -> list[tuple[Axis, float]]:
    splits = (
        (axis, b)
        for leaf in leaves
        for axis, bounds in leaf.box.items()
        for b in bounds
    )
    return [
        (axis, bound) for axis, bound in dict.fromkeys(splits) if math.isfinite(bound)
    ]


def _get_leaf_bounds(
    leaves: Sequence[Leaf],
) -> dict[tuple[str, str | None], np.ndarray]:
    """Return every leaf's lower and upper bound on each axis that has a split."""
    entries, bounds_by_axis = defaultdict(list), {}
    for leaf_index, leaf in enumerate(leaves):
        for axis, (low, high) in leaf.box.items():
            entries[axis] += leaf_index, low, high
    for axis, values in entries.items():
        rows = np.reshape(values, (-1, 3))
        bounds = np.full((len(leaves), 2), [-np.inf, np.inf])
        bounds[rows[:, 0].astype(int)] = rows[:, 1:]
        if np.isfinite(bounds).any():
            bounds_by_axis[tuple(axis)] = bounds
    return bounds_by_axis


def _leaf_sum_sql(leaves: Sequence[Leaf], known: Box) -> str:
    """Return SQL that sums the matching leaves' values for a record within the box ``known``.

    If a split separates the leaves, one comparison prunes a whole branch, which reconstructs the
    tree. Otherwise each leaf is tested individually on the bounds not implied by ``known``.
    """
    for axis, threshold in _cuts(leaves):
        below = [leaf for leaf in leaves if leaf.box[axis][1] <= threshold]
        above = [leaf for leaf in leaves if leaf.box[axis][1] > threshold]
        if below and above and all(leaf.box[axis][0] >= threshold for leaf in above):
            left, right = map(
                _leaf_sum_sql, (below, above), known.halves(axis, threshold)
            )
            condition = f"{input_sql(*axis)} < {sql_text.number(threshold)}"
            return left if left == right else f"IF({condition}, {left}, {right})"
    return " + ".join(_leaf_sql(leaf, known) for leaf in leaves)


def _leaf_sql(leaf: Leaf, known: Box) -> str:
    conditions = []
    for axis, (low, high) in leaf.box.items():
        known_low, known_high = known[axis]
        if low > known_low:
            conditions.append(f"{input_sql(*axis)} >= {sql_text.number(low)}")
        if high < known_high:
            conditions.append(f"{input_sql(*axis)} < {sql_text.number(high)}")
    value = sql_text.number(leaf.value)
    return f"IF({' AND '.join(conditions)}, {value}, 0D)" if conditions else value


def _floor_sql(value_sql: str, thresholds: Sequence[float]) -> str:
    """Return SQL that binary-searches sorted ``thresholds`` for the largest one <= the value."""
    mid = len(thresholds) // 2
    pivot = sql_text.number(thresholds[mid])
    if not mid:
        return pivot
    lower = _floor_sql(value_sql, thresholds[:mid])
    upper = _floor_sql(value_sql, thresholds[mid:])
    return f"IF({value_sql} < {pivot}, {lower}, {upper})"


@dataclass(frozen=True)
class TreeModel(Model):
    """A tree ensemble: a forest that averages leaf values, or boosted trees that sum log-odds.

    The leaves of one tree must not overlap.
    """

    recipe: Recipe
    trees: tuple[tuple[Leaf, ...], ...]
    boosted: bool
    coarsens = True

    @cached_property
    def leaves(self) -> list[Leaf]:
        """The leaves of all trees."""
        return [leaf for tree in self.trees for leaf in tree]

    @cached_property
    def axes(self) -> dict[Axis, list[float]]:
        """The split thresholds of all trees, keyed by axis."""
        thresholds = {}
        for axis, threshold in _cuts(self.leaves):
            thresholds.setdefault(axis, []).append(threshold)
        return thresholds

    def _probability_by_kernel(self) -> Column:
        kernel = self.kernel()

        @pandas_udf("double")
        def predict_probability(records: pd.DataFrame) -> pd.Series:
            return pd.Series(kernel.predict(records))

        return predict_probability(struct(*alias_columns(self.recipe.inputs())))

    @cached_property
    def _probability(self) -> Column:
        if len(self.leaves) > _MAX_LEAVES_IN_SQL:
            return self._probability_by_kernel()
        total = _balanced_sum(
            [_ZERO_WITH_LAMBDA, *(_leaf_sum_sql(tree, Box()) for tree in self.trees)]
        )
        if self.boosted:
            return _logistic(total)
        unit_trees = [[leaf._replace(value=1) for leaf in tree] for tree in self.trees]
        return try_divide(
            total, _balanced_sum([_leaf_sum_sql(tree, Box()) for tree in unit_trees])
        )

    def score(self, records: DataFrame, output_col: str = "probability") -> DataFrame:
        return records.withColumn(
            output_col, when(self.recipe.accepts(), self._probability)
        )

    def coarsen(self, feature: str, column: str) -> Column:
        if feature in self.recipe.levels:
            return col(column)
        splits = sorted(self.axes.get(Axis(feature), []))
        return expr(
            _floor_sql(
                sql_text.quote_identifier(column), [-sys.float_info.max, *splits]
            )
        )

    @cached_property
    def _kernel(self) -> LeafKernel:
        leaf_values = [[leaf.value for leaf in tree] for tree in self.trees]
        return LeafKernel(leaf_values, _get_leaf_bounds(self.leaves), self.boosted)

    def kernel(self) -> LeafKernel:
        with _kernel_lock:
            return self._kernel
