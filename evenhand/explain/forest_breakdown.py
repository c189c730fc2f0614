"""Exact random forest break-downs for any number of cases, without a background cross join.

A forest's prediction is a sum over leaves, and each leaf is a conjunction of bounds. So v(S) is
the sum, over leaves whose bounds on S the case satisfies, of the leaf value times the fraction of
background rows that satisfy its other bounds. One pass computes these fractions for every leaf
and subset of its predictors. The resulting lookup table's size depends only on the model, and it
lets each case be explained independently. Leaves are processed in chunks and the results summed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import batched, groupby, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    get,
    lit,
    pandas_udf,
    posexplode_outer,
)

from evenhand.cluster import register_module_by_value
from evenhand.explain.breakdown import INTERCEPT, NEGLIGIBLE
from evenhand.models.recipe import input_sql
from evenhand.models.stored import Leaf, TreeModel

register_module_by_value(__name__)

_LEAVES_PER_CHUNK = 4096
_MAX_CELLS_PER_BATCH = 1_000_000


class _LeafChunk(NamedTuple):
    """A chunk of leaves stored as arrays. Each leaf assigns one bit per predictor that it tests."""

    values: np.ndarray  # each leaf's contribution to the probability
    lows: np.ndarray  # lower bounds, shape (n_axes, n_leaves)
    highs: np.ndarray  # upper bounds, shape (n_axes, n_leaves)
    owners: list[int]  # predictor index of each axis
    bits: (
        np.ndarray
    )  # shape (n_predictors, n_leaves); 0 if the leaf does not test the predictor

    @property
    def count(self) -> int:
        return self.bits.shape[1]

    @property
    def subsets(self) -> int:
        return max(2 * int(self.bits.max()), 1)

    def misses(self, records: np.ndarray) -> np.ndarray:
        """Return a bitmask of the out-of-bounds predictors for each record and leaf."""
        violations = np.zeros((len(records), self.count), self.bits.dtype)
        for axis, predictor in enumerate(self.owners):
            x = records[:, axis, None]
            violations |= ((x < self.lows[axis]) | (x >= self.highs[axis])) * self.bits[
                predictor
            ]
        return violations


def _get_split_features(leaf: Leaf) -> list[str]:
    return list(dict.fromkeys(axis.feature for axis in leaf.box))


def _chunk_leaves(forest: TreeModel) -> Iterator[_LeafChunk]:
    """Yield chunks of leaves grouped by predictor count, so lookup tables need no padding."""
    predictors = forest.recipe.predictors
    axes = forest.axes
    predictor_indices = [predictors.index(axis.feature) for axis in axes]

    def count_features(leaf: Leaf) -> int:
        return len(_get_split_features(leaf))

    for _, group in groupby(sorted(forest.leaves, key=count_features), count_features):
        for leaves in batched(group, _LEAVES_PER_CHUNK):
            bits = np.zeros((len(predictors), len(leaves)), np.int32)
            for leaf_index, leaf in enumerate(leaves):
                for bit, feature in enumerate(_get_split_features(leaf)):
                    bits[predictors.index(feature), leaf_index] = 1 << bit
            bounds = (
                [[leaf.box[axis][end] for leaf in leaves] for axis in axes]
                for end in (0, 1)
            )
            values = np.array([leaf.value for leaf in leaves]) / len(forest.trees)
            yield _LeafChunk(values, *map(np.array, bounds), predictor_indices, bits)


def _iter_record_batches(
    records: pd.Series, chunks: Sequence[_LeafChunk]
) -> Iterator[np.ndarray]:
    batch_size = max(_MAX_CELLS_PER_BATCH // sum(chunk.count for chunk in chunks), 1)
    for start in range(0, len(records), batch_size):
        yield np.stack(records.values[start : start + batch_size])


def _compute_background_fractions(
    background: DataFrame, inputs: Column, chunks: Sequence[_LeafChunk]
) -> Iterator[np.ndarray]:
    """Yield, per chunk, leaf and subset, the fraction of rows in bounds on all other predictors."""
    starts = np.cumsum([0, *(chunk.count * chunk.subsets for chunk in chunks)])

    def count_violations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(starts[-1], np.int64)
        for batch in batches:
            for records in _iter_record_batches(batch["inputs"], chunks):
                for start, chunk in zip(starts, chunks):
                    offsets = start + np.arange(chunk.count) * chunk.subsets
                    np.add.at(counts, (chunk.misses(records) + offsets).ravel(), 1)
        slots = np.flatnonzero(counts)
        yield pd.DataFrame({"slot": slots, "n": counts[slots]})

    records = background.select(inputs.alias("inputs"))
    partial_counts = records.mapInPandas(count_violations, "slot long, n long")
    slots, totals = partial_counts.groupBy("slot").sum("n").toArrow().columns
    counts = np.bincount(slots.to_numpy(), totals.to_numpy(), starts[-1])
    for (start, end), chunk in zip(pairwise(starts), chunks):
        # With one array dimension per bit, cumulative sums give each mask's sum over subsets.
        cube = counts[start:end].reshape(
            chunk.count, *[2] * (chunk.subsets.bit_length() - 1)
        )
        for dimension in range(1, cube.ndim):
            cube = cube.cumsum(dimension)
        yield cube.reshape(chunk.count, -1) / max(cube.max(), 1)


def _explain_batch(
    records: np.ndarray,
    chunks: Sequence[_LeafChunk],
    value_tables: Sequence[np.ndarray],
) -> pd.DataFrame:
    violation_masks = [chunk.misses(records) for chunk in chunks]

    def predict_mean(fixed_masks: Sequence[np.ndarray | int]) -> np.ndarray:
        return sum(
            (table[np.arange(len(table)), mask] * (violations & mask == 0)).sum(axis=1)
            for table, violations, mask in zip(
                value_tables, violation_masks, fixed_masks
            )
        )

    fixed_masks = [0] * len(chunks)
    means = [predict_mean(fixed_masks)]
    single_predictor_means = map(predict_mean, zip(*(chunk.bits for chunk in chunks)))
    effects = np.column_stack([abs(mean - means[0]) for mean in single_predictor_means])
    effect_ranks = (effects[:, None, :] - effects[:, :, None] >= NEGLIGIBLE).sum(axis=2)
    order = np.argsort(effect_ranks, axis=1, kind="stable")
    for predictors in order.T:
        fixed_masks = [
            mask | chunk.bits[predictors] for mask, chunk in zip(fixed_masks, chunks)
        ]
        means.append(predict_mean(fixed_masks))
    return pd.DataFrame({"order": list(order), "means": list(np.column_stack(means))})


def break_down_cases(
    cases: DataFrame, background: DataFrame, forest: TreeModel
) -> DataFrame:
    """Explain each case as rows of ``position``, ``variable``, ``contribution`` and ``cumulative``.

    The cases must be valid inputs for the forest.
    """
    if forest.boosted:
        raise ValueError(
            "A boosted model's probability is no sum over leaves; use break_down."
        )
    inputs = array(*[expr(input_sql(*axis)) for axis in forest.axes]).cast(
        "array<double>"
    )
    chunks = list(_chunk_leaves(forest))
    fractions = _compute_background_fractions(background, inputs, chunks)
    value_tables = [
        chunk.values[:, None] * fraction for chunk, fraction in zip(chunks, fractions)
    ]
    broadcast_tables = cases.sparkSession.sparkContext.broadcast((chunks, value_tables))

    @pandas_udf("order array<int>, means array<double>")
    def explain(records: pd.Series) -> pd.DataFrame:
        batches = _iter_record_batches(records, broadcast_tables.value[0])
        return pd.concat(
            _explain_batch(batch, *broadcast_tables.value) for batch in batches
        )

    prev_position = col("position") - 1
    name = get(lit(list(forest.recipe.predictors)), get("_steps.order", prev_position))
    delta = col("cumulative") - coalesce(get("_steps.means", prev_position), lit(0.0))
    return (
        cases.withColumn("_steps", explain(inputs))
        .select("*", posexplode_outer("_steps.means").alias("position", "cumulative"))
        .withColumns(
            {"variable": coalesce(name, lit(INTERCEPT)), "contribution": delta}
        )
        .drop("_steps")
    )
