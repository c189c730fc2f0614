"""Scoring kernels for logistic and tree models, with fast rescoring when one predictor changes.

Explainers score each record hundreds of times with a single predictor perturbed. A kernel computes
each predictor's contribution (its "part") once per batch, so scoring a perturbed record takes one
merge of two parts instead of a full model evaluation.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Mapping, Sequence
from copy import copy
from functools import cached_property, reduce
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pandas as pd

from evenhand.cluster import register_module_by_value
from evenhand.functions.memory import raise_malloc_threshold, take_unchecked

register_module_by_value(__name__)

_CHUNK_BYTES = 1 << 20
# Merge large ensembles in small row tiles so the working set fits in the CPU cache.
_TILE_BYTES = 120 << 10
# Rows in a permutation must be processed together, so split the ensemble into bands of leaves.
_BAND_WORDS = 64


def iter_chunks(
    batches: Iterable[pd.DataFrame], max_rows: int
) -> Iterator[pd.DataFrame]:
    """Split each batch into chunks of at most ``max_rows`` rows."""
    raise_malloc_threshold()
    for batch in batches:
        for start in range(0, len(batch), max_rows):
            yield batch.iloc[start : start + max_rows]


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-log_odds))


def _model_input(values: np.ndarray, level: str | None) -> np.ndarray:
    return (values if level is None else values == level).astype(np.float64)


class Kernel(ABC):
    """Base class for scorers that compute probabilities by merging per-predictor contributions.

    Callers pass at most ``chunk_rows`` records at a time to bound memory usage.
    """

    merge: np.ufunc
    chunk_rows = _CHUNK_BYTES // 8

    @abstractmethod
    def part(self, feature: str | None, values: np.ndarray) -> np.ndarray:
        """Return each value's contribution, or the ``merge`` identity for an unused predictor."""

    @abstractmethod
    def probability(self, merged: np.ndarray) -> np.ndarray:
        """Compute each record's probability from the merged contributions of all predictors."""

    def _merged(self, records: pd.DataFrame) -> Iterator[np.ndarray]:
        for chunk in iter_chunks([records], self.chunk_rows):
            parts = (
                self.part(name, column.to_numpy()) for name, column in chunk.items()
            )
            yield reduce(self.merge, parts)

    def predict(self, records: pd.DataFrame) -> np.ndarray:
        """Return the predicted probability of each unperturbed record."""
        return np.concatenate(
            [self.probability(merged) for merged in self._merged(records)]
        )

    def split(self, records: pd.DataFrame) -> dict[str, tuple[np.ndarray, np.ndarray]]:
        """Map each column to its contribution and the merged contributions of all other columns."""
        parts = [self.part(name, column.to_numpy()) for name, column in records.items()]
        identity = self.part(None, records.index.to_numpy())
        prefixes = accumulate(parts[:-1], self.merge, initial=identity)
        suffixes = reversed(
            list(accumulate(parts[:0:-1], self.merge, initial=identity))
        )
        return dict(
            zip(records.columns, zip(parts, map(self.merge, prefixes, suffixes)))
        )

    def rescore(self, part: np.ndarray, other_parts: np.ndarray) -> np.ndarray:
        """Compute probabilities with one predictor's contribution set to ``part``."""
        return self.probability(self.merge(part, other_parts))

    def _swapped(
        self, records: pd.DataFrame, permutations: Sequence[np.ndarray]
    ) -> Iterator[np.ndarray]:
        parts = list(self.split(records).values())
        yield self.merge(*parts[0])
        for part, other_parts in parts:
            for permutation in permutations:
                permuted = part.take(permutation, axis=0)
                yield self.merge(permuted, other_parts, out=permuted)

    def shuffled(
        self, records: pd.DataFrame, permutations: Sequence[np.ndarray]
    ) -> Iterator[np.ndarray]:
        """Yield baseline probabilities, then probabilities for each column and permutation."""
        return map(self.probability, self._swapped(records, permutations))


class LinearKernel(Kernel):
    """Logistic regression kernel, where each predictor contributes additively to the log-odds."""

    merge = np.add

    def __init__(
        self, intercept: float, terms: Sequence[tuple[str, str | None, float, float]]
    ):
        """Initialize from an intercept and (feature, level, center, slope) terms."""
        self._intercept = intercept
        self._terms = terms

    def part(self, feature: str | None, values: np.ndarray) -> np.ndarray:
        log_odds = np.zeros(len(values))
        for name, level, center, slope in self._terms:
            if name == feature:
                log_odds += slope * (_model_input(values, level) - center)
        return log_odds

    def probability(self, merged: np.ndarray) -> np.ndarray:
        return _logistic(self._intercept + merged)


class _PermutationCrossings(NamedTuple):
    """Deduplicated swaps of a permuted predictor that move records across split thresholds.

    ``changes`` flags the affected records per permutation; ``places`` maps each to its swap index.
    """

    donors: np.ndarray
    takers: np.ndarray
    changes: np.ndarray
    places: np.ndarray


class LeafKernel(Kernel):
    """Tree ensemble kernel, where each contribution is a bitmask over the leaves.

    A leaf's bit is set if the predictor value is within its bounds. Bits are packed into words,
    each holding leaves from a single tree. A record reaches one leaf per tree, so each word has at
    most one bit set after all contributions are merged.
    """

    merge = np.bitwise_and

    def __init__(
        self,
        values: Sequence[Sequence[float]],
        bounds: Mapping[tuple[str, str | None], Sequence[tuple[float, float]]],
        boosted: bool,
    ):
        """Initialize from per-tree leaf values and (low, high) leaf bounds per (feature, level)."""
        max_leaves = max(map(len, values))
        bits = next((size for size in (8, 16, 32) if max_leaves <= size), 64)
        words = [
            tree[i : i + bits] for tree in values for i in range(0, len(tree), bits)
        ]
        is_leaf = np.arange(bits) < np.array([[len(word)] for word in words])

        self._boosted = boosted
        self._word = np.dtype(f"<u{bits // 8}")
        self.chunk_rows = max(_CHUNK_BYTES * 8 // is_leaf.size, 256)
        self._tile_rows = max(_TILE_BYTES * 8 // is_leaf.size, 4)
        # A word with no bits set indexes the zero sentinel after its last leaf slot.
        self._values = np.concatenate(
            [np.pad(word, (0, bits + 1 - len(word))) for word in words]
        )
        self._is_leaf = np.pad(is_leaf, ((0, 0), (0, 1))).ravel()
        self._word_starts = np.arange(len(words)) * (bits + 1)
        self._all_leaves = self._pack(is_leaf.ravel())
        self._axes = []
        for (feature, level), leaf_bounds in bounds.items():
            lows, highs = np.zeros((2, is_leaf.size))
            lows[is_leaf.ravel()], highs[is_leaf.ravel()] = np.array(leaf_bounds).T
            thresholds = np.unique(np.r_[-np.inf, lows, highs])
            masks = self._pack(
                (lows <= thresholds[:, None]) & (thresholds[:, None] < highs)
            )
            self._axes.append((feature, level, thresholds, masks))

    def _pack(self, flags: np.ndarray) -> np.ndarray:
        return np.packbits(flags, axis=-1, bitorder="little").view(self._word)

    def part(self, feature: str | None, values: np.ndarray) -> np.ndarray:
        leaf_masks = [
            masks.take(
                thresholds.searchsorted(_model_input(values, level), "right") - 1,
                axis=0,
            )
            for name, level, thresholds, masks in self._axes
            if name == feature
        ]
        return reduce(
            self.merge, leaf_masks or [np.tile(self._all_leaves, (len(values), 1))]
        )

    def _tiles(self, n_records: int) -> Iterator[slice]:
        return (
            slice(i, i + self._tile_rows) for i in range(0, n_records, self._tile_rows)
        )

    def _merged(self, records: pd.DataFrame) -> Iterator[np.ndarray]:
        raise_malloc_threshold()
        lookups = [
            (
                masks,
                thresholds.searchsorted(
                    _model_input(records[name].to_numpy(), level), "right"
                )
                - 1,
            )
            for name, level, thresholds, masks in self._axes
            if name in records
        ]
        (first_masks, first_bins), *rest = lookups or [
            (self._all_leaves[None], np.zeros(len(records), int))
        ]
        for tile in self._tiles(len(records)):
            merged = first_masks.take(first_bins[tile], axis=0)
            for masks, bins in rest:
                merged &= masks.take(bins[tile], axis=0)
            yield merged

    def _sums(self, merged: np.ndarray) -> list[np.ndarray]:
        bit_indices = np.bitwise_count(merged - 1)
        total = take_unchecked(self._values, bit_indices + self._word_starts).sum(
            axis=1
        )
        if self._boosted:
            return [total]
        is_reached = (bit_indices < 8 * self._word.itemsize).view(np.uint8)
        return [
            total,
            is_reached.sum(axis=1, dtype=np.min_scalar_type(bit_indices.shape[1])),
        ]

    def _of_sums(
        self, total: np.ndarray, n_reached: np.ndarray | None = None
    ) -> np.ndarray:
        if self._boosted:
            return _logistic(total)
        return total / np.where(n_reached, n_reached, np.nan)

    def probability(self, merged: np.ndarray) -> np.ndarray:
        return self._of_sums(*self._sums(merged))

    @cached_property
    def _bands(self) -> list[LeafKernel]:
        bands = []
        for start in range(0, len(self._word_starts), _BAND_WORDS):
            band, words = copy(self), slice(start, start + _BAND_WORDS)
            band._word_starts, band._all_leaves = (
                self._word_starts[words],
                self._all_leaves[words],
            )
            band._axes = [
                (*axis, masks[:, words].copy()) for *axis, masks in self._axes
            ]
            band._tile_rows = 2 * _TILE_BYTES // (8 * _BAND_WORDS)
            bands.append(band)
        return bands

    def _swaps(
        self, feature: str, values: np.ndarray, permutations: Sequence[np.ndarray]
    ) -> _PermutationCrossings:
        n_rows = len(values)
        group_ids = np.zeros(len(values), np.intp)
        for name, level, thresholds, _ in self._axes:
            if name == feature:
                bins = thresholds.searchsorted(_model_input(values, level), "right")
                _, first_indices, inverse = np.unique(
                    bins * n_rows + group_ids, True, True
                )
                # Group values that no leaf distinguishes, using the first row index as the ID.
                group_ids = first_indices[inverse]
        permuted_ids = group_ids[np.array(permutations, np.intp).reshape(-1, n_rows)]
        is_changed = permuted_ids != group_ids
        pairs, inverse = np.unique(
            (permuted_ids * n_rows + np.arange(n_rows))[is_changed], return_inverse=True
        )
        return _PermutationCrossings(*np.divmod(pairs, n_rows), is_changed, inverse)

    def _swapped_sums(
        self, records: pd.DataFrame, swaps: Sequence[_PermutationCrossings]
    ) -> np.ndarray:
        parts = list(self.split(records).values())
        sums = [self._sums(self.merge(*parts[0]))]
        for (part, other_parts), swap in zip(parts, swaps):
            for tile in self._tiles(len(swap.takers)):
                merged = part.take(swap.donors[tile], axis=0)
                merged &= other_parts.take(swap.takers[tile], axis=0)
                sums.append(self._sums(merged))
        return np.array(list(map(np.concatenate, zip(*sums))))

    def shuffled(
        self, records: pd.DataFrame, permutations: Sequence[np.ndarray]
    ) -> Iterator[np.ndarray]:
        if len(self._word_starts) <= _BAND_WORDS:
            yield from super().shuffled(records, permutations)
            return
        swaps = [
            self._swaps(name, column.to_numpy(), permutations)
            for name, column in records.items()
        ]
        scores = self._of_sums(
            *sum(band._swapped_sums(records, swaps) for band in self._bands)
        )
        baseline, scores = np.split(scores, [len(records)])
        yield baseline
        for swap in swaps:
            swap_scores, scores = np.split(scores, [len(swap.takers)])
            permuted_scores = np.tile(baseline, (len(permutations), 1))
            permuted_scores[swap.changes] = swap_scores[swap.places]
            yield from permuted_scores

    def rescore(self, part: np.ndarray, other_parts: np.ndarray) -> np.ndarray:
        part, tiles = np.broadcast_to(part, other_parts.shape), self._tiles(
            len(other_parts)
        )
        return np.concatenate(
            [self.probability(part[tile] & other_parts[tile]) for tile in tiles]
        )

    def trace(self, records: pd.DataFrame, depths: np.ndarray) -> pd.DataFrame:
        """Return each record's leaf count (``n_reached``), max ``depth`` and ``probability``."""
        padded_depths = np.zeros(len(self._values), np.min_scalar_type(depths.max()))
        padded_depths[self._is_leaf] = depths
        tile_results = [
            (
                np.bitwise_count(merged).sum(axis=1, dtype=np.int32),
                padded_depths.take(
                    np.bitwise_count(merged - 1) + self._word_starts
                ).max(axis=1),
                self.probability(merged),
            )
            for merged in self._merged(records)
        ]
        columns = map(np.concatenate, zip(*tile_results))
        return pd.DataFrame(dict(zip(("n_reached", "depth", "probability"), columns)))
