"""Shingle sets, PartEnum signatures, and exact intersection sizes for a bounded number of sets.

PartEnum is from Arasu, Ganti and Kaushik, "Efficient exact set-similarity joins" (2006).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from evenhand.llm.batches import (
    sizes_to_offsets,
    offsets_to_segment_ids,
    find_run_starts,
    sum_segments,
)
from evenhand.llm.words import Words, mix64, window_hashes

_FIRST_BAND_MAX_SIZE = 256
_RARE_DOC_FREQUENCY = 12
_DENSE_COLUMNS = 1024


@dataclass(frozen=True)
class ShingleSets:
    """Sets of 64-bit shingle hashes, stored contiguously; set ``i`` ends at ``offsets[i + 1]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray, width: int) -> ShingleSets:
        """Build each text's set of ``width``-word shingles after ASCII lowercasing.

        A text with at least one word but fewer than ``width`` produces a single shingle.
        """
        words = Words.of(pc.ascii_lower(texts))
        word_hashes = words.hashes()
        shingle_hashes = window_hashes(word_hashes, width)
        sets = []
        for start, end in pairwise(words.offsets.tolist()):
            if end - start >= width:
                sorted_hashes = np.sort(shingle_hashes[start : end - width + 1])
                sets.append(sorted_hashes[find_run_starts(sorted_hashes)])
            else:
                sets.append(window_hashes(word_hashes[start:end], max(end - start, 1)))
        return cls(
            np.concatenate(sets), sizes_to_offsets([len(shingles) for shingles in sets])
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.offsets)

    def fingerprints(self) -> np.ndarray:
        """Return a 128-bit fingerprint for each set, as two 64-bit hash sums."""
        halves = self.hashes, mix64(self.hashes)
        return np.column_stack([sum_segments(half, self.offsets) for half in halves])

    def overlaps(self) -> np.ndarray:
        """Return the matrix of pairwise intersection sizes. The diagonal is undefined.

        Rare shingles increment pair counts directly; frequent ones are counted by a matrix product.
        """
        n = len(self.sizes)
        order = np.argsort(self.hashes)
        postings = offsets_to_segment_ids(self.offsets)[order]
        doc_freq = np.diff(find_run_starts(self.hashes[order]), append=len(order))

        def select_postings(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            return postings[np.repeat(mask, doc_freq)], sizes_to_offsets(doc_freq[mask])

        counts = np.zeros(n * n, np.int32)
        set_ids, offsets = select_postings(
            (doc_freq > 1) & (doc_freq <= _RARE_DOC_FREQUENCY)
        )
        shingle_ids = offsets_to_segment_ids(offsets)
        for step in range(1, min(n, _RARE_DOC_FREQUENCY)):
            positions = np.flatnonzero(shingle_ids[step:] == shingle_ids[:-step])
            left = set_ids[positions]
            right = set_ids[positions + step]
            np.add.at(
                counts,
                np.concatenate([left * n + right, right * n + left]),
                np.int32(1),
            )
        counts = counts.reshape(n, n)

        set_ids, offsets = select_postings(doc_freq > _RARE_DOC_FREQUENCY)
        for start in range(0, len(offsets) - 1, _DENSE_COLUMNS):
            bounds = offsets[start : start + _DENSE_COLUMNS + 1]
            incidence = np.zeros((n, len(bounds) - 1), np.float32)
            incidence[
                set_ids[bounds[0] : bounds[-1]], offsets_to_segment_ids(bounds)
            ] = 1
            np.add(counts, incidence @ incidence.T, out=counts, casting="unsafe")
        return counts


@dataclass(frozen=True)
class Signatures:
    """PartEnum signatures for a batch of sets.

    Attributes:
        values: 64-bit signatures. The lowest bit holds the parity of the size band.
        owners: The index of the set that each signature belongs to.
        needed: Per set and band parity, the minimum number of signatures shared with any similar
            set when the pair falls in that band.
    """

    values: np.ndarray
    owners: np.ndarray
    needed: np.ndarray


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme in which sets with Jaccard similarity >= ``threshold`` share a signature.

    Set sizes are bucketed into bands. A pair belongs to the band of its larger set, which bounds
    the size of its symmetric difference. Per band, the shingle domain is split into enough
    partitions that at least one contains at most ``spare`` differing shingles. Each partition has
    ``cells`` cells, and every way to omit ``spare`` cells gives a signature: a hash of the set's
    shingles in the remaining cells.

    The required partition count is multiplied by ``margin``. Similar sets then share many
    signatures, so empty signatures and the most frequent ones can be skipped without losing recall.
    """

    threshold: Fraction = Fraction(3, 4)
    width: int = 5
    cells: int = 3
    spare: int = 1
    margin: float = 1.4

    def __post_init__(self) -> None:
        object.__setattr__(
            self, "threshold", Fraction(self.threshold).limit_denominator(10_000)
        )
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")
        if self.width < 1 or self.margin < 1 or not 0 <= self.spare < self.cells:
            raise ValueError(
                "width and margin must be at least 1, and spare from 0 to cells - 1"
            )

    def similar(
        self, overlaps: np.ndarray, sizes_a: np.ndarray, sizes_b: np.ndarray
    ) -> np.ndarray:
        """Return whether each pair meets the Jaccard threshold, using exact integer arithmetic."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return overlaps * np.int64(numerator + denominator) >= numerator * (
            sizes_a + sizes_b
        )

    def _most_differences(self, sizes_a: np.ndarray, sizes_b: np.ndarray) -> np.ndarray:
        numerator, denominator = self.threshold.as_integer_ratio()
        return (
            (sizes_a + sizes_b) * (denominator - numerator) // (denominator + numerator)
        )

    def sign(self, sets: ShingleSets) -> Signatures:
        """Compute each set's signatures in its size band, and the next if it may hold a match."""
        sizes = sets.sizes
        max_match_sizes = sizes * self.threshold.denominator // self.threshold.numerator
        values = [np.empty(0, np.uint64)]
        set_ids = [np.empty(0, np.int64)]
        min_shared = np.ones((len(sizes), 2), np.int64)
        band, lower, upper = 0, 0, _FIRST_BAND_MAX_SIZE
        while (max_match_sizes > lower).any():
            in_band = (sizes <= upper) & (max_match_sizes > lower)
            members = np.flatnonzero(in_band)
            band_sets = ShingleSets(
                sets.hashes[np.repeat(in_band, sizes)], sizes_to_offsets(sizes[members])
            )
            band_match_sizes = np.minimum(max_match_sizes[members], upper)
            digests, indices, band_min_shared = self._sign_band(
                band_sets, upper, band_match_sizes
            )
            values.append(mix64(digests + np.uint64(upper)) << 1 | np.uint64(band % 2))
            set_ids.append(members[indices])
            min_shared[members, band % 2] = band_min_shared
            band = band + 1
            lower = upper
            upper = upper * max(2, math.ceil(1 / self.threshold))
        return Signatures(np.concatenate(values), np.concatenate(set_ids), min_shared)

    def _sign_band(
        self, sets: ShingleSets, upper: int, max_match_sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        n_sets = len(sets.sizes)
        n_parts = math.ceil(
            self.margin * (self._most_differences(upper, upper) + 1) / (self.spare + 1)
        )
        n_cells = n_parts * self.cells
        cell_ids = ((sets.hashes >> 32) * np.uint64(n_cells) >> 32).astype(np.int64)
        sums = np.zeros(n_sets * n_cells, np.uint64)
        np.add.at(
            sums, offsets_to_segment_ids(sets.offsets) * n_cells + cell_ids, sets.hashes
        )
        sums_by_cell = [sums[i :: self.cells] for i in range(self.cells)]

        subsets = list(combinations(sums_by_cell, self.cells - self.spare))
        projections = np.column_stack([sum(subset) for subset in subsets])
        non_empty = np.flatnonzero(projections != 0)
        digests = (projections + mix64(np.arange(len(subsets)))).ravel()[non_empty]

        # It takes this many differing shingles to invalidate all of a set's non-empty signatures.
        # Each difference below that count leaves at least one more signature shared.
        diffs_to_invalidate = np.minimum(
            sum(sums != 0 for sums in sums_by_cell), self.spare + 1
        )
        min_shared = diffs_to_invalidate.reshape(n_sets, n_parts).sum(axis=1)
        min_shared -= self._most_differences(sets.sizes, max_match_sizes)
        # Two sets whose shingles are concentrated in a few cells may match only on empty cells.
        # Emit a single fallback signature in place of all the empty ones.
        fallback_set_ids = np.flatnonzero(min_shared < 1)
        return (
            np.concatenate([digests, np.zeros(len(fallback_set_ids), np.uint64)]),
            np.concatenate([non_empty // (n_parts * len(subsets)), fallback_set_ids]),
            np.maximum(min_shared, 1),
        )
