"""A pair of byte-level interpolated Kneser-Ney language models, one for each class of text.

An n-gram is a byte and the preceding bytes of its word, packed into one integer with the last byte
least significant. Byte-level models recognise a stem despite unseen suffixes and misspellings.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from evenhand.llm.batches import (
    sizes_to_offsets,
    offsets_to_segment_ids,
    find_run_starts,
)
from evenhand.llm.words import WHITESPACE, Words

MAX_ORDER = 7
_SEPARATORS = "\0" + WHITESPACE + string.punctuation

# One level per order, lowest first: sorted n-grams and their discounted probabilities, then sorted
# contexts and their backoff weights. The values have one column per class, or one shared column.
Level = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def extract_ngrams(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the n-gram at each byte and word end, and each text's offsets and word count."""
    words = Words.of(pc.utf8_lower(texts), _SEPARATORS)
    padded = np.concatenate([np.zeros(7, np.uint8), words.data])
    padded[words.ends + 7] = ord(" ")
    lengths = words.ends - words.starts + 1
    offsets = sizes_to_offsets(lengths)
    positions = np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)
    byte_windows = np.ndarray(len(words.data), ">i8", padded, strides=(1,))
    masks = (1 << 8 * np.arange(1, order + 1)) - 1
    ngrams = byte_windows[np.repeat(words.starts, lengths) + positions].astype(np.int64)
    return (
        ngrams & masks.take(positions, mode="clip"),
        offsets[words.offsets],
        words.counts,
    )


def _sum_by_context(
    ngrams: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sum of ``values`` per context and the context index of each sorted n-gram."""
    starts = find_run_starts(ngrams >> 8)
    return np.add.reduceat(values, starts), offsets_to_segment_ids(
        np.append(starts, len(ngrams))
    )


def _build_level(ngrams: np.ndarray, counts: np.ndarray, discount: float) -> Level:
    totals, context_ids = _sum_by_context(ngrams, counts)
    probs = np.maximum(counts - discount, 0) / totals[context_ids].clip(discount)
    return ngrams, probs, np.unique(ngrams >> 8), 1 - _sum_by_context(ngrams, probs)[0]


def select_discriminative_ngrams(
    doc_freqs: np.ndarray,
    n_texts: np.ndarray,
    min_g_statistic: float,
    min_rate_ratio: float,
) -> np.ndarray:
    """Return a mask of the discriminative n-grams, given their per-class document frequencies.

    An n-gram needs a G statistic of at least ``min_g_statistic``, and a document rate in one class
    at least ``min_rate_ratio`` times that in the other. Counting documents rather than occurrences
    and ignoring small differences avoids overfitting to each class's mix of languages and topics.
    """
    g_statistic = np.zeros(len(doc_freqs))
    for observed in (doc_freqs, n_texts - doc_freqs):
        expected = observed.sum(axis=1, keepdims=True) * n_texts / max(n_texts.sum(), 1)
        ratios = np.divide(
            observed, expected, out=np.ones(observed.shape), where=observed > 0
        )
        g_statistic += 2 * (observed * np.log(ratios)).sum(axis=1)
    rates = doc_freqs / n_texts.clip(1)
    return (g_statistic >= min_g_statistic) & (
        rates.max(axis=1) >= min_rate_ratio * rates.min(axis=1)
    )


def _class_counts(
    ngrams: np.ndarray, counts: np.ndarray, is_discriminative: np.ndarray
) -> np.ndarray:
    """Keep class counts for discriminative n-grams; split the rest of a context by pooled count."""
    pooled = counts.sum(axis=1, keepdims=True)
    residual, context_ids = _sum_by_context(ngrams, counts * ~is_discriminative)
    redistributed = (
        pooled * (residual / residual.sum(axis=1, keepdims=True).clip(1))[context_ids]
    )
    has_discriminative = (
        _sum_by_context(ngrams, is_discriminative.astype(int))[0][context_ids] > 0
    )
    return np.where(
        is_discriminative, counts, np.where(has_discriminative, redistributed, pooled)
    )


def fit_levels(
    ngrams: np.ndarray,
    counts: np.ndarray,
    is_discriminative: np.ndarray,
    order: int,
    discount: float,
) -> list[Level]:
    """Fit both models from sorted distinct n-grams and their counts in the two classes.

    Only the highest order is class-specific, and only for discriminative n-grams. All lower orders
    use continuation counts pooled over both classes, so a rare n-gram backs off to the same
    estimate in either model.
    """
    observed = counts.any(axis=1)
    ngrams = ngrams[observed]
    counts = counts[observed].astype(float)
    if not len(ngrams):
        return []
    levels = [
        _build_level(
            ngrams,
            _class_counts(ngrams, counts, is_discriminative[observed, None]),
            discount,
        )
    ]
    for length in range(order - 1, 0, -1):
        ngrams, continuations = np.unique(
            ngrams & (1 << 8 * length) - 1, return_counts=True
        )
        levels.insert(
            0, _build_level(ngrams, continuations[:, None].astype(float), discount)
        )
    return levels


def _look_up(
    keys: np.ndarray, values: np.ndarray, queries: np.ndarray, default: float
) -> np.ndarray:
    indices = np.searchsorted(keys[:-1], queries)
    return np.where((keys[indices] == queries)[:, None], values[indices], default)


def ngram_probabilities(levels: Sequence[Level], ngrams: np.ndarray) -> np.ndarray:
    """Return the probability of each n-gram's last byte given its context, one column per class."""
    if not levels:
        return np.full((len(ngrams), 2), 1 / 256)
    vocabulary, probs, contexts, backoff_weights = levels[-1]
    distinct, inverse = np.unique(
        ngrams & (1 << 8 * len(levels)) - 1, return_inverse=True
    )
    backoff = _look_up(
        contexts, backoff_weights, distinct >> 8, 1
    ) * ngram_probabilities(levels[:-1], distinct)
    return (_look_up(vocabulary, probs, distinct, 0) + backoff).take(inverse, axis=0)
