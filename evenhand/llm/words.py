"""Vectorized word tokenization into UTF-8 byte offsets and 64-bit hashes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count

from evenhand.llm.batches import unpack_binary

WHITESPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# SplitMix64 constants.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_SHORT_WORD_BYTES = 32


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection with full avalanche."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute an order-sensitive hash for each sliding window of ``width`` hashes."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:n_windows].copy()
    for offset in range(1, width):
        combined *= GOLDEN_RATIO
        combined += hashes[offset : offset + n_windows]
    return mix64(combined)


@dataclass(frozen=True)
class Words:
    """Word boundaries for a batch of texts.

    Attributes:
        data: Concatenated UTF-8 bytes, with a newline after each text.
        starts, ends: Start and end byte offsets of each word in ``data``.
        offsets: Text ``i`` contains words ``offsets[i]`` to ``offsets[i + 1]`` (exclusive).
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array | pa.ChunkedArray, separators: str = WHITESPACE
    ) -> Words:
        """Tokenize on ASCII ``separators``, which must include newline. Nulls yield no words."""
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", "\n"
        )
        data, text_offsets = unpack_binary(terminated, np.uint8)
        lookup_table = bytes(chr(byte) not in separators for byte in range(256))
        in_word = np.frombuffer(data.tobytes().translate(lookup_table), bool)
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Hash each word. Short words use a vectorized path that reads eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = lengths.astype(np.uint64) * GOLDEN_RATIO
        for offset in range(0, _SHORT_WORD_BYTES, 8):
            active = np.flatnonzero(lengths > offset) if offset else slice(None)
            excess_bits = (8 * np.maximum(offset + 8 - lengths[active], 0)).astype(
                np.uint64
            )
            chunk = uint64_view[self.starts[active] + offset] << excess_bits
            hashes[active] = mix64(hashes[active] ^ chunk)
        for i in np.flatnonzero(lengths > _SHORT_WORD_BYTES):
            hashes[i] = xxhash.xxh3_64_intdigest(padded[self.starts[i] : self.ends[i]])
        return hashes

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start indices of all ``width``-word windows that lie within a single text."""
        text_ends = np.repeat(self.offsets[1:], self.counts)
        return np.flatnonzero(np.arange(width, len(text_ends) + width) <= text_ends)
