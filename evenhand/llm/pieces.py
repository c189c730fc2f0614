"""SentencePiece encoding and decoding of DataFrame columns, each in one pass without a shuffle.

If two characters are never adjacent within a piece, every segmentation has a boundary between
them. Texts are split at these boundaries into segments, mostly words, and each task caches the
encoded segments to avoid repeating the search.
"""

from __future__ import annotations

from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from evenhand.llm.batches import (
    map_column,
    sizes_to_offsets,
    pack_binary,
    unpack_binary,
)
from evenhand.llm.piece_model import BYTE, CONTROL, NORMAL, SPACE, UNKNOWN, PieceModel
from evenhand.llm.viterbi import BoundedCache, Segmenter

_MAX_CACHED_SEGMENTS = 500_000
_MAX_CACHED_SEGMENT_LENGTH = 40
_UNKNOWN_SURFACE = " \u2047 "


class _SegmentCache(BoundedCache):
    """Caches token ids for short segments only, since long segments rarely repeat."""

    def __missing__(self, segment: bytes) -> bytes:
        if len(segment) > _MAX_CACHED_SEGMENT_LENGTH:
            return self._compute(segment)
        return super().__missing__(segment)


class _Codec:
    """Encoder and decoder for Arrow columns. Lookup tables are built lazily in each task."""

    def __init__(self, df: DataFrame, model: PieceModel) -> None:
        self._fields = df.sparkSession.sparkContext.broadcast(vars(model))

    @cached_property
    def _model(self) -> PieceModel:
        return PieceModel(**self._fields.value)

    @cached_property
    def _normalizer(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._model.serialized)

    @cached_property
    def _stretches(self) -> _SegmentCache:
        stream = Segmenter(self._model).stream
        return _SegmentCache(
            lambda text: b"".join(stream(text.decode())), _MAX_CACHED_SEGMENTS
        )

    @cached_property
    def _joinable(self) -> np.ndarray:
        """Whether two characters may be adjacent in a piece, indexed by their last UTF-8 bytes."""
        joinable = np.zeros((256, 256), bool)
        model = self._model
        pieces = (
            text for text, kind in zip(model.texts, model.kinds) if kind == NORMAL
        )
        for left, right in {pair for piece in pieces for pair in pairwise(piece)}:
            joinable[left.encode()[-1], right.encode()[-1]] = True
        return joinable

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        character_ends = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))[1:]
        last_bytes = data[character_ends - 1]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[character_ends[:-1]] = ~self._joinable[
            last_bytes[:-1], last_bytes[1:]
        ]
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def encode(self, texts: pa.Array) -> pa.Array:
        raw = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        normalized = [
            self._normalizer.normalize(text.decode(errors="replace")) for text in raw
        ]
        data, text_offsets = unpack_binary(
            pa.array(normalized, pa.large_string()), np.uint8
        )
        boundaries = self._cuts(data, text_offsets)
        segments = pack_binary(data, boundaries).dictionary_encode()
        encoded = map(self._stretches.__getitem__, segments.dictionary.to_pylist())
        ids, ends = unpack_binary(
            pa.array(encoded, pa.large_binary()).take(segments.indices), np.int32
        )
        offsets = ends[boundaries.searchsorted(text_offsets)]
        if BYTE not in self._model.kinds:
            # Collapse consecutive unknown characters into a single unknown piece.
            is_unknown = ids == self._model.kinds.index(UNKNOWN)
            repeats = np.setdiff1d(
                np.flatnonzero(is_unknown[1:] & is_unknown[:-1]) + 1, offsets
            )
            ids = np.delete(ids, repeats)
            offsets = offsets - np.searchsorted(repeats, offsets)
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), ids, mask=texts.is_null()
        )

    @cached_property
    def _surfaces(self) -> pa.Array:
        def decode_piece(text: str, kind: int) -> bytes:
            if kind == BYTE:
                return bytes([int(text[1:-1], 16)])
            return {CONTROL: "", UNKNOWN: _UNKNOWN_SURFACE}.get(kind, text).encode()

        return pa.array(
            map(decode_piece, self._model.texts, self._model.kinds), pa.large_binary()
        )

    def decode(self, sequences: pa.Array) -> pa.Array:
        ids = sequences.flatten().fill_null(-1).to_numpy()
        in_vocab = (ids >= 0) & (ids < len(self._surfaces))
        ids = np.where(in_vocab, ids, self._model.kinds.index(UNKNOWN))
        data, ends = unpack_binary(self._surfaces.take(ids), np.uint8)
        offsets = ends[
            sizes_to_offsets(pc.list_value_length(sequences).fill_null(0).to_numpy())
        ]
        prefix = SPACE if self._model.adds_prefix else ""
        texts = [
            str(data[start:end], "utf-8", "replace")
            .removeprefix(prefix)
            .replace(SPACE, " ")
            for start, end in pairwise(offsets.tolist())
        ]
        return pc.if_else(sequences.is_null(), None, pa.array(texts, pa.string()))


def encode_pieces(
    docs: DataFrame,
    model: PieceModel,
    text_col: str = "text",
    verify: bool = False,
    keep: list[str] | None = None,
) -> DataFrame:
    """Tokenize each full text with streaming Viterbi, adding ``ids`` and ``n_tokens`` columns.

    With ``verify``, also add ``round_trip``: whether decoding the ids reproduces the text. It is
    false if normalization changes the text, or if the text contains U+2581, the space marker.

    New columns are appended to those in ``keep`` (default: all) and replace any with the same name.
    A null text has null ids, zero tokens and a true ``round_trip``; an empty text has empty ids.
    Ties between paths go to the one with the longer last piece. Control pieces such as ``<s>`` are
    never produced from text. Duplicate rows are preserved, and empty input returns no rows.
    """
    codec = _Codec(docs, model)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids = codec.encode(texts)
        columns = [ids, pc.list_value_length(ids).fill_null(0)]
        return (
            [*columns, pc.equal(codec.decode(ids), texts).fill_null(True)]
            if verify
            else columns
        )

    schema = "ids array<int>, n_tokens long" + (
        ", round_trip boolean" if verify else ""
    )
    return map_column(docs, text_col, encode_batch, schema, keep)


def decode_pieces(
    df: DataFrame,
    model: PieceModel,
    ids_col: str = "ids",
    keep: list[str] | None = None,
) -> DataFrame:
    """Decode each row's token ids into a ``text`` column, replacing any existing one.

    A null array decodes to null and an empty array to an empty string. Control pieces are dropped.
    Null or out-of-vocabulary ids decode as the unknown piece, and invalid UTF-8 as U+FFFD.
    """
    codec = _Codec(df, model)
    return map_column(
        df, ids_col, lambda column: [codec.decode(column)], "text string", keep
    )
