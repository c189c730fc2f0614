"""Parse the vocabulary and settings from a SentencePiece model file."""

from __future__ import annotations

import os
import struct
from collections import defaultdict
from dataclasses import dataclass
from pathlib import Path

SPACE = "\u2581"
DEFAULT_FILE = "piece_bpe_32k.model"

# Constants from the SentencePiece protobuf schema: piece types, model types and field numbers.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
_UNIGRAM, _BPE = 1, 2
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_KIND = 3
_SPACE_IS_SUFFIX = 24
_ADDS_PREFIX = 3


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    end = next(index for index in range(pos, len(message)) if message[index] < 0x80) + 1
    return sum((byte & 0x7F) << 7 * i for i, byte in enumerate(message[pos:end])), end


def _fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into lists of integer or bytes values, keyed by field number."""
    fields, pos = defaultdict(list), 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        if tag & 7 == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if tag & 7 == 2
                else ({1: 8, 5: 4}[tag & 7], pos)
            )
            value, pos = message[pos : pos + size], pos + size
        fields[tag >> 3].append(value)
    return fields


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary of a unigram or BPE model, indexed by piece id.

    Attributes:
        merges: Whether scores are BPE merge priorities rather than log-probabilities.
        adds_prefix: Whether a space is prepended to the text before encoding.
        serialized: The raw model file, used to load the text normalizer.
    """

    texts: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[int, ...]
    merges: bool
    adds_prefix: bool
    serialized: bytes

    @classmethod
    def load(cls, path: str | None = None) -> PieceModel:
        """Load a local model file, defaulting to ``DEFAULT_FILE`` in ``$TOKENIZER_DIR``."""
        return cls.parse(
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)).read_bytes()
        )

    @classmethod
    def parse(cls, serialized: bytes) -> PieceModel:
        """Parse a serialized model. Raise ValueError if the encoder does not support it."""
        model = _fields(serialized)
        trainer, normalizer = (
            _fields(b"".join(model[field])) for field in (_TRAINER, _NORMALIZER)
        )
        pieces = [_fields(piece) for piece in model[_PIECES]]
        kinds = tuple(piece.get(_KIND, [NORMAL])[-1] for piece in pieces)
        model_kind = trainer.get(_MODEL_KIND, [_UNIGRAM])[-1]
        if model_kind not in (_UNIGRAM, _BPE) or trainer.get(_SPACE_IS_SUFFIX, [0])[-1]:
            raise ValueError(
                "Only unigram and BPE models with leading spaces are supported."
            )
        if not {NORMAL, UNKNOWN, CONTROL, BYTE}.issuperset(kinds):
            raise ValueError(
                "Models with user-defined or unused pieces are not supported."
            )
        return cls(
            tuple(piece[_TEXT][-1].decode() for piece in pieces),
            tuple(
                struct.unpack("<f", piece.get(_SCORE, [bytes(4)])[-1])[0]
                for piece in pieces
            ),
            kinds,
            model_kind == _BPE,
            bool(normalizer.get(_ADDS_PREFIX, [1])[-1]),
            serialized,
        )
