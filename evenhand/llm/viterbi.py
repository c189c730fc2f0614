"""Streaming Viterbi segmentation of normalized text into subword pieces.

Each character boundary stores a backpointer: the last piece of the best path to it. A new piece can
start at most the maximum piece length back, so only the paths to those boundaries stay active. Once
they all converge on one boundary, the token IDs up to it are final and are emitted.

For a unigram model, the best path has the highest total score. BPE scores are not probabilities,
but a BPE encoding is the unique path on which every adjacent pair, encoded in isolation, yields the
same two pieces (Berglund and van der Merwe, 2023). All other transitions are disallowed, so the
same search produces exactly the token IDs that the model was trained with.
"""

from __future__ import annotations

import math
import struct
from collections.abc import Callable, Hashable, Iterator
from itertools import pairwise

from evenhand.llm.piece_model import BYTE, NORMAL, UNKNOWN, PieceModel

_UNKNOWN_PENALTY = 10.0
_MAX_CACHE_ENTRIES = 300_000

# A backpointer: the path score, then the last piece's length, text and packed token IDs.
_Step = tuple[float, int, str, bytes]


class BoundedCache(dict):
    """A memoization cache that is cleared on a miss once it holds ``max_size`` entries."""

    def __init__(self, compute: Callable, max_size: int) -> None:
        self._compute, self._limit = compute, max_size

    def __missing__(self, key: Hashable):
        if len(self) >= self._limit:
            self.clear()
        self[key] = result = self._compute(key)
        return result


def _find_convergence_point(window: list[_Step], max_piece_length: int) -> int:
    """Return the last boundary shared by all active paths."""
    frontier = set(range(len(window) - max_piece_length - 1, len(window)))
    while len(frontier) > 1:
        frontier.remove(latest := max(frontier))
        frontier.add(latest - window[latest][1])
    return frontier.pop()


def _backtrack_ids(window: list[_Step], boundary: int) -> bytes:
    id_chunks = []
    while boundary:
        _, length, _, ids = window[boundary]
        id_chunks.append(ids)
        boundary -= length
    return b"".join(id_chunks[::-1])


class Segmenter:
    """Encodes normalized text as token IDs, packed as little-endian 32-bit integers."""

    def __init__(self, model: PieceModel) -> None:
        vocab = list(enumerate(zip(model.texts, model.kinds)))
        self._bytes = {
            int(text[1:-1], 16): i for i, (text, kind) in vocab if kind == BYTE
        }
        self._unknown = model.kinds.index(UNKNOWN)
        self._scores = {
            text: model.scores[i] for i, (text, kind) in vocab if kind == NORMAL
        }
        self._unknown_score = min(self._scores.values()) - _UNKNOWN_PENALTY
        self._steps = {
            text: (model.scores[i], len(text), text, struct.pack("<i", i))
            for i, (text, kind) in vocab
            if kind == NORMAL
        }
        self._merges = model.merges
        self._longest = max(map(len, self._steps))
        self._beginnings = {
            text[:end] for text in self._steps for end in range(len(text))
        }
        self._histories = BoundedCache(self._history, _MAX_CACHE_ENTRIES)
        self._may_follow = BoundedCache(self._stay_apart, _MAX_CACHE_ENTRIES)
        self._matches = BoundedCache(self._match, _MAX_CACHE_ENTRIES)

    def _spelled(self, character: str) -> _Step:
        """Build the step for an out-of-vocabulary character: byte fallback or the unknown ID."""
        ids = (
            [self._bytes[byte] for byte in character.encode()]
            if self._bytes
            else [self._unknown]
        )
        return self._unknown_score, 1, character, struct.pack(f"<{len(ids)}i", *ids)

    def _match(self, context: str) -> tuple[str, tuple[_Step, ...], _Step]:
        """Return the longest suffix that is a proper prefix of a piece, and the pieces ending here.

        Multi-character matches come first, longest to shortest, then the single-character step.
        """
        suffixes = [context[start:] for start in range(len(context) + 1)]
        multi_char_steps = tuple(
            self._steps[suffix] for suffix in suffixes[:-2] if suffix in self._steps
        )
        single_char_step = self._steps.get(context[-1]) or self._spelled(context[-1])
        return (
            next(filter(self._beginnings.__contains__, suffixes)),
            multi_char_steps,
            single_char_step,
        )

    def _history(self, piece: str) -> list[tuple[float, str, str]]:
        """Trace a piece's BPE merges as ``(next merge score, first symbol, last symbol)``."""
        symbols, states = list(piece), []
        while True:
            scores = [self._scores.get(a + b, -math.inf) for a, b in pairwise(symbols)]
            best_score = max(scores, default=-math.inf)
            states.append((best_score, symbols[0], symbols[-1]))
            if best_score == -math.inf:
                return states
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]

    def _stay_apart(self, pair: tuple[str, str]) -> bool:
        """Return whether BPE builds both pieces with no merge across them (leftmost wins ties)."""
        left, right = pair
        right_history = self._histories[right]
        if right_history[-1][1] != right:
            return False
        if not left:
            return True
        left_history, i, j = self._histories[left], 0, 0
        while True:
            (left_score, _, left_symbol), (right_score, right_symbol, _) = (
                left_history[i],
                right_history[j],
            )
            boundary_score = self._scores.get(left_symbol + right_symbol, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score < right_score:
                j += 1
            elif left_score > -math.inf:
                i += 1
            else:
                return True

    def stream(self, text: str) -> Iterator[bytes]:
        """Yield the packed token IDs of ``text`` in chunks as they are finalized."""
        is_bpe = self._merges
        is_valid_pair = self._may_follow
        matches = self._matches
        window: list[_Step] = [(0.0, 0, "", b"")]
        context, flush_threshold = "", 2 * self._longest
        for character in text:
            context, multi_char_steps, single_char_step = matches[context + character]
            if is_bpe:
                for step in multi_char_steps:
                    if is_valid_pair[window[-step[1]][2], step[2]]:
                        break
                else:
                    step = single_char_step
            else:
                paths = [
                    (window[-s[1]][0] + s[0], *s[1:])
                    for s in (*multi_char_steps, single_char_step)
                ]
                step = max(paths)
            window.append(step)
            if len(window) > flush_threshold:
                convergence_point = _find_convergence_point(window, self._longest)
                yield _backtrack_ids(window, convergence_point)
                del window[:convergence_point]
                # Paths can be slow to converge, e.g. in a run of one repeated character. Checking
                # less often as the window grows keeps the runtime linear.
                flush_threshold = 2 * max(len(window), self._longest)
        yield _backtrack_ids(window, len(window) - 1)
