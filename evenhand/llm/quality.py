"""Quality filtering: label lines as content or boilerplate, then score texts by content share."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    floor,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from evenhand.cluster import materialize
from evenhand.defaults import SEED
from evenhand.llm.batches import (
    to_list_array,
    map_column,
    sizes_to_offsets,
    offsets_to_segment_ids,
    sum_segments,
)
from evenhand.llm.line_crf import LineCrf
from evenhand.llm.samples import bounded_sample, sample_labelled_texts
from evenhand.llm.words import Words, mix64, window_hashes
from evenhand.operators.joins import broadcast_if_small

# Per-line features and their default weights before training.
FEATURES = {
    "constant": 3.0,
    "log_fullness": 0.7,
    "short_and_unfinished": -0.5,
    "short_and_first": -0.5,
    "short_and_last": -0.5,
    "repeats_a_line": -3.0,
    "share_of_words_repeated_beyond_half": -8.0,
    "share_of_words_stuttered": -6.0,
    "share_of_words_with_symbols": -8.0,
    "share_of_words_shouted": -6.0,
    "share_of_words_without_letters": -5.0,
    "share_of_punctuation": -4.0,
}
DEFAULT_LABELLER = LineCrf(tuple(FEATURES.values()), ((0.5, 0.0), (0.0, 0.5)))

SYMBOLS = "#*$%&|<>"
_REPEAT_WINDOW = 3
_CHAIN_LINES = 64
_BAD_LINE_FRACTION_THRESHOLD = 0.25
# A full line has the word count of its text's longest line, clipped to this range, so that
# hard-wrapped prose is not penalized. A short line has few words and is at most half full.
_FULL_LINE_WORDS = 10, 50
_SHORT_LINE_WORDS = 20


def _byte_table(members: bytes) -> bytes:
    return bytes(byte in members for byte in range(256))


_STARTS_CHARACTER = _byte_table(bytes([*range(0x80), *range(0xC0, 0x100)]))
_SYMBOL = _byte_table(SYMBOLS.encode())
_PUNCTUATION = _byte_table(string.punctuation.encode())
_CAPITAL = _byte_table(string.ascii_uppercase.encode())
_LETTER = _byte_table(string.ascii_letters.encode() + bytes(range(0xC0, 0x100)))
_SENTENCE_END = np.frombuffer(_byte_table(b".?\"'"), bool)


@dataclass(frozen=True)
class _LineFeatures:
    """Features of the non-blank lines in a batch; text ``i`` ends at ``offsets[i + 1]``."""

    offsets: np.ndarray
    hashes: np.ndarray
    short: np.ndarray
    features: np.ndarray
    counts: dict[str, np.ndarray]


def _flag_repeated_words(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Flag words covered by an n-gram that occurs more than once in the same text."""
    starts = words.window_starts(_REPEAT_WINDOW)
    salts = np.repeat(mix64(np.arange(len(words.counts))), words.counts)
    ngram_hashes = window_hashes(hashes, _REPEAT_WINDOW)[starts] + salts[starts]
    order = np.argsort(ngram_hashes)
    duplicates = np.flatnonzero(np.diff(ngram_hashes[order]) == 0)
    repeated = np.zeros(len(hashes), bool)
    for i in range(_REPEAT_WINDOW):
        repeated[starts[order[duplicates]] + i] = repeated[
            starts[order[duplicates + 1]] + i
        ] = True
    return repeated


def _flag_repeated_lines(texts: pa.Array) -> np.ndarray:
    """Flag non-blank lines that duplicate an earlier line in the same text."""
    is_duplicate = []
    for text in texts.cast(pa.large_binary()).drop_null().to_pylist():
        seen = set()
        for line in filter(bytes.strip, text.split(b"\n")):
            is_duplicate.append(line in seen)
            seen.add(line)
    return np.array(is_duplicate, bool)


def _extract_line_features(texts: pa.Array) -> _LineFeatures:
    words = Words.of(texts)
    hashes, raw = words.hashes(), words.data.tobytes()
    line_ends = np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))
    word_offsets = np.unique(np.append(line_ends, 0))
    offsets = np.searchsorted(word_offsets, words.offsets)

    def count_per_word(table: bytes) -> np.ndarray:
        prefix_sums = np.zeros(len(raw) + 1, np.int32)
        np.cumsum(np.frombuffer(raw.translate(table), np.uint8), out=prefix_sums[1:])
        return (prefix_sums[words.ends] - prefix_sums[words.starts]).astype(np.int64)

    def sum_per_line(values: np.ndarray) -> np.ndarray:
        return sum_segments(values, word_offsets)

    symbols = count_per_word(_SYMBOL)
    letters = count_per_word(_LETTER)
    capitals = count_per_word(_CAPITAL)
    n_words = np.diff(word_offsets)
    line_ids = np.arange(len(word_offsets) - 1)
    counts = {
        "n_words": n_words,
        "word_chars": sum_per_line(count_per_word(_STARTS_CHARACTER)),
        "n_symbols": sum_per_line(symbols),
        "n_dup_lines": _flag_repeated_lines(texts),
        "n_repeat_words": sum_per_line(_flag_repeated_words(words, hashes)),
    }
    text_ids = offsets_to_segment_ids(offsets)
    max_line_words = np.zeros(len(texts), np.int64)
    np.maximum.at(max_line_words, text_ids, n_words)
    fullness = np.minimum(n_words / max_line_words.clip(*_FULL_LINE_WORDS)[text_ids], 1)
    is_short = (n_words <= _SHORT_LINE_WORDS) & (fullness <= 0.5)
    repeats_previous_word = hashes == np.roll(hashes, 1)
    repeats_previous_word[word_offsets[:-1]] = False
    ends_sentence = _SENTENCE_END[words.data[words.ends[word_offsets[1:] - 1] - 1]]
    features = {
        "constant": np.ones(len(line_ids)),
        "log_fullness": np.log(fullness),
        "short_and_unfinished": is_short & ~ends_sentence,
        "short_and_first": is_short & np.isin(line_ids, offsets),
        "short_and_last": is_short & np.isin(line_ids + 1, offsets),
        "repeats_a_line": counts["n_dup_lines"],
        "share_of_words_repeated_beyond_half": (
            counts["n_repeat_words"] / n_words - 0.5
        ).clip(0),
        "share_of_words_stuttered": sum_per_line(repeats_previous_word) / n_words,
        "share_of_words_with_symbols": sum_per_line(symbols > 0) / n_words,
        "share_of_words_shouted": sum_per_line(
            (capitals > 1) & (2 * capitals > letters)
        )
        / n_words,
        "share_of_words_without_letters": sum_per_line(letters == 0) / n_words,
        "share_of_punctuation": sum_per_line(count_per_word(_PUNCTUATION))
        / counts["word_chars"].clip(1),
    }
    matrix = np.column_stack([features[name] for name in FEATURES])
    return _LineFeatures(
        offsets, sum_per_line(hashes).view(np.int64), is_short, matrix, counts
    )


def _content_fraction(lines: _LineFeatures, is_content: np.ndarray) -> np.ndarray:
    chars = lines.counts["word_chars"]
    content, total = (
        sum_segments(n, lines.offsets) for n in (chars * is_content, chars)
    )
    return content / total.clip(1)


def _infer_bad_lines(lines: _LineFeatures) -> np.ndarray:
    """Flag the lines to treat as boilerplate if their document is labelled bad.

    These are the lines the default labeller rejects, or all lines if it rejects too little text.
    """
    is_content = DEFAULT_LABELLER.decode(lines.features, lines.offsets)
    mostly_content = (
        _content_fraction(lines, is_content) > 1 - _BAD_LINE_FRACTION_THRESHOLD
    )
    return ~is_content | np.repeat(mostly_content, np.diff(lines.offsets))


def _build_training_lines(texts: pa.Array) -> list[pa.Array]:
    lines = _extract_line_features(texts)
    vectors = to_list_array(
        lines.features.ravel(), len(FEATURES) * np.arange(len(lines.features) + 1)
    )
    columns = [
        lines.hashes,
        lines.counts["n_dup_lines"],
        lines.short,
        _infer_bad_lines(lines),
        vectors,
    ]
    structs = pa.StructArray.from_arrays(
        columns, ["hash", "repeats", "short", "blamed", "x"]
    )
    return [to_list_array(structs, lines.offsets)]


def fit_line_labeller(
    docs: DataFrame,
    labels: DataFrame,
    key_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_per_class: int = 2_500,
    max_chains: int = 6_000,
    boilerplate_min_docs: int = 5,
    regularization: float = 2.0,
    seed: int = SEED,
) -> LineCrf:
    """Train the line labeller from documents labelled good (1) or bad (0).

    Line labels are inferred by weak supervision. A line is boilerplate if it duplicates an earlier
    line, is short and occurs in at least ``boilerplate_min_docs`` distinct sampled texts, or is in
    a bad document and rejected by the default labeller. If the rejected lines cover less than a
    quarter of a bad document, all its lines are treated as boilerplate.

    The training set is bounded: at most ``max_per_class`` whole documents per class are split into
    chains of 64 lines, and at most ``max_chains`` chains are used. Null labels and texts are
    ignored. With no training data, the result is :data:`DEFAULT_LABELLER`.
    """
    sample = sample_labelled_texts(
        docs, labels, key_col, text_col, label_col, max_per_class, seed
    )
    fields = (
        "hash long, repeats boolean, short boolean, blamed boolean, x array<double>"
    )
    schema = f"lines array<struct<{fields}>>"
    featurized = map_column(sample, "text", _build_training_lines, schema, ["label"])
    featurized = materialize(featurized.distinct())
    lines = featurized.select(
        "label", xxhash64("label", "lines").alias("doc"), posexplode("lines")
    ).select("label", "doc", "pos", "col.*")
    doc_freq = lines.filter("short AND NOT repeats").groupBy("hash").count()
    boilerplate = broadcast_if_small(
        doc_freq.filter(col("count") >= boilerplate_min_docs)
    )
    content_label = expr("(label = 1 OR NOT blamed) AND NOT repeats AND count IS NULL")
    chains = (
        lines.join(boilerplate, "hash", "left")
        .groupBy("doc", floor(col("pos") / _CHAIN_LINES))
        .agg(sort_array(collect_list(struct("pos", "x", content_label))).alias("chain"))
        .select("chain")
    )
    sampled_chains = bounded_sample(materialize(chains), max_chains, seed).toArrow()[
        "chain"
    ]
    _, features, is_content = sampled_chains.combine_chunks().flatten().flatten()
    return DEFAULT_LABELLER.refit(
        features.flatten().to_numpy().reshape(-1, len(FEATURES)),
        is_content.to_numpy(zero_copy_only=False),
        sizes_to_offsets(pc.list_value_length(sampled_chains).to_numpy()),
        regularization,
    )


def assess_quality(
    docs: DataFrame,
    labeller: LineCrf = DEFAULT_LABELLER,
    text_col: str = "text",
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_content_share: float = 0.5,
    keep: list[str] | None = None,
) -> DataFrame:
    """Add quality metrics and a ``kept`` flag for each full text, in one pass without a shuffle.

    Words are delimited by ASCII whitespace. The added columns are:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (of ``#*$%&|<>``);
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words in a trigram that occurs more than once in the text;
    - ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeat_percent`` repeated;
    - ``kept``: not ``base_failed``, and ``content_share`` is at least ``min_content_share``;
    - ``content_share``: the fraction of ``word_chars`` in content lines;
    - ``line_is_content``: the Viterbi label of each non-blank line.

    They are appended to the columns in ``keep`` (default: all) and replace any with the same name.
    A null or empty text has zero counts and a ``content_share`` of 0. Duplicate rows are preserved
    with identical results, and empty input returns no rows.
    """

    def assess_batch(texts: pa.Array) -> list:
        lines = _extract_line_features(texts)
        totals = {
            name: sum_segments(n, lines.offsets) for name, n in lines.counts.items()
        }
        is_content = labeller.decode(lines.features, lines.offsets)
        share = _content_fraction(lines, is_content)
        is_repetitive = (
            100 * totals["n_repeat_words"] > max_repeat_percent * totals["n_words"]
        )
        failed = (totals["n_words"] < min_words) | is_repetitive
        passed = ~failed & (share >= min_content_share)
        return [
            *totals.values(),
            failed,
            passed,
            share,
            to_list_array(is_content, lines.offsets),
        ]

    schema = (
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean, content_share double, line_is_content array<boolean>"
    )
    return map_column(docs, text_col, assess_batch, schema, keep)
