"""Tests that streaming Viterbi tokenization matches SentencePiece and round-trips the text."""

import random

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from evenhand.llm.piece_model import NORMAL, UNKNOWN, PieceModel
from evenhand.llm.pieces import decode_pieces, encode_pieces
from evenhand.llm.viterbi import Segmenter
from tests.llm.prose import generate_article

# Later protobuf fields override earlier ones, so appending this sets the model type to unigram.
UNIGRAM_MODEL_OVERRIDE = b"\x12\x02\x18\x01"
EDGE_CASE_TEXTS = [
    "",
    " ",
    "   padded \t text  \r\n\n",
    "<s>markers</s> stay <0x41> text <unk>",
    "汉字没有空格所以只有一个很长的词" * 30,
    "emoji 🧪🧬, nul \0 and ﬁ ligature",
    "x = [1, 2.5e-3]; // " + " " * 70 + "=" * 70,
    "a" * 2_001,
]


@pytest.fixture(scope="module")
def model():
    return PieceModel.load()


@pytest.fixture(scope="module")
def library(model):
    return sentencepiece.SentencePieceProcessor(model_proto=model.serialized)


@pytest.fixture(scope="module")
def segmenter(model):
    return Segmenter(model)


def unpack_token_ids(chunks):
    return np.frombuffer(b"".join(chunks), "<i4").tolist()


def test_token_ids_match_sentencepiece_and_round_trip(table, model, library):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        None,
        generate_article(rng),
        generate_article(rng, 5_000),
    ]
    texts += ["".join(rng.choices("es't é.,”1\n\r", k=80)) for _ in range(300)]
    docs = table("doc_id long, text string", enumerate(texts)).selectExpr(
        "*", "'x' AS IDS"
    )
    encoded = encode_pieces(docs, model, verify=True)
    assert encoded.columns == ["doc_id", "text", "ids", "n_tokens", "round_trip"]
    rows = sorted(decode_pieces(encoded, model).collect())
    assert [row.text for row in rows] == texts
    assert [row.ids for row in rows] == [
        None if t is None else library.encode(t) for t in texts
    ]
    assert all(row.round_trip and row.n_tokens == len(row.ids or []) for row in rows)


@settings(max_examples=400, deadline=None, database=None)
@given(st.text("aeinrst ßé.-\n", max_size=150) | st.text(max_size=60))
def test_streaming_matches_sentencepiece_on_arbitrary_text(segmenter, library, text):
    assert unpack_token_ids(
        segmenter.stream(library.normalize(text))
    ) == library.encode(text)


def test_streaming_emits_token_ids_incrementally(segmenter, library):
    text = "".join(generate_article(random.Random(2), 100).split())
    chunks = list(segmenter.stream(library.normalize(text)))
    assert unpack_token_ids(chunks) == library.encode(text)
    assert max(len(unpack_token_ids([chunk])) for chunk in chunks) <= 64


def test_unigram_model_matches_sentencepiece(table, model):
    unigram = PieceModel.parse(model.serialized + UNIGRAM_MODEL_OVERRIDE)
    processor = sentencepiece.SentencePieceProcessor(model_proto=unigram.serialized)
    text = generate_article(random.Random(3), 2).replace("ñ", "n").replace("Ñ", "N")
    [row] = encode_pieces(table("text string", [(text,)]), unigram).collect()
    assert row.ids == processor.encode(text)


@settings(max_examples=200, deadline=None, database=None)
@given(st.text("abc", max_size=16))
def test_unigram_segmentation_is_optimal(text):
    scores = {
        "a": -3.0,
        "b": -3.0,
        "c": -4.0,
        "ab": -4.5,
        "bc": -5.0,
        "aba": -7.0,
        "cc": -9.0,
    }
    vocab = ["<unk>", *scores]
    toy_model = PieceModel(
        vocab, (0, *scores.values()), (UNKNOWN, *[NORMAL] * 7), False, False, b""
    )

    def compute_best_score(suffix):
        path_scores = [
            score + compute_best_score(suffix[len(p) :])
            for p, score in scores.items()
            if suffix.startswith(p)
        ]
        return max(path_scores, default=0)

    pieces = [vocab[i] for i in unpack_token_ids(Segmenter(toy_model).stream(text))]
    assert "".join(pieces) == text
    assert sum(map(scores.get, pieces)) == compute_best_score(text)


def test_decodes_special_and_invalid_token_ids(table, model, library):
    hello_ids = library.encode("hello")
    rows = enumerate(
        [[1, *hello_ids, 2], [*hello_ids, None, -5, 99_999], [3 + 0xFF], [], None]
    )
    decoded = sorted(
        decode_pieces(table("n int, ids array<int>", rows), model).collect()
    )
    assert [row.text for row in decoded] == [
        "hello",
        "hello" + " ⁇ " * 3,
        "�",
        "",
        None,
    ]


def test_empty_table(table, model):
    assert (
        decode_pieces(encode_pieces(table("text string", []), model), model).collect()
        == []
    )


def test_table_with_only_null_and_empty_text(table, model):
    encoded = encode_pieces(table("text string", [(None,), ("",)]), model, verify=True)
    assert encoded.collect() == [(None, None, 0, True), ("", [], 0, True)]
