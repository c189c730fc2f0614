"""Tests for Kneser-Ney probability distributions and toxicity classification of held-out text."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from evenhand.llm import kneser_ney
from evenhand.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.prose import paragraph, generate_words

SCHEMA = "doc_id long, text string"
LABELS_SCHEMA = "doc_id long, toxic int"


def insulting(rng, n):
    # Synthetic insults: one of two invented stems plus a random suffix.
    words = generate_words(rng, n) + [
        rng.choice(["grux", "snirk"]) + suffix
        for suffix in generate_words(rng, 2 + n // 40)
    ]
    return " ".join(rng.sample(words, len(words)))


def count_ngrams(texts, order):
    class_counts = [
        Counter(kneser_ney.extract_ngrams(pa.array([t]), order)[0].tolist())
        for t in texts
    ]
    ngrams = sorted({*class_counts[0], *class_counts[1]})
    return np.array(ngrams), np.array(
        [[counts[ngram] for counts in class_counts] for ngram in ngrams]
    )


def test_ngrams_are_lowercased_and_respect_word_boundaries():
    ngrams, offsets, n_words = kneser_ney.extract_ngrams(
        pa.array(["Abc,d", None, "É"]), 3
    )
    decoded = [int(ngram).to_bytes(3).lstrip(b"\0") for ngram in ngrams]
    assert decoded == [
        b"a",
        b"ab",
        b"abc",
        b"bc ",
        b"d",
        b"d ",
        b"\xc3",
        b"\xc3\xa9",
        b"\xc3\xa9 ",
    ]
    assert (offsets.tolist(), n_words.tolist()) == ([0, 6, 6, 9], [2, 0, 1])


def test_bigram_probabilities_match_hand_computed_values():
    ngrams, counts = count_ngrams(["ab ab", "aa"], 2)
    levels = kneser_ney.fit_levels(ngrams, counts, np.ones(len(ngrams), bool), 2, 0.5)
    # The pooled classes have five distinct bigrams and three distinct final bytes; one ends in "b".
    continuation_prob = 0.5 / 5 + 1.5 / 5 / 256
    prob_b_given_a = kneser_ney.ngram_probabilities(
        levels, np.array([int.from_bytes(b"ab")])
    )[0]
    assert prob_b_given_a == pytest.approx(
        [1.5 / 2 + 0.5 / 2 * continuation_prob, 1 / 2 * continuation_prob]
    )


def test_probabilities_sum_to_one_and_non_discriminative_ngrams_are_pooled():
    rng = random.Random(1)
    ngrams, counts = count_ngrams([paragraph(rng, 500), insulting(rng, 200)], 4)
    levels = kneser_ney.fit_levels(ngrams, counts, counts[:, 0] == 0, 4, 0.75)
    for context in (b"", b"g", b"gr", b"bab", b"qqq"):
        next_byte_probs = kneser_ney.ngram_probabilities(
            levels, int.from_bytes(context) * 256 + np.arange(256)
        )
        assert next_byte_probs.sum(axis=0) == pytest.approx([1, 1])
    pooled = kneser_ney.fit_levels(ngrams, counts, np.zeros(len(ngrams), bool), 4, 0.75)
    assert np.array_equal(*kneser_ney.ngram_probabilities(pooled, ngrams).T)


def test_discriminative_ngrams_require_strong_contrast_and_support():
    doc_frequencies = np.array([[0, 30], [400, 70], [0, 1], [500, 2]])
    is_discriminative = kneser_ney.select_discriminative_ngrams(
        doc_frequencies, np.array([1_000, 100]), 12, 4
    )
    assert is_discriminative.tolist() == [True, False, False, True]


def test_held_out_accuracy_and_edge_cases(table):
    rng = random.Random(2)
    texts = [
        (paragraph, insulting)[i % 5 == 0](rng, rng.randint(20, 300))
        for i in range(1_000)
    ]
    labels = [*((i, int(i % 5 == 0)) for i in range(700)), (700, None), (None, 1)]
    model = fit_toxicity(
        table(SCHEMA, [*enumerate(texts), (3, None)]), table(LABELS_SCHEMA, labels)
    )

    toxic_suffix_text = f"{paragraph(rng, 150_000)} {'GRUXBA!! ' * 5_000}"
    held_out = [
        *texts[700:],
        None,
        "",
        "?!",
        texts[700],
        toxic_suffix_text,
        paragraph(rng, 150_000),
    ]
    docs = table(SCHEMA, enumerate(held_out)).selectExpr("*", "'x' AS score")
    rows = sorted(score_toxicity(docs, model, keep=["doc_id", "score"]).collect())
    assert (
        np.mean([row.predicted == (row.doc_id % 5 == 0) for row in rows[:300]]) >= 0.99
    )
    assert [row.predicted for row in rows[300:]] == [0, 0, 0, 1, 1, 0]
    assert 0 < rows[300].score == rows[301].score == rows[302].score
    assert rows[303].score == rows[0].score


def test_downsampling_does_not_inflate_minority_class_scores(table):
    rng = random.Random(3)
    docs = table(SCHEMA, [(i, paragraph(rng, 20)) for i in range(4_000)])
    labels = table(LABELS_SCHEMA, [(i, int(i % 10 == 0)) for i in range(4_000)])
    model = fit_toxicity(docs, labels, documents_per_class=400)
    [[mean_score]] = score_toxicity(docs, model).groupBy().avg("score").collect()
    assert mean_score == pytest.approx(0.1, abs=0.04)


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)]])
def test_scores_are_constant_when_a_class_is_missing(table, labels):
    docs = table(SCHEMA, [(1, "some words"), (2, "other text"), (3, "unseen")])
    model = fit_toxicity(docs, table(LABELS_SCHEMA, labels))
    assert score_toxicity(docs, model).select("score").distinct().count() == 1
    assert score_toxicity(table(SCHEMA, []), model).collect() == []
