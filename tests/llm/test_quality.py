"""Tests for quality metrics against plain Python and the line CRF against exhaustive search."""

import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from evenhand.llm.line_crf import LineCrf, chain_loss
from evenhand.llm.quality import DEFAULT_LABELLER, assess_quality, fit_line_labeller
from tests.llm.prose import WORD, generate_article, paragraph, generate_words

SCHEMA = "doc_id long, text string"


def measures(text):
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    n_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_duplicate_lines,
        len(repeated_positions),
        failed,
    )


def generate_low_quality_text(rng):
    # Synthetic text, deliberately corrupted.
    corrupt = rng.choice(
        [lambda w: w + "$$$", lambda w: w.upper() + "!!", lambda w: w + " |"]
    )
    return "\n".join(
        " ".join(map(corrupt, generate_words(rng, 30)))
        for _ in range(rng.randint(2, 6))
    )


def test_metrics_match_python_reference(table):
    rng = random.Random(1)
    texts = [
        None,
        "",
        " \n\t\n",
        "a",
        "a b",
        "a a a a",
        "x\nx\n x\nx\r\n\n\n",
        "é 😀 <#>\x0b\x1cz",
    ]
    texts += [
        "".join(rng.choices("ab \n|é", k=rng.randint(0, 400))) for _ in range(150)
    ]
    repeated_words = generate_words(rng, 13)
    texts += [
        " ".join([*repeated_words, *repeated_words, *map(str, range(n))])
        for n in (23, 24, 25, 26)
    ]
    texts += [
        generate_article(rng, 6_000),
        "w" * 100_000,
        "y" * 40 + " " + "y" * 40 + "z",
    ]
    rows = [*enumerate(texts), *enumerate(texts[:9])]
    docs = table(SCHEMA, rows).selectExpr(
        "*", "'x' AS Kept", "1 AS `a.b`", "2 AS `a.b`"
    )
    result = assess_quality(docs)
    assert result.columns[:5] == ["doc_id", "text", "a.b", "a.b", "n_words"]
    actual = sorted((row.doc_id, *row[4:10]) for row in result.collect())
    assert actual == sorted((doc_id, *measures(text)) for doc_id, text in rows)
    assert result.filter("kept AND base_failed").isEmpty()


def test_decoding_and_likelihood_match_exhaustive_search():
    rng = np.random.default_rng(2)
    offsets = np.array([0, 1, 7, 11])
    true_labels = rng.random(11) < 0.5
    features = rng.normal(size=(11, 3))
    parameters = rng.normal(size=7)
    transitions = parameters[3:].reshape(2, 2)
    emissions = features @ parameters[:3]
    expected_labels, expected_loss = [], 0
    for start, end in pairwise(offsets):
        scores = {
            labels: emissions[start:end] @ labels
            + sum(transitions[pair] for pair in pairwise(labels))
            for labels in product((0, 1), repeat=end - start)
        }
        expected_labels += max(scores, key=scores.get)
        expected_loss += (
            np.logaddexp.reduce(list(scores.values()))
            - scores[tuple(true_labels[start:end])]
        )
    assert (
        LineCrf(parameters[:3], transitions.tolist()).decode(features, offsets).tolist()
        == expected_labels
    )

    loss, gradient = chain_loss(parameters, features, true_labels, offsets)
    perturbed_params = parameters + 1e-6 * np.eye(7)
    perturbed_losses = [
        chain_loss(params, features, true_labels, offsets)[0]
        for params in perturbed_params
    ]
    assert loss == pytest.approx(expected_loss)
    assert gradient == pytest.approx(
        (np.array(perturbed_losses) - loss) / 1e-6, abs=1e-4
    )


def test_trained_labeller_classifies_held_out_documents_and_lines(table):
    rng = random.Random(3)
    texts = [
        (
            f"Home\n{generate_article(rng)}\nContact us"
            if i % 2
            else generate_low_quality_text(rng)
        )
        for i in range(300)
    ]
    labels = table(
        "doc_id long, quality int", [*((i, i % 2) for i in range(200)), (200, None)]
    )
    labeller = fit_line_labeller(table(SCHEMA, [*enumerate(texts), (1, None)]), labels)

    unpunctuated = " ".join(generate_words(rng, 200))
    wrapped = "\n".join(" ".join(generate_words(rng, 10)) for _ in range(20))
    mostly_noise = "\n".join(
        [
            paragraph(rng, 40),
            generate_low_quality_text(rng),
            generate_low_quality_text(rng),
        ]
    )
    short_text = "\n".join(paragraph(rng, 17) for _ in range(3))
    held_out = [*texts[200:], unpunctuated, wrapped, short_text, mostly_noise]
    rows = sorted(
        assess_quality(table(SCHEMA, enumerate(held_out)), labeller).collect()
    )
    assert [row.kept for row in rows] == [False, True] * 50 + [True, True, True, False]
    assert rows[1].line_is_content == [False, True, True, True, True, False]
    assert rows[-1].line_is_content[0] and 0 < rows[-1].content_share < 0.5


def test_clean_passages_in_negative_examples_do_not_penalize_prose(table):
    rng = random.Random(4)
    bodies = [
        (
            generate_article(rng)
            if i % 2
            else f"{generate_low_quality_text(rng)}\n{paragraph(rng, 40)}"
        )
        for i in range(200)
    ]
    docs = table(
        SCHEMA, [(i, f"Home\n{body}\nContact us") for i, body in enumerate(bodies)]
    )
    labeller = fit_line_labeller(
        docs, docs.selectExpr("doc_id", "doc_id % 2 AS quality")
    )
    held_out = table(SCHEMA, [(0, f"Home\n{paragraph(rng, 60)}\nContact us")])
    assert assess_quality(held_out, labeller).first().line_is_content == [
        False,
        True,
        False,
    ]


def test_empty_tables(table):
    docs = table(SCHEMA, [])
    assert (
        fit_line_labeller(docs, table("doc_id long, quality int", []))
        == DEFAULT_LABELLER
    )
    assert assess_quality(docs).collect() == []
    assert not assess_quality(table(SCHEMA, [(None, None)])).first().kept
