"""Test that the Jaccard join matches an all-pairs comparison regardless of partitioning."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from evenhand.llm.batches import sizes_to_offsets
from evenhand.llm.components import connected_components
from evenhand.llm.jaccard_join import (
    PartitionConfig,
    group_near_duplicates,
    find_similar_pairs,
)
from evenhand.llm.partenum import PartEnum, ShingleSets
from tests.llm.prose import (
    WORD,
    components,
    apply_random_edits,
    paragraph,
    generate_words,
)

SCHEMA = "doc_id long, text string"
SMALL_LAYOUT = PartitionConfig(
    shard_signatures=2_000,
    block_bytes=8_000,
    block_documents=8,
    sample_one_in=2,
    hot_in_sample=5,
)


def shingles(text):
    tokens = WORD.findall((text or "").encode().lower().decode())
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))} - {()}


def all_links(sets):
    pairs = combinations(sorted(sets.items()), 2)
    return [
        (i, j) for (i, a), (j, b) in pairs if a and 4 * len(a & b) >= 3 * len(a | b)
    ]


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(1)
    texts = [
        None,
        "",
        " \t\n",
        None,
        "one",
        "ONE",
        "É",
        "é",
        "a b c",
        "a  b\nc",
        "a b c d e",
    ]
    for length in (6, 9, 30, 150, 200, 258, 262, 520, 3_000):
        base = paragraph(rng, length)
        texts += [
            apply_random_edits(rng, base, rng.randint(0, length // 22 + 1))
            for _ in range(8)
        ]
        texts += [
            " ".join(base.split()[: length * pct // 100]) for pct in (70, 76, 80, 100)
        ]
    hot_text = paragraph(rng, 120)
    shared_prefix = paragraph(rng, 80)
    chain_words = generate_words(rng, 400)
    texts += [hot_text] * 40 + [
        apply_random_edits(rng, hot_text, rng.randint(1, 6)) for _ in range(90)
    ]
    texts += [
        f"{shared_prefix}\n{paragraph(rng, rng.randint(5, 150))}" for _ in range(60)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    texts += ["p q r s t u v", "p q r s t u v w"]
    ids = rng.sample(range(-50, 5_000), len(texts))
    return dict(zip([*ids[:-1], 2**62], texts))


@pytest.mark.parametrize(
    "layout", [PartitionConfig(), SMALL_LAYOUT], ids=["roomy", "cramped"]
)
def test_groups_match_brute_force(request, table, corpus, layout):
    if layout is SMALL_LAYOUT:
        request.getfixturevalue("no_broadcast")
    sets = {doc: shingles(text) for doc, text in corpus.items()}
    expected = components(sets, all_links(sets))
    rows = [*corpus.items(), *list(corpus.items())[::7], (None, "a b c d e")]
    docs = table(SCHEMA, rows).selectExpr(
        "*", "1 AS component_id", "'x' AS doc", "2 AS leader"
    )
    result = group_near_duplicates(docs.repartition(3), layout=layout).collect()
    assert sorted(result) == sorted(
        (doc, len(sets[doc]), expected[doc]) for doc in corpus
    )


def test_pairs_and_membership_match_brute_force(table, corpus):
    sets = {doc: shingles(text) for doc, text in corpus.items()}
    pairs, membership = find_similar_pairs(
        table(SCHEMA, corpus.items()), layout=SMALL_LAYOUT
    )
    representatives = {
        doc: min(d for d in sets if sets[d] == s) if s else doc
        for doc, s in sets.items()
    }
    assert {
        row.doc_id: row.representative for row in membership.collect()
    } == representatives
    edges = all_links({doc: sets[doc] for doc in representatives.values()})
    assert sorted(pairs.collect()) == [
        (i, j, len(sets[i] & sets[j]), len(sets[i] | sets[j])) for i, j in edges
    ]


def test_long_texts_are_compared_without_truncation(table):
    rng = random.Random(2)
    prefix, suffix, other_suffix = (paragraph(rng, 120_000) for _ in range(3))
    rows = [
        (1, f"{prefix} {suffix}"),
        (2, f"{prefix} {other_suffix}"),
        (3, f"intro {prefix} {suffix}"),
    ]
    result = group_near_duplicates(table(SCHEMA, rows)).collect()
    assert {row.doc_id: row.component_id for row in result} == {1: 1, 2: 2, 3: 1}


def test_empty_table(table):
    assert group_near_duplicates(table(SCHEMA, [])).collect() == []


@pytest.mark.parametrize(
    "scheme",
    [
        PartEnum(),
        PartEnum(margin=1),
        PartEnum(0.9, cells=5, spare=2, margin=1),
        PartEnum(Fraction(1, 3), cells=2, spare=0),
        PartEnum(1),
    ],
)
def test_sets_at_threshold_share_required_number_of_signatures(scheme):
    rng = np.random.default_rng(3)
    for n_union in [*range(1, 40), *rng.integers(40, 1_500, 300)]:
        n_shared = -(
            -n_union * scheme.threshold.numerator // scheme.threshold.denominator
        )
        n_left_only = rng.choice([0, (n_union - n_shared) // 2, n_union - n_shared])
        # Small hash values are skewed towards the first cells, leaving most signatures empty.
        hashes = rng.integers(1, 2 ** rng.choice([56, 64]).item(), n_union, np.uint64)
        left = hashes[: n_shared + n_left_only]
        right = hashes[n_left_only:]
        sets = ShingleSets(
            np.concatenate([left, right]), sizes_to_offsets([len(left), len(right)])
        )
        signatures = scheme.sign(sets)
        common = np.intersect1d(
            *(signatures.values[signatures.owners == i] for i in (0, 1))
        )
        matches_per_band = np.bincount((common & 1).astype(int), minlength=2)
        assert (matches_per_band >= signatures.needed.max(axis=0)).any()


def test_connected_components_of_graph_too_large_for_one_task(table):
    rng = random.Random(4)
    path = rng.sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *[(999, leaf) for leaf in range(400, 700)],
        (800, 801),
        (5, 5),
    ]
    expected = components({node for edge in edges for node in edge}, edges)
    result = connected_components(
        table("node long, parent long", edges * 2), links_per_task=200
    )
    assert sorted(result.collect()) == sorted(
        (n, c) for n, c in expected.items() if n != c
    )
