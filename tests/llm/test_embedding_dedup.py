"""Test that the int8 prefilter has no false negatives, even for pairs very near the threshold."""

from itertools import combinations

import numpy as np
import pytest

from evenhand.llm.embedding_dedup import (
    QuantisedVectors,
    group_near_duplicate_vectors,
    normalize_rows,
)
from tests.llm.prose import components

SCHEMA = "vec_id long, embedding array<double>"


def make_vector_at_cosine(rng, base, cosine):
    orthogonal = rng.normal(size=len(base))
    orthogonal -= (orthogonal @ base) * base
    return cosine * base + np.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


@pytest.mark.parametrize("block_size", [4096, 60])
def test_groups_match_brute_force(request, table, block_size):
    if block_size == 60:
        request.getfixturevalue("no_broadcast")
    rng = np.random.default_rng(1)
    bases = normalize_rows(rng.normal(size=(40, 32)))
    vectors = [
        *bases,
        *[bases[0]] * 30,
        *(make_vector_at_cosine(rng, bases[1], 0.975) for _ in range(280)),
    ]
    vectors += [
        make_vector_at_cosine(rng, base, 0.95 + delta)
        for base in bases
        for delta in (-1e-9, 1e-9)
    ]
    vectors += [
        bases[2] * 1e200,
        bases[2] * 1e-200,
        -bases[2],
        bases[3][:8],
        bases[3][:8] * 2,
    ]
    valid = dict(zip(rng.permutation(len(vectors)).tolist(), vectors))
    invalid = [
        None,
        [],
        [0.0] * 32,
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    rows = [
        *((key, v.tolist()) for key, v in valid.items()),
        *enumerate(invalid, 1_000),
    ]

    normalized = {key: normalize_rows(vector[None])[0] for key, vector in valid.items()}
    pairs = combinations(normalized.items(), 2)
    edges = [(i, j) for (i, u), (j, v) in pairs if len(u) == len(v) and u @ v >= 0.95]
    degrees = np.bincount(np.ravel(edges), minlength=1_100)
    component_ids = components(dict(rows), edges)

    df = table(SCHEMA, [*rows, *rows[::9], (None, rows[0][1])])
    df = df.selectExpr("*", "1 AS vec", "2 AS kept")
    result = group_near_duplicate_vectors(
        df.repartition(3), block_size=block_size
    ).collect()
    assert sorted(result) == sorted(
        (key, degrees[key], c, c == key) for key, c in component_ids.items()
    )


def test_cosine_threshold_is_inclusive(table):
    rows = [(1, [1.0, 0.0, 0.0, 0.0]), (2, [1.0, 1.0, 1.0, 1.0])]
    result = group_near_duplicate_vectors(table(SCHEMA, rows), threshold=0.5)
    assert sorted(result.collect()) == [(1, 1, 1, True), (2, 1, 1, False)]


@pytest.mark.parametrize("width", [1, 3, 64, 3_000])
def test_cosine_upper_bounds_are_valid_and_tight(width):
    rng = np.random.default_rng(width)
    vectors = np.vstack(
        [rng.normal(size=(100, width)), rng.standard_cauchy((100, width))]
    )
    normalized = normalize_rows(vectors)
    slack = (
        QuantisedVectors.of(vectors).cosine_bounds(slice(None), slice(None))
        - normalized @ normalized.T
    )
    assert slack.min() >= 0
    assert slack[:100, :100].max() < 0.03


@pytest.mark.parametrize("n_low", [700, 1_300])
def test_candidates_include_each_similar_pair_once(n_low):
    vectors = normalize_rows(np.random.default_rng(n_low).normal(size=(1_300, 4)))
    candidate_counts = np.zeros((1_300, 1_300), int)
    for pairs in QuantisedVectors.of(vectors).possible_pairs(n_low, 0.95):
        np.add.at(candidate_counts, pairs, 1)
    left, right = np.indices(candidate_counts.shape)
    in_tile = left < right if n_low == 1_300 else (left < n_low) & (right >= n_low)
    assert (candidate_counts <= in_tile).all()
    assert candidate_counts[in_tile & (vectors @ vectors.T >= 0.95)].all()


def test_empty_table(table):
    assert group_near_duplicate_vectors(table(SCHEMA, [])).collect() == []
