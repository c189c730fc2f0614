"""Tests for random forest bagging, scoring and resource usage."""

import numpy as np
import pandas as pd
import pytest

from evenhand.models.kernels import LeafKernel
from evenhand.models.learners import Forest, TrainingSet
from evenhand.plans.forest_release import release_forests, score_with_release


@pytest.fixture(scope="module")
def steps(spark):
    records_df = spark.range(45_000).selectExpr(
        "id AS record_id", "id % 2 AS gender", "id % 25 AS x", "int(x >= 10) AS outcome"
    )
    return TrainingSet.build(records_df, ["x"], {})


def test_each_tree_bootstraps_independently_from_all_records(steps):
    nodes = Forest(weighted=False, trees=60)._grow(steps)
    roots = nodes[nodes.id == 0]
    assert list(roots.threshold) == [9.5] * 60
    assert list(nodes[nodes.left < 0].value) == [0, 1] * 60
    # The gain of a perfect split equals the total squared error of the bootstrap sample.
    np.testing.assert_allclose(roots.gain, steps.size * 0.4 * 0.6, rtol=0.03)
    assert roots.gain.nunique() > 50


def test_forest_does_not_cache_per_tree_state_for_each_record(
    spark, steps, monkeypatch
):
    sc, cached_sizes = spark.sparkContext, []
    unpersist = type(sc.emptyRDD()).unpersist

    def spy_unpersist(rdd):
        rdd_infos = sc._jsc.sc().getRDDStorageInfo()
        cached_sizes.extend(
            info.memSize() + info.diskSize()
            for info in rdd_infos
            if info.id() == rdd.id()
        )
        return unpersist(rdd)

    monkeypatch.setattr("pyspark.RDD.unpersist", spy_unpersist)
    assert list(Forest(weighted=True).impurity_importance(steps).values()) == [1]
    assert 0 < sum(cached_sizes) < 20 * steps.size


@pytest.fixture(scope="module")
def stairs():
    """Return a 300-tree kernel and records whose expected probability is (x + y) / 400.

    Each tree splits either x or y into 200 intervals.
    """
    intervals = [(low, low + 1) for low in range(200)]
    unbounded = [(-np.inf, np.inf)] * 200
    bounds = {
        ("x", None): (intervals + unbounded) * 150,
        ("y", None): (unbounded + intervals) * 150,
    }
    points = np.random.default_rng(1).integers(200, size=(500, 2))
    kernel = LeafKernel([np.arange(200) / 200] * 300, bounds, boosted=False)
    return kernel, pd.DataFrame(points, columns=["x", "y"])


def test_large_forest_is_scored_in_cache_sized_tiles(stairs):
    kernel, records = stairs
    assert max(tile.nbytes for tile in kernel._merged(records)) <= 128 << 10
    np.testing.assert_allclose(kernel.predict(records), (records.x + records.y) / 400)


def test_release_scoring_does_not_create_leaf_objects(
    spark, steps, tmp_path, monkeypatch
):
    release = release_forests(spark, {"steps": steps}, str(tmp_path), trees=3)
    monkeypatch.delattr("evenhand.models.stored.Leaf.from_bounds")
    scored_df = score_with_release(release, "steps", steps.records)
    actual = (
        scored_df.select("outcome", "n_reached", "depth", "probability")
        .distinct()
        .collect()
    )
    assert sorted(actual) == [(0, 3, 1, 0), (1, 3, 1, 1)]


def test_large_forest_permutation_scores_match_permuted_records(stairs):
    kernel, records = stairs
    x, y = records.to_numpy().T
    permutations = [np.roll(np.arange(len(records)), shift) for shift in (1, 7)]
    expected = [
        x + y,
        *[x[perm] + y for perm in permutations],
        *[x + y[perm] for perm in permutations],
    ]
    np.testing.assert_allclose(
        list(kernel.shuffled(records, permutations)), np.array(expected) / 400
    )


def test_permutation_scoring_deduplicates_equivalent_values_per_record(
    stairs, monkeypatch
):
    kernel, records = stairs
    records = records.assign(x=records.x % 2, y=records.y / 1000, unused=records.y)
    permutations = [np.roll(np.arange(len(records)), shift) for shift in range(1, 11)]
    original_sums, batch_sizes = LeafKernel._sums, []

    def spy_sums(band, merged):
        batch_sizes.append(len(merged))
        return original_sums(band, merged)

    monkeypatch.setattr(LeafKernel, "_sums", spy_sums)
    x = records.x.to_numpy()
    expected = np.array([x, *[x[perm] for perm in permutations], *[x] * 20]) / 400
    np.testing.assert_allclose(list(kernel.shuffled(records, permutations)), expected)
    assert sum(batch_sizes) <= 2 * len(records) * len(kernel._bands)
