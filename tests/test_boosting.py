"""Tests for gradient-boosted trees: leaf values, Spark job counts and storage usage."""

import os
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from evenhand.cluster import get_checkpoint_dir
from evenhand.defaults import MITIGATED_MODELS
from evenhand.models.learners import (
    Boosting,
    TrainingSet,
    fit_models,
    build_model_suite,
)


@pytest.fixture(scope="module")
def records():
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame(
        rng.integers([2, 30, 30], size=(3000, 3)), columns=["gender", "x", "y"]
    )
    pdf["outcome"] = (
        rng.logistic(size=3000) < (pdf.x - pdf.y) / 9 + pdf.gender
    ).astype(int)
    return pdf.reset_index(names="record_id")


@pytest.fixture(scope="module")
def shared(spark, records):
    return TrainingSet.build(spark.createDataFrame(records), ["gender", "x", "y"], {})


def test_leaf_values_fit_residuals_of_previous_trees(records, shared):
    model = Boosting(weighted=False, trees=27).fit(shared)
    signed_labels = 2 * records.outcome.to_numpy() - 1
    log_odds = np.zeros(len(records))
    assert len(model.trees) == 27
    assert 32 < max(map(len, model.trees)) <= 64
    for tree_index, tree in enumerate(model.trees):
        scaled_residuals = (
            0.05 * 4 * signed_labels / (1 + np.exp(signed_labels * log_odds))
            if tree_index
            else signed_labels
        )
        for leaf_value, leaf_bounds in tree:
            masks = [
                records[axis.feature].between(*bounds, "left")
                for axis, bounds in leaf_bounds.items()
            ]
            in_leaf = np.logical_and.reduce(masks)
            assert in_leaf.sum() >= 20
            assert leaf_value == pytest.approx(
                2 * scaled_residuals[in_leaf].mean(), abs=1e-6
            )
            log_odds[in_leaf] += leaf_value


def test_boosting_runs_about_one_job_per_tree(shared, count_jobs):
    assert count_jobs(lambda: Boosting(weighted=True, trees=15).fit(shared)) < 30


def test_fitting_weighted_and_unweighted_models_has_bounded_job_count(
    shared, count_jobs
):
    learners = {"plain": Boosting(False, 8), "weighted": Boosting(True, 8)}
    models = {}
    assert 0 < count_jobs(lambda: models.update(fit_models(shared, learners))) < 50
    assert models["plain"] != models["weighted"]


def test_fitting_mitigated_models_has_bounded_job_count(shared, count_jobs):
    assert (
        0
        < count_jobs(
            lambda: fit_models(shared, build_model_suite(MITIGATED_MODELS, 10))
        )
        < 50
    )


def test_training_does_not_leak_checkpoints_or_cached_rdds(spark, shared):
    def get_persisted_resources():
        return {
            *os.listdir(get_checkpoint_dir(spark)),
            *spark.sparkContext._jsc.getPersistentRDDs(),
        }

    before = get_persisted_resources()
    fit_models(shared, build_model_suite(trees=2))
    assert get_persisted_resources() <= before


def test_cached_training_data_is_deserialized_and_compact(shared, monkeypatch):
    sc = shared.records.sparkSession.sparkContext
    storage_infos = []
    unpersist = type(sc.emptyRDD()).unpersist

    def unpersist_spy(rdd):
        storage_infos.extend(
            info for info in sc._jsc.sc().getRDDStorageInfo() if info.id() == rdd.id()
        )
        return unpersist(rdd)

    monkeypatch.setattr("pyspark.RDD.unpersist", unpersist_spy)
    Boosting(weighted=True, trees=10, depth=2).fit(shared)
    assert storage_infos and all(
        info.storageLevel().deserialized() for info in storage_infos
    )
    assert max(info.memSize() for info in storage_infos) < 14 * shared.size
