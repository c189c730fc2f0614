"""Tests for model training: logistic models against reference fits, tree models by holdout AUC."""

import math
from functools import partial

import numpy as np
import pandas as pd
import pytest

from evenhand.datasets import APPLICATIONS, CANDIDATES, DATASETS
from evenhand.models.base import ConvergenceWarning, score_models
from evenhand.models.grouped_logit import fit_logit_by_group
from evenhand.models.learners import (
    Forest,
    Logit,
    TrainingSet,
    fit_models,
    build_model_suite,
)
from evenhand.models.recipe import learn_levels
from evenhand.operators.prepare import is_complete
from evenhand.plans.forest_release import release_forests, score_with_release
from evenhand.plans.stage import get_latest_output
from evenhand.queries import training
from evenhand.sources.tables import read_records
from tests import brute_force
from tests.compare import assert_same_table, to_spark_rows, parametrize_queries


def get_sample_weights(records, weighted):
    return brute_force.cell_weights(records) if weighted else np.ones(len(records))


@pytest.mark.parametrize(
    ("query", "weighted"),
    [(training.fit_baseline_logit, False), (training.fit_mitigated_logit, True)],
)
def test_odds_ratios_match_reference_fit(result, odd_dir, weighted):
    report = result.to_pandas().set_index(["dataset", "term"])
    for dataset in DATASETS:
        records = brute_force.load_complete_records(odd_dir, dataset)
        features = brute_force.build_design_matrix(records, dataset)
        weights = get_sample_weights(records, weighted)
        features = (features - features.mean()) / features.std()
        coefs = brute_force.fit_logit(features, records.outcome, weights)
        probs = brute_force.predict_logit(features, coefs)
        loss = brute_force.log_loss(records.outcome, probs, weights)
        rows = report.loc[dataset.name]
        assert rows.odds_ratio.to_dict() == pytest.approx(
            np.exp(coefs).to_dict(), rel=1e-8
        )
        np.testing.assert_allclose(rows.log_loss, loss)
        assert set(rows.n_records) == {len(records)}


@parametrize_queries(training.predict_held_out_logit)
def test_holdout_probabilities_match_fit_on_training_split_only(result, odd_dir):
    scored = result.to_pandas().set_index("record_id")
    records = brute_force.load_prepared_records(odd_dir, APPLICATIONS).set_index(
        "record_id"
    )
    complete_records = brute_force.load_complete_records(odd_dir, APPLICATIONS)
    features = brute_force.build_design_matrix(
        records.dropna(subset=APPLICATIONS.predictors), APPLICATIONS
    )
    train = records.loc[scored.index[scored.split == "train"]]

    assert sorted(scored.index) == sorted(records.index)
    assert set(scored.index[scored.scored]) == set(features.index)
    assert set(scored.index[scored.split != "unused"]) == set(
        complete_records.record_id
    )
    assert len(train) == sum(
        math.floor(0.7 * n) for n in complete_records.outcome.value_counts()
    )
    for column, weighted in (
        ("baseline_probability", False),
        ("mitigated_probability", True),
    ):
        weights = get_sample_weights(train, weighted)
        coefs = brute_force.fit_logit(features.loc[train.index], train.outcome, weights)
        expected = brute_force.predict_logit(features, coefs)
        np.testing.assert_allclose(scored[column][features.index], expected, atol=1e-8)
        assert scored[column].notna().equals(scored.scored)


@parametrize_queries(training.reweighting_effect_logit)
def test_reweighting_and_gender_ablation_match_reference_fits(result, odd_dir):
    report = to_spark_rows(result)
    assert len({row[:3] for row in report}) == 8
    for row in report:
        dataset = next(dataset for dataset in DATASETS if dataset.name == row.dataset)
        records = brute_force.load_complete_records(odd_dir, dataset)
        excluded_columns = [] if row.uses_gender else ["gender"]
        features = brute_force.build_design_matrix(records, dataset).drop(
            columns=excluded_columns
        )
        coefs = brute_force.fit_logit(
            features, records.outcome, get_sample_weights(records, row.weighted)
        )
        probs = brute_force.predict_logit(features, coefs)
        female_probs = probs[records.gender == 0]
        male_probs = probs[records.gender == 1]
        parity_gap = abs((female_probs >= 0.5).mean() - (male_probs >= 0.5).mean())
        auc = brute_force.auc(records.outcome, probs)
        assert row[3:] == pytest.approx(
            (len(records), female_probs.mean(), male_probs.mean(), auc, parity_gap)
        )


@parametrize_queries(training.fit_logit_per_company)
def test_fits_match_reference_for_companies_meeting_min_cell_size(result, odd_dir):
    expected = {}
    for company, records in brute_force.load_complete_records(
        odd_dir, APPLICATIONS
    ).groupby("company"):
        if (
            records.groupby(["gender", "outcome"]).size() >= training.MIN_CELL_SIZE
        ).sum() < 4:
            continue
        features = brute_force.build_design_matrix(records, APPLICATIONS)
        for model, weighted in (("baseline_logit", False), ("mitigated_logit", True)):
            weights = get_sample_weights(records, weighted)
            coefs = brute_force.fit_logit(features, records.outcome, weights)
            probs = brute_force.predict_logit(features, coefs)
            loss = brute_force.log_loss(records.outcome, probs, weights)
            odds_ratios = np.exp(coefs[["gender", "interview_score"]])
            expected[company, model] = pytest.approx(
                (len(records), *odds_ratios, loss), rel=1e-8
            )
    assert expected
    report = to_spark_rows(result)
    assert {row[:2]: row[2:] for row in report} == expected


def test_multi_block_group_matches_reference_fit(spark, no_broadcast):
    rng = np.random.default_rng(2)
    group_names = np.repeat(
        ["hot", "small", "separable", "constant"], [3000, 150, 50, 100]
    )
    rows = pd.DataFrame(
        {"name": group_names, "x": rng.normal(500, 40, len(group_names))}
    )
    rows["outcome"] = (rng.logistic(size=len(rows)) < (rows.x - 500) / 40).astype(int)
    rows.loc[rows.name == "separable", "outcome"] = (rows.x > 500).astype(int)
    rows.loc[rows.name == "constant", "x"] = 0
    rows["weight"] = rng.uniform(0.5, 2, len(rows))
    rows["n_records"] = rows.groupby("name").x.transform("size")

    df = spark.createDataFrame(rows.reset_index(names="record_id"))
    fits = {
        f.name: f
        for f in fit_logit_by_group(df, ["name"], ["x"], block_rows=200).collect()
    }
    assert fits.keys() == set(group_names)
    assert fits["separable"].log_loss < 1e-3
    assert fits["constant"].coefficients.x == 0
    for name in ("hot", "small"):
        group = rows[rows.name == name]
        coefs = brute_force.fit_logit(
            group[["x"]], group.outcome, group.weight.to_numpy()
        )
        assert fits[name].converged
        assert fits[name].coefficients.asDict() == pytest.approx(
            coefs.to_dict(), rel=1e-8
        )


@parametrize_queries(training.fit_mitigated_forest, training.fit_mitigated_boosting)
def test_tree_models_exceed_min_holdout_auc(result, odd_dir):
    scored = result.to_pandas()
    records = brute_force.load_complete_records(odd_dir, CANDIDATES)
    test = scored[scored.split == "test"]
    assert sorted(scored.record_id) == sorted(records.record_id)
    assert scored.probability.between(0, 1).all()
    assert (scored.prediction == (scored.probability >= 0.5)).all()
    min_auc = brute_force.min_expected_auc(odd_dir, CANDIDATES, len(test))
    assert brute_force.auc(test.outcome, test.probability) > min_auc


@parametrize_queries(training.reweighting_effect_trees)
def test_tree_models_are_compared_on_same_split(result, odd_dir):
    report = to_spark_rows(result)
    assert len({row[:2] for row in report}) == 4
    for row in report:
        assert row.n_train + row.n_test == len(
            brute_force.load_complete_records(odd_dir, APPLICATIONS)
        )
        assert row.auc > brute_force.min_expected_auc(odd_dir, APPLICATIONS, row.n_test)
        assert row.demographic_parity == pytest.approx(abs(row.rate_0 - row.rate_1))


def test_impurity_importance_ranks_interview_score_in_top_three(spark, odd_dir):
    report = training.forest_impurity_importance(spark, odd_dir).toPandas()
    assert report.dataset.nunique() == 2
    for _, ranked_features in report.sort_values("rank").groupby("dataset"):
        assert ranked_features.importance.sum() == pytest.approx(1)
        assert ranked_features.importance.is_monotonic_decreasing
        assert "interview_score" in list(ranked_features.term[:3])


@pytest.mark.parametrize(
    ("gender", "outcome", "probability"),
    [("id % 2", "0", 0), ("id % 2", "1", 1), ("1", "id % 2", 0.5)],
)
def test_estimators_handle_single_class_or_constant_features(
    spark, gender, outcome, probability
):
    records = spark.range(400).selectExpr(
        "id AS record_id", f"{gender} AS gender", f"{outcome} AS outcome"
    )
    models = fit_models(
        TrainingSet.build(records, ["gender"], {}), build_model_suite(trees=3)
    )
    scores = score_models(records, models).toPandas().probability
    np.testing.assert_allclose(scores, probability, atol=0.15)


def test_warns_when_max_steps_reached_without_convergence(spark):
    df = spark.range(400).selectExpr(
        "id AS record_id", "id % 2 AS gender", "int(id % 7 < 2 + 3 * gender) AS outcome"
    )
    with pytest.warns(ConvergenceWarning):
        Logit(weighted=False, max_steps=1).fit(TrainingSet.build(df, ["gender"], {}))
    df = df.selectExpr("*", "'all' AS name", "400 AS n_records", "1D AS weight")
    with pytest.warns(ConvergenceWarning):
        fits_df = fit_logit_by_group(
            df, ["name"], ["gender"], block_rows=100, max_steps=1
        )
    assert not fits_df.first().converged


def test_logistic_fits_share_spark_jobs(candidates, count_jobs):
    _, training_set = candidates
    estimators = {
        "plain": Logit(False),
        "weighted": Logit(True),
        "blind": Logit(True, ("gender",)),
    }
    max_jobs = max(
        count_jobs(partial(estimator.fit, training_set))
        for estimator in estimators.values()
    )
    assert count_jobs(lambda: fit_models(training_set, estimators)) == max_jobs


def test_step_halving_prevents_divergence(table):
    # Undamped Newton steps diverge on these weighted rows.
    rows = [(0.0, 0, 50.0), (0.0, 1, 1.0), (0.001, 0, 50.0), (100.0, 0, 1.0)]
    rows += [(-1.0, 0, 5.0), (-1.0, 1, 10.0)]
    rows = table("x double, outcome int, weight double", rows)
    [fit] = fit_logit_by_group(
        rows.selectExpr("*", "6 AS n_records"), [], ["x"], key="x"
    ).collect()
    assert fit.converged
    assert tuple(fit.coefficients) == pytest.approx((-4.603, -5.296), abs=0.001)


def assert_auc_and_calibration(scored, data_dir, dataset):
    records = brute_force.load_complete_records(data_dir, dataset).drop(
        columns="outcome"
    )
    scored = scored.merge(records, on="record_id", how="outer", validate="one_to_one")
    train = scored[scored.split == "train"]
    test = scored[scored.split == "test"]
    min_auc = brute_force.min_expected_auc(data_dir, dataset, len(test))
    assert len(train) + len(test) == len(records) and len(train) >= 5000
    assert brute_force.auc(test.outcome, test.probability) > min_auc
    residuals = train.probability - train.outcome
    assert abs(np.average(residuals, weights=brute_force.cell_weights(train))) < 0.1


def test_full_size_forest_is_accurate_and_partition_invariant(
    spark, larger_dir, configure
):
    runs = []
    for n_partitions in ("1", "13"):
        configure("spark.sql.shuffle.partitions", n_partitions)
        runs.append(
            training.fit_mitigated_forest(spark, larger_dir)
            .toArrow()
            .sort_by("record_id")
        )
    assert runs[0].equals(runs[1])
    assert_auc_and_calibration(runs[0].to_pandas(), larger_dir, CANDIDATES)


def test_boosting_auc_and_calibration_on_larger_dataset(spark, larger_dir, trees):
    scored = training.fit_mitigated_boosting(spark, larger_dir, trees).toPandas()
    assert_auc_and_calibration(scored, larger_dir, CANDIDATES)


def test_deep_forest_auc_and_calibration_on_larger_datasets(spark, larger_dir, trees):
    report = training.release_deep_forest(spark, larger_dir, trees).toPandas()
    for dataset in DATASETS:
        scored = report[report.dataset == dataset.name]
        assert set(scored.n_reached) == {trees}
        assert scored.depth.max() > 12
        assert_auc_and_calibration(scored, larger_dir, dataset)


@pytest.fixture(scope="module")
def candidates(spark, data_dir):
    records = read_records(spark, data_dir, CANDIDATES).where(
        is_complete(CANDIDATES.predictors)
    )
    levels = learn_levels(records, CANDIDATES.categories)
    return records, TrainingSet.build(records, CANDIDATES.predictors, levels)


def test_release_matches_fitted_forest_and_supersedes_previous_release(
    spark, candidates, tmp_path
):
    records, training_set = candidates
    empty_training_set = TrainingSet.build(
        records.where("false"), CANDIDATES.predictors, training_set.recipe.levels
    )
    empty_release = release_forests(
        spark, {"dataset2": empty_training_set}, str(tmp_path)
    )
    assert (
        score_with_release(empty_release, "dataset2", records).first().probability
        is None
    )

    release_forests(
        spark, {"dataset2": training_set}, str(tmp_path), trees=5, min_leaf_size=10
    )
    actual_df = score_with_release(
        get_latest_output(spark, str(tmp_path)), "dataset2", records
    )
    expected_df = (
        Forest(weighted=True, trees=5, depth=30).fit(training_set).score(records)
    )
    assert_same_table(
        actual_df.drop("n_reached", "depth").toArrow(), expected_df.toArrow()
    )
