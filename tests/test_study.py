"""Integration tests for the study pipeline: persistence, resuming, publishing and the CLI."""

import json
from dataclasses import replace
from itertools import product

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from evenhand import cli
from evenhand.datasets import CANDIDATES, DATASETS
from evenhand.defaults import ALL_MODELS, LOGIT_MODELS, MITIGATED_MODELS
from evenhand.models.learners import Logit
from evenhand.operators import fairness
from evenhand.operators.fairness import FAIRNESS_METRICS
from evenhand.operators.roc import compute_roc_curve
from evenhand.queries import (
    evaluation,
    preparation_sql,
    serving,
    serving_sql,
    training,
)
from tests import brute_force
from tests.compare import assert_same_table, run_sql, parametrize_queries


class FailingEstimator(Logit):
    def fit(self, training_set):
        raise InterruptedError


@parametrize_queries(training.study_protected_column)
def test_study_with_custom_protected_groups_matches_reference_fits(result, odd_dir):
    report = result.to_pandas()
    for dataset, condition in zip(
        DATASETS, ["education_level == 'Masters'", "age < 40"]
    ):
        records = brute_force.load_complete_records(odd_dir, dataset).set_index(
            "record_id"
        )
        rows = (
            report[report.dataset == dataset.name].set_index("record_id").sort_index()
        )
        assert rows.protected_group.astype(bool).equals(records.eval(condition))
        rates = rows.groupby("protected_group").outcome.mean()
        np.testing.assert_allclose(rows.label_impact, rates.min() / rates.max())

        train = rows[rows.split == "train"]
        test = rows[rows.split == "test"]
        np.testing.assert_allclose(
            train.weight, brute_force.cell_weights(train, "protected_group")
        )
        assert test.weight.isna().all()
        features = brute_force.build_design_matrix(records, dataset)
        for variant, weights in (
            ("baseline", 1.0),
            ("mitigated", train.weight.to_numpy()),
        ):
            coefs = brute_force.fit_logit(
                features.loc[train.index], train.outcome, weights
            )
            scores = rows[f"{variant}_probability"]
            np.testing.assert_allclose(
                scores, brute_force.predict_logit(features, coefs), atol=1e-6
            )
            selection_rates = (
                (scores[test.index] >= 0.5).groupby(test.protected_group).mean()
            )
            np.testing.assert_allclose(
                rows[f"{variant}_parity"], np.ptp(selection_rates)
            )
        reduction = 100 * (1 - rows.mitigated_parity / rows.baseline_parity)
        np.testing.assert_allclose(rows.bias_reduction_pct, reduction)


@parametrize_queries(evaluation.store_fairness_profile)
def test_stored_fairness_profile_matches_reference_counts(result, odd_dir):
    report = (
        result.to_pandas()
        .set_index(["dataset", "model", "metric", "gender"])
        .sort_index()
    )
    for dataset, model in product(DATASETS, LOGIT_MODELS):
        scorer = brute_force.ReferenceScorer(odd_dir, dataset)
        rows = report.loc[dataset.name, model]
        records = scorer.background
        is_selected = pd.Series(scorer.predict(model, records) >= 0.5, records.index)
        true_positives = (
            (is_selected & (records.outcome == 1)).groupby(records.gender).sum()
        )
        rates = is_selected.groupby(records.gender).mean()
        ratios = rates / rates[1]
        rate_rows = rows.loc["positive_rate"]
        assert len(rows) == 12 * len(rates)
        np.testing.assert_allclose(
            rate_rows[["tp", "group_value", "ratio"]].T, [true_positives, rates, ratios]
        )
        assert list(rate_rows.passed) == list(ratios.between(0.8, 1.25))
        expected_loss = np.abs(np.log(ratios)).sum() if ratios.all() else np.nan
        np.testing.assert_allclose(rate_rows.parity_loss, expected_loss)
        assert rows.loc["f1"].passed.isna().all()


@parametrize_queries(training.train_model_suite)
def test_suite_metrics_are_consistent_and_exceed_min_auc(result, odd_dir):
    metrics = result.to_pandas()
    for dataset in DATASETS:
        rows = metrics[metrics.dataset == dataset.name]
        class_counts = brute_force.load_complete_records(
            odd_dir, dataset
        ).outcome.value_counts()
        test_counts = class_counts - np.floor(0.7 * class_counts)
        assert sorted(rows.model) == list(ALL_MODELS)
        assert set(rows.n_train + rows.n_test) == {class_counts.sum()}
        assert (
            set(rows.n_test)
            == set(rows.tp + rows.fp + rows.fn + rows.tn)
            == {test_counts.sum()}
        )
        assert set(rows.n_positive) == set(rows.tp + rows.fn) == {test_counts[1]}
        assert rows.auc.min() > brute_force.min_expected_auc(
            odd_dir, dataset, test_counts.sum()
        )


@parametrize_queries(training.run_full_study)
def test_full_study_compares_models_and_publishes_best_mitigated_model(
    result, odd_dir, tmp_path
):
    comparison = result.to_pandas()
    for dataset in DATASETS:
        rows = (
            comparison[comparison.dataset == dataset.name]
            .set_index("model")
            .sort_index()
        )
        uploaded_records = run_sql(odd_dir, preparation_sql.uploaded_records(dataset))
        has_fairness_metrics = rows[list(FAIRNESS_METRICS)].notna().all(axis=1)
        assert tuple(rows.index) == ALL_MODELS
        assert set(rows.n_loaded) == {uploaded_records.num_rows}
        assert tuple(rows.index[has_fairness_metrics]) == LOGIT_MODELS
        assert list(rows.index[rows.published]) == [
            rows.auc[list(MITIGATED_MODELS)].idxmax()
        ]
        assert rows.auc.min() > 0.6

        pq.write_table(
            uploaded_records.append_column(
                "record_id", [np.arange(uploaded_records.num_rows)]
            ),
            tmp_path / f"{dataset.table}.parquet",
        )
        n_test = 0.3 * len(brute_force.load_complete_records(tmp_path, dataset))
        assert rows.auc.min() > brute_force.min_expected_auc(tmp_path, dataset, n_test)
        labeled = brute_force.load_prepared_records(tmp_path, dataset).dropna(
            subset="outcome"
        )
        rates = (labeled.outcome == 1).groupby(labeled.gender, dropna=False).mean()
        np.testing.assert_allclose(rows.label_impact, rates.min() / rates.max())


@parametrize_queries(serving.serve_trained_model)
def test_served_predictions_correlate_with_reference_logit(result, odd_dir):
    key_columns = ["request_id", "record_no"]
    responses = result.to_pandas().set_index(key_columns)
    requests = (
        run_sql(odd_dir, serving_sql.PARSED_REQUESTS).to_pandas().set_index(key_columns)
    )
    assert sorted(responses.index) == sorted(requests.index)
    for column in ("model", "probability", "prediction"):
        assert responses[column].isna().equals(responses.error.notna())
    for dataset in DATASETS:
        prepared_records = brute_force.load_prepared_records(odd_dir, dataset)
        valid_requests = requests[requests.route == dataset.name].dropna(
            subset=dataset.predictors
        )
        for name in dataset.categories:
            valid_requests = valid_requests[
                valid_requests[name].isin(prepared_records[name])
            ]
        successful_responses = responses[
            (responses.route == dataset.name) & responses.error.isna()
        ]
        assert set(successful_responses.index) == set(valid_requests.index)
        assert successful_responses.model.nunique() == 1

        records = brute_force.load_complete_records(odd_dir, dataset)
        features = brute_force.build_design_matrix(records, dataset)
        coefs = brute_force.fit_logit(
            features, records.outcome, brute_force.cell_weights(records)
        )
        request_features = brute_force.build_design_matrix(
            valid_requests, dataset
        ).reindex(columns=features.columns, fill_value=0)
        expected = pd.Series(
            brute_force.predict_logit(request_features, coefs), valid_requests.index
        )
        assert successful_responses.probability.corr(expected) > 0.6


def test_cli_end_to_end_from_csv_to_responses(spark, data_dir, tmp_path, capsys):
    def run_cli(*args):
        cli.main(list(map(str, args)))
        return capsys.readouterr().out.splitlines()

    lines = pd.read_parquet(f"{data_dir}/csv_lines.parquet").sort_values("line_no")
    for (dataset, file_id), file_lines in lines.groupby(
        ["dataset", "file_id"]
    ).line_text:
        (tmp_path / dataset).mkdir(exist_ok=True)
        (tmp_path / dataset / f"{file_id}.csv").write_text(
            "\n".join(file_lines), encoding="utf-8"
        )
    upload_dirs = [tmp_path / dataset.name for dataset in DATASETS]
    [split_path] = run_cli(
        "study",
        "--csv",
        *upload_dirs,
        "--output",
        tmp_path / "study",
        "--stage",
        "split",
    )
    split_sizes_df = (
        spark.read.parquet(f"{split_path}/dataset2").groupBy("outcome", "split").count()
    )
    expected = run_sql(data_dir, preparation_sql.UPLOAD_SPLIT_SIZES).to_pandas()
    expected = expected[expected.dataset == "dataset2"]
    assert sorted(split_sizes_df.toPandas()["count"]) == sorted(expected.n_records)

    protect_age_args = [
        "--protect",
        "candidates",
        "age",
        "age < 40",
        "--stage",
        "split",
    ]
    [split_path] = run_cli(
        "study", "--tables", data_dir, "--output", tmp_path / "study", *protect_age_args
    )
    matching_df = spark.read.parquet(f"{split_path}/dataset2").where(
        "protected_group = int(age < 40)"
    )
    assert matching_df.count() == len(
        brute_force.load_complete_records(data_dir, CANDIDATES)
    )

    with pytest.raises(SystemExit, match="Nothing finished"):
        run_cli("report", tmp_path / "fairness")
    run_cli(
        "release",
        "evaluate_fairness",
        "--tables",
        data_dir,
        "--output",
        tmp_path / "fairness",
    )
    records = map(json.loads, run_cli("report", tmp_path / "fairness"))
    assert tuple(record["model"] for record in records) == LOGIT_MODELS * 2

    run_cli(
        "release", "publish", "--tables", data_dir, "--output", tmp_path / "serving"
    )
    requests_path = f"{data_dir}/predict_requests.parquet"
    serving_args = ["--serving", tmp_path / "serving"]
    [batch_path] = run_cli(
        "score",
        "--requests",
        requests_path,
        *serving_args,
        "--output",
        tmp_path / "batch",
    )
    stream_args = [
        "--source",
        f"{requests_path}*",
        "--output",
        tmp_path / "stream",
        "--until-idle",
    ]
    run_cli(
        "stream", "requests", *stream_args, *serving_args, "--forget-after", "1 day"
    )
    streamed_df = spark.read.parquet(f"{tmp_path}/stream/responses").drop("sent_at")
    assert_same_table(streamed_df.toArrow(), spark.read.parquet(batch_path).toArrow())
