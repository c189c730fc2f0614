"""Tests for reports on a small synthetic dataset with hand-computed expected results."""

import json
import math
from datetime import UTC, date, datetime

import numpy as np
import pytest
from evenhand.operators.scores import get_latest_scores
from evenhand.queries import audit, evaluation, serving
from evenhand.sources.tables import read_table
from tests.compare import assert_rows
from tests.odd_rows import CANDIDATE_REQUEST

MARCH = datetime(2025, 3, 31, 23, tzinfo=UTC)
# (gender, outcome, baseline model probability, mitigated model probability) per candidate.
CANDIDATES = [
    (0, 1, 0.4, 0.6),
    (0, 1, 0.7, 0.7),
    (0, 0, 0.2, 0.5),
    (0, 0, 0.1, 0.1),
    (1, 1, 0.9, 0.4),
    (1, 1, 0.8, 0.8),
    (1, 0, 0.6, 0.3),
    (1, 0, 0.3, 0.2),
]


@pytest.fixture(scope="module")
def folder(spark, table, data_dir, tmp_path_factory):
    """Write the test tables and return their directory.

    In addition to ``CANDIDATES``, there are applications with a decision for 40 men
    (20 selected), 40 women (10 selected) and one applicant with a nonstandard gender value.
    """
    path = tmp_path_factory.mktemp("by_hand")

    def write_table(name, rows):
        schema = read_table(spark, data_dir, name).schema
        keyed_rows = [{schema.names[0]: key} | row for key, row in enumerate(rows)]
        values = [tuple(map(row.get, schema.names)) for row in keyed_rows]
        table(schema, values).write.parquet(f"{path}/{name}.parquet")

    decision_counts = {
        ("Male", "Selected"): 20,
        ("Male", "Rejected"): 20,
        ("Male", None): 5,
    }
    decision_counts |= {
        ("Female", "Selected"): 10,
        ("Female", "Rejected"): 30,
        ("M", "Selected"): 1,
    }
    defaults = {"education_level": "Masters", "interview_score": 75.0}
    write_table(
        "applications",
        [
            defaults | {"gender": gender, "final_decision": decision}
            for (gender, decision), count in decision_counts.items()
            for _ in range(count)
        ],
    )
    defaults = {"education_level": 1, "recruitment_strategy": 2}
    write_table(
        "candidates",
        [defaults | {"gender": g, "hiring_decision": y} for g, y, *_ in CANDIDATES],
    )
    write_table(
        "model_scores",
        [
            dict(
                dataset="dataset2",
                model=model,
                record_id=key,
                probability=p,
                scored_at=MARCH,
            )
            for key, (_, _, *scores) in enumerate(CANDIDATES)
            for model, p in zip(("baseline_logit", "mitigated_logit"), scores)
        ],
    )
    bodies = [
        "{",
        "{}",
        json.dumps({"data": [CANDIDATE_REQUEST, {}, CANDIDATE_REQUEST]}),
    ]
    requests = [
        dict(request_id=key, sent_at=MARCH, caller="c", body=b)
        for key, b in enumerate(bodies)
    ]
    write_table("predict_requests", [*requests, requests[2]])
    for name in ("model_terms", "model_leaves"):
        (path / f"{name}.parquet").symlink_to(f"{data_dir}/{name}.parquet")
    return str(path)


def test_parity_loss(spark, folder):
    losses_df = evaluation.parity_loss(spark, folder).filter("model = 'baseline_logit'")
    assert_rows(
        losses_df.filter(
            "metric IN ('tpr', 'fpr', 'positive_rate', 'accuracy')"
        ).select("metric", "parity_loss"),
        [
            ("tpr", math.log(2)),
            ("fpr", None),
            ("positive_rate", math.log(3)),
            ("accuracy", 0.0),
        ],
    )


def test_fairness_by_threshold(spark, folder):
    sweep_df = evaluation.fairness_by_threshold(spark, folder).filter(
        "model = 'baseline_logit'"
    )
    assert_rows(
        sweep_df.filter("cutoff_pct IN (0, 40, 41, 100)").select(
            "cutoff_pct", "n_selected", "accuracy", "demographic_parity"
        ),
        [
            (0, 8, 0.5, 0.0),
            (40, 5, 7 / 8, 0.25),
            (41, 4, 0.75, 0.5),
            (100, 0, 0.5, 0.0),
        ],
    )


def test_decision_flips(spark, folder):
    flips_df = evaluation.decision_flips(spark, folder).drop("dataset", "model")
    assert_rows(flips_df, [(0, 4, 2, 0, 1, 1), (1, 4, 0, 2, 1, 1)])


def test_errors_by_cohort(spark, folder):
    errors_df = evaluation.errors_by_cohort(spark, folder).filter(
        "model = 'baseline_logit'"
    )
    expected = [(0, 0, 1, 0.25), (1, 1, 0, 0.25)]
    assert_rows(errors_df.select("gender", "fp", "fn", "error_rate"), expected)


def test_impact_within_cohorts(spark, folder):
    [row] = audit.impact_within_cohorts(spark, folder).collect()
    assert (row.n_0, row.selected_0, row.n_1, row.selected_1) == (41, 11, 40, 20)


def test_impact_by_attribute(spark, folder):
    impact_df = audit.impact_by_attribute(spark, folder).filter("attribute = 'gender'")
    assert_rows(
        impact_df.select(
            "group_value", "selection_rate", "ratio_to_best", "disparate_impact"
        ),
        [("Female", 0.25, 0.5, 0.5), ("M", 1.0, None, 0.5), ("Male", 0.5, 1.0, 0.5)],
    )


def test_request_error_summary(spark, folder):
    summary_df = serving.request_error_summary(spark, folder).drop("n_selected")
    assert summary_df.collect() == [("c", date(2025, 3, 1), 4, 3, 1, 1, 0, 1, 2)]


@pytest.mark.parametrize("n_models", [3, 40])
def test_latest_scores_with_low_and_high_model_cardinality(spark, n_models):
    log_df = spark.range(2 * n_models).selectExpr(
        "id AS score_id",
        "'d' AS dataset",
        f"string(id % {n_models}) AS model",
        "7L AS record_id",
        "timestamp_seconds(-id) AS scored_at",
    )
    assert sorted(row.score_id for row in get_latest_scores(log_df).collect()) == list(
        range(n_models)
    )
