"""Tests that queries expressible in SQL match DuckDB, including on edge-case rows."""

import json

from evenhand.queries import (
    audit,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    preparation,
    preparation_sql,
    serving,
)
from tests.compare import assert_same_table, run_sql, parametrize_queries


def test_company_weights_match_sql_with_broadcast_disabled(
    spark, odd_dir, no_broadcast
):
    weights = features.reweight_within_company(spark, odd_dir).toArrow()
    assert_same_table(weights, run_sql(odd_dir, features_sql.WEIGHTS_WITHIN_COMPANY))


@parametrize_queries(preparation.load_candidate_files)
def test_loaded_candidates_get_unique_keys(result, odd_dir):
    expected = run_sql(odd_dir, preparation_sql.UPLOADED_CANDIDATES)
    assert_same_table(result.drop_columns("record_id"), expected)
    assert len(result["record_id"].drop_null().unique()) == result.num_rows


@parametrize_queries(evaluation.fairness_report_json)
def test_json_report_contains_logistic_model_metrics(result, odd_dir):
    metrics = result.drop_columns("json_record")
    report_sql = evaluation_sql.FAIRNESS_REPORT
    statement = (
        f"SELECT * EXCLUDE (n_scores) FROM ({report_sql}) WHERE model LIKE '%logit'"
    )
    assert_same_table(metrics, run_sql(odd_dir, statement))
    assert [
        json.loads(text) for text in result["json_record"].to_pylist()
    ] == metrics.to_pylist()
