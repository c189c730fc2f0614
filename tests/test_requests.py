"""Tests for request parsing, routing and scoring.

Request bodies are synthetic, and some are intentionally malformed.
"""

import json
import re

import pytest

from evenhand.operators.requests import parse_requests
from evenhand.plans.release import load_serving_models
from evenhand.queries import streaming, streaming_sql
from evenhand.sources.tables import read_table
from evenhand.streaming.requests import WeeklyParityMonitor
from tests.compare import assert_rows, assert_same_table, run_sql

# The JVM does not JIT-compile methods whose bytecode exceeds this size in bytes.
JIT_LIMIT = 8000


@pytest.fixture(scope="module")
def served(spark, data_dir):
    return load_serving_models(spark, data_dir)


@pytest.fixture
def requests(table):
    def build_requests(*bodies):
        payloads = [
            body if isinstance(body, str) else json.dumps(body) for body in bodies
        ]
        return table("request_id long, body string", enumerate(payloads))

    return build_requests


def test_streaming_responses_match_when_forest_exceeds_sql_leaf_limit(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr("evenhand.models.stored._MAX_LEAVES_IN_SQL", 0)
    responses = streaming.score_request_stream(spark, odd_dir).toArrow()
    assert_same_table(responses, run_sql(odd_dir, streaming_sql.DATED_RESPONSES))


def test_weekly_report_codegen_stays_under_jit_limit(
    spark, data_dir, served, tmp_path, configure, capsys
):
    configure("spark.sql.adaptive.enabled", "false")
    job = WeeklyParityMonitor(spark, str(tmp_path), served)
    job.report(read_table(spark, data_dir, "predict_requests")).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert 0 < max(map(int, method_sizes)) < JIT_LIMIT


def test_parsing_preserves_null_duplicate_and_malformed_requests(table):
    records = [
        {"Age": "1e999", "Gender": True},
        None,
        7,
        {"Age": " 4", "Gender": "+1.", "CGPA": 3},
    ]
    batch_body = json.dumps({"data": records})
    single_body = json.dumps({"dataset": 1, "data": {"Age": 4, "Gender": 0, "CGPA": 3}})
    rows = [
        (1, None),
        (2, ""),
        (3, '{"data":null}'),
        (4, batch_body),
        (None, single_body),
        (None, single_body),
    ]
    parsed_df = parse_requests(table("request_id long, body string", rows))
    assert_rows(
        parsed_df.select(
            "request_id", "record_no", "route", "age", "gender", "cgpa", "error"
        ),
        [
            (1, 0, None, None, None, None, "bad_json"),
            (2, 0, None, None, None, None, "bad_json"),
            (3, 0, "dataset2", None, None, None, "missing_data"),
            *[
                (4, record_no, "dataset2", None, None, None, None)
                for record_no in (1, 2, 3)
            ],
            (4, 4, "dataset2", None, 1.0, None, None),
            *[(None, 1, "dataset1", None, 0.0, 3.0, None)] * 2,
        ],
    )
