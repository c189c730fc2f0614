"""Tests for secret candidate offsets and random forest filtering of held-out false positives.

All credentials in this file are synthetic test data.
"""

import random
import string

import pytest

from evenhand.llm.secret_scan import (
    candidate_features,
    find_candidates,
    fit_secret_forest,
    scan_secrets,
)
from tests.llm.prose import paragraph

SCHEMA = "doc_id long, path string, text string"
FINDINGS_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)


def generate_secret_candidate(rng):
    """Return (path, text, is_secret) for a random document containing one candidate."""
    hex_token = rng.randbytes(20).hex()
    password = "".join(
        rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 40))
    )
    placeholder = "_".join(
        rng.sample(["your", "secret", "token", "here", "value", "replace"], 4)
    )
    path, snippet, is_secret = rng.choice(
        [
            ("app/main.py", f'token = "{hex_token}"', True),
            ("app/main.py", f"password={password}", True),
            ("app/main.py", f"db://user:{password}@host", True),
            ("app/main.py", f'commit = "{hex_token}"', False),
            ("app/main.py", f"password={placeholder}", False),
            ("tests/fixtures.py", f"password={password}", False),
        ]
    )
    return path, f"{paragraph(rng, 9)} {snippet} {paragraph(rng, 9)}", is_secret


def test_candidate_offsets_are_relative_to_full_text(table):
    key = "Ab3" * 7
    filler = "and so on " * 300_000
    text = f'😀 \x01 pwd="hunter2hunter2", see https://a.org {filler}A_LONG_SETTING_NAME={key}'
    rows = [
        (1, None, text),
        (1, None, text),
        (2, "p", None),
        (3, "p", ""),
        (None, "p", key),
    ]
    docs = table(SCHEMA, rows).selectExpr("*", "1 AS value", "2 AS pieces")
    candidates = find_candidates(docs, path="path").orderBy("doc_id", "start").collect()
    values = ["hunter2hunter2", "A_LONG_SETTING_NAME", key]
    expected = [(None, 0, key), *((1, text.index(value), value) for value in values)]
    assert [(row.doc_id, row.start, row.value) for row in candidates] == expected
    assert candidates[-1].before == "A_LONG_SETTING_NAME="


def test_features_match_hand_computed_values(table):
    finding = table(
        FINDINGS_SCHEMA, [("myKey42aa_", "the commit: ", None, "docs/a.md", False)]
    )
    row = finding.withColumns(candidate_features(["key", "ke", "my"])).first()
    assert (row.length, row.digit_transitions, row.case_transitions) == (10, 0.2, 0.2)
    assert (row.repeat_transitions, row.dictionary_coverage) == (0.1, 0.5)
    assert (row.path_is_example, row.follows_public_word, row.follows_secret_word) == (
        1,
        1,
        0,
    )


def test_forest_removes_held_out_false_positives_without_python_udfs(table):
    rng = random.Random(1)
    docs = table(
        f"{SCHEMA}, is_secret boolean",
        [(i, *generate_secret_candidate(rng)) for i in range(900)],
    )
    train_candidates = find_candidates(docs.where("doc_id < 600"), path="path")
    forest = fit_secret_forest(
        train_candidates.join(docs.select("doc_id", "is_secret"), "doc_id")
    )

    held_out = docs.where("doc_id >= 600")
    secrets = scan_secrets(held_out, forest, path="path")
    expected = sorted(row.doc_id for row in held_out.where("is_secret").collect())
    findings = sorted(secrets.collect())
    assert [row.doc_id for row in findings] == expected
    assert all(len(row.preview) == 7 for row in findings)
    plan = secrets._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))


@pytest.mark.parametrize("findings", [[], [("x" * 20, None, None, None, None)]])
def test_reports_all_candidates_without_labels(table, findings):
    forest = fit_secret_forest(table(FINDINGS_SCHEMA, findings))
    assert (
        scan_secrets(table(SCHEMA, [(1, None, "x" * 16)]), forest, min_score=1).count()
        == 1
    )
    assert scan_secrets(table(SCHEMA, []), forest).collect() == []
