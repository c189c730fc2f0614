"""Tests that each corpus pipeline stage processes the output of the previous stage."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from evenhand.llm.piece_model import PieceModel
from evenhand.llm.pieces import decode_pieces
from tests.llm.prose import generate_article, apply_random_edits, generate_words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"
EXTRA_COLUMN_EXPRS = [
    "'mine' AS kept",
    "1 AS n_lines",
    "2 AS component_id",
    "3 AS position",
]


def write_tables(
    table, data_dir, rows, labels=((0, 1, 0), (100, 0, 0), (1, None, None))
):
    table(SCHEMA, rows).selectExpr("*", *EXTRA_COLUMN_EXPRS).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    table(LABELS_SCHEMA, labels).write.parquet(f"{data_dir}/labels.parquet")


def test_each_stage_produces_expected_output(spark, table, tmp_path):
    rng = random.Random(1)
    clean = {
        doc_id: generate_article(rng, 2_000 if doc_id == 7 else 5)
        for doc_id in range(60)
    }
    # Synthetic low-quality documents.
    low_quality = {
        100: "$$$ ".join(generate_words(rng, 90)),
        101: "too short",
        102: None,
        103: "",
    }
    duplicates = {200: clean[4], 201: apply_random_edits(rng, clean[5], 2)}
    with_footer = {
        doc_id: f"{text}\nAll rights reserved."
        for doc_id, text in (clean | duplicates).items()
    }
    rows = [
        (i, t, None, ["a", "b", None][i % 3], None)
        for i, t in (with_footer | low_quality).items()
    ]
    write_tables(table, tmp_path, [*rows, rows[0]])

    tokens = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    input_df = spark.read.parquet(f"{tmp_path}/documents.parquet")
    assert all(df.dtypes == input_df.dtypes for df in stage_dfs[:-1])
    filtered, trimmed, deduplicated, mixed = (df.collect() for df in stage_dfs[:-1])
    assert sorted(row.doc_id for row in filtered) == [0, *with_footer]
    assert {row.doc_id: row.text for row in trimmed} == clean | duplicates
    assert all(row.n_chars == len(row.text) and row.kept == "mine" for row in trimmed)
    assert sorted(row.doc_id for row in deduplicated) == list(clean)
    assert max(Counter(row.doc_id for row in mixed).values()) == 2
    decoded = (
        decode_pieces(tokens, PieceModel.load()).select("doc_id", "text").collect()
    )
    assert sorted(decoded) == sorted((row.doc_id, row.text) for row in mixed)


def test_keeps_one_intact_document_per_large_duplicate_cluster(spark, table, tmp_path):
    rng = random.Random(2)
    duplicate_body = generate_article(rng, 6)
    near_duplicate_base = generate_article(rng, 6)
    bodies = [generate_article(rng, 5) for _ in range(40)] + [duplicate_body] * 40
    bodies += [apply_random_edits(rng, near_duplicate_base, 1) for _ in range(40)]
    rows = [
        (i, f"{body}\nAll rights reserved.", None, "a", None)
        for i, body in enumerate(bodies)
    ]
    write_tables(table, tmp_path, rows, labels=[(0, 1, 0)])

    tokens = corpus_pipeline.run(spark, str(tmp_path))
    decoded = (
        decode_pieces(tokens, PieceModel.load()).select("doc_id", "text").collect()
    )
    assert dict(decoded) == {doc_id: bodies[doc_id] for doc_id in [*range(41), 80]}


@pytest.mark.parametrize(
    ("stage", "n_rows"),
    list(zip(dict(corpus_pipeline.STAGES).values(), [0, 4, 2, 0, 4])),
)
def test_each_stage_handles_null_and_empty_values(
    spark, table, tmp_path, stage, n_rows
):
    write_tables(table, tmp_path, [])
    docs = table(SCHEMA, [(None,) * 5, (1, *[None] * 4), *[(2, "", "", "", 0)] * 2])
    assert stage(spark, docs, str(tmp_path)).count() == n_rows


def test_empty_table(spark, table, tmp_path):
    write_tables(table, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
