"""Tests for the built-in corpus queries on the provided input tables."""

import zlib
from urllib.parse import urlsplit

import pandas as pd
import pytest

from evenhand.llm import queries, queries_sql
from evenhand.llm.markup import parse_page
from tests.compare import assert_same_table, to_spark_rows, run_sql, parametrize_queries
from tests.llm.test_line_dedup import brute_force


def read(data_dir, table_name):
    return pd.read_parquet(f"{data_dir}/{table_name}.parquet")


@pytest.fixture(scope="module")
def odd_dir(data_dir):
    """Use the unmodified input tables, since each operator's own tests cover the edge cases."""
    return data_dir


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.document_groups, queries_sql.DOCUMENT_GROUPS_SQL),
        (queries.embedding_groups, queries_sql.EMBEDDING_GROUPS_SQL),
    ],
    ids=["documents", "embeddings"],
)
def test_groups_match_reference_sql(result, data_dir, statement):
    assert_same_table(result, run_sql(data_dir, statement))


@parametrize_queries(queries.document_quality)
def test_quality_predictions_match_labels(result, data_dir):
    labelled = (
        result.to_pandas().merge(read(data_dir, "labels")).query("not base_failed")
    )
    assert (labelled.kept == (labelled.quality == 1)).mean() >= 0.97


@parametrize_queries(queries.document_pieces)
def test_tokenization_round_trips_every_document(result, data_dir):
    assert result["round_trip"].to_pylist() == [True] * len(read(data_dir, "documents"))


def test_removes_boilerplate_per_host(spark, larger_dir):
    result = queries.pages_without_boilerplate(spark, larger_dir).toArrow()
    pages = [
        (
            page.page_id,
            urlsplit(page.url).hostname.removeprefix("www."),
            parse_page(page.html).text,
        )
        for page in read(larger_dir, "pages").itertuples()
    ]
    cleaned = result.select(["page_id", "host", "text", "n_lines", "n_dropped_lines"])
    assert sorted(to_spark_rows(cleaned)) == sorted(brute_force(pages, 0.05, 3))
    assert any(cleaned["n_dropped_lines"].to_pylist())


@parametrize_queries(queries.source_mix)
def test_source_totals_are_within_one_document_of_target(result):
    mix = result.to_pandas()
    sources = mix.groupby("source").agg(
        target=("target", "max"), taken=("taken", "sum")
    )
    assert sources.target.sum() == pytest.approx(1.5 * mix["size"].sum())
    assert (sources.taken - sources.target).abs().max() <= mix["size"].max()
    assert (mix.taken <= 2 * mix["size"]).all()


@parametrize_queries(queries.document_toxicity)
def test_toxicity_holds_out_one_fifth_and_has_no_false_positives(result, data_dir):
    scored = result.to_pandas()
    assert list(scored.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in scored.doc_id
    ]
    assert (
        not scored.merge(read(data_dir, "labels")).query("toxic == 0").predicted.any()
    )


@parametrize_queries(queries.formatted_chats)
def test_chats_include_all_turns_and_end_with_assistant(result, data_dir):
    chats = result.to_pandas()
    assert chats.n_turns.sum() == len(read(data_dir, "conversations"))
    assert set(chats.roles.str[-1]) == {"assistant"}
