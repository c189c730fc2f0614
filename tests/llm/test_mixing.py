"""Tests that distributed source mixing matches a weighted fair queue and meets its targets."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit

from evenhand.defaults import SEED
from evenhand.functions.draws import seeded_hash
from evenhand.llm.mixing import cycle_weights, mix_sources
from evenhand.llm.recipe import build_standard_mix

SCHEMA = "doc_id long, source string, text string"


def test_schedule_matches_sequential_fair_queue(table, no_broadcast):
    rng = random.Random(1)
    weights = {"hot": 1.0, "b": 3.0, None: 2.0, "tiny": 5.0}
    sources = rng.choices([*weights, "unweighted"], [10, 5, 5, 1, 1], k=600)
    rows = [
        (i, source, rng.choice([0, 5, 5, rng.randint(1, 40)]))
        for i, source in enumerate(sources)
    ]
    docs = table("doc_id long, source string, tokens long", rows)
    weights_df = table("source string, weight double", weights.items())
    mix = mix_sources(
        docs.repartition(5), weights_df, col("tokens"), budget=4_000, max_epochs=2
    )

    doc_epochs = docs.withColumn("epoch", explode(lit([0, 1]))).filter("tokens > 0")
    queue, cumulative_tokens = [], Counter()
    shuffled = doc_epochs.orderBy("epoch", seeded_hash(SEED, "mix", "epoch", "doc_id"))
    for doc_id, source, size, epoch in shuffled.collect():
        if source in weights:
            cumulative_tokens[source] += size
            queue.append(
                (cumulative_tokens[source] / weights[source], doc_id, epoch, size)
            )
    expected, position = [], 0
    for finish_time, doc_id, epoch, size in sorted(queue):
        if position + size <= 4_000:
            expected.append((doc_id, epoch, finish_time, position))
        position += size
    assert mix.schedule.orderBy("position").collect() == expected
    assert [row.doc_id for row in mix.rows(docs.union(docs)).collect()] == [
        t[0] for t in expected
    ]

    per_source = mix.report().groupBy("source", "target").sum("taken").collect()
    assert sum(target for _, target, _ in per_source) == pytest.approx(4_000)
    assert all(abs(taken - target) <= 40 for _, target, taken in per_source)


def test_exhausted_source_budget_is_redistributed(table):
    doc_counts = {"A": 10, "a": 100, None: 90}
    sources = [source for source, n in doc_counts.items() for _ in range(n)]
    rows = [(doc_id, source, "one\ttwo") for doc_id, source in enumerate(sources)]
    rows += [rows[0], (900, "a", None), (901, "a", " "), (None, "a", "no id")]
    docs = table(SCHEMA, rows).selectExpr("*", "7 AS size", "8 AS weight", "9 AS doc")
    report = build_standard_mix(docs).report()
    summary = report.groupBy("source", "source_size", "target").agg(
        F.sum("taken"), count("*")
    )
    assert set(map(tuple, summary.collect())) == {
        ("A", 20, 40.0, 40, 10),
        ("a", 200, 200.0, 200, 102),
        (None, 180, 360.0, 360, 90),
    }


def test_long_document_is_not_truncated(table):
    [row] = (
        build_standard_mix(table(SCHEMA, [(1, "a", "word " * 500_000)]))
        .report()
        .collect()
    )
    assert (row.size, row.target, row.taken) == (500_000, 750_000, 500_000)


def test_weights_cycle_by_code_point_with_null_last(table):
    sources = ["", "B", "a", "src10", "src2", "￿", "😀", None]
    weights = cycle_weights(
        table("source string", [(s,) for s in sources[::-1] * 2]), (3, 1, 2)
    )
    assert dict(weights.collect()) == dict(zip(sources, [3, 1, 2] * 3))


def test_empty_table(table):
    assert build_standard_mix(table(SCHEMA, [])).report().collect() == []
