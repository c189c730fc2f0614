"""Tests that skewed keys are distributed across partitions without changing results."""

import math
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from evenhand.operators.fairness import compute_quality_and_fairness
from evenhand.operators.joins import join_group_summary
from evenhand.operators.ordering import (
    RANGE_BUCKET_COL,
    with_running_totals,
    compute_range_boundaries,
    with_range_buckets,
)
from evenhand.operators.scores import get_latest_scores
from evenhand.queries.evaluation import accuracy_fairness_tradeoff
from evenhand.queries.inputs import load_logged_scores
from tests.compare import assert_rows, assert_same_table

N_ROWS = 6000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with 90% null keys and values concentrated in a narrow range."""
    return spark.range(N_ROWS).selectExpr(
        "id",
        "IF(id % 10 = 0, id % 7, NULL) AS key",
        "1D / (id + 1) AS value",
        "id % 3 AS n",
    )


def max_group_fraction(df, column):
    return df.groupBy(column).count().agg(F.max("count")).first()[0] / N_ROWS


def attach_group_counts(df):
    return join_group_summary(df, df.groupBy("key").count(), ["key"], "count", ["id"])


def assert_group_counts_correct(joined_df):
    rows = joined_df.toPandas()
    assert sorted(rows.id) == list(range(N_ROWS))
    assert rows["count"].equals(rows.groupby("key", dropna=False).id.transform("size"))


def test_small_summary_join_does_not_shuffle_rows(skewed):
    tagged_df = skewed.withColumn("task", spark_partition_id())
    joined_df = attach_group_counts(tagged_df)
    assert_group_counts_correct(joined_df)
    assert joined_df.where(col("task") != spark_partition_id()).isEmpty()


def test_large_summary_join_splits_hot_key_across_partitions(skewed, no_broadcast):
    joined_df = attach_group_counts(skewed)
    assert_group_counts_correct(joined_df)
    assert max_group_fraction(joined_df, spark_partition_id()) < 0.6


def test_range_buckets_balance_skewed_values(skewed):
    assert (
        max_group_fraction(
            with_range_buckets(skewed, ["key"], ["value"]), RANGE_BUCKET_COL
        )
        < 0.4
    )


def test_range_boundaries_balance_skewed_values_without_shuffle(skewed):
    tagged_df = skewed.withColumn("task", spark_partition_id())
    bucketed_df = with_range_buckets(
        tagged_df, ["key"], ["value"], compute_range_boundaries(skewed, "value")
    )
    assert max_group_fraction(bucketed_df, RANGE_BUCKET_COL) < 0.4
    assert bucketed_df.where(col("task") != spark_partition_id()).isEmpty()


def test_range_boundaries_do_not_affect_metrics(table):
    scores = [-math.inf, -0.0, 0.0, 0.2, *[0.5] * 9, 0.7, 1.0, math.inf, math.nan, None]
    rows = [
        (model, gender, (index + (gender or 0)) % 3 % 2, score)
        for model in ("m", None)
        for gender in (0, 1, None)
        for index, score in enumerate(scores)
    ]
    scored_df = table("model string, gender int, outcome int, probability double", rows)
    expected = compute_quality_and_fairness(scored_df, ["model"]).toArrow()
    empty_boundaries = compute_range_boundaries(scored_df.limit(0), "probability")
    for boundaries in (
        compute_range_boundaries(scored_df, "probability"),
        empty_boundaries,
        [-0.0, 0.5, 0.5, 0.6, 2, 3, 4],
    ):
        assert_same_table(
            compute_quality_and_fairness(
                scored_df, ["model"], edges=boundaries
            ).toArrow(),
            expected,
        )
    assert compute_quality_and_fairness(
        scored_df.limit(0), ["model"], edges=empty_boundaries
    ).isEmpty()


def test_tradeoff_report_avoids_range_partitioning_shuffle(spark, data_dir):
    report_df = accuracy_fairness_tradeoff(spark, data_dir)
    assert (
        "rangepartitioning"
        not in report_df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize("by", [["key"], []])
def test_running_totals_match_pandas_cumsum(skewed, by):
    rows = (
        with_running_totals(skewed, by, ["value"], ["n"])
        .toPandas()
        .sort_values("value")
    )
    groups = rows.groupby(by or (lambda _: 0), dropna=False).n
    assert len(rows) == N_ROWS
    assert rows.n_before.equals(groups.cumsum() - rows.n)
    assert rows.n_total.equals(groups.transform("sum"))


def test_score_log_is_partially_aggregated_before_single_shuffle(
    spark, data_dir, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = (
        load_logged_scores(spark, data_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "partial_max" in plan
    # One exchange for the log and one for the records.
    assert plan.count("Exchange") == 2


@pytest.mark.parametrize("models", [["first", "second", None], [None]])
def test_latest_scores_exclude_model_names_from_shuffle_payload(table, models):
    schema = (
        "score_id long, dataset string, model string, record_id long, probability double, "
        "scored_at long"
    )
    failed = [(2, "d", model, 1, None, 5) for model in models]
    latest = [
        *failed,
        (3, "d", models[0], 2, 0.5, None),
        (4, None, models[-1], None, 0.1, 1),
    ]
    superseded = [(1, "d", model, 1, 0.9, 5) for model in models]
    log_df = table(schema, [*superseded, *latest, *latest])
    scores_df = get_latest_scores(log_df)
    assert scores_df.dtypes == log_df.dtypes
    assert_rows(scores_df, latest)
    assert get_latest_scores(log_df.limit(0)).isEmpty()
    plan = scores_df._jdf.queryExecution().executedPlan().toString()
    shuffled_structs = re.findall(r"partial_max\(.*? THEN struct\((.*?)\)", plan)
    assert shuffled_structs and not any(
        "model" in fields for fields in shuffled_structs
    )
