"""Tests for train/test splits and sampling."""

import math

import pytest
from pyspark.sql.functions import col, count, count_if, desc

from evenhand.operators.sampling import sample_rows, stable_split, stratified_split
from evenhand.queries import preparation
from tests.compare import assert_rows


def training_ids(split_df):
    return {row.record_id for row in split_df.where("split = 'train'").collect()}


def test_train_count_per_class_is_exact_in_double_precision(table):
    sizes = {0: (845, 591), 1: (1155, 808), None: (90, 62), 2: (1, 0), 3: (5, 3)}
    outcomes = [outcome for outcome, (n, _) in sizes.items() for _ in range(n)]
    split_df = stratified_split(
        table("record_id long, outcome int", enumerate(outcomes))
    )
    counts_df = split_df.groupBy("outcome", "class_size").agg(
        count("*"), count_if(col("split") == "train")
    )
    assert_rows(
        counts_df, [(outcome, n, n, n_train) for outcome, (n, n_train) in sizes.items()]
    )


def test_train_count_is_exact_when_cutoff_falls_inside_bucket(spark):
    df = spark.range(1_000_003).selectExpr("id AS record_id", "1 AS outcome")
    assert stratified_split(df).where("split = 'train'").count() == 700_002


def test_split_depends_on_seed_not_row_order_or_partitioning(spark, no_broadcast):
    df = spark.range(500).selectExpr("id AS record_id", "id % 2 AS outcome")
    train_ids = training_ids(stratified_split(df))
    assert (
        training_ids(stratified_split(df.sort(desc("id")).repartition(7))) == train_ids
    )
    assert training_ids(stratified_split(df, seed=1)) != train_ids


def test_split_query_is_complete_exact_and_uncorrelated_with_key(spark, odd_dir):
    split_pdf = preparation.stratified_split(spark, odd_dir).toPandas()
    split_pdf["trains"] = split_pdf.split == "train"
    source_dfs = (
        spark.read.parquet(f"{odd_dir}/{t}.parquet")
        for t in ("applications", "candidates")
    )
    assert len(split_pdf) == sum(df.count() for df in source_dfs)
    assert not split_pdf.duplicated(["dataset", "record_id"]).any()
    for _, stratum in split_pdf.groupby(["dataset", "outcome"], dropna=False):
        assert (stratum.class_size == len(stratum)).all()
        assert stratum.trains.sum() == math.floor(0.7 * len(stratum))
    assert abs(split_pdf.trains.corr(split_pdf.record_id.rank())) < 3 / math.sqrt(
        len(split_pdf)
    )


def test_stable_split_assigns_each_applicant_to_one_split(spark, odd_dir):
    split_pdf = preparation.stable_split(spark, odd_dir).toPandas()
    groups = split_pdf.groupby(
        split_pdf.applicant_id.fillna(split_pdf.record_id.map("record {}".format))
    ).split
    assert groups.nunique().max() == 1
    assert abs((groups.first() == "train").mean() - 0.7) < 2.5 / math.sqrt(
        groups.ngroups
    )


def test_stable_split_is_independent_of_other_rows(spark):
    df = spark.range(2000).selectExpr(
        "id AS record_id", "IF(id % 2 = 0, id % 300, NULL) AS unit"
    )
    subset_train_ids = training_ids(stable_split(df.where("record_id < 500"), "unit"))
    assert subset_train_ids == {
        key for key in training_ids(stable_split(df, "unit")) if key < 500
    }
    assert 0.6 < sum(key % 2 for key in subset_train_ids) / 250 < 0.8


def test_samples_are_exact_uniform_and_independent(spark):
    df = spark.range(5000).toDF("record_id")
    samples = sample_rows(df, 200, samples=3).toPandas()
    assert samples.groupby("sample_no").record_id.nunique().to_dict() == {
        1: 200,
        2: 200,
        3: 200,
    }
    assert samples.record_id.nunique() > 540
    assert samples.record_id.mean() == pytest.approx(2500, abs=200)
    assert sample_rows(df.where("record_id < 7"), 200).count() == 7
