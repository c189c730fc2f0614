"""Queries that replay stored logs through streaming jobs in micro-batches, restarting halfway."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from evenhand.cluster import new_scratch_path
from evenhand.operators.joins import kept_for_joins
from evenhand.operators.scores import RECORD_KEY
from evenhand.plans.release import load_serving_models
from evenhand.queries.inputs import all_labels
from evenhand.sources.tables import read_table
from evenhand.streaming.impact import CompanyImpactMonitor
from evenhand.streaming.job import StreamJob
from evenhand.streaming.replay import replay
from evenhand.streaming.requests import RequestScorer, WeeklyParityMonitor
from evenhand.streaming.scores import FairnessMonitor, ScoreUpserter
from evenhand.streaming.uploads import UploadLoader


def _replay_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    job: Callable[[SparkSession, str], StreamJob],
) -> DataFrame:
    scratch_dir = new_scratch_path(spark, "stream")
    source_df = read_table(spark, data_dir, table)
    return replay(
        job(spark, f"{scratch_dir}/output"), source_df, f"{scratch_dir}/inbox"
    )


def stream_load_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest uploaded lines as a stream and count stored and quarantined lines per file."""
    return _replay_table(spark, data_dir, "csv_lines", UploadLoader)


def stream_company_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each company's monthly four-fifths rule result as applications arrive."""
    return _replay_table(spark, data_dir, "applications", CompanyImpactMonitor)


def score_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score requests as they arrive, writing each response exactly once."""
    job = partial(RequestScorer, served=load_serving_models(spark, data_dir))
    return _replay_table(spark, data_dir, "predict_requests", job)


def stream_weekly_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the serving models' weekly demographic parity between genders."""
    job = partial(WeeklyParityMonitor, served=load_serving_models(spark, data_dir))
    return _replay_table(spark, data_dir, "predict_requests", job)


def stream_latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest scores from a log with duplicates, corrections and late-arriving rows."""
    return _replay_table(spark, data_dir, "model_scores", ScoreUpserter).select(
        "dataset",
        "model",
        "record_id",
        "score_id",
        "scored_at",
        "probability",
        "prediction",
    )


def stream_fairness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each model's fairness metrics as new scores arrive and supersede earlier ones."""
    with kept_for_joins(all_labels(spark, data_dir), RECORD_KEY) as records:
        job = partial(FairnessMonitor, records=records)
        return _replay_table(spark, data_dir, "model_scores", job)
