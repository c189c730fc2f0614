"""Read input tables from a data directory, where each is stored as ``<name>.parquet``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from evenhand.cluster import spread
from evenhand.datasets import Dataset
from evenhand.operators.prepare import prepare

# Explicit schemas for the log tables, since streaming reads cannot infer them.
UPLOAD_LINES_SCHEMA = "file_id bigint, line_no bigint, dataset string, uploaded_at timestamp, line_text string"
REQUESTS_SCHEMA = "request_id bigint, sent_at timestamp, caller string, body string"
SCORES_SCHEMA = (
    "score_id bigint, dataset string, model string, record_id bigint, probability double, "
    "scored_at timestamp"
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw Parquet table by name."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_upload_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the uploaded CSV lines, partitioned for parsing."""
    return spread(read_table(spark, data_dir, "csv_lines"))


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the prediction request log, partitioned for parsing."""
    return spread(read_table(spark, data_dir, "predict_requests"))


def read_records(
    spark: SparkSession, data_dir: str, dataset: Dataset, keep: Sequence[str] = ()
) -> DataFrame:
    """Read and prepare a dataset's records, passing through the raw columns in ``keep``."""
    return prepare(
        read_table(spark, data_dir, dataset.table), dataset, ["record_id", *keep]
    )
