"""Score streaming prediction requests and monitor the responses for demographic parity."""

from __future__ import annotations

from collections.abc import Mapping

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, pandas_udf
from pyspark.sql.streaming import DataStreamWriter

from evenhand.functions.utc import week_start
from evenhand.models.base import Model
from evenhand.operators.impact import PAIR_COUNTS, compute_pair_counts, with_pair_impact
from evenhand.operators.requests import (
    RESPONSE_COLUMNS,
    predict_requests,
    parse_requests,
)
from evenhand.sources.tables import REQUESTS_SCHEMA
from evenhand.streaming.impact import CountMonitor
from evenhand.streaming.job import StreamJob


def deduplicate_requests(
    requests: DataFrame, forget_after: str | None = None
) -> DataFrame:
    """Deduplicate a stream of requests by ``request_id``.

    By default, request IDs stay in the state store indefinitely, since a duplicate may arrive at
    any time. If duplicates are known to arrive within an interval such as '7 days', set
    ``forget_after`` to bound the state. The watermark uses arrival time, so late requests are
    never dropped.
    """

    @pandas_udf("boolean")
    def is_first_in_batch(ids: pd.Series) -> pd.Series:
        return ~ids.duplicated()

    # Streaming deduplication has no map-side step, so drop duplicates within each Arrow batch
    # first to reduce the shuffle.
    prefiltered = requests.where(is_first_in_batch.asNondeterministic()("request_id"))
    if forget_after is None or not requests.isStreaming:
        return prefiltered.dropDuplicates(["request_id"])
    return (
        prefiltered.withColumn("_arrived_at", current_timestamp())
        .withWatermark("_arrived_at", forget_after)
        .dropDuplicatesWithinWatermark(["request_id"])
        .drop("_arrived_at")
    )


class RequestScorer(StreamJob):
    """Scores each request and appends its response exactly once to the ``responses`` Parquet table.

    ``served`` maps each route to its model, which is loaded before the stream starts.
    """

    schema = REQUESTS_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        served: Mapping[str, Model],
        forget_after: str | None = None,
    ):
        super().__init__(spark, output)
        self._served = served
        self._forget_after = forget_after

    def _responses(self, input_df: DataFrame) -> DataFrame:
        parsed = parse_requests(deduplicate_requests(input_df, self._forget_after))
        responses = predict_requests(parsed, self._served)
        return responses.select("request_id", "record_no", "sent_at", *RESPONSE_COLUMNS)

    def writer(self, input_df: DataFrame) -> DataStreamWriter:
        sink = self._responses(input_df).writeStream.format("parquet")
        return sink.option("path", f"{self.output}/responses")

    def result(self) -> DataFrame:
        schema = self._responses(self.no_arrivals()).schema
        return self.spark.read.schema(schema).parquet(f"{self.output}/responses")


class WeeklyParityMonitor(CountMonitor):
    """Tracks the served models' selection rates by gender for each route and week."""

    schema = REQUESTS_SCHEMA
    keys = ("route", "week_start")

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        served: Mapping[str, Model],
        forget_after: str | None = None,
    ):
        self._served = served
        self._forget_after = forget_after
        super().__init__(spark, output)

    def report(self, input_df: DataFrame) -> DataFrame:
        parsed = parse_requests(deduplicate_requests(input_df, self._forget_after))
        decisions = predict_requests(parsed, self._served).select(
            "route",
            week_start(col("sent_at")).alias("week_start"),
            "gender",
            col("prediction").cast("int").alias("outcome"),
        )
        return with_pair_impact(compute_pair_counts(decisions, self.keys)).select(
            *self.keys,
            *PAIR_COUNTS,
            col("rate_gap").alias("demographic_parity"),
            col("disparate_impact").alias("disparate_impact_ratio"),
        )
