"""Maintain streaming selection counts by gender for each group and period."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from evenhand.datasets import APPLICATIONS
from evenhand.functions.utc import month_start
from evenhand.operators.impact import compute_pair_counts, with_pair_impact
from evenhand.operators.prepare import prepare
from evenhand.streaming.job import StreamJob
from evenhand.streaming.tables import KeyedTable


class CountMonitor(StreamJob):
    """A streaming aggregation by ``keys`` that upserts changed rows after each micro-batch.

    No watermark is set because late records must always be counted. The state holds one row of
    counts per report row.
    """

    keys: tuple[str, ...]

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        schema = self.report(self.no_arrivals()).schema
        self._table = KeyedTable(spark, f"{output}/report", schema, self.keys)

    @abstractmethod
    def report(self, input_df: DataFrame) -> DataFrame:
        """Return the aggregation to maintain."""

    def writer(self, input_df: DataFrame) -> DataStreamWriter:
        stream_writer = self.report(input_df).writeStream.outputMode("update")
        return stream_writer.foreachBatch(self._store)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._table.holds(batch_id):
            # A replayed batch must still be consumed so that Spark commits its state.
            batch_df.write.format("noop").mode("append").save()
        else:
            self._table.append(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._table.read()


class CompanyImpactMonitor(CountMonitor):
    """Track monthly selection counts and the four-fifths rule per company from raw applications."""

    schema = ", ".join(
        [
            *(f"{field.name} {field.dtype}" for field in APPLICATIONS.fields),
            "applied_at timestamp",
        ]
    )
    keys = ("company", "month_start")

    def report(self, input_df: DataFrame) -> DataFrame:
        applications = input_df.dropna(subset=["applied_at"])
        applications = applications.withColumn(
            "month_start", month_start(col("applied_at"))
        )
        counts = compute_pair_counts(
            prepare(applications, APPLICATIONS, keep=self.keys), self.keys
        )
        return with_pair_impact(counts).drop("rate_gap")
