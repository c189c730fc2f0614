"""Streaming ingestion of CSV uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import DataStreamWriter

from evenhand.cluster import run_concurrently
from evenhand.datasets import DATASETS
from evenhand.operators.columns import union_by_name
from evenhand.operators.prepare import prepare
from evenhand.sources.tables import UPLOAD_LINES_SCHEMA
from evenhand.sources.uploads import get_malformed_lines, parse_records
from evenhand.streaming.job import StreamJob
from evenhand.streaming.tables import BatchTable

QUARANTINE = "quarantine"


def _route_lines(lines: DataFrame) -> dict[str, DataFrame]:
    outputs = {
        QUARANTINE: union_by_name(
            get_malformed_lines(lines, dataset) for dataset in DATASETS
        )
    }
    lineage_cols = ["file_id", "line_no"]
    for dataset in DATASETS:
        outputs[dataset.name] = prepare(
            parse_records(lines, dataset, lineage_cols), dataset, lineage_cols
        )
    return outputs


class UploadLoader(StreamJob):
    """Appends prepared records to per-dataset tables and malformed lines to a quarantine table.

    ``tables`` is keyed by dataset name, with an additional ``quarantine`` entry.
    """

    schema = UPLOAD_LINES_SCHEMA

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.tables = {
            name: BatchTable(spark, f"{output}/{name}", df.schema)
            for name, df in _route_lines(self.no_arrivals()).items()
        }

    def load(self, lines: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of lines to the dataset and quarantine tables."""
        outputs = _route_lines(lines)
        run_concurrently(
            self.spark,
            lambda name: self.tables[name].append(outputs[name], batch_id),
            outputs,
        )

    def writer(self, input_df: DataFrame) -> DataStreamWriter:
        return input_df.writeStream.foreachBatch(self.load)

    def result(self) -> DataFrame:
        """Count the stored records, quarantined lines and selected applicants for each file."""
        stored = union_by_name(table.read() for table in self.tables.values())
        return stored.groupBy("dataset", "file_id").agg(
            count_if(col("problem").isNull()).alias("n_records"),
            count("problem").alias("n_malformed"),
            count_if(col("outcome") == 1).alias("n_selected"),
        )
