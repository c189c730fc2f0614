"""Base class for streaming jobs with a file source, a checkpoint and a persisted result."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from evenhand.cluster import create_small_table

# Keep state on disk in RocksDB, and checkpoint only the changes from each micro-batch.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_conf_lock = threading.Lock()


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class StreamJob(ABC):
    """A job that streams Parquet files with a declared ``schema`` and keeps a result up to date.

    The checkpoint and the result are both stored under ``output``, so a job restarted with the
    same directory resumes where it stopped.
    """

    schema: str

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output

    @abstractmethod
    def writer(self, input_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def no_arrivals(self) -> DataFrame:
        """Return an empty input DataFrame, used to derive the schemas of the job's tables."""
        return create_small_table(self.spark, [], self.schema)

    def start(
        self, source_dir: str, files_per_batch: int = 1000, until_idle: bool = False
    ) -> StreamingQuery:
        """Stream from ``source_dir``. With ``until_idle``, process the available files and stop."""
        input_df = (
            self.spark.readStream.schema(self.schema)
            .options(maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True)
            .parquet(source_dir)
        )
        writer = self.writer(input_df).option(
            "checkpointLocation", f"{self.output}/checkpoint"
        )
        if until_idle:
            writer = writer.trigger(availableNow=True)
        with _conf_lock, _temporary_conf_defaults(self.spark, _STATE_STORE_CONF):
            return writer.start()
