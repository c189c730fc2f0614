"""Cluster utilities for session setup, checkpointing, parallelism and concurrent jobs."""

from __future__ import annotations

import atexit
import sys
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

_CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SMALL_TABLE_BYTES = 64 << 20
_checkpoint_dir_lock = threading.Lock()


def session_builder(app_name: str = "evenhand") -> SparkSession.Builder:
    """Return a session builder with recommended settings. The jobs do not require them."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder for its lifetime.
    """
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        checkpoint_dir = (
            spark.conf.get(_CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        )
        if checkpoint_dir is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {_CHECKPOINT_SETTING} to a folder that executors share."
                )
            temp_dir = tempfile.TemporaryDirectory(
                prefix="evenhand-", ignore_cleanup_errors=True
            )
            atexit.register(temp_dir.cleanup)
            checkpoint_dir = temp_dir.name
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so executor loss cannot change its contents."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def create_small_table(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame (e.g. model terms) via Arrow so scans need no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks to use for CPU-bound work, regardless of data size."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def get_parallelism_for_rows(
    spark: SparkSession, n_rows: int, rows_per_task: int
) -> int:
    """Return a task count based on the row count, capped at :func:`get_parallelism`."""
    return min(n_rows // rows_per_task + 1, get_parallelism(spark))


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small table across all cores for expensive per-row work; skip large tables.

    A small Parquet file often has a single row group, which would be processed by a single task.
    """
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    if size_bytes > _SMALL_TABLE_BYTES:
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a few independent Spark jobs, one thread per item, and return results in input order."""
    items = list(items)
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def register_module_by_value(module_name: str) -> None:
    """Pickle a module by value so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
