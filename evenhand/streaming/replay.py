"""Backfill a streaming job's result by replaying a stored log."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, lit, pmod

from evenhand.defaults import SEED
from evenhand.functions.draws import seeded_hash
from evenhand.streaming.job import StreamJob


def replay(
    job: StreamJob,
    log_df: DataFrame,
    source_dir: str,
    n_runs: int = 2,
    batches_per_run: int = 2,
) -> DataFrame:
    """Replay every row of a Parquet table unchanged through a job and return the job's result.

    Rows are assigned to batches pseudorandomly by a seeded hash. The job stops after each run
    and restarts from its checkpoint for the next.
    """
    row_hash = seeded_hash(
        SEED, "delivery", "_metadata.file_name", "_metadata.row_index"
    )
    batched_df = log_df.withColumn(
        "delivery", pmod(row_hash, lit(n_runs * batches_per_run))
    )
    for run_index in range(n_runs):
        run_dir = f"{source_dir}/sitting-{run_index}"
        run_df = batched_df.filter(
            floor(col("delivery") / batches_per_run) == run_index
        )
        run_df.write.partitionBy("delivery").parquet(run_dir)
        n_files = len(
            job.spark.read.schema(log_df.schema).parquet(run_dir).inputFiles()
        )
        files_per_batch = max(math.ceil(n_files / batches_per_run), 1)
        job.start(source_dir, files_per_batch, until_idle=True).awaitTermination()
    return job.result()
