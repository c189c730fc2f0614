"""Load a directory of CSV files with differing schemas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from evenhand.datasets import Field
from evenhand.plans.stage import StageOutput, run_stage
from evenhand.sources.uploads import validate_lines, read_lines


def load_csv_folder(
    spark: SparkSession, input_path: str, fields: Sequence[Field], output_path: str
) -> StageOutput:
    """Map each file's columns to the required ``fields`` by header name and write its records.

    Valid lines go to the ``records`` table. Malformed lines, and all lines from files missing a
    field, go to ``quarantine`` with their ``problem``, the ``missing_column`` and the partially
    parsed ``record``. Invalid files do not fail the job.
    """

    def write_tables(stage_dir: str) -> None:
        validated_df = validate_lines(
            read_lines(spark, input_path), fields, by_header=True
        )
        valid_df = validated_df.filter("record IS NOT NULL AND problem IS NULL")
        valid_df.select("record.*").write.parquet(f"{stage_dir}/records")
        validated_df.filter("problem IS NOT NULL").write.parquet(
            f"{stage_dir}/quarantine"
        )

    return run_stage(spark, output_path, write_tables)
