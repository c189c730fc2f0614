"""Run a pipeline stage, commit its output atomically, and read that output."""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from evenhand.sources import files
from evenhand.sources.csv_files import read_report
from evenhand.sources.versions import VersionedFolder


@dataclass(frozen=True)
class StageOutput:
    """The committed output of a single stage run."""

    spark: SparkSession
    number: int
    path: str

    def table(self, name: str) -> DataFrame:
        """Read a Parquet table from this output."""
        return self.spark.read.parquet(f"{self.path}/{name}")

    def report(self, name: str) -> DataFrame:
        """Read a CSV report from this output."""
        return read_report(self.spark, f"{self.path}/{name}")

    def document(self, name: str) -> Any:
        """Read a JSON file from this output."""
        return files.read_json(self.spark, f"{self.path}/{name}")


def get_latest_output(spark: SparkSession, output_dir: str) -> StageOutput:
    """Return the latest committed output under ``output_dir``."""
    latest = VersionedFolder(spark, output_dir).latest()
    if latest is None:
        raise FileNotFoundError(
            f"Nothing finished at {output_dir}; run the job that writes it."
        )
    return StageOutput(spark, latest.number, latest.path)


def run_stage(
    spark: SparkSession,
    output_dir: str,
    write_output: Callable[[str], None],
    upstream: StageOutput | None = None,
    rerun: bool = True,
    settings: str | None = None,
) -> StageOutput:
    """Call ``write_output`` on a new version directory, which then replaces the previous output.

    Unless ``rerun`` is set, committed output is reused if it was built from the same ``upstream``
    version with the same ``settings``. The settings are saved with the output as ``settings.txt``.
    """
    versions = VersionedFolder(spark, output_dir)
    lineage_label = f"from{upstream.number}" if upstream else "source"
    if settings:
        lineage_label += "-" + hashlib.sha256(settings.encode()).hexdigest()[:16]
    version = versions.latest()
    if rerun or version is None or version.label != lineage_label:
        with versions.write(lineage_label) as version:
            write_output(version.path)
            if settings:
                files.write_text(spark, f"{version.path}/settings.txt", settings)
    return StageOutput(spark, version.number, version.path)
