"""Hadoop file system helpers for small files such as model metadata and commit markers."""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import Any

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def remove(spark: SparkSession, path: str) -> None:
    """Delete a path recursively. Callers must only pass paths they created in the current run."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a UTF-8 file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a JSON file, failing if it already exists."""
    write_text(spark, path, json.dumps(document))


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a JSON file written by :func:`write_json`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = fs.open(hadoop_path)
    try:
        # Decode in the JVM so Py4J transfers one string instead of one byte at a time.
        return json.loads(
            spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        )
    finally:
        stream.close()


def fingerprint(spark: SparkSession, paths: Sequence[str]) -> int:
    """Hash file metadata to detect added, deleted or rewritten files without reading them."""
    listing = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    return (
        listing.selectExpr("bit_xor(xxhash64(path, length, modificationTime))").first()[
            0
        ]
        or 0
    )
