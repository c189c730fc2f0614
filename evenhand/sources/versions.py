"""Versioned outputs with atomic commits.

Each attempt writes to its own directory and is committed by an empty marker file. Readers resolve
versions from the markers, so they never see partial output, and a rerun supersedes the previous
version without deleting files that may still be in use.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

from evenhand.sources import files


class Version(NamedTuple):
    """A committed output directory with its writer-assigned version number and label."""

    number: int
    label: str
    path: str


class VersionedFolder:
    """A versioned output that supports one writer at a time and any number of readers."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._own_markers: dict[int, str] = {}
        self._own_folders: list[str] = []

    def versions(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        committed = []
        for name in files.list_names(self._spark, f"{self._path}/_committed"):
            number, _attempt, label = name.split("-", 2)
            committed.append(Version(int(number), label, f"{self._path}/{name}"))
        return sorted(committed)

    def latest(self) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        return max(self.versions(), default=None)

    @contextmanager
    def write(
        self, label: str = "full", number: int | None = None
    ) -> Iterator[Version]:
        """Yield a new version to write to, and commit it if the block exits without an error."""
        if number is None:
            latest = self.latest()
            number = latest.number + 1 if latest else 1
        name = f"{number:08d}-{uuid.uuid4().hex[:12]}-{label}"
        yield Version(number, label, f"{self._path}/{name}")
        files.write_text(self._spark, f"{self._path}/_committed/{name}", "")
        self._own_markers[number] = name
        self._own_folders.append(name)

    def expire(self, min_version: int, retained_dirs: Collection[str]) -> None:
        """Expire versions below ``min_version``, deleting their data unless in ``retained_dirs``.

        Only versions written by this instance are removed. Versions from earlier runs are kept.
        """
        for number in [number for number in self._own_markers if number < min_version]:
            files.remove(
                self._spark, f"{self._path}/_committed/{self._own_markers.pop(number)}"
            )
        for name in set(self._own_folders).difference(
            retained_dirs, self._own_markers.values()
        ):
            files.remove(self._spark, f"{self._path}/{name}")
            self._own_folders.remove(name)
