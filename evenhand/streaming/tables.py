"""Parquet tables with exactly-once writes from ``foreachBatch``.

Each micro-batch commits one directory under its batch ID, containing its rows and a manifest of
the segments in that version of the table. Writes are idempotent: if Spark replays a committed
batch after a restart, the write is a no-op.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from evenhand.cluster import create_small_table
from evenhand.operators.joins import join_null_safe
from evenhand.operators.scores import get_latest_rows
from evenhand.sources import files
from evenhand.sources.versions import Version, VersionedFolder

_BATCH, _PARTITION = "_batch", "partition"
# Readers must finish within this many batches, after which their files may be deleted.
_RETAINED_BATCHES = 8

# Maps each partition to its segments, oldest first, as (directory, number of batches merged).
PartitionSegments = dict[str, list[tuple[str, int]]]


class BatchTable:
    """A table that micro-batches append to or overwrite.

    Uses size-tiered compaction: once a partition has ``fan_in`` segments of the same size, they are
    merged. Write amplification and directory count therefore grow logarithmically with the number
    of batches, and unaffected partitions are never rewritten. Directories written by this instance
    are deleted once superseded.

    Args:
        partition: A non-null, low-cardinality integer expression to partition rows by.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition: Column | None = None,
        fan_in: int = 8,
    ):
        self._spark = spark
        self._path = path
        self._fan_in = max(fan_in, 2)
        self._folder = VersionedFolder(spark, path)
        self._empty = create_small_table(spark, [], schema)
        self._partition = lit(0) if partition is None else partition
        self._listings: dict[Version, PartitionSegments] = {}

    def holds(self, batch_id: int) -> bool:
        """Return whether the batch has already been committed."""
        latest = self._folder.latest()
        return latest is not None and latest.number >= batch_id

    def _listing(self, version: Version) -> PartitionSegments:
        if version not in self._listings:
            self._listings[version] = files.read_json(
                self._spark, f"{version.path}/pieces.json"
            )
        return self._listings[version]

    def _pieces(self, before: int | None) -> PartitionSegments:
        versions = [
            v for v in self._folder.versions() if before is None or v.number < before
        ]
        return dict(self._listing(versions[-1])) if versions else {}

    def _stamped(self, df: DataFrame, batch_id: int) -> DataFrame:
        return df.select(
            *self._empty.columns, lit(batch_id).cast("bigint").alias(_BATCH)
        )

    def _scan(self, partitions: Iterable[list[tuple[str, int]]]) -> DataFrame:
        empty = self._stamped(self._empty, 0)
        paths = [
            f"{self._path}/{folder}"
            for segments in partitions
            for folder, _ in segments
        ]
        return self._spark.read.schema(empty.schema).parquet(*paths) if paths else empty

    def _merge(self, df: DataFrame) -> DataFrame:
        return df

    def _write(self, df: DataFrame, path: str) -> dict[str, str]:
        """Write partitioned Parquet and return the relative path of each non-empty partition."""
        df.withColumn(_PARTITION, self._partition).write.partitionBy(
            _PARTITION
        ).parquet(path)
        names = [name for name in files.list_names(self._spark, path) if "=" in name]
        return {name: f"{path.removeprefix(f'{self._path}/')}/{name}" for name in names}

    def _n_due(self, segments: list[tuple[str, int]]) -> int:
        """Return how many of the newest segments to compact, or 1 if none need compacting.

        Each trailing zero of the batch count in base ``fan_in`` adds one tier to the compaction.
        """
        n_segments = 1
        n_batches = sum(size for _, size in segments)
        while n_batches % self._fan_in == 0:
            n_segments = n_segments + self._fan_in - 1
            n_batches = n_batches // self._fan_in
        return n_segments

    def _commit(
        self, df: DataFrame, batch_id: int, manifest: PartitionSegments
    ) -> None:
        if self.holds(batch_id):
            return
        with self._folder.write(number=batch_id) as version:
            to_compact = {}
            added = self._write(self._stamped(df, batch_id), f"{version.path}/added")
            for name, folder in added.items():
                manifest[name] = [*manifest.get(name, []), (folder, 1)]
                if (n_segments := self._n_due(manifest[name])) > 1:
                    manifest[name], to_compact[name] = (
                        manifest[name][:-n_segments],
                        manifest[name][-n_segments:],
                    )
            if to_compact:
                merged = self._merge(self._scan(to_compact.values()))
                for name, folder in self._write(
                    merged, f"{version.path}/merged"
                ).items():
                    manifest[name].append(
                        (folder, sum(size for _, size in to_compact[name]))
                    )
            files.write_json(self._spark, f"{version.path}/pieces.json", manifest)
        self._listings[version] = manifest
        self._expire()

    def _expire(self) -> None:
        retained = self._folder.versions()[-_RETAINED_BATCHES:]
        self._listings = {version: self._listing(version) for version in retained}
        partitions = (
            segments
            for manifest in self._listings.values()
            for segments in manifest.values()
        )
        referenced = {
            folder.partition("/")[0]
            for segments in partitions
            for folder, _ in segments
        }
        self._folder.expire(retained[0].number, referenced)

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch's rows to the table."""
        self._commit(df, batch_id, self._pieces(batch_id))

    def replace(self, df: DataFrame, batch_id: int) -> None:
        """Overwrite the table with a batch's rows."""
        self._commit(df, batch_id, {})

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the one preceding batch ``before``.

        Only the snapshots of the last few batches are retained.
        """
        return self._merge(self._scan(self._pieces(before).values())).drop(_BATCH)


class KeyedTable(BatchTable):
    """A table with one row per key, where appending a batch performs an upsert.

    Reads and compactions keep the latest row for each key: the one with the greatest ``recency``
    or, by default, the last one written. ``partition`` must depend only on the key columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        recency: Sequence[str] = (_BATCH,),
        partition: Column | None = None,
        fan_in: int = 8,
    ):
        super().__init__(spark, path, schema, partition, fan_in)
        self._keys = keys
        self._recency = recency

    def _merge(self, df: DataFrame) -> DataFrame:
        return get_latest_rows(df, self._keys, self._recency)

    def look_up(
        self,
        lookup_df: DataFrame,
        before: int | None = None,
        touched: Iterable[int] | None = None,
    ) -> DataFrame:
        """Return the rows matching the keys in ``lookup_df``, scanning only their partitions.

        If the partition IDs are already known, pass them as ``touched`` to avoid an extra pass
        over the keys.
        """
        keys = lookup_df.select(*self._keys)
        manifest = self._pieces(before)
        if touched is None:
            partition_rows = (
                keys.select(self._partition).distinct().collect() if manifest else []
            )
            touched = [partition for [partition] in partition_rows]
        stored = self._scan(
            manifest.get(f"{_PARTITION}={partition}", []) for partition in touched
        )
        return self._merge(join_null_safe(stored, keys, self._keys, "left_semi")).drop(
            _BATCH
        )
