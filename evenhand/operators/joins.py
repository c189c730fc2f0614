"""Skew-tolerant joins between rows and their group summaries."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from evenhand.cluster import materialize, get_parallelism

BROADCAST_LIMIT_CONF_KEY = "spark.evenhand.broadcastLimitBytes"
_DEFAULT_BROADCAST_LIMIT = 32 << 20
_SPLITS_PER_TASK = 4


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join, keeping the join keys from the left side."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


@contextmanager
def kept_for_joins(side: DataFrame, keys: Sequence[str]) -> Iterator[DataFrame]:
    """Repartition, sort and persist a DataFrame once for reuse in several joins on ``keys``.

    The data stays on executor disks until the context exits; lost partitions are recomputed.
    """
    cached_df = (
        side.repartition(*keys)
        .sortWithinPartitions(*keys)
        .persist(StorageLevel.DISK_ONLY)
    )
    try:
        # Force a sort-merge join, since the compressed size could wrongly trigger a broadcast.
        yield cached_df.hint("merge")
    finally:
        cached_df.unpersist()


def _estimate_size_bytes() -> Column:
    return coalesce(F.sum(octet_length(to_json(struct("*")))), lit(0))


def _get_broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_LIMIT_CONF_KEY, str(_DEFAULT_BROADCAST_LIMIT)))


def broadcast_if_small(side: DataFrame) -> DataFrame:
    """Materialize a join input; hint broadcast if it fits the size limit, otherwise sort-merge."""
    side = materialize(side)
    is_small = side.agg(_estimate_size_bytes()).first()[0] <= _get_broadcast_limit(
        side.sparkSession
    )
    return broadcast(side) if is_small else side.hint("merge")


def join_group_summary(
    df: DataFrame,
    summary_df: DataFrame,
    keys: Sequence[str],
    size_col: str,
    salt_cols: Sequence[str],
) -> DataFrame:
    """Join each row to its group's summary, dropping rows whose group has no summary.

    The summary's size is estimated first. A small summary is broadcast to avoid shuffling ``df``.
    Otherwise, keys too large for one task are salted and their summaries replicated per salt.

    Args:
        keys: The join keys that identify a group; null keys match each other.
        size_col: The column of ``summary_df`` that holds the group's row count.
        salt_cols: Columns of ``df`` hashed into the salt; they should vary within a group.
    """
    spark = df.sparkSession
    summary_df = materialize(summary_df)
    n_bytes, n_rows = summary_df.agg(_estimate_size_bytes(), F.sum(size_col)).first()
    if n_bytes <= _get_broadcast_limit(spark):
        return join_null_safe(df, broadcast(summary_df), keys)

    # Fewer than ``max_salts`` keys can need more than one salt, which bounds the broadcast size.
    max_salts = _SPLITS_PER_TASK * get_parallelism(spark)
    n_salts = greatest(ceil(col(size_col) / n_rows * max_salts), lit(1))
    hot_keys_df = (
        summary_df.filter(n_salts > 1)
        .select(*keys, n_salts.alias("_pieces"))
        .distinct()
    )
    salted_df = join_null_safe(df, broadcast(hot_keys_df), keys, "left").withColumn(
        "_piece", pmod(xxhash64(*salt_cols), coalesce("_pieces", lit(1)))
    )
    replicated_df = summary_df.withColumn(
        "_piece", explode(sequence(lit(0), n_salts - 1))
    )
    joined_df = join_null_safe(
        salted_df, replicated_df.hint("merge"), [*keys, "_piece"]
    )
    return joined_df.drop("_pieces", "_piece")
