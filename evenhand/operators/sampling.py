"""Seeded splits and samples that do not depend on row order or file layout."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    lit,
    min_by,
    row_number,
    sequence,
    shiftright,
    struct,
    when,
)

from evenhand.defaults import SEED, TRAIN_FRACTION
from evenhand.functions.draws import seeded_hash, seeded_uniform
from evenhand.operators.joins import join_group_summary
from evenhand.operators.ordering import sum_preceding

_BUCKET_BITS = 16


def _split_label(is_train: Column) -> Column:
    return when(is_train, "train").otherwise("test")


def stratified_split(
    df: DataFrame,
    strata: Sequence[str] = ("outcome",),
    key: str = "record_id",
    train_share: float = TRAIN_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``class_size`` and a stratified train/test ``split``.

    In each stratum, exactly ``floor(train_share * n)`` rows with the lowest seeded hashes go to
    the training set. A histogram of the hashes locates the bucket containing the first test row,
    so only that bucket (1/65,536 of the stratum) is sorted. All other rows are just compared with
    that cutoff row.
    """
    if not 0 <= train_share < 1:
        raise ValueError(
            f"train_share must be at least 0 and below 1, not {train_share}."
        )
    row_hash = seeded_hash(seed, "split", key)
    hashed_df = df.withColumns(
        {"_draw": row_hash, "_bucket": shiftright(row_hash, 64 - _BUCKET_BITS)}
    )
    sort_key = struct("_draw", key)

    n_train = floor(col("class_size").cast("double") * train_share)
    cutoff_buckets_df = (
        hashed_df.groupBy(*strata, "_bucket")
        .agg(count("*").alias("_n"))
        .withColumn("class_size", F.sum("_n").over(Window.partitionBy(*strata)))
        .withColumn("_place", n_train - sum_preceding("_n", strata, ["_bucket"]) + 1)
        .filter(col("_place").between(1, col("_n")))
    )
    sort_keys_df = hashed_df.select(*strata, "_bucket", sort_key.alias("_first_test"))
    rank_in_bucket = row_number().over(
        Window.partitionBy(*strata).orderBy("_first_test")
    )
    cutoffs_df = (
        join_group_summary(
            sort_keys_df, cutoff_buckets_df, [*strata, "_bucket"], "_n", ["_first_test"]
        )
        .withColumn("_is_cutoff", rank_in_bucket == col("_place"))
        .filter("_is_cutoff")
        .select(*strata, "class_size", "_first_test")
    )
    return join_group_summary(
        hashed_df, cutoffs_df, strata, "class_size", [key]
    ).select(
        *df.columns,
        "class_size",
        _split_label(sort_key < col("_first_test")).alias("split"),
    )


def stable_split(
    df: DataFrame,
    unit: str,
    key: str = "record_id",
    train_share: float = TRAIN_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add a ``split`` that is the same for all rows of a ``unit`` and stable as rows are added.

    Split sizes are approximate. Rows with a null unit are assigned individually by ``key``.
    """
    random_value = when(
        col(unit).isNull(), seeded_uniform(seed, "lone-record", key)
    ).otherwise(seeded_uniform(seed, "unit", unit))
    return df.withColumn("split", _split_label(random_value < train_share))


def sample_rows(
    df: DataFrame, size: int, samples: int = 1, key: str = "record_id", seed: int = SEED
) -> DataFrame:
    """Draw independent uniform samples without replacement, numbered from 1 in ``sample_no``.

    Each contains the ``size`` rows with the lowest random values, or all rows if there are fewer.
    """
    # Rank only rows below this threshold. The probability that fewer than ``size`` rows pass the
    # filter is below 1e-20.
    threshold = (size + 10 * math.sqrt(size) + 100) / max(df.count(), 1)
    rank = row_number().over(Window.partitionBy("sample_no").orderBy("_draw", key))
    return (
        df.withColumn("sample_no", explode(sequence(lit(1), lit(samples))))
        .withColumn("_draw", seeded_uniform(seed, "sample", "sample_no", key))
        .filter(col("_draw") < threshold)
        .withColumn("_rank", rank)
        .filter(col("_rank") <= size)
        .drop("_draw", "_rank")
    )


def get_first_rows(
    df: DataFrame, by: Sequence[str], key: str = "record_id"
) -> DataFrame:
    """Return the row with the lowest key in each group."""
    payload = struct(*[name for name in df.columns if name not in by])
    return (
        df.groupBy(*by)
        .agg(min_by(payload, key).alias("_first"))
        .select(*by, "_first.*")
    )
