"""Running totals over groups of any size.

A window over a whole group runs in a single task. To avoid that, rows are range-partitioned into
buckets of similar size. Each bucket is summed independently, and only the subtotals are combined.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, spark_partition_id

from evenhand.cluster import materialize, get_parallelism

RANGE_BUCKET_COL = "_slice"


def sum_preceding(
    count_col: str, by: Sequence[str], order_by: Sequence[str | Column]
) -> Column:
    """Sum ``count_col`` over the preceding rows of a group. Use only for groups of bounded size."""
    window = (
        Window.partitionBy(*by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(count_col).over(window), lit(0))


def compute_range_boundaries(df: DataFrame, column: str) -> list[float]:
    """Scan a numeric column for approximate quantiles that split it into one bucket per task."""
    n = get_parallelism(df.sparkSession)
    return df.approxQuantile(
        column, [i / n for i in range(1, n)], relativeError=1 / (8 * n)
    )


def with_range_buckets(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    edges: Sequence[float] | None = None,
) -> DataFrame:
    """Assign bucket IDs to contiguous ranges of the sorted rows, using data-dependent boundaries.

    Boundaries can differ between evaluations, so materialize the result before reading it twice.

    Finding the boundaries costs an extra pass and a shuffle. To skip both, pass ``edges`` from
    :func:`compute_range_boundaries` on the first ``order_by`` column of an upstream table.
    """
    if edges is None:
        return df.repartitionByRange(*by, *order_by).withColumn(
            RANGE_BUCKET_COL, spark_partition_id()
        )
    # Bucketizer needs at least one finite edge.
    splits = sorted({-math.inf, 0.0, *edges, math.inf})
    bucketizer = Bucketizer(
        splits=splits,
        inputCol=order_by[0],
        outputCol=RANGE_BUCKET_COL,
        handleInvalid="keep",
    )
    return bucketizer.transform(df).withColumn(
        RANGE_BUCKET_COL, col(RANGE_BUCKET_COL).cast("int")
    )


def one_task_per_slice(sliced: DataFrame) -> DataFrame:
    """Repartition by bucket ID for per-bucket windows, avoiding skew from hash collisions."""
    return sliced.repartitionById(
        get_parallelism(sliced.sparkSession), RANGE_BUCKET_COL
    )


def with_running_totals(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """For each count ``c``, add the group total ``c_total`` and preceding-row sum ``c_before``.

    ``order_by`` must be unique within a group, so aggregate ties first.
    """
    bucketed_df = materialize(with_range_buckets(df, by, order_by))
    subtotals_df = bucketed_df.groupBy(*by, RANGE_BUCKET_COL).agg(
        *[F.sum(c).alias(c) for c in count_cols]
    )
    # Prepend an offset row with the sum of earlier buckets to each bucket, which avoids a join.
    offsets_df = subtotals_df.select(
        *by,
        RANGE_BUCKET_COL,
        lit(True).alias("_opens"),
        *[sum_preceding(c, by, [RANGE_BUCKET_COL]).alias(c) for c in count_cols],
        *[
            F.sum(c).over(Window.partitionBy(*by)).alias(f"{c}_total")
            for c in count_cols
        ],
    )
    window_args = ([*by, RANGE_BUCKET_COL], [desc("_opens"), *order_by])
    totals = {}
    for count_col in count_cols:
        totals[f"{count_col}_before"] = sum_preceding(count_col, *window_args)
        totals[f"{count_col}_total"] = sum_preceding(f"{count_col}_total", *window_args)
    return (
        bucketed_df.withColumn("_opens", lit(False))
        .unionByName(offsets_df, allowMissingColumns=True)
        .transform(one_task_per_slice)
        .withColumns(totals)
        .filter(~col("_opens"))
        .drop("_opens", RANGE_BUCKET_COL)
    )
