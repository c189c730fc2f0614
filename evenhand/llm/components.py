"""Connected components over an edge list."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from evenhand.cluster import materialize
from evenhand.operators.joins import join_group_summary

LINKS_SCHEMA = "node long, parent long"
LINKS_PER_TASK = 500_000


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge new links into existing labels and return each node's smallest reachable index."""
    labels = labels.copy()
    while True:
        left, right = labels[left], labels[right]
        needs_merge = left != right
        if not needs_merge.any():
            return labels
        left = left[needs_merge]
        right = right[needs_merge]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels = grandparents


def _build_star_links(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    endpoints = [
        batch.column(name).to_numpy()
        for name in ("node", "parent")
        for batch in batches
    ]
    nodes, node_indices = np.unique(np.concatenate(endpoints), return_inverse=True)
    parents = nodes[merge_labels(np.arange(len(nodes)), *np.split(node_indices, 2))]
    return pa.record_batch(
        {"node": nodes[nodes != parents], "parent": parents[nodes != parents]}
    )


def _contract_links(links: DataFrame, buffer_size: int) -> DataFrame:
    """Contract each partition into equivalent star graphs, about ``buffer_size`` links at once."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered = [], 0
        for batch in batches:
            buffer.append(batch)
            n_buffered += batch.num_rows
            if n_buffered > buffer_size:
                yield _build_star_links(buffer)
                buffer, n_buffered = [], 0
        if buffer:
            yield _build_star_links(buffer)

    return links.mapInArrow(contract_partition, LINKS_SCHEMA)


def _jump_pointers(links: DataFrame) -> DataFrame:
    """Repoint each link to its parent's smallest parent and flag changed links as ``moved``."""
    parent_side_df = links.select(
        "parent", lit(1).alias("children"), col("parent").alias("above")
    )
    child_side_df = links.select(col("node").alias("parent"), lit(0), col("parent"))
    parents_df = (
        parent_side_df.union(child_side_df)
        .groupBy("parent")
        .agg(F.sum("children").alias("children"), F.min("above").alias("above"))
        .filter("children > 0")
    )
    return join_group_summary(
        links, parents_df, ["parent"], "children", ["node"]
    ).select(
        "node",
        col("above").alias("parent"),
        (col("above") != col("parent")).alias("moved"),
    )


def connected_components(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return one ``(node, parent)`` link per node, pointing to its component's smallest node.

    The smallest node itself has no row. Input links are undirected and may contain duplicates.

    Iterations alternate between partition-local contraction and pointer jumping, as in the
    small-star and large-star algorithm of Kiveris et al. (2014), so even chains converge quickly.
    Each task buffers at most about ``links_per_task`` links. Once the graph fits within that limit,
    a single task finishes it.
    """
    links = materialize(links.select("node", "parent"))
    while (n_links := links.count()) > links_per_task:
        contracted_df = _contract_links(links, links_per_task).repartition(
            n_links // links_per_task + 1, "node"
        )
        updated_df = materialize(
            _jump_pointers(
                materialize(_contract_links(contracted_df, links_per_task).distinct())
            )
        )
        links = updated_df.drop("moved")
        convergence_df = updated_df.groupBy("node").agg(
            expr("count(*) > 1 OR any(moved) AS unsettled")
        )
        if convergence_df.filter("unsettled").isEmpty():
            return links
    return materialize(_contract_links(links.coalesce(1), links_per_task))


def with_component(df: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    """Add ``component_id`` by joining ``node_col`` to the :func:`connected_components` output."""
    labels_df = components.select(
        col("node").alias(node_col), col("parent").alias("component_id")
    )
    return df.join(labels_df, node_col, "left").withColumn(
        "component_id", coalesce("component_id", node_col)
    )
