"""Exact near-duplicate detection for embeddings, using int8 matrix products as a prefilter.

A unit vector u is stored as int8 codes times a scale, along with its quantisation error norm e.
By Cauchy-Schwarz, the cosine similarity of u and v is at most the scaled dot product of their codes
plus ``e_u + e_v + e_u * e_v``. Each pair of code blocks is compared as a tile, and only candidate
pairs whose upper bound reaches the threshold are recomputed in double precision. Vectors are
quantised before the shuffle, and only candidates are read again at full precision.

The search is exhaustive, so the number of tiles is quadratic in the number of distinct vectors.
Each tile emits a neighbour count and one link per vector instead of every matching pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    coalesce,
    col,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from evenhand.cluster import materialize
from evenhand.llm.batches import named, pack_binary, slice_batches, unpack_binary
from evenhand.llm.components import connected_components, merge_labels, with_component
from evenhand.operators.joins import join_group_summary, broadcast_if_small

_TILE_KEYS = ["width", "low", "high"]
# Target size of a block's codes. Each block is sent to every other, so larger blocks shuffle less.
_BLOCK_BYTES = 4 << 20
# Tiles are processed in square subtiles of this size so the matrix products fit in the CPU cache.
_SUBTILE_SIZE = 512
# int8 dot products up to this length are exact in float32, which has fast matrix multiplication.
_EXACT_WIDTH = 1024
# Allows for float32 rounding when scaling a dot product and adding the error terms.
_ROUNDING_TOLERANCE = 1e-4


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero finite rows, rescaling first to avoid overflow and underflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


@dataclass(frozen=True)
class QuantisedVectors:
    """Unit vectors approximated as ``codes * scales``, with L2 quantisation error ``errors``."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> QuantisedVectors:
        """Normalize non-zero finite rows and quantise them to int8."""
        unit_vectors = normalize_rows(vectors)
        scales = (np.abs(unit_vectors).max(axis=1, keepdims=True) / 127).astype(
            np.float32
        )
        codes = np.rint(unit_vectors / scales)
        errors = np.linalg.norm(unit_vectors - codes * scales, axis=1)
        return cls(codes.astype(np.int8), scales.ravel(), errors.astype(np.float32))

    def cosine_bounds(self, rows: slice, columns: slice) -> np.ndarray:
        """Return an upper bound on the cosine similarity of each pair."""
        left = self.codes[rows].astype(np.float32)
        right = self.codes[columns].astype(np.float32)
        bounds = left[:, :_EXACT_WIDTH] @ right[:, :_EXACT_WIDTH].T
        for i in range(_EXACT_WIDTH, left.shape[1], _EXACT_WIDTH):
            bounds += left[:, i : i + _EXACT_WIDTH] @ right[:, i : i + _EXACT_WIDTH].T
        bounds *= self.scales[rows, None]
        bounds *= self.scales[columns]
        bounds += (
            self.errors[rows, None] * (1 + self.errors[columns].max())
            + _ROUNDING_TOLERANCE
        )
        bounds += self.errors[columns]
        return bounds

    def possible_pairs(
        self, n_left: int, threshold: float
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the row indices of candidate pairs whose upper bound reaches ``threshold``.

        The first ``n_left`` rows are compared with the rest, or with each other if none remain.
        """
        n_rows = len(self.codes)
        for row_start in range(0, n_left, _SUBTILE_SIZE):
            rows = slice(row_start, min(row_start + _SUBTILE_SIZE, n_left))
            for col_start in range(
                n_left if n_left < n_rows else row_start, n_rows, _SUBTILE_SIZE
            ):
                bounds = self.cosine_bounds(
                    rows, slice(col_start, col_start + _SUBTILE_SIZE)
                )
                left, right = np.divmod(
                    np.flatnonzero(bounds >= threshold), bounds.shape[1]
                )
                above_diagonal = left + row_start < right + col_start
                if above_diagonal.any():
                    yield left[above_diagonal] + row_start, right[
                        above_diagonal
                    ] + col_start


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return (
        vectors.flatten()
        .cast(pa.float64(), safe=False)
        .to_numpy()
        .reshape(len(vectors), -1)
    )


def _compute_cosines(
    vectors: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute each pair's cosine similarity with one matrix product over the referenced rows."""

    def gather_scaled_rows(indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        min_index = indices.min()
        is_referenced = np.bincount(indices - min_index) > 0
        rows = vectors[min_index + np.flatnonzero(is_referenced)]
        # Scaling by a power of two preserves precision and keeps the squares from overflowing.
        exponents = np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1]
        return (
            np.ldexp(rows, -exponents),
            (np.cumsum(is_referenced) - 1)[indices - min_index],
        )

    (left_rows, i), (right_rows, j) = gather_scaled_rows(left), gather_scaled_rows(
        right
    )
    squared_norm_products = (left_rows**2).sum(axis=1)[i] * (right_rows**2).sum(
        axis=1
    )[j]
    return (left_rows @ right_rows.T)[i, j] / np.sqrt(squared_norm_products)


def _quantise_distinct_vectors(vectors_df: DataFrame) -> DataFrame:
    """Quantise vectors and deduplicate them by fingerprint, keeping the smallest ID."""

    def quantise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "vector"):
            widths = batch["width"].to_numpy()
            for width in np.unique(widths):
                group = batch.filter(widths == width)
                quantised = QuantisedVectors.of(_to_matrix(group["vector"]))
                codes = pack_binary(
                    quantised.codes.ravel(), width * np.arange(group.num_rows + 1)
                )
                passthrough = {
                    name: group[name] for name in ("fingerprint", "vec", "width")
                }
                yield pa.record_batch(
                    passthrough
                    | {
                        "codes": codes,
                        "scale": quantised.scales,
                        "error": quantised.errors,
                    }
                )

    schema = (
        "fingerprint struct<a long, b long>, "
        "vec long, width int, codes binary, scale float, error float"
    )
    return (
        vectors_df.mapInArrow(quantise_partition, schema)
        .groupBy("fingerprint")
        .agg(F.min(struct("vec", "width", "codes", "scale", "error")).alias("first"))
        .select("first.*")
    )


def _pack_block(rows: pa.Table) -> pa.Table:
    arrays = {
        "ids": rows["vec"].to_numpy(),
        "codes": unpack_binary(rows["codes"], np.int8)[0],
        "scales": rows["scale"].to_numpy(),
        "errors": rows["error"].to_numpy(),
    }
    metadata = {name: rows[name][:1] for name in ("width", "block", "n_blocks")}
    return pa.table(
        metadata | {name: [values.tobytes()] for name, values in arrays.items()}
    )


def _build_blocks(
    quantised_df: DataFrame, width_counts_df: DataFrame, block_size: int
) -> DataFrame:
    """Hash-partition quantised vectors into blocks and return one row per block.

    Each vector width uses the fewest blocks that fit in memory and still give each core two tiles.
    """
    count = col("count")
    blocks_for_memory = greatest(
        count / block_size, count * col("width") / _BLOCK_BYTES
    )
    n_cores = quantised_df.sparkSession.sparkContext.defaultParallelism
    blocks_for_parallelism = least(count / _SUBTILE_SIZE, lit(math.isqrt(4 * n_cores)))
    width_counts_df = width_counts_df.withColumn(
        "n_blocks", ceil(greatest(blocks_for_memory, blocks_for_parallelism))
    )
    return (
        join_group_summary(quantised_df, width_counts_df, ["width"], "count", ["vec"])
        .withColumn("block", pmod(xxhash64("vec", lit("block")), col("n_blocks")))
        .groupBy("width", "block")
        .applyInArrow(
            _pack_block,
            "width int, block long, n_blocks long, "
            "ids binary, codes binary, scales binary, errors binary",
        )
    )


def _find_candidates(blocks_df: DataFrame, threshold: float) -> DataFrame:
    """Return, per tile, the IDs of vectors in any pair whose upper bound reaches ``threshold``."""

    def prefilter_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("block")
        ids, offsets = unpack_binary(tile["ids"], np.int64)
        quantised = QuantisedVectors(
            unpack_binary(tile["codes"], np.int8)[0].reshape(len(ids), -1),
            unpack_binary(tile["scales"], np.float32)[0],
            unpack_binary(tile["errors"], np.float32)[0],
        )
        is_candidate = np.zeros(len(ids), bool)
        for left, right in quantised.possible_pairs(offsets[1], threshold):
            is_candidate[left] = is_candidate[right] = True
        block_indices = (np.flatnonzero(is_candidate) >= offsets[1]).astype(np.int8)
        return (
            tile.select([*_TILE_KEYS, "block"])
            .take(block_indices)
            .append_column("vec", [ids[is_candidate]])
        )

    return (
        blocks_df.withColumn("other", explode(sequence(lit(0), col("n_blocks") - 1)))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .groupBy(*_TILE_KEYS)
        .applyInArrow(
            prefilter_tile, "width int, low long, high long, block long, vec long"
        )
    )


def _verify_candidates(candidates_df: DataFrame, threshold: float) -> DataFrame:
    """Verify candidates and return each matched vector's per-tile neighbour count and root."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("block", "ascending"), ("vec", "ascending")])
        ids, copies, block_ids = (
            tile[name].to_numpy() for name in ("vec", "copies", "block")
        )
        vectors = _to_matrix(tile["vector"].combine_chunks())
        n_left = np.count_nonzero(block_ids == block_ids[0])
        neighbour_counts = np.zeros(len(ids), np.int64)
        labels = np.arange(len(ids))
        for left, right in QuantisedVectors.of(vectors).possible_pairs(
            n_left, threshold
        ):
            is_match = _compute_cosines(vectors, left, right) >= threshold
            left, right = left[is_match], right[is_match]
            np.add.at(neighbour_counts, left, copies[right])
            np.add.at(neighbour_counts, right, copies[left])
            labels = merge_labels(labels, left, right)
        links = pa.table(
            {"node": ids, "parent": ids[labels], "partners": neighbour_counts}
        )
        return links.filter(neighbour_counts > 0)

    return candidates_df.groupBy(*_TILE_KEYS).applyInArrow(
        verify_tile, "node long, parent long, partners long"
    )


def group_near_duplicate_vectors(
    embeddings: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    threshold: float = 0.95,
    block_size: int = 65_536,
) -> DataFrame:
    """Group vectors linked by a double-precision cosine similarity of at least ``threshold``.

    Identical vectors are linked to each other and deduplicated before comparison. Null, empty and
    zero vectors, and vectors with a null or non-finite element, are never linked. Neither are
    vectors of different dimensions. Rows with a null ID are dropped. Each ID must identify a single
    vector, and duplicate rows count once. Other columns are ignored, and empty input produces no
    rows.

    Args:
        block_size: Approximate maximum number of vectors per block. Does not affect the result.

    Returns:
        One row per integer ID in ``id_col``, with ``n_links`` (number of directly linked vectors),
        ``component_id`` (smallest ID in the connected component) and ``kept`` (whether the row's
        ID equals ``component_id``).
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must be from -1 to 1")
    values = named(vector_col).cast("array<double>")
    is_finite = forall(values, lambda x: F.abs(x) < np.inf)
    is_valid = is_finite & exists(values, lambda x: x != 0)
    vectors_df = embeddings.select(
        named(id_col).cast("long").alias("vec"), when(is_valid, named(vector_col))
    )
    vectors_df = vectors_df.toDF("vec", "vector").filter("vec IS NOT NULL")
    fingerprint = struct(*[xxhash64(lit(salt), "vector").alias(salt) for salt in "ab"])
    vectors_df = vectors_df.withColumns(
        {"fingerprint": fingerprint, "width": array_size("vector")}
    )
    members_df = materialize(vectors_df.drop("vector").distinct())
    distinct_df = materialize(
        members_df.groupBy("fingerprint", "width").agg(
            F.min("vec").alias("vec"), F.count("*").alias("copies")
        )
    )

    valid_df = vectors_df.filter("vector IS NOT NULL")
    blocks_df = _build_blocks(
        _quantise_distinct_vectors(valid_df),
        distinct_df.groupBy("width").count(),
        block_size,
    )
    candidates_df = materialize(_find_candidates(blocks_df, threshold))
    candidate_ids_df = broadcast_if_small(
        distinct_df.select("vec", "copies").join(candidates_df, "vec", "semi")
    )
    full_precision_df = (
        valid_df.drop("fingerprint")
        .join(candidate_ids_df, "vec")
        .dropDuplicates(["vec"])
    )
    links_df = materialize(
        _verify_candidates(
            candidates_df.join(full_precision_df, ["vec", "width"]), threshold
        )
    )
    neighbour_counts_df = links_df.groupBy(col("node").alias("vec")).agg(
        F.sum("partners").alias("partners")
    )
    summary_df = (
        with_component(distinct_df, "vec", connected_components(links_df))
        .join(neighbour_counts_df, "vec", "left")
        .selectExpr(
            "fingerprint",
            "copies",
            "if(width IS NULL, 0, copies - 1 + coalesce(partners, 0)) AS n_links",
            "if(width IS NULL, NULL, component_id) AS component_id",
        )
    )
    component_id = coalesce("component_id", "vec")
    return join_group_summary(
        members_df, summary_df, ["fingerprint"], "copies", ["vec"]
    ).select(
        col("vec").alias(id_col),
        "n_links",
        component_id.alias("component_id"),
        (component_id == col("vec")).alias("kept"),
    )
