"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Documents are deduplicated by shingle set, with the smallest id as the representative.
2. PartEnum signatures are shuffled. The smallest document id with a signature is its *leader*.
3. Prefix filtering drops as many of a document's most frequent signatures as is provably safe, and
   assigns it to each remaining leader's *bucket*. Any two similar documents then share a bucket.
4. Buckets are verified exactly, in tiles of bounded size. Candidate pairs never become rows.

Edge cases: a null or wordless text has no shingles and matches nothing. Rows with a null id are
dropped. An id identifies one text, and duplicate ids count once. Texts are never truncated, the
similarity threshold is inclusive, and other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    col,
    count,
    desc,
    explode,
    greatest,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from evenhand.cluster import materialize, get_parallelism
from evenhand.llm.batches import (
    to_list_array,
    named,
    sizes_to_offsets,
    pack_binary,
    find_run_starts,
    slice_batches,
    unpack_binary,
)
from evenhand.llm.components import (
    LINKS_SCHEMA,
    connected_components,
    merge_labels,
    with_component,
)
from evenhand.llm.partenum import PartEnum, ShingleSets, Signatures
from evenhand.operators.joins import join_group_summary, broadcast_if_small

_MATCH_FIELDS = "band byte, commonness byte, leader long"
_TILE_KEYS = ["leader", "low", "high"]
_STRIPE_ROWS = 256
_DELTA_ESCAPE = 255


@dataclass(frozen=True)
class PartitionConfig:
    """Settings for partitioning the work. None of them affects the result.

    Attributes:
        shard_signatures: Number of signatures that a task matches at once.
        block_bytes, block_documents: Target size of a block; a tile is a pair of blocks.
        sample_one_in, hot_in_sample: A signature is *hot* if it occurs at least ``hot_in_sample``
            times in a sample of one in ``sample_one_in`` documents. It gets its leader from the
            sample and is never shuffled.
        most_hot: Maximum number of hot signatures to broadcast. Any others are shuffled.
    """

    shard_signatures: int = 500_000
    block_bytes: int = 2 << 20
    block_documents: int = 1024
    sample_one_in: int = 128
    hot_in_sample: int = 8
    most_hot: int = 250_000


def _frequency_bucket(doc_counts: np.ndarray) -> np.ndarray:
    return np.log2(doc_counts).astype(np.int8)


def _iter_signatures(
    batches: Iterator[pa.RecordBatch], scheme: PartEnum
) -> Iterator[tuple[pa.RecordBatch, ShingleSets, Signatures]]:
    for batch in slice_batches(batches, "text"):
        sets = ShingleSets.of(batch["text"], scheme.width)
        yield batch, sets, scheme.sign(sets)


def _broadcast_hot_signatures(
    texts: DataFrame, scheme: PartEnum, layout: PartitionConfig
) -> Broadcast:
    """Broadcast the sorted hot signatures, with the frequency bucket and leader of each."""

    def emit_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, signatures in _iter_signatures(batches, scheme):
            doc_ids = batch["doc"].take(signatures.owners)
            yield pa.record_batch(
                {"signature": signatures.values.view(np.int64), "doc": doc_ids}
            )

    hot_table = (
        texts.filter(
            pmod(xxhash64("doc", lit("sample")), lit(layout.sample_one_in)) == 0
        )
        .mapInArrow(emit_signatures, "signature long, doc long")
        .groupBy("signature")
        .agg(count("*").alias("n"), F.min("doc").alias("leader"))
        .filter(col("n") >= layout.hot_in_sample)
        .orderBy(desc("n"), "signature")
        .limit(layout.most_hot)
        .toArrow()
        .sort_by("signature")
    )
    values, counts, leaders = (column.to_numpy() for column in hot_table.columns)
    lookup = values, _frequency_bucket(counts * layout.sample_one_in), leaders
    return texts.sparkSession.sparkContext.broadcast(lookup)


def _look_up_hot_signatures(
    hot_values: np.ndarray, signatures: Signatures
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the hot signatures and their indices in ``hot_values``."""
    values = signatures.values.view(np.int64)
    if not len(hot_values):
        return np.zeros(len(values), bool), np.empty(0, np.int64)
    indices = np.searchsorted(hot_values[:-1], values)
    is_hot = hot_values[indices] == values
    return is_hot, indices[is_hot]


def _summarize_documents(
    texts: DataFrame, scheme: PartEnum, hot_lookup: Broadcast
) -> DataFrame:
    """Return one row per document with its sizes, fingerprint and hot signature matches."""

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hot_values, frequency_buckets, leaders = hot_lookup.value
        for batch, sets, signatures in _iter_signatures(batches, scheme):
            row_offsets = np.arange(batch.num_rows + 1)
            is_hot, indices = _look_up_hot_signatures(hot_values, signatures)
            keys = {
                "owner": signatures.owners[is_hot],
                "band": (signatures.values[is_hot] & 1).astype(np.int8),
                "commonness": frequency_buckets[indices],
                "leader": leaders[indices],
            }
            grouped = pa.table(keys).group_by(list(keys), use_threads=False)
            counts = grouped.aggregate([([], "count_all")]).sort_by("owner")
            matches = counts.drop_columns("owner").rename_columns({"count_all": "n"})
            yield pa.record_batch(
                {
                    "doc": batch["doc"],
                    "n_shingles": sets.sizes,
                    "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                    "n_signatures": np.bincount(
                        signatures.owners, minlength=batch.num_rows
                    ),
                    "fingerprint": pack_binary(
                        sets.fingerprints().ravel(), 2 * row_offsets
                    ),
                    "needed": to_list_array(signatures.needed.ravel(), 2 * row_offsets),
                    "hot_matches": to_list_array(
                        matches.to_struct_array().combine_chunks(),
                        np.searchsorted(counts["owner"].to_numpy(), row_offsets),
                    ),
                }
            )

    return texts.mapInArrow(
        summarize,
        "doc long, n_shingles long, n_bytes long, n_signatures long, fingerprint binary, "
        f"needed array<long>, hot_matches array<struct<{_MATCH_FIELDS}, n long>>",
    )


def _delta_encode_ids(ids: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    """Delta-encode segments of ids: one byte per small increment, otherwise the full id."""
    deltas = np.minimum(
        np.diff(ids, prepend=ids[:1]).view(np.uint64), _DELTA_ESCAPE
    ).astype(np.uint8)
    deltas[offsets[:-1]] = _DELTA_ESCAPE
    escapes = np.flatnonzero(deltas == _DELTA_ESCAPE)
    return {
        "steps": pack_binary(deltas, offsets),
        "anchors": pack_binary(ids[escapes], escapes.searchsorted(offsets)),
    }


def _delta_decode_ids(packed: pa.Table) -> np.ndarray:
    deltas = unpack_binary(packed["steps"], np.uint8)[0]
    anchors = unpack_binary(packed["anchors"], np.int64)[0]
    prefix_sums = np.cumsum(deltas, dtype=np.int64)
    escapes = np.flatnonzero(deltas == _DELTA_ESCAPE)
    return prefix_sums + np.repeat(
        anchors - prefix_sums[escapes], np.diff(escapes, append=len(deltas))
    )


def _match_cold_signatures(
    texts: DataFrame,
    scheme: PartEnum,
    hot_lookup: Broadcast,
    n_shards: int,
    buffer_size: int,
) -> DataFrame:
    """Return one row per document and signature that is shared but not hot.

    Signatures are packed for the shuffle as a shard id plus 32 bits. A hash collision can only add
    a candidate, and shards are small enough for collisions to be rare.
    """

    def pack_by_shard(buffer: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        values, doc_ids = map(np.concatenate, zip(*buffer))
        keys = (values >> 32) * np.uint64(n_shards) >> 32 << 32
        keys = np.sort(keys | np.arange(len(values), dtype=np.uint64))
        order = keys.astype(np.uint32)
        shards = (keys >> 32).astype(np.int64)
        offsets = np.append(find_run_starts(shards), len(shards))
        return pa.record_batch(
            {
                "shard": shards[offsets[:-1]],
                "signatures": pack_binary(values.astype(np.uint32)[order], offsets),
                **_delta_encode_ids(doc_ids[order], offsets),
            }
        )

    def emit_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch, _, signatures in _iter_signatures(batches, scheme):
            is_cold = ~_look_up_hot_signatures(hot_lookup.value[0], signatures)[0]
            buffer.append(
                (
                    signatures.values[is_cold],
                    batch["doc"].to_numpy()[signatures.owners[is_cold]],
                )
            )
            if sum(len(values) for values, _ in buffer) >= buffer_size:
                yield pack_by_shard(buffer)
                buffer = []
        if buffer:
            yield pack_by_shard(buffer)

    def match_shard(shard: pa.Table) -> pa.Table:
        values = unpack_binary(shard["signatures"], np.uint32)[0].astype(np.uint64)
        keys = np.sort(values << 32 | np.arange(len(values), dtype=np.uint64))
        doc_counts = np.diff(find_run_starts(keys >> 32), append=len(keys))
        keys = keys[np.repeat(doc_counts > 1, doc_counts)]
        doc_counts = doc_counts[doc_counts > 1]
        doc_ids = _delta_decode_ids(shard)[keys.astype(np.uint32)]
        leaders = np.minimum.reduceat(doc_ids, sizes_to_offsets(doc_counts)[:-1])
        return pa.table(
            {
                "doc": doc_ids,
                "band": (keys >> 32 & 1).astype(np.int8),
                "commonness": np.repeat(_frequency_bucket(doc_counts), doc_counts),
                "leader": np.repeat(leaders, doc_counts),
            }
        )

    return (
        texts.mapInArrow(
            emit_shards, "shard long, signatures binary, steps binary, anchors binary"
        )
        .groupBy("shard")
        .applyInArrow(match_shard, f"doc long, {_MATCH_FIELDS}")
    )


def _build_candidate_buckets(
    matches: DataFrame, representatives: DataFrame, layout: PartitionConfig
) -> DataFrame:
    """Return ``(leader, doc, load)`` rows for every bucket with at least two representatives.

    Uses prefix filtering: all documents sort signatures in the same order, from frequent to rare,
    and each skips fewer than it must share with a similar document. Both documents of a similar
    pair therefore keep their rarest shared signature.
    """
    frequency_window = Window.partitionBy("doc", "band").orderBy(
        desc("commonness"), "leader"
    )
    min_load = layout.block_bytes // layout.block_documents
    members = materialize(
        matches.join(representatives, "doc")
        .withColumn("so_far", F.sum("n").over(frequency_window))
        .filter("so_far >= needed[band]")
        .select("leader", "doc", greatest("n_bytes", lit(min_load)).alias("load"))
        .distinct()
    )
    sizes = members.groupBy("leader").count().filter("count > 1")
    return join_group_summary(members, sizes, ["leader"], "count", ["doc"]).drop(
        "count"
    )


@dataclass(frozen=True)
class _Candidates:
    """Each document's representative, the candidate buckets (``circles``), and their texts."""

    membership: DataFrame
    circles: DataFrame
    texts: DataFrame


def _find_candidates(
    docs: DataFrame, key: str, text: str, scheme: PartEnum, layout: PartitionConfig
) -> _Candidates:
    texts = docs.select(named(key).cast("long").alias("doc"), named(text).alias("text"))
    texts = texts.filter("doc IS NOT NULL")
    hot_lookup = _broadcast_hot_signatures(texts, scheme, layout)
    summaries = materialize(_summarize_documents(texts, scheme, hot_lookup))
    distinct_sets = materialize(
        summaries.groupBy("fingerprint").agg(
            F.min(struct("doc", "n_bytes", "needed")).alias("first"),
            count("*").alias("copies"),
        )
    )
    membership = join_group_summary(
        summaries.select("doc", "n_shingles", "fingerprint"),
        distinct_sets.select(
            "fingerprint", col("first.doc").alias("representative"), "copies"
        ),
        ["fingerprint"],
        "copies",
        ["doc"],
    ).selectExpr(
        "doc", "n_shingles", "if(n_shingles = 0, doc, representative) AS representative"
    )

    n_signatures = summaries.agg(F.sum("n_signatures")).first()[0] or 0
    n_shards = max(
        n_signatures // layout.shard_signatures, 4 * get_parallelism(docs.sparkSession)
    )
    matches = (
        _match_cold_signatures(
            texts, scheme, hot_lookup, n_shards, layout.shard_signatures
        )
        .groupBy("doc", "band", "commonness", "leader")
        .agg(count("*").alias("n"))
        .unionByName(summaries.select("doc", inline("hot_matches")))
    )
    buckets = materialize(
        _build_candidate_buckets(matches, distinct_sets.select("first.*"), layout)
    )
    candidate_ids = broadcast_if_small(buckets.select("doc").distinct())
    return _Candidates(
        membership.distinct(),
        buckets,
        materialize(texts.join(candidate_ids, "doc", "semi").dropDuplicates(["doc"])),
    )


def _block_count(load: Column, layout: PartitionConfig) -> Column:
    return ceil(load / layout.block_bytes)


def _assign_block(n_blocks_col: str) -> Column:
    return pmod(xxhash64("doc", lit("block")), col(n_blocks_col))


def _build_primary_tiles(buckets: DataFrame, layout: PartitionConfig) -> DataFrame:
    """Assign each document to its first bucket only, which finds most links at linear cost.

    A large bucket is split into blocks, and a few sampled pivot documents are replicated to every
    block to connect them.
    """
    primary = buckets.groupBy("doc").agg(
        F.min("leader").alias("leader"), F.max("load").alias("load")
    )
    sizes = primary.groupBy("leader").agg(
        count("*").alias("n"), _block_count(F.sum("load"), layout).alias("n_blocks")
    )
    n_pivots = max(layout.block_documents // 64, 1)
    is_pivot = pmod(xxhash64("doc", lit("scout")), col("n")) < n_pivots
    all_blocks = sequence(lit(0), col("n_blocks") - 1)
    block_ids = when(is_pivot, all_blocks).otherwise(array(_assign_block("n_blocks")))
    return join_group_summary(primary, sizes, ["leader"], "n", ["doc"]).select(
        "doc", "leader", "n_blocks", block_ids.alias("visits")
    )


def _build_unresolved_tiles(members: DataFrame, layout: PartitionConfig) -> DataFrame:
    """Build tiles that cover every unresolved pair of documents within a bucket.

    A pair is resolved if it shares a ``component_id`` or was already compared in a primary tile
    (same ``met``). The blocks of a bucket's largest component are therefore never paired together.
    """
    component_stats = members.groupBy("leader", "component_id").agg(
        count("*").alias("n"),
        F.sum("load").alias("load"),
        F.min("met").alias("first_met"),
        F.max("met").alias("last_met"),
    )
    bucket_plans = (
        component_stats.groupBy("leader")
        .agg(
            F.sum("n").alias("n"),
            F.max(struct("load", "component_id"))["component_id"].alias("largest"),
            _block_count(F.max("load"), layout).alias("n_inner"),
            _block_count(F.sum("load") - F.max("load"), layout).alias("n_outer"),
            (F.min("first_met") == F.max("last_met")).alias("all_met"),
        )
        .filter("n_outer > 0 AND NOT all_met")
    )
    in_largest = col("component_id") == col("largest")
    block = when(in_largest, col("n_outer") + _assign_block("n_inner"))
    block = block.otherwise(_assign_block("n_outer"))
    n_paired_blocks = col("n_outer") + when(in_largest, 0).otherwise(col("n_inner"))
    paired_blocks = array_remove(sequence(lit(0), n_paired_blocks - 1), block)
    return (
        join_group_summary(members, bucket_plans, ["leader"], "n", ["doc"])
        .select(
            "doc", "leader", block.alias("own"), explode(paired_blocks).alias("other")
        )
        .selectExpr(
            "doc", "leader", "least(own, other) AS low", "greatest(own, other) AS high"
        )
    )


def _iter_similar_pairs(
    tile: pa.Table, scheme: PartEnum
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield similar pairs' row indices, intersection sizes and union sizes per stripe of a tile."""
    sets = ShingleSets.of(tile["text"], scheme.width)
    sizes, overlaps = sets.sizes, sets.overlaps()
    for start in range(0, len(sizes), _STRIPE_ROWS):
        stripe = slice(start, start + _STRIPE_ROWS)
        is_similar = scheme.similar(overlaps[stripe], sizes[stripe, None], sizes)
        left, right = np.nonzero(np.triu(is_similar, start + 1))
        n_shared = overlaps[left + start, right]
        yield left + start, right, n_shared, sizes[left + start] + sizes[
            right
        ] - n_shared


def _find_spanning_links(
    tiles: DataFrame, texts: DataFrame, scheme: PartEnum
) -> DataFrame:
    """Return links that span each tile's components, at most one per document and tile."""

    def link_tile(tile: pa.Table) -> pa.Table:
        doc_ids = tile["doc"].to_numpy()
        labels = np.arange(tile.num_rows)
        for left, right, *_ in _iter_similar_pairs(tile, scheme):
            labels = merge_labels(labels, left, right)
        has_parent = doc_ids != doc_ids[labels]
        return pa.table(
            {"node": doc_ids[has_parent], "parent": doc_ids[labels[has_parent]]}
        )

    return (
        tiles.join(texts, "doc")
        .groupBy(*_TILE_KEYS)
        .applyInArrow(link_tile, LINKS_SCHEMA)
    )


def group_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    scheme: PartEnum = PartEnum(),
    layout: PartitionConfig = PartitionConfig(),
) -> DataFrame:
    """Group documents into the connected components of their similarity graph.

    Documents already known to be connected are not compared, so a group of near duplicates takes
    time linear in its size. All-pairs comparison is needed only for documents that share half
    their shingles but do not match. See the module docstring for edge cases.

    Returns:
        One row per integer ``key``, with ``n_shingles`` and ``component_id``, the smallest key in
        its group. Empty input returns no rows.
    """
    candidates = _find_candidates(docs, key, text, scheme, layout)
    assignments = materialize(_build_primary_tiles(candidates.circles, layout))
    primary_tiles = assignments.selectExpr(
        "doc", "leader", "0 AS low", "explode(visits) AS high"
    )
    initial_components = connected_components(
        _find_spanning_links(primary_tiles, candidates.texts, scheme)
    )

    tile_ids = assignments.select(
        "doc", struct("leader", col("visits")[0]).alias("met")
    )
    members = materialize(
        with_component(
            candidates.circles.join(tile_ids, "doc"), "doc", initial_components
        )
    )
    extra_links = _find_spanning_links(
        _build_unresolved_tiles(members, layout), candidates.texts, scheme
    )
    membership = materialize(candidates.membership)
    duplicate_links = membership.filter("doc != representative").select(
        "doc", "representative"
    )
    components = connected_components(
        initial_components.union(extra_links).union(duplicate_links)
    )
    return with_component(membership, "doc", components).select(
        col("doc").alias(key), "n_shingles", "component_id"
    )


def find_similar_pairs(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    scheme: PartEnum = PartEnum(),
    layout: PartitionConfig = PartitionConfig(),
) -> tuple[DataFrame, DataFrame]:
    """Find every similar pair of distinct shingle sets, for audits that need individual pairs.

    The number of pairs is quadratic in the size of a near-duplicate group;
    :func:`group_near_duplicates` avoids enumerating them. See the module docstring for edge cases.

    Returns:
        The pairs of representatives ``(left_id, right_id, n_shared, n_union)``, the smaller id
        first, and each document's ``(key, n_shingles, representative)``.
    """
    candidates = _find_candidates(docs, key, text, scheme, layout)

    def find_pairs(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc")
        left, right, n_shared, n_union = map(
            np.concatenate, zip(*_iter_similar_pairs(tile, scheme))
        )
        ids = tile["doc"].to_numpy()
        return pa.table(
            {
                "left_id": ids[left],
                "right_id": ids[right],
                "n_shared": n_shared,
                "n_union": n_union,
            }
        )

    singletons = candidates.circles.withColumns(
        {"component_id": col("doc"), "met": col("doc")}
    )
    pairs = (
        _build_unresolved_tiles(singletons, layout)
        .join(candidates.texts, "doc")
        .groupBy(*_TILE_KEYS)
        .applyInArrow(
            find_pairs, "left_id long, right_id long, n_shared int, n_union long"
        )
    )
    return pairs.distinct(), candidates.membership.withColumnRenamed("doc", key)
