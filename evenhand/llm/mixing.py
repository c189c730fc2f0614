"""Mix sources to target weights using weighted fair queueing.

Each source queues its documents in shuffled order, once per epoch. A document's virtual finish
time is its source's cumulative token count, including its own, divided by the source's weight.
Sorting by that time preserves the source proportions in every prefix and redistributes an
exhausted source's share to the others. The mix is the prefix that fits the budget.

Both running totals are computed over range partitions, so no source is confined to a single task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    struct,
    when,
)

from evenhand.cluster import materialize
from evenhand.defaults import SEED
from evenhand.functions.draws import seeded_hash
from evenhand.llm.batches import named
from evenhand.operators.joins import join_group_summary, join_null_safe
from evenhand.operators.ordering import with_running_totals


@dataclass(frozen=True)
class Mix:
    """The documents sampled into a mix and their order.

    Attributes:
        key: The name of the column that identifies a document.
        documents: ``(key, size, source_size, target, source)`` for every document, where
            ``target`` is the number of tokens allocated to its source.
        schedule: ``(key, epoch, finish, position)`` for each time a document is sampled, where
            ``position`` is its token offset in the mix.
    """

    key: str
    documents: DataFrame
    schedule: DataFrame

    def report(self) -> DataFrame:
        """Return every document with its sampled tokens (``taken``) and number of ``copies``."""
        copy_counts = self.schedule.groupBy(named(self.key)).agg(
            count("*").alias("copies")
        )
        return (
            self.documents.join(copy_counts, self.key, "left")
            .fillna(0, "copies")
            .withColumn("taken", col("copies") * col("size"))
            .select(
                named(self.key),
                "size",
                "source_size",
                "target",
                "taken",
                "copies",
                "source",
            )
        )

    def rows(self, docs: DataFrame) -> DataFrame:
        """Return the rows of ``docs`` in mix order, once for each time they are sampled."""
        unique_docs = docs.groupBy(named(self.key).alias("doc")).agg(
            first(struct("*")).alias("row")
        )
        positions = self.schedule.select(named(self.key).alias("doc"), "position")
        return unique_docs.join(positions, "doc").orderBy("position").select("row.*")


def cycle_weights(
    docs: DataFrame, pattern: Sequence[float], source: str = "source"
) -> DataFrame:
    """Return ``(source, weight)`` rows, cycling through ``pattern`` over the sorted sources.

    Sources are sorted by code point, with null last.
    """
    sources = docs.select(named(source).alias("source")).distinct()
    flagged = sources.select(
        "source", isnull("source").alias("unnamed"), lit(1).alias("n")
    )
    ranked = with_running_totals(materialize(flagged), [], ["unnamed", "source"], ["n"])
    weights = array(*[lit(float(weight)) for weight in pattern])
    return ranked.select(
        "source", weights[col("n_before") % len(pattern)].alias("weight")
    )


def _solve_tokens_per_weight(sources: DataFrame, budget: float) -> float:
    """Find the tokens per unit weight that fill the budget, capping each source at its supply."""
    rate = 0.0
    while True:
        is_exhausted = col("supply") <= col("weight") * rate
        exhausted_tokens, active_weight = sources.agg(
            F.sum(when(is_exhausted, col("supply")).otherwise(0)),
            F.sum(when(~is_exhausted, col("weight").cast("decimal(38, 18)"))),
        ).first()
        if (
            not active_weight
            or (next_rate := (budget - exhausted_tokens) / float(active_weight)) <= rate
        ):
            return rate
        rate = next_rate


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    budget: int | None = None,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    key: str = "doc_id",
    source: str = "source",
    seed: int = SEED,
) -> Mix:
    """Sample whole documents so that each source gets its weighted share of a token budget.

    Each source ends within about one document of its target, and the budget is never exceeded. The
    same seed gives the same mix under any file layout; ties in finish time are broken by key.

    Null is treated as a regular source. Sources without a positive weight and documents with a null
    or non-positive size are never sampled. Rows with a null key are dropped, duplicate keys count
    once, other columns are ignored, and empty input returns no rows.

    Args:
        weights: ``(source, weight)`` in any unit. If a source has several, the largest is used.
        size: The number of tokens in a row of ``docs``.
        budget: Maximum tokens in the mix. Defaults to ``budget_share`` times the total token count.
        max_epochs: Maximum number of times a document may be sampled.
    """
    if max_epochs < 1:
        raise ValueError("max_epochs must be at least 1")
    metadata = struct(
        greatest(size.cast("long"), lit(0)).alias("size"), named(source).alias("source")
    )
    doc_sizes = materialize(
        docs.select(named(key).alias("doc"), metadata.alias("facts"))
        .filter("doc IS NOT NULL")
        .groupBy("doc")
        .agg(F.max("facts").alias("facts"))
        .select("doc", "facts.*")
    )
    totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("n")
    )
    valid_weights = (
        weights.filter("weight > 0 AND NOT isnan(weight)")
        .groupBy("source")
        .max("weight")
    )
    weight = coalesce(col("max(weight)").cast("double"), lit(0.0))
    supply = when(weight > 0, col("source_size") * max_epochs).otherwise(0)
    sources = materialize(
        join_null_safe(totals, valid_weights, ["source"], "left").select(
            "source", "source_size", "n", weight.alias("weight"), supply.alias("supply")
        )
    )
    if budget is None:
        budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    target = least(
        col("supply"), col("weight") * _solve_tokens_per_weight(sources, budget)
    )
    sources = sources.withColumn("target", target)
    documents = join_group_summary(doc_sizes, sources, ["source"], "n", ["doc"])

    queues = (
        documents.filter("size > 0 AND weight > 0")
        .withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
        .withColumn("luck", seeded_hash(seed, "mix", "epoch", "doc"))
        .select("doc", "source", "size", "weight", "epoch", "luck")
    )
    finish_times = with_running_totals(
        queues, ["source"], ["epoch", "luck", "doc"], ["size"]
    ).selectExpr("doc", "epoch", "size", "(size_before + size) / weight AS finish")
    schedule = (
        with_running_totals(finish_times, [], ["finish", "doc", "epoch"], ["size"])
        .filter(col("size_before") + col("size") <= math.floor(budget))
        .select(
            col("doc").alias(key),
            "epoch",
            "finish",
            col("size_before").alias("position"),
        )
    )
    doc_summaries = documents.select(
        col("doc").alias(key), "size", "source_size", "target", "source"
    )
    return Mix(key, doc_summaries, schedule)
