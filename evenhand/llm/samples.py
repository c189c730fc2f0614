"""Bounded-size sampling of training data for the classifiers."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from evenhand.cluster import materialize
from evenhand.functions.draws import seeded_uniform
from evenhand.llm.batches import named


def bounded_sample(df: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Sample up to ``max_rows`` rows by a hash of their values, independent of file layout."""
    sample_key = seeded_uniform(seed, "sample", *map(named, df.columns))
    # Pre-filter so that each task does not send ``max_rows`` rows to the global limit.
    fraction = (1.25 * max_rows + 100) / max(df.count(), 1)
    return materialize(
        df.filter(sample_key < fraction).orderBy(sample_key).limit(max_rows)
    )


def _select_valid_labels(labels: DataFrame, key_col: str, label_col: str) -> DataFrame:
    df = labels.select(
        named(key_col).alias("doc"), named(label_col).try_cast("int").alias("label")
    )
    return df.filter("doc IS NOT NULL AND label IN (0, 1)").distinct()


def sampling_bias(
    labels: DataFrame, key_col: str, label_col: str, max_per_class: int
) -> float:
    """Return the shift in the log-odds of label 1 caused by :func:`sample_labelled_texts`."""
    counts = dict(
        _select_valid_labels(labels, key_col, label_col)
        .groupBy("label")
        .count()
        .collect()
    )
    n_negative, n_positive = (max(counts.get(y, 0), max_per_class, 1) for y in (0, 1))
    return math.log(n_negative / n_positive)


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    key_col: str,
    text_col: str,
    label_col: str,
    max_per_class: int,
    seed: int,
) -> DataFrame:
    """Return ``(doc, text, label)`` rows for at most ``max_per_class`` keys per class (0 and 1).

    Other labels, including null, are ignored. The size limit allows the sampled labels to be
    broadcast, which avoids shuffling the texts.
    """
    valid_labels = materialize(_select_valid_labels(labels, key_col, label_col))
    negatives, positives = (
        bounded_sample(valid_labels.filter(f"label = {y}"), max_per_class, seed)
        for y in (0, 1)
    )
    texts = docs.select(named(key_col).alias("doc"), named(text_col).alias("text"))
    return texts.join(broadcast(negatives.union(positives)), "doc")
