"""Toxicity scoring based on the likelihood ratio of toxic and non-toxic language models."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, posexplode

from evenhand.cluster import materialize
from evenhand.defaults import SEED
from evenhand.functions.draws import seeded_uniform
from evenhand.llm import kneser_ney
from evenhand.llm.batches import (
    to_list_array,
    map_column,
    named,
    offsets_to_segment_ids,
    slice_batches,
    sum_segments,
)
from evenhand.llm.descent import minimize
from evenhand.llm.partenum import ShingleSets
from evenhand.llm.samples import sample_labelled_texts, sampling_bias

# Smoothing term added to each word count so that a single unusual word cannot dominate the score.
_NEUTRAL_WORDS = 30
_CALIBRATION_FRACTION = 0.25
# Above this per-word log-likelihood ratio, the log-odds grow only logarithmically.
_RATIO_SCALE = 0.01
# Gaussian prior on the calibration slope and intercept. The mean is also the initial estimate.
_PRIOR_MEAN = np.array([3.0, -3.5])
_PRIOR_STD = np.array([1.5, 1.5])


@dataclass(frozen=True)
class ToxicityModel:
    """Non-toxic and toxic language models, with a calibration from likelihood ratio to log-odds."""

    levels: Sequence[kneser_ney.Level]
    slope: float = _PRIOR_MEAN[0]
    intercept: float = _PRIOR_MEAN[1]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _transform_ratios(ratios: np.ndarray) -> np.ndarray:
    return np.arcsinh(ratios / _RATIO_SCALE)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text: str = "text",
    keep: list[str] | None = None,
) -> DataFrame:
    """Score each full text in one pass. The model is broadcast; its size is capped at fit time.

    Adds ``score`` (0 to 1), ``predicted`` (1 if ``score >= 0.5``), and the per-word log-likelihoods
    ``ordinary_fit`` and ``toxic_fit``. These follow the ``keep`` columns (all by default) and
    replace any with the same name. A text that is null or has no words is equally likely under both
    models and gets the baseline score. Duplicate rows score the same; empty input returns no rows.
    """
    broadcast_levels = docs.sparkSession.sparkContext.broadcast(model.levels)
    order = max(len(model.levels), 1)
    slope = model.slope
    intercept = model.intercept

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        ngrams, offsets, n_words = kneser_ney.extract_ngrams(texts, order)
        nontoxic_loglik, toxic_loglik = (
            sum_segments(np.log(probabilities), offsets) / (n_words + _NEUTRAL_WORDS)
            for probabilities in kneser_ney.ngram_probabilities(
                broadcast_levels.value, ngrams
            ).T
        )
        scores = _sigmoid(
            slope * _transform_ratios(toxic_loglik - nontoxic_loglik) + intercept
        )
        return [scores, (scores >= 0.5).astype(np.int32), nontoxic_loglik, toxic_loglik]

    schema = "score double, predicted int, ordinary_fit double, toxic_fit double"
    return map_column(docs, text, score_batch, schema, keep)


def _drop_near_duplicates(sample: DataFrame) -> DataFrame:
    """Return ``(doc, label)`` without near-duplicates, which make neutral words seem predictive.

    A document is kept if it has the lowest ID in its class for both its min and max shingle hash.
    """

    def get_min_max_hashes(texts: pa.Array) -> list[pa.Array]:
        shingles = ShingleSets.of(texts, 5)
        indices = np.column_stack([shingles.offsets[:-1], shingles.offsets[1:] - 1])[
            shingles.sizes > 0
        ]
        offsets = 2 * np.append(0, np.cumsum(shingles.sizes > 0))
        return [to_list_array(shingles.hashes[indices.ravel()].view(np.int64), offsets)]

    return (
        map_column(
            sample, "text", get_min_max_hashes, "extremes array<long>", ["doc", "label"]
        )
        .select("doc", "label", posexplode("extremes"))
        .groupBy("label", "pos", "col")
        .agg(F.min("doc").alias("doc"))
        .groupBy("doc", "label")
        .count()
        .filter("count = 2")
        .select("doc", "label")
    )


def _count_ngrams(
    sample: DataFrame, order: int, max_ngrams: int
) -> tuple[np.ndarray, ...]:
    """Return the most common n-grams, sorted, with term and document counts per ``part`` (0-3)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            ngrams, offsets, _ = kneser_ney.extract_ngrams(batch["text"], order)
            vocab, ngram_ids = np.unique(ngrams, return_inverse=True)
            pairs, pair_counts = np.unique(
                offsets_to_segment_ids(offsets) * len(vocab) + ngram_ids,
                return_counts=True,
            )
            row_ids, ngram_ids = np.divmod(pairs, max(len(vocab), 1))
            bin_ids = batch["part"].to_numpy()[row_ids] * len(vocab) + ngram_ids
            counts = [
                np.bincount(bin_ids, weights, 4 * len(vocab))
                for weights in (pair_counts, None)
            ]
            count_matrix = (
                np.concatenate(counts).astype(np.int32).reshape(8, len(vocab))
            )
            yield pa.record_batch([vocab, *count_matrix], names=["gram", *count_cols])

    count_cols = [f"{metric}{part}" for metric in ("n", "texts") for part in range(4)]
    ngram_counts = materialize(
        sample.mapInArrow(
            count_partition,
            ", ".join(["gram long", *[f"{name} int" for name in count_cols]]),
        )
        .groupBy("gram")
        .agg(*[F.sum(name).alias(name) for name in count_cols])
        .withColumn("spread", sum(map(col, count_cols[4:])))
    )
    # Document frequency cannot exceed the sample size, so this histogram is safe to collect.
    doc_freqs, bin_counts = (
        ngram_counts.groupBy("spread").count().orderBy(desc("spread")).toArrow().columns
    )
    doc_freq_cutoff = doc_freqs.to_numpy()[
        np.cumsum(bin_counts.to_numpy()) > max_ngrams
    ].max(initial=0)
    table = (
        ngram_counts.filter(col("spread") > int(doc_freq_cutoff))
        .toArrow()
        .sort_by("gram")
    )
    count_matrix = np.column_stack([table[name].to_numpy() for name in count_cols])
    return table["gram"].to_numpy(), count_matrix[:, :4], count_matrix[:, 4:]


def _calibrate(ratios: np.ndarray, labels: np.ndarray, bias: float) -> np.ndarray:
    """Fit the slope and intercept, correcting for sample log-odds inflated by ``bias``."""
    design_matrix = np.column_stack([_transform_ratios(ratios), np.ones(len(ratios))])

    def loss_and_gradient(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = design_matrix @ coefficients + bias
        z_scores = (coefficients - _PRIOR_MEAN) / _PRIOR_STD
        loss = (
            np.logaddexp(0, log_odds).sum()
            - labels @ log_odds
            + z_scores @ z_scores / 2
        )
        return (
            loss,
            (_sigmoid(log_odds) - labels) @ design_matrix + z_scores / _PRIOR_STD,
        )

    return minimize(loss_and_gradient, _PRIOR_MEAN)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    order: int = kneser_ney.MAX_ORDER,
    discount: float = 0.75,
    min_evidence: float = 12.0,
    min_contrast: float = 4.0,
    documents_per_class: int = 100_000,
    max_ngrams: int = 400_000,
    seed: int = SEED,
) -> ToxicityModel:
    """Train both language models on documents labelled toxic (1) or non-toxic (0).

    Models trained on 75% of the sample score a 25% holdout set to calibrate the probabilities. The
    final models are refitted on the full sample. Null labels and texts with no words are ignored,
    and duplicates count once. If either class is missing, every text gets the same score.

    Args:
        order: The length of the byte n-grams.
        min_evidence, min_contrast: Thresholds for an n-gram to keep separate counts per class;
            see :func:`evenhand.llm.kneser_ney.select_discriminative_ngrams`.
        documents_per_class: Sample size limit per class. Sampled documents are not truncated.
            Scores still reflect the class distribution of all labels, not of the sample.
        max_ngrams: Model size limit. N-grams in the fewest documents back off to lower orders.
    """
    if not 1 <= order <= kneser_ney.MAX_ORDER or not 0 < discount < 1:
        raise ValueError(
            f"order must be 1 to {kneser_ney.MAX_ORDER}, and discount between 0 and 1"
        )
    labelled = sample_labelled_texts(
        docs, labels, key, text, label, documents_per_class, seed
    )
    is_holdout = seeded_uniform(seed, "calibration", "doc") < _CALIBRATION_FRACTION
    part = col("label") + 2 * is_holdout.cast("int")
    deduplicated = materialize(_drop_near_duplicates(labelled).withColumn("part", part))
    texts = docs.select(named(key).alias("doc"), named(text).alias("text"))
    sample = texts.join(broadcast(deduplicated), "doc")

    ngrams, counts, doc_freqs = _count_ngrams(sample, order, max_ngrams)
    part_sizes = dict(sample.groupBy("part").count().collect())
    n_docs = np.array([part_sizes.get(part, 0) for part in range(4)])

    def fit(part_to_class: np.ndarray) -> list[kneser_ney.Level]:
        discriminative = kneser_ney.select_discriminative_ngrams(
            doc_freqs @ part_to_class,
            n_docs @ part_to_class,
            min_evidence,
            min_contrast,
        )
        return kneser_ney.fit_levels(
            ngrams, counts @ part_to_class, discriminative, order, discount
        )

    initial_model = ToxicityModel(fit(np.array([[1, 0], [0, 1], [0, 0], [0, 0]])))
    holdout = score_toxicity(sample.filter("part >= 2"), initial_model, keep=["label"])
    holdout = holdout.selectExpr("toxic_fit - ordinary_fit AS ratio", "label").toArrow()
    holdout = holdout.sort_by([("ratio", "ascending"), ("label", "ascending")])
    bias = sampling_bias(labels, key, label, documents_per_class)
    coefficients = _calibrate(
        holdout["ratio"].to_numpy(), holdout["label"].to_numpy(), bias
    )
    return ToxicityModel(
        fit(np.array([[1, 0], [0, 1], [1, 0], [0, 1]])), *coefficients.tolist()
    )
