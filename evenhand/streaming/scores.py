"""Incrementally update the current scores and their fairness metrics from the score log."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import DataStreamWriter

from evenhand.functions.encoding import predicted_class
from evenhand.operators.columns import union_by_name, prepend_tag_columns
from evenhand.operators.fairness import FAIRNESS_METRICS, compute_fairness_from_counts
from evenhand.operators.prepare import is_labelled
from evenhand.operators.scores import (
    RECORD_KEY,
    SCORE_KEY,
    SCORE_ORDER_COLUMNS,
    get_latest_rows,
)
from evenhand.sources.tables import SCORES_SCHEMA
from evenhand.streaming.job import StreamJob
from evenhand.streaming.tables import BatchTable, KeyedTable

_CELL_KEY = ["dataset", "model", "gender", "outcome", "prediction"]
_COUNTS_SCHEMA = (
    "dataset string, model string, gender int, outcome int, prediction int, n bigint"
)

RECORDS_PER_RANGE = 10_000_000
# Key ranges map round-robin to this many partitions, to cap the directory count for sparse keys.
_PARTITIONS = 256


def _get_latest_scores(scores: DataFrame) -> DataFrame:
    return get_latest_rows(scores, SCORE_KEY, SCORE_ORDER_COLUMNS)


def _key_in_ranges(key_ranges: Iterable[tuple[int, int]]) -> Column:
    """Build a ``record_id`` range predicate that lets Parquet statistics prune the scan."""
    predicates = [f"record_id BETWEEN {low} AND {high}" for low, high in key_ranges]
    return expr(" OR ".join(predicates) or "false")


class ScoreUpserter(StreamJob):
    """Upserts new, duplicate, corrected and late scores into the table of current scores.

    The table is partitioned by ranges of ``records_per_range`` keys. This value must not change
    for the lifetime of the table.
    """

    schema = SCORES_SCHEMA
    _stored_schema = SCORES_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        records_per_range: int = RECORDS_PER_RANGE,
    ):
        super().__init__(spark, output)
        self._partition = expr(
            f"pmod(record_id DIV {records_per_range}, {_PARTITIONS})"
        )
        self.scores = KeyedTable(
            spark,
            f"{output}/scores",
            self._stored_schema,
            SCORE_KEY,
            SCORE_ORDER_COLUMNS,
            self._partition,
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch of the score log."""
        self.scores.append(_get_latest_scores(batch_df), batch_id)

    def writer(self, input_df: DataFrame) -> DataStreamWriter:
        return input_df.writeStream.foreachBatch(self.absorb)

    def result(self) -> DataFrame:
        """Return the current score and ``prediction`` for each record and model."""
        return self.scores.read().withColumn(
            "prediction", predicted_class(col("probability"))
        )


class FairnessMonitor(ScoreUpserter):
    """Upserts scores and updates each model's fairness metrics against the outcomes in ``records``.

    Each batch subtracts superseded scores from the stored confusion counts and adds their
    replacements. Scores are stored with the gender and outcome they were counted under, and a
    batch reads only the affected key ranges of scores and records. If batches repeatedly hit the
    same ranges, as in a backfill, pass ``records`` through
    :func:`evenhand.operators.joins.kept_for_joins`.
    """

    _stored_schema = f"{SCORES_SCHEMA}, gender int, outcome int"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        records: DataFrame,
        records_per_range: int = RECORDS_PER_RANGE,
    ):
        super().__init__(spark, output, records_per_range)
        self._records = records.select(*RECORD_KEY, "gender", "outcome")
        self._counts = BatchTable(spark, f"{output}/counts", _COUNTS_SCHEMA)
        self._report = BatchTable(spark, f"{output}/report", self._metrics().schema)

    def _metrics(self) -> DataFrame:
        metrics = compute_fairness_from_counts(
            self._counts.read(), ["dataset", "model"]
        )
        return metrics.select("dataset", "model", "n_scores", *FAIRNESS_METRICS)

    def _updated_counts(self, changes: DataFrame, batch_id: int) -> DataFrame:
        classified = changes.withColumn(
            "prediction", predicted_class(col("probability"))
        )
        deltas = (
            classified.dropna(subset=["prediction"])
            .filter(is_labelled())
            .select(*_CELL_KEY, "n")
        )
        counts = union_by_name([self._counts.read(before=batch_id), deltas]).groupBy(
            *_CELL_KEY
        )
        return counts.agg(F.sum("n").alias("n")).filter(col("n") > 0)

    def _spans(self, batch_df: DataFrame) -> dict[int, tuple[int, int]]:
        """Return the batch's minimum and maximum ``record_id`` for each affected partition."""
        key = col("record_id")
        key_ranges = (
            batch_df.groupBy(self._partition).agg(F.min(key), F.max(key)).collect()
        )
        return {
            partition: (low, high)
            for partition, low, high in key_ranges
            if low is not None
        }

    def _upsert(self, latest: DataFrame, batch_id: int) -> None:
        key_ranges = self._spans(latest)
        records = self._records.filter(_key_in_ranges(key_ranges.values()))
        incoming = latest.join(records, RECORD_KEY, "left").persist()
        existing = self.scores.look_up(
            latest, before=batch_id, touched=key_ranges.keys()
        ).persist()
        try:
            changes = union_by_name(
                [
                    prepend_tag_columns(existing, n=-1),
                    prepend_tag_columns(
                        _get_latest_scores(union_by_name([existing, incoming])), n=1
                    ),
                ]
            )
            self._counts.replace(self._updated_counts(changes, batch_id), batch_id)
            self.scores.append(incoming, batch_id)
        finally:
            existing.unpersist()
            incoming.unpersist()

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        # Persist to avoid rereading the batch's source files on every action.
        latest = _get_latest_scores(batch_df).persist(StorageLevel.DISK_ONLY)
        try:
            self._upsert(latest, batch_id)
        finally:
            latest.unpersist()
        self._report.replace(self._metrics(), batch_id)

    def result(self) -> DataFrame:
        """Return the stored fairness report."""
        return self._report.read()
