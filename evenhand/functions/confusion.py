"""Confusion matrix counts and the metrics derived from them."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from evenhand.functions.rates import Rate


class ConfusionMatrix(NamedTuple):
    """True and false positives and negatives. Outcome 1 is the positive class."""

    tp: Column
    fp: Column
    fn: Column
    tn: Column

    @classmethod
    def counting(
        cls, actual: Column, predicted: Column, weight: Column | int = 1
    ) -> ConfusionMatrix:
        """Build aggregate counts from two boolean columns, weighting each row by ``weight``.

        Rows where either column is null are not counted.
        """
        cells = (
            actual & predicted,
            ~actual & predicted,
            actual & ~predicted,
            ~actual & ~predicted,
        )
        return cls(*[F.sum(when(cell, weight).otherwise(0)) for cell in cells])

    @classmethod
    def of_tally(
        cls, positives: Column, negatives: Column, predicted: Column
    ) -> ConfusionMatrix:
        """Build the matrix for a row of pre-aggregated label counts that share one prediction."""
        indicator = predicted.cast("int")
        return cls(
            *[
                n * mask
                for mask in (indicator, 1 - indicator)
                for n in (positives, negatives)
            ]
        )

    @classmethod
    def from_columns(cls, suffix: str = "") -> ConfusionMatrix:
        """Build the matrix from the columns that :meth:`to_columns` names with the same suffix."""
        return cls(*[col(name + suffix) for name in cls._fields])

    def to_columns(self, suffix: str = "") -> dict[str, Column]:
        """Return the counts keyed by ``tp``, ``fp``, ``fn`` and ``tn`` plus the suffix."""
        return {name + suffix: count for name, count in self._asdict().items()}

    @property
    def total(self) -> Column:
        """The number of rows counted."""
        return self.tp + self.fp + self.fn + self.tn

    def measures(self) -> dict[str, Rate]:
        """Return all twelve classification metrics, keyed by name."""
        tp, fp, fn, tn = self
        positive = tp + fn
        negative = fp + tn
        selected = tp + fp
        rejected = fn + tn
        return {
            "tpr": Rate(tp, positive),
            "tnr": Rate(tn, negative),
            "ppv": Rate(tp, selected),
            "npv": Rate(tn, rejected),
            "fnr": Rate(fn, positive),
            "fpr": Rate(fp, negative),
            "fdr": Rate(fp, selected),
            "for": Rate(fn, rejected),
            "threat_score": Rate(tp, positive + fp),
            "f1": Rate(2 * tp, positive + selected),
            "accuracy": Rate(tp + tn, positive + negative),
            "positive_rate": Rate(selected, positive + negative),
        }
