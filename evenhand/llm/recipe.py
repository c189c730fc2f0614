"""The standard training mix, shared by the corpus pipeline and the mix report."""

from __future__ import annotations

from pyspark.sql import DataFrame

from evenhand.llm.mixing import Mix, cycle_weights, mix_sources
from evenhand.llm.words import word_count

WEIGHT_PATTERN = (3, 1, 2)
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2


def build_standard_mix(docs: DataFrame) -> Mix:
    """Build the standard mix, with source weights cycling through 3, 1, 2.

    The budget is 150% of the corpus word count, and each document is used at most twice.
    """
    weights = cycle_weights(docs, WEIGHT_PATTERN)
    n_words = word_count("text")
    return mix_sources(
        docs, weights, n_words, budget_share=BUDGET_SHARE, max_epochs=MAX_EPOCHS
    )
