"""Deduplicate the score log to the latest scores and join them to their records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, inline, lit, struct, when

from evenhand.functions.encoding import predicted_class
from evenhand.operators.prepare import is_labelled

RECORD_KEY = ["record_id", "dataset"]
SCORE_KEY = ["record_id", "model", "dataset"]
SCORE_ORDER_COLUMNS = ["scored_at", "score_id"]

_MAX_PIVOT_MODELS = 32


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ordered by ``order_cols``.

    Partial aggregation drops older rows before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *order_cols)]
    latest_df = df.groupBy(*keys).agg(
        F.max(struct(*order_cols, *value_cols)).alias("_latest")
    )
    return latest_df.select(*keys, "_latest.*").select(*df.columns)


def get_latest_scores(log_df: DataFrame) -> DataFrame:
    """Return the latest score for each record and model, even if its probability is null.

    Models are pivoted into one row per record, so the single shuffle is on the record key and is
    reused by the join to the records. A log with too many models to pivot needs a second shuffle.
    """
    models = log_df.select("model").distinct().take(_MAX_PIVOT_MODELS + 1)
    if not 0 < len(models) <= _MAX_PIVOT_MODELS:
        return get_latest_rows(log_df, SCORE_KEY, SCORE_ORDER_COLUMNS)
    value_cols = [
        name
        for name in log_df.columns
        if name not in (*SCORE_KEY, *SCORE_ORDER_COLUMNS)
    ]
    score = struct(*SCORE_ORDER_COLUMNS, *value_cols)
    model_names = [
        lit(row.model).cast(log_df.schema["model"].dataType) for row in models
    ]
    # A score's position in the row identifies its model, so the name is added after the shuffle.
    latest_scores = [
        F.max(when(col("model").eqNullSafe(name), score)).withField("model", name)
        for name in model_names
    ]
    pivoted_df = log_df.groupBy(*RECORD_KEY).agg(
        array_compact(array(*latest_scores)).alias("_scores")
    )
    return pivoted_df.select(*RECORD_KEY, inline("_scores")).select(*log_df.columns)


def with_predictions(records: DataFrame, scores: DataFrame) -> DataFrame:
    """Left join records to their scores and add the predicted class.

    An unscored record produces one row with null score columns.
    """
    joined_df = records.join(scores, RECORD_KEY, "left")
    return joined_df.withColumn("prediction", predicted_class(col("probability")))


def with_outcomes(scores: DataFrame, records: DataFrame) -> DataFrame:
    """Inner join scores with a non-null probability to records with an outcome of 0 or 1."""
    return scores.dropna(subset=["probability"]).join(
        records.filter(is_labelled()), RECORD_KEY
    )
