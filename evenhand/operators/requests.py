"""Parse JSON prediction requests into typed records and return a prediction or error for each.

A body is ``{"dataset": ..., "data": ...}``, where ``data`` is one prepared record or an array of
them. Parsing and scoring need no shuffle, so they work in both batch and streaming queries.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    get,
    lit,
    lower,
    map_from_arrays,
    md5,
    posexplode_outer,
    try_parse_json,
    when,
)

from evenhand.datasets import APPLICATIONS, CANDIDATES, DATASETS
from evenhand.functions.encoding import parse_decimal, predicted_class
from evenhand.functions.reshape import prevent_filter_pushdown, alias_columns
from evenhand.functions.utc import month_start
from evenhand.models.base import Model
from evenhand.models.recipe import Recipe

ERRORS = BAD_JSON, MISSING_DATA, NO_MODEL, BAD_RECORD = (
    "bad_json",
    "missing_data",
    "no_model",
    "bad_record",
)

RESPONSE_COLUMNS = ("dataset", "prediction", "probability", "error")

# Lowercase dataset names that route to the applications model. All others route to candidates.
_APPLICATIONS_ALIASES = ("dataset1", "1")

_HEADERS = {
    dataset.name: {
        f.name: f.header for f in dataset.fields if f.name in dataset.predictors
    }
    for dataset in DATASETS
}
PREDICTORS = list(
    dict.fromkeys(name for headers in _HEADERS.values() for name in headers)
)


def _append_sentinel(body: Column) -> Column:
    """Append a sentinel object containing the body's hash and parse both as a JSON array.

    The parser ignores content after the first value. The sentinel is the second element only if
    the body is exactly one JSON value, and the hash prevents a body from forging its own sentinel.
    """
    wrapped = concat(lit("["), body, lit(',{"dataset":"'), md5(body), lit('"}]'))
    return try_parse_json(wrapped).try_cast(
        "array<struct<dataset: string, data: variant>>"
    )


def _records(data: Column) -> Column:
    """Cast ``data`` to an array of records with known fields as strings; null for other shapes."""
    headers = dict.fromkeys(
        h for field_headers in _HEADERS.values() for h in field_headers.values()
    )
    record_schema = f"struct<{', '.join(f'{header}: string' for header in headers)}>"
    is_object = data.try_cast("struct<>").isNotNull()
    return when(is_object, array(data.try_cast(record_schema))).otherwise(
        data.try_cast(f"array<{record_schema}>")
    )


def _extract_raw_field(name: str) -> Column:
    route_values = [
        when(col("route") == route, col("record")[headers[name]])
        for route, headers in _HEADERS.items()
        if name in headers
    ]
    return coalesce(*route_values)


def _parse_predictor(name: str) -> Column:
    is_categorical = any(name in dataset.categories for dataset in DATASETS)
    return col(name) if is_categorical else parse_decimal(col(name))


def parse_requests(requests_df: DataFrame) -> DataFrame:
    """Explode ``body`` into records with ``record_no``, ``dataset``, ``route`` and the predictors.

    ``dataset`` echoes the request, and unparseable values become null. A request with no records
    produces a single row with ``record_no`` 0 and an ``error``.

    For duplicate JSON keys, the last value is used. Spark supports this only through the session
    setting ``spark.sql.variant.allowDuplicateKeys``, which this function enables as a side effect.
    """
    requests_df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    passthrough_cols = [name for name in requests_df.columns if name != "body"]
    envelope = when(get("parsed", 1)["dataset"] == col("mark"), get("parsed", 0))
    dataset = when(
        envelope.isNotNull(), coalesce(envelope["dataset"], lit(CANDIDATES.name))
    )
    route = when(lower("dataset").isin(*_APPLICATIONS_ALIASES), APPLICATIONS.name).when(
        col("dataset").isNotNull(), CANDIDATES.name
    )
    error = when(col("dataset").isNull(), BAD_JSON).when(
        col("index").isNull(), MISSING_DATA
    )
    # Each step projects the expressions that the next one reuses. If inlined, they generate a
    # Java method that is too large for the JIT compiler.
    return (
        requests_df.withColumns(
            {"parsed": _append_sentinel(col("body")), "mark": md5("body")}
        )
        .select(
            *passthrough_cols, dataset.alias("dataset"), envelope["data"].alias("_data")
        )
        .withColumn("route", route)
        .select("*", posexplode_outer(_records(col("_data"))).alias("index", "record"))
        .select(
            *passthrough_cols,
            coalesce(col("index") + 1, lit(0)).alias("record_no"),
            "dataset",
            "route",
            *[_extract_raw_field(name).alias(name) for name in PREDICTORS],
            error.alias("error"),
        )
        .withColumns({name: _parse_predictor(name) for name in PREDICTORS})
    )


def predict_requests(parsed_df: DataFrame, served: Mapping[str, Model]) -> DataFrame:
    """Add ``probability`` and ``prediction`` using each route's model, or set ``error``."""
    route_scores_df = parsed_df
    probabilities = [lit(None).cast("double")]
    for route, model in served.items():
        route_scores_df = model.score(route_scores_df, f"_{route}")
        probabilities.append(when(col("route") == route, col(f"_{route}")))
    scoring_error = when(~col("route").isin(list(served)), NO_MODEL).when(
        col("probability").isNull(), BAD_RECORD
    )
    probability = prevent_filter_pushdown(coalesce(*probabilities)).alias("probability")
    scored_df = route_scores_df.select(*parsed_df.columns, probability)
    return scored_df.withColumns(
        {
            "prediction": predicted_class(col("probability")).cast("string"),
            "error": coalesce("error", scoring_error),
        }
    )


def scale_requests(parsed_df: DataFrame, recipes: Mapping[str, Recipe]) -> DataFrame:
    """Return one ``scaled_value`` row per record and ``term`` retained by its route's recipe."""
    route_terms = []
    for route, recipe in recipes.items():
        scaled = recipe.scaled()
        terms = map_from_arrays(lit(list(scaled)), array(*scaled.values()))
        route_terms.append(
            when(col("route") == route, terms.cast("map<string, double>"))
        )
    return parsed_df.select(
        "*", explode(coalesce(*route_terms)).alias("term", "scaled_value")
    )


def summarise_responses(responses_df: DataFrame) -> DataFrame:
    """Count deliveries, distinct requests and responses by type, per caller and month.

    ``responses_df`` contains the rows of every delivery, including duplicate deliveries.
    """
    month = month_start(col("sent_at")).alias("month_start")
    dedup_keys = ["request_id", "record_no", "error", "prediction"]
    deduplicated_df = responses_df.groupBy("caller", month, *dedup_keys).agg(
        count("*").alias("copies")
    )
    is_first_record = col("record_no") <= 1
    counts = {
        "n_deliveries": F.sum(when(is_first_record, col("copies"))),
        "n_requests": count_if(is_first_record),
        **{f"n_{error}": count_if(col("error") == error) for error in ERRORS},
        "n_scored": count_if(col("error").isNull()),
        "n_selected": count_if(col("prediction") == "1"),
    }
    return deduplicated_df.groupBy("caller", "month_start").agg(*alias_columns(counts))
