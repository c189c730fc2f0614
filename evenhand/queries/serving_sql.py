"""DuckDB reference SQL for the model publishing and request scoring queries."""

from evenhand.datasets import DATASETS
from evenhand.queries.inputs_sql import (
    BEST_MODEL_ORDER,
    FAIRNESS_METRICS,
    IS_MITIGATED,
    WITH_BACKGROUND,
    parse_decimal_sql,
    fairness_sql,
    quality,
    scorable_ids_sql,
    scored_background_sql,
    stored_probabilities_sql,
    utc_period_start_sql,
)

_PREDICTOR_FIELDS = [
    (dataset.name, field.name, field.header, field.name in dataset.categories)
    for dataset in DATASETS
    for field in dataset.fields
    if field.name in dataset.predictors
]
_IS_FOREST = "model = 'mitigated_rf'"

REQUEST_CTES = f"""
envelopes AS (
    SELECT request_id, sent_at, caller, document -> '$.data' AS data,
           IF(json_type(document) = 'OBJECT', coalesce(document ->> '$.dataset', 'dataset2'), NULL)
               AS dataset
    FROM (SELECT DISTINCT *, IF(json_valid(body), body, NULL) AS document FROM predict_requests)
), request_rows AS MATERIALIZED (
    SELECT request_id, sent_at, caller, record_no::INT AS record_no, dataset,
           CASE WHEN lower(dataset) IN ('dataset1', '1') THEN 'dataset1'
                WHEN dataset IS NOT NULL THEN 'dataset2' END AS route,
           IF(json_type(data) = 'ARRAY', json_extract(data, record_no - 1), data) AS record,
           CASE WHEN dataset IS NULL THEN 'bad_json' WHEN record_no = 0 THEN 'missing_data' END
               AS error
    FROM (
        SELECT *, unnest(CASE
            WHEN json_type(data) = 'OBJECT' THEN [1]
            WHEN json_array_length(data) > 0 THEN generate_series(1, json_array_length(data)::INT)
            ELSE [0] END) AS record_no
        FROM envelopes
    )
), request_values AS MATERIALIZED (
    SELECT request_id, record_no, route AS dataset, request_id || '/' || record_no AS record_id,
           feature, record ->> ('$.' || header) AS sent,
           IF(is_category, NULL, {parse_decimal_sql("sent")}) AS x, IF(is_category, sent, NULL) AS level
    FROM request_rows
    JOIN (VALUES {", ".join(map(str, _PREDICTOR_FIELDS))}) fields(route, feature, header, is_category)
        USING (route)
    WHERE error IS NULL
)"""

RESPONSE_CTES = f"""{REQUEST_CTES},
scorable_values AS (
    FROM request_values SEMI JOIN {scorable_ids_sql("request_values")} USING (dataset, record_id)
), answers AS (
    SELECT r.* EXCLUDE (error), (probability >= 0.5)::INT::VARCHAR AS prediction, probability,
           CASE WHEN r.error IS NOT NULL THEN r.error
                WHEN route NOT IN (SELECT dataset FROM model_leaves WHERE {_IS_FOREST})
                    THEN 'no_model'
                WHEN probability IS NULL THEN 'bad_record' END AS error
    FROM request_rows r
    LEFT JOIN {stored_probabilities_sql("scorable_values", _IS_FOREST)} scores
        ON scores.record_id = request_id || '/' || record_no
)"""

_PREDICTOR_COLUMNS = ", ".join(
    f"max({'level' if is_category else 'x'}) FILTER (feature = '{name}') AS {name}"
    for name, is_category in {
        name: is_category for _, name, _, is_category in _PREDICTOR_FIELDS
    }.items()
)

PARSED_REQUESTS = f"""
WITH {REQUEST_CTES}
SELECT request_id, record_no, r.dataset, route, {_PREDICTOR_COLUMNS}, error
FROM request_rows r LEFT JOIN request_values USING (request_id, record_no) GROUP BY ALL
"""

RESPONSES = f"""
WITH {RESPONSE_CTES}
SELECT request_id, record_no, dataset, prediction, probability, error FROM answers
"""

RESPONSES_WITH_FAIRNESS = f"""
{WITH_BACKGROUND}, {RESPONSE_CTES}
SELECT request_id, record_no, prediction, probability, error, {FAIRNESS_METRICS}
FROM answers LEFT JOIN {fairness_sql(scored_background_sql(_IS_FOREST), "dataset")} metrics
    ON metrics.dataset = IF(error IS NULL, route, NULL)
"""

REQUEST_ERROR_SUMMARY = f"""
WITH {RESPONSE_CTES}
SELECT caller, {utc_period_start_sql("month", "sent_at")} AS month_start,
       count(*) FILTER (record_no IS NULL) AS n_deliveries,
       count(DISTINCT request_id) AS n_requests,
       count(*) FILTER (error = 'bad_json') AS n_bad_json,
       count(*) FILTER (error = 'missing_data') AS n_missing_data,
       count(*) FILTER (error = 'no_model') AS n_no_model,
       count(*) FILTER (error = 'bad_record') AS n_bad_record,
       count(probability) AS n_scored, count(*) FILTER (prediction = '1') AS n_selected
FROM (FROM answers UNION ALL BY NAME FROM predict_requests) GROUP BY ALL
"""

BEST_STORED_MODELS = f"""
{WITH_BACKGROUND}, scored AS MATERIALIZED {scored_background_sql(IS_MITIGATED)}
SELECT dataset, model, n_scores AS n_records, auc, f1, accuracy, mean_probability
FROM {quality("scored", "dataset, model")}
JOIN (SELECT dataset, model, avg(probability) AS mean_probability FROM scored GROUP BY ALL)
    USING (dataset, model)
QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY {BEST_MODEL_ORDER}) = 1
"""
