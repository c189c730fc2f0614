"""DuckDB reference SQL for the streaming jobs' output after a full log replay."""

from evenhand.queries.inputs_sql import (
    CURRENT_SCORES,
    PAIR_COUNTS,
    PAIR_IMPACT,
    PAIR_IS_ADVERSE,
    PREPARED_APPLICATIONS,
    utc_period_start_sql,
)
from evenhand.queries.preparation_sql import SPLIT_LINES
from evenhand.queries.serving_sql import RESPONSE_CTES

LOADED_FILE_COUNTS = rf"""
SELECT dataset, file_id, count(fields) AS n_records, count(*) - count(fields) AS n_malformed,
       count(*) FILTER (IF(dataset = 'dataset1', fields[-1] = 'Selected',
                           trunc(TRY_CAST(fields[-1] AS DOUBLE)) = 1)) AS n_selected
FROM csv_lines
LEFT JOIN (FROM {SPLIT_LINES} WHERE len(fields) = IF(dataset = 'dataset1', 12, 11))
    USING (dataset, file_id, line_no)
WHERE line_no <> 1 AND regexp_matches(line_text, '\S') GROUP BY ALL
"""

MONTHLY_COMPANY_IMPACT = f"""
SELECT company, {utc_period_start_sql("month", "applied_at")} AS month_start, {PAIR_COUNTS},
       {PAIR_IMPACT} AS disparate_impact, {PAIR_IS_ADVERSE} AS adverse_impact
FROM {PREPARED_APPLICATIONS}
WHERE gender IS NOT NULL AND outcome IS NOT NULL AND applied_at IS NOT NULL
GROUP BY company, month_start
"""

DATED_RESPONSES = f"""
WITH {RESPONSE_CTES}
SELECT request_id, record_no, sent_at, dataset, prediction, probability, error FROM answers
"""

WEEKLY_PARITY = f"""
WITH {RESPONSE_CTES}, decisions AS (
    SELECT route, sent_at, x AS gender, prediction::INT AS outcome
    FROM answers JOIN request_values USING (request_id, record_no)
    WHERE error IS NULL AND feature = 'gender' AND x IN (0, 1)
)
SELECT route, {utc_period_start_sql("week", "sent_at")} AS week_start, {PAIR_COUNTS},
       abs(selected_0 / nullif(n_0, 0) - selected_1 / nullif(n_1, 0)) AS demographic_parity,
       {PAIR_IMPACT} AS disparate_impact_ratio
FROM decisions GROUP BY route, week_start
"""

LATEST_SCORES = f"""
SELECT dataset, model, record_id, score_id, scored_at, probability,
       (probability >= 0.5)::INT AS prediction
FROM {CURRENT_SCORES}
"""
