"""DuckDB reference SQL for the gender swap report. Other explanations are tested by brute force."""

from evenhand.queries.inputs_sql import (
    WITH_BACKGROUND,
    scored_background_sql,
    stored_probabilities_sql,
)

GENDER_SWAP_EFFECT = f"""
{WITH_BACKGROUND},
swapped AS (SELECT * REPLACE (IF(feature = 'gender', 1 - x, x) AS x) FROM background)
SELECT dataset, model, gender, count(*) AS n_records,
       avg(own.probability) AS mean_probability, avg(other.probability) AS mean_swapped,
       count(*) FILTER (own.probability < 0.5 AND other.probability >= 0.5) AS n_gained,
       count(*) FILTER (own.probability >= 0.5 AND other.probability < 0.5) AS n_lost
FROM {scored_background_sql()} own
JOIN {stored_probabilities_sql("swapped")} other USING (dataset, record_id, model)
WHERE gender IN (0, 1) GROUP BY ALL
"""
