"""DuckDB reference SQL for the weighting and recipe queries."""

from evenhand.queries.inputs_sql import PREDICTOR_VALUES, PREPARED_APPLICATIONS, RECORDS
from evenhand.queries.serving_sql import REQUEST_CTES


def _n_cells_sql(keys: str) -> str:
    return f"count(DISTINCT (gender, outcome)) OVER (PARTITION BY {keys})"


def _weight_sql(keys: str) -> str:
    cell_size = f"count(*) OVER (PARTITION BY {keys}, gender, outcome)"
    return f"count(*) OVER (PARTITION BY {keys}) / ({_n_cells_sql(keys)} * {cell_size})"


def _z_score_sql(expr: str) -> str:
    return f"({expr} - avg({expr}) OVER ()) / nullif(stddev_samp({expr}) OVER (), 0)"


RECORD_WEIGHTS = f"""
SELECT dataset, record_id, gender, outcome, {_weight_sql("dataset")} AS weight FROM {RECORDS}
"""

CELL_WEIGHTS = f"""
SELECT dataset, gender, outcome, count(*) AS n_records, weight FROM ({RECORD_WEIGHTS}) GROUP BY ALL
"""

WEIGHTS_WITHIN_COMPANY = f"""
SELECT record_id, company, gender, outcome, ({_n_cells_sql("company")})::INT AS n_cells,
       {_weight_sql("company")} AS weight
FROM {PREPARED_APPLICATIONS} WHERE gender IS NOT NULL AND outcome IS NOT NULL
"""

REWEIGHTED_BALANCE = f"""
SELECT dataset, gender, variable, count(*) AS n_records, sum(weight) AS weight_sum,
       avg(value) AS plain_mean, sum(weight * value) / sum(weight) AS weighted_mean
FROM (
    SELECT dataset, gender, {_weight_sql("dataset, feature")} AS weight,
           IF(feature = 'gender', 'outcome', feature) AS variable,
           IF(feature = 'gender', outcome, x) AS value
    FROM {PREDICTOR_VALUES} WHERE is_complete AND NOT is_category
) GROUP BY ALL
"""

_RECIPE_CTES = f"""
predictor_values AS MATERIALIZED {PREDICTOR_VALUES},
levels AS (
    SELECT dataset, feature, level FROM predictor_values
    WHERE dataset = 'dataset2' AND level IS NOT NULL
    UNION SELECT 'dataset1', 'education_level', unnest(['Bachelors', 'Masters'])
), terms AS (
    SELECT dataset, feature, level AS category, feature || '_' || level AS term FROM levels
    QUALIFY rank() OVER (PARTITION BY dataset, feature ORDER BY TRY_CAST(level AS INT), level) > 1
    UNION SELECT dataset, feature, NULL, feature FROM predictor_values WHERE NOT is_category
), recipe AS (
    SELECT dataset, feature, category, term, count(DISTINCT value) > 1 AS kept,
           IF(kept, avg(value), NULL) AS center, IF(kept, stddev_samp(value), NULL) AS spread
    FROM (
        SELECT *, IF(is_complete, coalesce(x, (level = category)::DOUBLE), NULL) AS value
        FROM terms JOIN predictor_values USING (dataset, feature)
    ) GROUP BY dataset, feature, category, term
)"""

RECIPE_TERMS = (
    f"WITH {_RECIPE_CTES} SELECT dataset, term, kept, center, spread FROM recipe"
)

FEATURE_TABLE = f"""
SELECT record_id, outcome, {_weight_sql("dataset")} AS weight, {_z_score_sql("gender")} AS z_gender,
       {_z_score_sql("(education_level = 'Masters')::INT")} AS z_masters, {_z_score_sql("cgpa")} AS z_cgpa,
       {_z_score_sql("experience_years")} AS z_experience_years,
       {_z_score_sql("skills_score")} AS z_skills_score,
       {_z_score_sql("interview_score")} AS z_interview_score
FROM {PREPARED_APPLICATIONS}
WHERE education_level IS NOT NULL
  AND gender + outcome + cgpa + experience_years + skills_score + interview_score IS NOT NULL
"""

SCALED_REQUESTS = f"""
WITH {_RECIPE_CTES}, {REQUEST_CTES}
SELECT request_id, record_no, term, dataset AS route,
       (coalesce(x, (known.level = category)::DOUBLE) - center) / spread AS scaled_value
FROM request_values
JOIN recipe USING (dataset, feature)
LEFT JOIN levels known USING (dataset, feature, level)
WHERE kept
"""
