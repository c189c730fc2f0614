"""DuckDB reference SQL for the individual pipeline steps."""

from evenhand.datasets import CANDIDATES
from evenhand.queries.audit_sql import LABEL_IMPACT
from evenhand.queries.evaluation_sql import MODEL_SCORECARD
from evenhand.queries.inputs_sql import (
    LOGGED_SCORES,
    PREPARED,
    RECORDS,
    WITH_BACKGROUND,
    parse_decimal_sql,
    fairness_sql,
    scored_background_sql,
)
from evenhand.queries.preparation_sql import SPLIT_LINES

_FAIRNESS = fairness_sql(LOGGED_SCORES, "dataset, model")

REIMPORTED_CANDIDATES = """
SELECT record_id, COLUMNS('^(age|gender|education_level|experience_years|previous_.*)$')::BIGINT,
       distance_from_company, COLUMNS('_score$|recruitment_strategy|hiring_decision')::BIGINT
FROM candidates
"""

BINARY_CODES = """
SELECT column_name, raw, (raw = IF(column_name = 'gender', 'Male', 'Selected'))::INT AS code,
       count(*) AS n_records
FROM applications UNPIVOT INCLUDE NULLS (raw FOR column_name IN (gender, final_decision))
GROUP BY ALL
"""

EDUCATION_CODES = """
SELECT education_level AS raw, IF(raw IN ('Bachelors', 'Masters'), raw, NULL) AS level,
       CASE raw WHEN 'Bachelors' THEN 1 WHEN 'Masters' THEN 2 END AS code, count(*) AS n_records
FROM applications GROUP BY education_level
"""

INTEGER_READINGS = f"""
SELECT column_name, raw, count(*) AS n_records, TRY_CAST(trunc({parse_decimal_sql("raw")}) AS INT) AS number
FROM (
    SELECT unnest({[field.name for field in CANDIDATES.fields]}) AS column_name,
           unnest(fields) AS raw
    FROM {SPLIT_LINES} WHERE dataset = 'dataset2' AND line_no <> 1 AND len(fields) = 11
) WHERE column_name <> 'distance_from_company' GROUP BY column_name, raw
"""

ANONYMOUS_APPLICATIONS = """
SELECT * EXCLUDE (applicant_id, applicant_name, university, company, job_applied) FROM applications
"""

PREPARED_RECORDS = f"""
SELECT * EXCLUDE (company, job_applied, applied_at)
         REPLACE (recruitment_strategy::VARCHAR AS recruitment_strategy)
FROM {RECORDS}
"""

NUMERIC_CANDIDATES = """
SELECT * EXCLUDE (record_id, education_level, recruitment_strategy) FROM candidates
"""

INTERVIEW_SCORES = f"SELECT dataset, gender, interview_score AS value FROM {RECORDS}"

SELECTED_WOMEN = f"""
SELECT dataset, record_id, gender, outcome FROM {RECORDS} WHERE gender = 0 AND outcome = 1
"""

CELL_COUNTS = f"SELECT dataset, gender, outcome, count(*) AS n_records FROM {RECORDS} GROUP BY ALL"

SELECTION_RATES = (
    f"SELECT * EXCLUDE (disparate_impact, adverse_impact) FROM ({LABEL_IMPACT})"
)

DISPARATE_IMPACT = f"""
SELECT dataset, disparate_impact, adverse_impact, sum(n_records)::BIGINT AS n_records
FROM ({LABEL_IMPACT}) GROUP BY ALL
"""

MEANS_SIDE_BY_SIDE = " UNION ALL BY NAME ".join(f"""(
SELECT dataset, gender, avg(COLUMNS({[*dataset.measures, "outcome"]})) FROM {table} GROUP BY ALL
)""" for dataset, table in PREPARED)

ACCURACY = f"SELECT dataset, model, accuracy FROM ({MODEL_SCORECARD})"

F1 = f"SELECT dataset, model, f1 FROM ({MODEL_SCORECARD})"

ROC_AUC = f"""
SELECT dataset, model, tp + fn AS n_positive, fp + tn AS n_negative, auc FROM ({MODEL_SCORECARD})
"""

BEST_MODEL = (
    f"SELECT dataset, model, auc, f1, accuracy FROM ({MODEL_SCORECARD}) WHERE is_best"
)

DEMOGRAPHIC_PARITY = f"""
SELECT dataset, model, selected_0 / nullif(n_0, 0) AS rate_0, selected_1 / nullif(n_1, 0) AS rate_1,
       demographic_parity
FROM {_FAIRNESS}
"""

EQUALIZED_ODDS = f"SELECT dataset, model, equalized_odds FROM {_FAIRNESS}"

DISPARATE_IMPACT_RATIO = f"""
SELECT dataset, model, disparate_impact_ratio, adverse_impact FROM {_FAIRNESS}
"""

_BOOSTED_BACKGROUND = scored_background_sql("model = 'mitigated_xgb'")

BACKGROUND_RESIDUALS = f"""
{WITH_BACKGROUND}
SELECT dataset, model, record_id, gender, outcome, probability,
       (probability >= 0.5)::INT AS prediction, outcome - probability AS residual
FROM {_BOOSTED_BACKGROUND}
"""

EXPLAINED_CASES = f"""
{WITH_BACKGROUND}
SELECT * REPLACE (
    gender::DOUBLE AS gender, age::DOUBLE AS age, previous_companies::DOUBLE AS previous_companies,
    skill_score::DOUBLE AS skill_score, personality_score::DOUBLE AS personality_score
)
FROM ({PREPARED_RECORDS})
WHERE (dataset, record_id) IN (SELECT (dataset, min(record_id)) FROM background GROUP BY dataset)
"""
