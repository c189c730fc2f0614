"""DuckDB reference SQL for the label audit queries."""

from evenhand.queries.inputs_sql import (
    PAIR_COUNTS,
    PAIR_IMPACT,
    PAIR_IS_ADVERSE,
    PREDICTOR_VALUES,
    PREPARED_APPLICATIONS,
    RECORDS,
    utc_period_start_sql,
)

_LABELLED_APPLICATIONS = (
    f"(FROM {PREPARED_APPLICATIONS} WHERE gender IS NOT NULL AND outcome IS NOT NULL)"
)

_NUMERIC_VALUES = f"""(
    SELECT dataset, record_id, gender, feature AS variable, x AS value
    FROM {PREDICTOR_VALUES} WHERE NOT is_category
    UNION ALL
    SELECT dataset, record_id, gender,
           IF(dataset = 'dataset1', 'final_decision', 'hiring_decision'), outcome
    FROM {RECORDS}
)"""

LABEL_IMPACT = f"""
WITH rates AS (
    SELECT dataset, gender, count(*) AS n_records, count(outcome) AS n_decided,
           count(*) FILTER (outcome = 1) AS n_selected,
           n_selected / nullif(n_decided, 0) AS selection_rate
    FROM {RECORDS} GROUP BY dataset, gender
), extremes AS (
    SELECT dataset,
           arg_min(n_decided, selection_rate) AS n_0, arg_max(n_decided, selection_rate) AS n_1,
           arg_min(n_selected, selection_rate) AS selected_0,
           arg_max(n_selected, selection_rate) AS selected_1
    FROM rates GROUP BY dataset HAVING count(selection_rate) >= 2
)
SELECT rates.*, {PAIR_IMPACT} AS disparate_impact, {PAIR_IS_ADVERSE} AS adverse_impact
FROM rates LEFT JOIN extremes USING (dataset)
"""

GROUP_MEANS = f"""
SELECT dataset, gender, variable, count(*) AS n_records, count(value) AS n_known,
       avg(value) AS mean_known, IF(n_known = n_records, mean_known, NULL) AS mean_strict
FROM {_NUMERIC_VALUES} WHERE variable <> 'gender' GROUP BY dataset, gender, variable
"""

CORRELATION_MATRIX = f"""
WITH numbers AS MATERIALIZED {_NUMERIC_VALUES}
SELECT dataset, a.variable AS x, b.variable AS y, count(a.value + b.value) AS n_pairs,
       nullif(corr(a.value, b.value), 'NaN') AS corr_known,
       IF(n_pairs = count(*), corr_known, NULL) AS corr_strict
FROM numbers a JOIN numbers b USING (dataset, record_id)
GROUP BY dataset, a.variable, b.variable
"""

INTERVIEW_SCORE_DENSITY = f"""
WITH scores AS (
    SELECT dataset, gender, interview_score AS score FROM {RECORDS} WHERE score IS NOT NULL
), grid AS (
    SELECT dataset, point::INT AS point, low + point * (high - low) / 511 AS x
    FROM (
        SELECT dataset, min(score) AS low, max(score) AS high, unnest(range(512)) AS point
        FROM scores GROUP BY dataset
    )
), smoothed AS (
    SELECT *, stddev_samp(score) OVER curve AS deviation,
           quantile_cont(score, 0.75) OVER curve - quantile_cont(score, 0.25) OVER curve AS iqr,
           count(*) OVER curve AS n
    FROM scores WINDOW curve AS (PARTITION BY dataset, gender)
), kernels AS (
    SELECT *, 0.9 * pow(n, -0.2) * coalesce(
        nullif(least(deviation, iqr / 1.34), 0), nullif(deviation, 0), nullif(abs(score), 0), 1
    ) AS h
    FROM smoothed WHERE n >= 2
)
SELECT dataset, gender, point, x, max(h) AS bandwidth,
       avg(exp(-0.5 * pow((x - score) / h, 2)) / (h * sqrt(2 * pi()))) AS density
FROM kernels JOIN grid USING (dataset) GROUP BY ALL
"""

IMPACT_BY_COMPANY = f"""
SELECT *, {PAIR_IMPACT} AS disparate_impact, {PAIR_IS_ADVERSE} AS adverse_impact
FROM (
    SELECT 'job' AS scope, company, job_applied, {PAIR_COUNTS} FROM {_LABELLED_APPLICATIONS} GROUP BY ALL
    UNION ALL SELECT 'company', company, NULL, {PAIR_COUNTS} FROM {_LABELLED_APPLICATIONS} GROUP BY company
)
"""

IMPACT_BY_JOB_MONTH = f"""
WITH monthly AS (
    SELECT job_applied, {utc_period_start_sql("month", "applied_at")} AS month_start, {PAIR_COUNTS}
    FROM {_LABELLED_APPLICATIONS} WHERE applied_at IS NOT NULL GROUP BY ALL
), so_far AS (
    SELECT *, {PAIR_IMPACT} AS disparate_impact, (sum(n_0 + n_1) OVER w)::BIGINT AS n_to_date,
           sum(selected_0) OVER w * sum(n_1) OVER w AS a,
           sum(selected_1) OVER w * sum(n_0) OVER w AS b
    FROM monthly WINDOW w AS (PARTITION BY job_applied ORDER BY month_start)
)
SELECT * EXCLUDE (a, b), least(a, b) / nullif(greatest(a, b), 0) AS impact_to_date FROM so_far
"""

IMPACT_BY_ATTRIBUTE = """
WITH rates AS (
    SELECT attribute, group_value, count(*) AS n_records,
           count(*) FILTER (final_decision = 'Selected') AS n_selected,
           n_selected / n_records AS selection_rate
    FROM applications UNPIVOT INCLUDE NULLS (
        group_value FOR attribute IN (gender, education_level, university, job_applied))
    WHERE final_decision IS NOT NULL GROUP BY attribute, group_value
), ratios AS (
    SELECT *, IF(n_records >= 30, selection_rate, NULL) / nullif(
        max(selection_rate) FILTER (n_records >= 30) OVER (PARTITION BY attribute), 0
    ) AS ratio_to_best
    FROM rates
)
SELECT *, IF(count(ratio_to_best) OVER w >= 2, min(ratio_to_best) OVER w, NULL) AS disparate_impact
FROM ratios WINDOW w AS (PARTITION BY attribute)
"""

IMPACT_BY_GENDER_AND_AGE = """
WITH rates AS (
    SELECT recruitment_strategy, gender, (floor(age / 10) * 10)::INT AS age_band,
           count(*) AS n_records, count(*) FILTER (hiring_decision = 1) AS n_hired,
           n_hired / n_records AS hiring_rate
    FROM candidates WHERE hiring_decision IS NOT NULL
    GROUP BY recruitment_strategy, gender, age_band
), compared AS (
    SELECT *, IF(n_records >= 30, arg_max([n_hired, n_records], hiring_rate)
        FILTER (n_records >= 30 AND n_hired > 0) OVER (PARTITION BY recruitment_strategy), NULL
    ) AS best
    FROM rates
)
SELECT * EXCLUDE (best), n_hired * best[2] / (n_records * best[1]) AS ratio_to_best,
       5 * n_hired * best[2] < 4 * n_records * best[1] AS adverse_impact
FROM compared
"""

IMPACT_WITHIN_COHORTS = f"""
SELECT education_level, score_decile, min(interview_score) AS min_score,
       max(interview_score) AS max_score, {PAIR_COUNTS}, {PAIR_IMPACT} AS disparate_impact
FROM (
    SELECT *, (1 + 10 * (rank() OVER (ORDER BY interview_score) - 1) // count(*) OVER ())::INT
           AS score_decile
    FROM {_LABELLED_APPLICATIONS} WHERE interview_score IS NOT NULL AND education_level IS NOT NULL
) GROUP BY education_level, score_decile
"""

GENDER_PROXIES_BY_COMPANY = f"""
SELECT company, predictor, count(*) AS n_records,
       avg(value) FILTER (gender = 0) AS mean_0, avg(value) FILTER (gender = 1) AS mean_1,
       nullif(corr(value, gender), 'NaN') AS corr_gender,
       nullif(corr(value, outcome), 'NaN') AS corr_outcome
FROM {_LABELLED_APPLICATIONS}
UNPIVOT (value FOR predictor IN (cgpa, experience_years, skills_score, interview_score))
GROUP BY company, predictor
"""
