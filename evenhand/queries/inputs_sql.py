"""Shared DuckDB subqueries and expressions for the reference SQL."""

from evenhand.datasets import APPLICATIONS, CANDIDATES

DECIMAL_PATTERN = r"'[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'"


def parse_decimal_sql(expr: str) -> str:
    """Build SQL that parses a decimal string as a double, or returns null if it is invalid."""
    return f"IF(regexp_full_match({expr}, {DECIMAL_PATTERN}), TRY_CAST({expr} AS DOUBLE), NULL)"


def utc_period_start_sql(period: str, timestamp: str) -> str:
    """Build SQL that truncates a timestamp to the first day of its UTC month or week."""
    return f"date_trunc('{period}', make_timestamp(epoch_us({timestamp})))::DATE"


PREPARED_APPLICATIONS = """(
    SELECT 'dataset1' AS dataset, record_id, company, job_applied, applied_at,
           (gender = 'Male')::INT AS gender,
           IF(education_level IN ('Bachelors', 'Masters'), education_level, NULL)
               AS education_level,
           cgpa, experience_years, skills_score, interview_score,
           (final_decision = 'Selected')::INT AS outcome
    FROM applications
)"""

PREPARED_CANDIDATES = """(
    SELECT 'dataset2' AS dataset, * EXCLUDE (hiring_decision), hiring_decision AS outcome
    FROM candidates
)"""

PREPARED = [(APPLICATIONS, PREPARED_APPLICATIONS), (CANDIDATES, PREPARED_CANDIDATES)]

RECORDS = f"(FROM {PREPARED_APPLICATIONS} UNION ALL BY NAME FROM {PREPARED_CANDIDATES})"

# Long format, one row per record and predictor: x holds numeric values, level categorical ones.
PREDICTOR_VALUES = "({})".format(
    " UNION ALL ".join(
        f"""
    SELECT dataset, record_id, gender, outcome, '{name}' AS feature, {feature_no} AS feature_no,
           {"NULL" if name in dataset.categories else name}::DOUBLE AS x,
           {name if name in dataset.categories else "NULL"}::VARCHAR AS level,
           {name in dataset.categories} AS is_category,
           (outcome IN (0, 1) AND {" AND ".join(f"{p} IS NOT NULL" for p in dataset.predictors)})
               IS TRUE AS is_complete
    FROM {table}"""
        for dataset, table in PREPARED
        for feature_no, name in enumerate(dataset.predictors, 1)
    )
)

CURRENT_SCORES = """(
    FROM model_scores
    QUALIFY row_number() OVER (
        PARTITION BY dataset, model, record_id ORDER BY scored_at DESC, score_id DESC) = 1
)"""

LOGGED_SCORES = f"""(
    FROM {CURRENT_SCORES} JOIN {RECORDS} USING (dataset, record_id)
    WHERE probability IS NOT NULL AND outcome IN (0, 1)
)"""

PAIR_COUNTS = """
    count(*) FILTER (gender = 0) AS n_0, count(*) FILTER (gender = 0 AND outcome = 1) AS selected_0,
    count(*) FILTER (gender = 1) AS n_1, count(*) FILTER (gender = 1 AND outcome = 1) AS selected_1
"""

_CROSS_PRODUCTS = "selected_0 * n_1, selected_1 * n_0"
PAIR_IMPACT = f"least({_CROSS_PRODUCTS}) / nullif(greatest({_CROSS_PRODUCTS}), 0)"
PAIR_IS_ADVERSE = (
    f"5 * least({_CROSS_PRODUCTS}) < 4 * nullif(greatest({_CROSS_PRODUCTS}), 0)"
)


def scorable_ids_sql(feature_table: str) -> str:
    """Build SQL for the keys of records in a long-format table that stored models can score."""
    return f"""(
    SELECT dataset, record_id
    FROM {feature_table} LEFT JOIN (
        SELECT DISTINCT dataset, feature, category AS level, true AS is_listed
        FROM model_terms WHERE category <> ''
    ) USING (dataset, feature, level)
    GROUP BY ALL HAVING bool_and(x IS NOT NULL OR is_listed IS NOT NULL)
)"""


def stored_probabilities_sql(feature_table: str, model_filter: str = "true") -> str:
    """Build SQL that applies the stored models to a long-format table of scorable records."""
    term_value = "IF(category = '', v.x, (v.level = category)::DOUBLE)"
    return f"""(
    -- Terms are added in a fixed order, or equal records could differ in the last digit.
    SELECT dataset, record_id, model,
           1 / (1 + exp(-sum(coefficient * ({term_value} - center) / spread ORDER BY term_id)))
               AS probability
    FROM (
        SELECT dataset, record_id, feature, x, level FROM {feature_table}
        UNION SELECT dataset, record_id, 'intercept', 1, NULL FROM {feature_table}
    ) v JOIN model_terms USING (dataset, feature)
    WHERE {model_filter} GROUP BY ALL
    UNION ALL
    SELECT dataset, record_id, model,
           IF(model = 'mitigated_xgb', 1 / (1 + exp(-sum(leaf_value))), avg(leaf_value))
    FROM (
        SELECT dataset, record_id, model, leaf_id, leaf_value
        FROM {feature_table} v
        JOIN (SELECT * EXCLUDE (bounds), unnest(bounds, recursive := true) FROM model_leaves)
            USING (dataset, feature)
        WHERE {model_filter} GROUP BY ALL
        HAVING bool_and((low IS NULL OR low <= {term_value}) AND (high IS NULL OR {term_value} < high))
    ) GROUP BY dataset, record_id, model
)"""


# Leading WITH clause that defines the stored models' background data in long format.
WITH_BACKGROUND = f"""
WITH predictor_values AS MATERIALIZED {PREDICTOR_VALUES},
background AS MATERIALIZED (
    FROM predictor_values SEMI JOIN {scorable_ids_sql("predictor_values")} USING (dataset, record_id)
    WHERE outcome IN (0, 1)
)"""


def scored_background_sql(model_filter: str = "true") -> str:
    """Build SQL that scores the background data and joins in gender and outcome."""
    scores = stored_probabilities_sql("background", model_filter)
    return f"(FROM {scores} JOIN {RECORDS} USING (dataset, record_id))"


CONFUSION_COUNTS = """
    count(*) FILTER (probability >= 0.5 AND outcome = 1) AS tp,
    count(*) FILTER (probability >= 0.5 AND outcome = 0) AS fp,
    count(*) FILTER (probability < 0.5 AND outcome = 1) AS fn,
    count(*) FILTER (probability < 0.5 AND outcome = 0) AS tn
"""


def quality(scores_table: str, group_by: str) -> str:
    """Build SQL for confusion counts, accuracy, F1 and rank-sum AUC per group."""
    return f"""(
    SELECT {group_by}, count(*) AS n_scores, {CONFUSION_COUNTS},
           (tp + tn) / n_scores AS accuracy, 2 * tp / nullif(2 * tp + fp + fn, 0) AS f1,
           (sum(mid_rank * outcome) - (tp + fn) * (tp + fn + 1) / 2)
               / nullif((tp + fn) * (fp + tn), 0) AS auc
    FROM (
        SELECT *, (rank() OVER ranking + count(*) OVER ranking) / 2 AS mid_rank
        FROM {scores_table} WINDOW ranking AS (PARTITION BY {group_by} ORDER BY probability)
    ) GROUP BY {group_by}
)"""


def fairness_sql(scores_table: str, group_by: str, threshold: str = "0.5") -> str:
    """Build SQL for the three fairness metrics and the four-fifths rule flag per group."""

    def rate_gap_sql(condition: str) -> str:
        rates = [
            f"avg(chosen) FILTER (gender = {gender} AND {condition})"
            for gender in (0, 1)
        ]
        return f"abs({rates[0]} - {rates[1]})"

    return f"""(
    SELECT {group_by}, count(*) AS n_scores,
           count(*) FILTER (gender = 0) AS n_0, count(*) FILTER (gender = 1) AS n_1,
           count(*) FILTER (gender = 0 AND chosen = 1) AS selected_0,
           count(*) FILTER (gender = 1 AND chosen = 1) AS selected_1,
           {rate_gap_sql("true")} AS demographic_parity,
           greatest({rate_gap_sql("outcome = 1")}, {rate_gap_sql("outcome = 0")}) AS equalized_odds,
           {PAIR_IMPACT} AS disparate_impact_ratio, {PAIR_IS_ADVERSE} AS adverse_impact
    FROM (SELECT *, (probability >= {threshold})::DOUBLE AS chosen FROM {scores_table})
    GROUP BY {group_by}
)"""


FAIRNESS_METRICS = "demographic_parity, equalized_odds, disparate_impact_ratio"
IS_LOGIT = "model IN ('baseline_logit', 'mitigated_logit')"
IS_MITIGATED = "model IN ('mitigated_logit', 'mitigated_rf', 'mitigated_xgb')"
BEST_MODEL_ORDER = (
    "auc DESC NULLS LAST, f1 DESC NULLS LAST, accuracy DESC NULLS LAST, model"
)
