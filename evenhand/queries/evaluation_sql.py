"""DuckDB reference SQL for the model quality and fairness queries."""

from evenhand.queries.inputs_sql import (
    BEST_MODEL_ORDER,
    CONFUSION_COUNTS,
    CURRENT_SCORES,
    FAIRNESS_METRICS,
    IS_LOGIT,
    IS_MITIGATED,
    LOGGED_SCORES,
    PREDICTOR_VALUES,
    RECORDS,
    WITH_BACKGROUND,
    fairness_sql,
    quality,
    scorable_ids_sql,
    scored_background_sql,
    stored_probabilities_sql,
)

_KNOWN_GENDER_SCORES = f"(FROM {LOGGED_SCORES} WHERE gender IS NOT NULL)"
_APPLICATION_SCORES = f"(FROM {LOGGED_SCORES} WHERE dataset = 'dataset1')"
_QUALITY = quality(LOGGED_SCORES, "dataset, model")
_FAIRNESS = fairness_sql(LOGGED_SCORES, "dataset, model")


def _baseline_value_sql(column: str, keys: str = "dataset") -> str:
    return f"max({column}) FILTER (model = 'baseline_logit') OVER (PARTITION BY {keys})"


def _roc_curve_sql(scores_sql: str, keys: str) -> str:
    return f"""
WITH points AS (
    SELECT {keys}, probability AS threshold, sum(outcome) AS positives, sum(1 - outcome) AS negatives
    FROM {scores_sql} GROUP BY ALL
)
SELECT {keys}, threshold,
       sum(positives) OVER (curve ORDER BY threshold DESC) / nullif(sum(positives) OVER curve, 0)
           AS sensitivity,
       (sum(negatives) OVER (curve ORDER BY threshold) - negatives)
           / nullif(sum(negatives) OVER curve, 0) AS specificity
FROM (FROM points UNION SELECT {keys}, unnest(['-inf', 'inf'])::DOUBLE, 0, 0 FROM points)
WINDOW curve AS (PARTITION BY {keys})
"""


RECORDS_WITH_PREDICTIONS = f"""
SELECT dataset, record_id, model, gender, outcome, probability,
       (probability >= 0.5)::INT AS prediction
FROM {RECORDS} LEFT JOIN {CURRENT_SCORES} USING (dataset, record_id)
"""

STORED_MODEL_SCORES = f"""
WITH predictor_values AS MATERIALIZED {PREDICTOR_VALUES},
scorable AS (
    FROM predictor_values SEMI JOIN {scorable_ids_sql("predictor_values")} USING (dataset, record_id)
), models AS (SELECT dataset, model FROM model_terms UNION SELECT dataset, model FROM model_leaves)
SELECT dataset, record_id, model, probability, (probability >= 0.5)::INT AS prediction,
       IF(outcome IN (0, 1), outcome - probability, NULL) AS residual
FROM {RECORDS} JOIN models USING (dataset)
LEFT JOIN {stored_probabilities_sql("scorable")} USING (dataset, record_id, model)
"""

MODEL_SCORECARD = f"""
SELECT dataset, model, tp, fp, fn, tn, accuracy, f1, auc,
       {IS_MITIGATED} AND row_number() OVER (
           PARTITION BY dataset, {IS_MITIGATED} ORDER BY {BEST_MODEL_ORDER}) = 1 AS is_best
FROM {_QUALITY}
"""

BEST_MODEL_BY_COMPANY = f"""
SELECT company, model, n_scores, auc, f1, accuracy
FROM {quality(_APPLICATION_SCORES, "company, model")} WHERE {IS_MITIGATED}
QUALIFY row_number() OVER (PARTITION BY company ORDER BY {BEST_MODEL_ORDER}) = 1
"""

ROC_CURVE = _roc_curve_sql(LOGGED_SCORES, "dataset, model")

ROC_BY_GENDER = _roc_curve_sql(_KNOWN_GENDER_SCORES, "dataset, model, gender")

AUC_BY_GENDER = f"""
SELECT dataset, model, gender, tp + fn AS n_positive, fp + tn AS n_negative, auc,
       auc - max(auc) FILTER (gender = 1) OVER (PARTITION BY dataset, model) AS auc_gap
FROM {quality(_KNOWN_GENDER_SCORES, "dataset, model, gender")}
"""

ERRORS_BY_COHORT = f"""
WITH cohorts AS (
    SELECT model, education_level::INT AS education_level, recruitment_strategy, gender,
           count(*) AS n_scores, {CONFUSION_COUNTS},
           sqrt(avg(pow(outcome - probability, 2))) AS rmse
    FROM {LOGGED_SCORES} WHERE dataset = 'dataset2' GROUP BY ALL
)
SELECT model, education_level, recruitment_strategy, gender, n_scores, fp, fn,
       (fp + fn) / n_scores AS error_rate,
       error_rate / nullif(sum(fp + fn) OVER w / sum(n_scores) OVER w, 0) AS error_ratio, rmse
FROM cohorts WINDOW w AS (PARTITION BY model)
"""

ACCURACY_FAIRNESS_TRADEOFF = f"""
SELECT dataset, model, accuracy, f1, auc, {FAIRNESS_METRICS},
       accuracy - {_baseline_value_sql("accuracy")} AS accuracy_change
FROM {_QUALITY} JOIN {_FAIRNESS} USING (dataset, model)
"""

DECISION_FLIPS = f"""
WITH decisions AS (SELECT *, (probability >= 0.5)::INT AS chosen FROM {LOGGED_SCORES})
SELECT dataset, other.model, gender, count(*) AS n_pairs,
       count(*) FILTER (other.chosen > base.chosen) AS n_gained,
       count(*) FILTER (other.chosen < base.chosen) AS n_lost,
       count(*) FILTER (other.chosen = outcome AND base.chosen <> outcome) AS n_corrected,
       count(*) FILTER (other.chosen <> outcome AND base.chosen = outcome) AS n_broken
FROM decisions other JOIN (SELECT dataset, record_id, model, chosen FROM decisions) base
    USING (dataset, record_id)
WHERE base.model = 'baseline_logit' AND other.model <> 'baseline_logit' GROUP BY ALL
"""

GROUP_ERROR_RATES = f"""
SELECT dataset, model, gender, {CONFUSION_COUNTS}, (tp + fp) / count(*) AS positive_rate,
       tp / nullif(tp + fn, 0) AS tpr, fp / nullif(fp + tn, 0) AS fpr
FROM {LOGGED_SCORES} GROUP BY dataset, model, gender
"""

BIAS_REDUCTION = f"""
SELECT dataset, model, metric, {_baseline_value_sql("mitigated_gap", "dataset, metric")} AS baseline_gap,
       mitigated_gap,
       100 * (baseline_gap - mitigated_gap) / nullif(baseline_gap, 0) AS reduction_pct
FROM {_FAIRNESS}
UNPIVOT INCLUDE NULLS (mitigated_gap FOR metric IN (demographic_parity, equalized_odds))
QUALIFY model <> 'baseline_logit'
"""

_RATIOS_TO_PRIVILEGED = f"""(
    WITH measures AS (
        SELECT dataset, model, gender, metric, hits, total
        FROM ({GROUP_ERROR_RATES}), LATERAL (VALUES
            ('tpr', tp, tp + fn), ('fnr', fn, tp + fn), ('tnr', tn, tn + fp), ('fpr', fp, tn + fp),
            ('ppv', tp, tp + fp), ('fdr', fp, tp + fp), ('npv', tn, tn + fn), ('for', fn, tn + fn),
            ('threat_score', tp, tp + fn + fp), ('f1', 2 * tp, 2 * tp + fp + fn),
            ('accuracy', tp + tn, tp + fp + fn + tn), ('positive_rate', tp + fp, tp + fp + fn + tn)
        ) fractions(metric, hits, total)
        WHERE gender IS NOT NULL
    )
    SELECT dataset, model, own.gender, metric, own.hits / nullif(own.total, 0) AS group_value,
           privileged.hits / nullif(privileged.total, 0) AS privileged_value,
           own.hits * privileged.total AS dividend,
           nullif(own.total * privileged.hits, 0) AS divisor, dividend / divisor AS ratio
    FROM measures own LEFT JOIN (FROM measures WHERE gender = 1) privileged
        USING (dataset, model, metric)
)"""

FAIRNESS_CHECK = f"""
SELECT dataset, model, gender, metric, group_value, privileged_value, ratio,
       5 * dividend >= 4 * divisor AND 4 * dividend <= 5 * divisor AS passed
FROM {_RATIOS_TO_PRIVILEGED}
WHERE gender <> 1 AND metric IN ('tpr', 'fpr', 'ppv', 'accuracy', 'positive_rate')
"""

PARITY_LOSS = f"""
SELECT dataset, model, metric, count(*) FILTER (gender <> 1) AS n_groups,
       IF(count(*) FILTER (gender <> 1 AND ratio > 0) = n_groups,
          sum(abs(ln(nullif(ratio, 0)))) FILTER (gender <> 1), NULL) AS parity_loss
FROM {_RATIOS_TO_PRIVILEGED} GROUP BY dataset, model, metric
"""

FAIRNESS_BY_COMPANY = f"""
SELECT company, model, n_scores, {FAIRNESS_METRICS}, adverse_impact
FROM {fairness_sql(_APPLICATION_SCORES, "company, model")}
"""

FAIRNESS_BY_THRESHOLD = f"""
WITH trials AS (SELECT *, unnest(range(101))::INT AS cutoff_pct FROM {LOGGED_SCORES})
SELECT dataset, model, cutoff_pct, n_selected, accuracy, {FAIRNESS_METRICS}
FROM {fairness_sql("trials", "dataset, model, cutoff_pct", threshold="cutoff_pct / 100")}
JOIN (
    SELECT dataset, model, cutoff_pct,
           count(*) FILTER (probability >= cutoff_pct / 100) AS n_selected,
           avg(((probability >= cutoff_pct / 100) = (outcome = 1))::INT) AS accuracy
    FROM trials GROUP BY ALL
) USING (dataset, model, cutoff_pct)
"""

STORED_MODEL_FAIRNESS = f"""
{WITH_BACKGROUND}
SELECT dataset, model, n_scores AS n_records, {FAIRNESS_METRICS},
       IF(model = 'mitigated_logit',
          100 - 100 * demographic_parity / nullif({_baseline_value_sql("demographic_parity")}, 0), NULL)
           AS bias_reduction_pct
FROM {fairness_sql(scored_background_sql(IS_LOGIT), "dataset, model")}
"""

FAIRNESS_REPORT = (
    f"SELECT dataset, model, n_scores, {FAIRNESS_METRICS} FROM {_FAIRNESS}"
)
