"""DuckDB reference SQL for the loading and preparation queries."""

from evenhand.datasets import APPLICATIONS, CANDIDATES, Dataset
from evenhand.queries.inputs_sql import (
    DECIMAL_PATTERN,
    PREDICTOR_VALUES,
    parse_decimal_sql,
)


def _clean_text_sql(expr: str) -> str:
    return f"nullif(nullif(trim({expr}, ' ' || chr(9)), ''), 'NA')"


_UNQUOTED = (
    r"""replace(regexp_replace(field, '^[ \t]*"(.*)"[ \t]*$', '\1'), '""', '"')"""
)

SPLIT_LINES = rf"""(
    SELECT dataset, file_id, line_no, [
        {_clean_text_sql(_UNQUOTED)}
        FOR field IN regexp_extract_all(line_text || ',', '((?:[^",]|"[^"]*")*),', 1)
    ] AS fields
    FROM csv_lines
    WHERE regexp_matches(line_text, '\S') AND len(string_split(line_text, '"')) % 2 = 1
)"""


def uploaded_records(dataset: Dataset) -> str:
    """Build SQL that casts a dataset's well-formed uploaded lines to its schema."""
    columns = []
    for position, field in enumerate(dataset.fields, 1):
        raw_expr = f"fields[{position}]"
        int_expr = f"TRY_CAST(trunc({parse_decimal_sql(raw_expr)}) AS INT)"
        typed_expr = {
            "string": raw_expr,
            "double": parse_decimal_sql(raw_expr),
            "int": int_expr,
        }[field.dtype]
        columns.append(f"{typed_expr} AS {field.name}")
    return f"""
SELECT {", ".join(columns)} FROM {SPLIT_LINES}
WHERE dataset = '{dataset.name}' AND line_no <> 1 AND len(fields) = {len(columns)}
"""


UPLOADED_APPLICATIONS = uploaded_records(APPLICATIONS)
UPLOADED_CANDIDATES = uploaded_records(CANDIDATES)

UPLOAD_SPLIT_SIZES = f"""
WITH classes AS (
    SELECT dataset, outcome, count(*) AS n, floor(0.7::DOUBLE * n)::BIGINT AS n_train
    FROM (
        SELECT 'dataset1' AS dataset, (final_decision = 'Selected')::INT AS outcome
        FROM ({UPLOADED_APPLICATIONS})
        UNION ALL SELECT 'dataset2', hiring_decision FROM ({UPLOADED_CANDIDATES})
    ) GROUP BY dataset, outcome
)
SELECT dataset, outcome, 'train' AS split, n_train AS n_records FROM classes WHERE n_train > 0
UNION ALL SELECT dataset, outcome, 'test', n - n_train FROM classes
"""

QUARANTINED_LINE_COUNTS = rf"""
SELECT dataset, file_id,
       CASE WHEN fields IS NULL THEN 'unclosed_quote'
            WHEN len(fields) < width THEN 'too_few_fields' ELSE 'too_many_fields' END AS reason,
       count(*) AS n_lines
FROM csv_lines
JOIN (VALUES ('dataset1', 12), ('dataset2', 11)) widths(dataset, width) USING (dataset)
LEFT JOIN {SPLIT_LINES} USING (dataset, file_id, line_no)
WHERE line_no <> 1 AND regexp_matches(line_text, '\S') AND len(fields) IS DISTINCT FROM width
GROUP BY ALL
"""

UPLOAD_COLUMN_TYPES = f"""
WITH cells AS (
    SELECT file_id, line_no, len(fields) AS width,
           generate_subscripts(fields, 1)::INT AS position, unnest(fields) AS value
    FROM {SPLIT_LINES}
)
SELECT file_id, position, header.value AS column_name,
       count(body.line_no) - count(body.value) AS n_null, count(body.value) AS n_values,
       count(*) FILTER (NOT regexp_full_match(body.value, {DECIMAL_PATTERN})) AS n_text,
       CASE WHEN n_values = 0 THEN 'unknown' WHEN n_text > 0 THEN 'string' ELSE 'double' END
           AS inferred_type
FROM (FROM cells WHERE line_no = 1) header
LEFT JOIN (FROM cells WHERE line_no <> 1) body USING (file_id, width, position)
GROUP BY file_id, position, header.value
"""

ENCODED_APPLICATIONS = """
SELECT record_id, (gender = 'Male')::INT AS gender,
       IF(education_level IN ('Bachelors', 'Masters'), education_level, NULL) AS education_level,
       CASE education_level WHEN 'Bachelors' THEN 1 WHEN 'Masters' THEN 2 END AS education_code,
       cgpa, experience_years, skills_score, interview_score,
       (final_decision = 'Selected')::INT AS final_decision
FROM applications
"""

EXPORTED_APPLICATIONS = "SELECT record_id, {} FROM applications".format(
    ", ".join(
        f"{_clean_text_sql(name) if dtype == 'string' else name} AS {name}"
        for name, _, dtype in APPLICATIONS.fields
    )
)

CATEGORY_LEVELS = " UNION ALL ".join(
    f"""
SELECT '{dataset.name}' AS dataset, '{column}' AS column_name, {column}::VARCHAR AS category,
       row_number() OVER (ORDER BY {column}) AS level_no, count(*) AS n_records
FROM {dataset.table} WHERE {column} IS NOT NULL GROUP BY {column}
"""
    for dataset, columns in [
        (APPLICATIONS, ["university", "company", "job_applied"]),
        (CANDIDATES, ["education_level", "recruitment_strategy"]),
    ]
    for column in columns
)

INCOMPLETE_VALUES = f"""
WITH predictor_values AS MATERIALIZED {PREDICTOR_VALUES},
checks AS (
    SELECT dataset, v.gender, feature AS column_name, is_complete,
           x IS NULL AND level IS NULL AND raw.education_level IS NULL AS is_null,
           level IS NULL AND raw.education_level IS NOT NULL AS is_invalid
    FROM predictor_values v
    LEFT JOIN (SELECT 'dataset1' AS dataset, 'education_level' AS feature, * FROM applications) raw
        USING (dataset, feature, record_id)
    UNION ALL
    SELECT dataset, gender, IF(dataset = 'dataset1', 'final_decision', 'hiring_decision'),
           is_complete, outcome IS NULL, outcome NOT IN (0, 1)
    FROM predictor_values WHERE feature = 'gender'
)
SELECT dataset, gender, column_name, count(*) AS n_records, count(*) FILTER (is_null) AS n_null,
       count(*) FILTER (is_invalid) AS n_invalid, count(*) FILTER (NOT is_complete) AS n_incomplete
FROM checks GROUP BY ALL
"""
