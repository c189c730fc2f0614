"""Synthetic edge-case rows for the test tables. Many are deliberately malformed."""

import json
from datetime import UTC, datetime
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

END_OF_MARCH = datetime(2025, 3, 31, 23, 59, 59, tzinfo=UTC)
END_OF_SUNDAY = datetime(2025, 6, 1, 23, 59, 59, tzinfo=UTC)
NEXT_YEAR = datetime(2026, 6, 1, tzinfo=UTC)
FIRST_ID = 5_000_000_000

CANDIDATE_REQUEST = {
    "Age": 41,
    "Gender": 1,
    "EducationLevel": 2,
    "ExperienceYears": 9,
    "PreviousCompanies": 3,
    "DistanceFromCompany": 17.25,
    "InterviewScore": 35,
    "SkillScore": 44,
    "PersonalityScore": 58,
    "RecruitmentStrategy": 3,
}
APPLICATION_REQUEST = {
    "Gender": 0,
    "Education_Level": "Masters",
    "CGPA": 3.4,
    "Experience_Years": 2,
    "Skills_Score": "71.5",
    "Interview_Score": 8.8e1,
}


def _make_applications():
    base_row = {
        "gender": "Male",
        "education_level": "Masters",
        "cgpa": 3.3,
        "experience_years": 0.1,
        "skills_score": 70.0,
        "interview_score": 61.0,
        "final_decision": "Rejected",
        "applied_at": END_OF_MARCH,
    }
    # Selection rates of 8/15 and 10/15 fall exactly on the four-fifths rule threshold.
    boundary_rows = [
        {
            **base_row,
            "company": "Borderline",
            "gender": gender,
            "final_decision": decision,
        }
        for gender, n_selected in (("Female", 8), ("Male", 10))
        for decision in ["Selected"] * n_selected + ["Rejected"] * (15 - n_selected)
    ]
    texts = ["", " NA\t", 'a "b", c\\', "two\r\nlines\n", "\U0001f600", "～", "é", "é"]
    return [
        {},
        *boundary_rows,
        {**base_row, "company": "Nobody hired"},
        {**base_row, "company": "Nobody hired", "gender": "Female"},
        *[
            {**base_row, "company": text, "job_applied": text, "university": text}
            for text in texts
        ],
    ]


def _make_candidates():
    numeric_cols = [
        "experience_years",
        "previous_companies",
        "skill_score",
        "personality_score",
    ]
    base_row = {
        **dict.fromkeys(numeric_cols, 5),
        "age": 30,
        "education_level": 2,
        "distance_from_company": 1.5,
        "interview_score": 40,
        "recruitment_strategy": 1,
        "hiring_decision": 0,
    }
    return [
        {},
        {**base_row, "gender": 7},
        {**base_row, "gender": 7},
        {**base_row, "gender": -1, "age": -3, "hiring_decision": None},
        {**base_row, "gender": 0, "hiring_decision": 3, "recruitment_strategy": 100},
    ]


def _make_upload_lines():
    candidates = [
        "a,b,c,d,e,f,g,h,i,j,k",
        "30,1.9,2,-3.7,1,.5,+7,7.5e+01,5.,1,1.5",
        '3000000000,NaN,Infinity,1d,0x10,"3,5", NA ,"\tNA ",,"",1',
        "1,2,3",
        '1,2,3,4,5,6,7,8,9,10,"11',
        " \t",
    ]
    applications = ['x, "a ""b"", c" ,\\,é," ",male,PhD,3,1,n/a,2,Selected'] * 2
    files = [
        ("dataset2", 1, candidates),
        ("dataset1", 2, applications),
        ("dataset1", 1, ["only"]),
    ]
    return [
        {
            "file_id": FIRST_ID + file_index,
            "line_no": line_no,
            "dataset": dataset,
            "line_text": text,
        }
        for file_index, (dataset, first_line_no, lines) in enumerate(files)
        for line_no, text in enumerate(lines, first_line_no)
    ]


def _make_requests():
    payloads = [
        {"dataset": "DataSet1", "data": APPLICATION_REQUEST},
        {"dataset": 1, "data": [APPLICATION_REQUEST, None, 5, {}, APPLICATION_REQUEST]},
        {"dataset": True, "data": CANDIDATE_REQUEST},
        {"data": {**CANDIDATE_REQUEST, "Age": " 41"}},
        {"data": {**CANDIDATE_REQUEST, "Age": [41], "EducationLevel": "2"}},
        {"data": {**CANDIDATE_REQUEST, "Gender": 0.5, "RecruitmentStrategy": 10}},
        {"data": json.dumps(CANDIDATE_REQUEST)},
        [{"data": CANDIDATE_REQUEST}],
        None,
    ]
    bodies = [*map(json.dumps, payloads), '{"data": {}} trailing', "{'data': {}}", None]
    return [{"sent_at": END_OF_SUNDAY, "body": body} for body in bodies]


def _scores():
    models = ["mitigated_logit", "mitigated_rf", "mitigated_xgb", "experimental"]
    probabilities = [0.0, 0.07, 0.29, 0.5, 0.57, 0.58, 1.0, None]
    tied_model_rows = [
        {
            "dataset": "dataset1",
            "model": model,
            "record_id": FIRST_ID + 3 * n,
            "probability": p,
        }
        for model, (n, p) in product(models, enumerate(probabilities, 1))
    ]
    tied_timestamp_rows = [
        {
            "dataset": "dataset2",
            "model": "lonely",
            "record_id": FIRST_ID + offset,
            "probability": p,
        }
        for offset, p in ((1, 0.9), (1, 0.2), (2, 0.8), (2, None))
    ]
    unknown_dataset_row = {
        "dataset": "dataset3",
        "model": "baseline_logit",
        "record_id": 1,
        "probability": 0.4,
    }
    return [
        {**row, "scored_at": NEXT_YEAR}
        for row in (*tied_model_rows, *tied_timestamp_rows, unknown_dataset_row)
    ]


def _assign_ids(id_col, rows):
    return [{id_col: row_id, **row} for row_id, row in enumerate(rows, FIRST_ID)]


def write_edge_case_tables(data_dir: str, output_dir: Path) -> None:
    """Copy the tables from data_dir to output_dir with the edge-case rows prepended."""
    edge_case_rows = {
        "applications": _assign_ids("record_id", _make_applications()),
        "candidates": _assign_ids("record_id", _make_candidates()),
        "csv_lines": [
            {**line, "uploaded_at": NEXT_YEAR} for line in _make_upload_lines()
        ],
        "predict_requests": _assign_ids("request_id", _make_requests()) * 3,
        "model_scores": _assign_ids("score_id", _scores()) * 2,
        "model_terms": [],
        "model_leaves": [],
    }
    for name, rows in edge_case_rows.items():
        source_table = pq.read_table(f"{data_dir}/{name}.parquet")
        edge_case_table = pa.Table.from_pylist(rows, source_table.schema)
        pq.write_table(
            pa.concat_tables([edge_case_table, source_table]),
            output_dir / f"{name}.parquet",
        )
