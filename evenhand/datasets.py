"""Schema definitions for decision tables, and the two hiring datasets used by the built-in jobs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from typing import NamedTuple

PROTECTED_GROUP = "protected_group"


class Field(NamedTuple):
    """A column's name in tables, its name in CSV headers and requests, and its data type."""

    name: str
    header: str
    dtype: str


@dataclass(frozen=True)
class Dataset:
    """The schema of a decision table and the role of each column.

    Attributes:
        name: Identifies the dataset's rows in reports, score logs and requests.
        table: Name of the Parquet table that holds the raw records.
        fields: The columns, in CSV order.
        decision: The label column with the recorded decision, renamed ``outcome`` in preparation.
        identifiers: Descriptive columns that must never be used as predictors.
        binary: Maps each binary-encoded string column to the value encoded as 1.
        categories: The levels of each categorical predictor, or None to infer them from the data.
        focus: The predictor whose distribution and effect the reports show.
        protected: The protected attribute, i.e. the predictor whose groups are compared.
        privileged: A SQL predicate on ``protected`` that defines group 1, such as ``age < 40``.
            If None, the attribute's prepared values are the groups, and group 1 is privileged.
    """

    name: str
    table: str
    fields: tuple[Field, ...]
    decision: str
    identifiers: tuple[str, ...] = ()
    binary: Mapping[str, str] = field(default_factory=dict)
    categories: Mapping[str, tuple[str, ...] | None] = field(default_factory=dict)
    focus: str = "interview_score"
    protected: str = "gender"
    privileged: str | None = None

    def protecting(self, column: str, privileged: str | None = None) -> Dataset:
        """Return a copy that uses the predictor ``column`` as the protected attribute."""
        if column not in self.predictors:
            raise ValueError(f"{self.name} has no predictor {column}.")
        return replace(self, protected=column, privileged=privileged)

    @property
    def group(self) -> str:
        """The name of the protected group column in the prepared records."""
        return PROTECTED_GROUP if self.privileged else self.protected

    @property
    def predictors(self) -> list[str]:
        """All columns that a model may use, including the protected attribute."""
        return [
            f.name
            for f in self.fields
            if f.name not in (*self.identifiers, self.decision)
        ]

    @property
    def measures(self) -> list[str]:
        """The numeric predictors, excluding the protected attribute."""
        return [
            p
            for p in self.predictors
            if p not in self.categories and p != self.protected
        ]


def get_protected_group_name(datasets: Iterable[Dataset]) -> str:
    """Return the datasets' common group column name, or ``PROTECTED_GROUP`` if there is none."""
    names = {dataset.group for dataset in datasets}
    return names.pop() if len(names) == 1 else PROTECTED_GROUP


# Column names, encodings and category levels of the two hiring datasets.
APPLICATIONS = Dataset(
    name="dataset1",
    table="applications",
    fields=(
        Field("applicant_id", "Applicant_ID", "string"),
        Field("applicant_name", "Applicant_Name", "string"),
        Field("university", "University", "string"),
        Field("company", "Company", "string"),
        Field("job_applied", "Job_Applied", "string"),
        Field("gender", "Gender", "string"),
        Field("education_level", "Education_Level", "string"),
        Field("cgpa", "CGPA", "double"),
        Field("experience_years", "Experience_Years", "double"),
        Field("skills_score", "Skills_Score", "double"),
        Field("interview_score", "Interview_Score", "double"),
        Field("final_decision", "Final_Decision", "string"),
    ),
    decision="final_decision",
    identifiers=(
        "applicant_id",
        "applicant_name",
        "university",
        "company",
        "job_applied",
    ),
    binary={"gender": "Male", "final_decision": "Selected"},
    categories={"education_level": ("Bachelors", "Masters")},
)

CANDIDATES = Dataset(
    name="dataset2",
    table="candidates",
    fields=(
        Field("age", "Age", "int"),
        Field("gender", "Gender", "int"),
        Field("education_level", "EducationLevel", "int"),
        Field("experience_years", "ExperienceYears", "int"),
        Field("previous_companies", "PreviousCompanies", "int"),
        Field("distance_from_company", "DistanceFromCompany", "double"),
        Field("interview_score", "InterviewScore", "int"),
        Field("skill_score", "SkillScore", "int"),
        Field("personality_score", "PersonalityScore", "int"),
        Field("recruitment_strategy", "RecruitmentStrategy", "int"),
        Field("hiring_decision", "HiringDecision", "int"),
    ),
    decision="hiring_decision",
    categories={"education_level": None, "recruitment_strategy": None},
)

DATASETS = (APPLICATIONS, CANDIDATES)
