"""Preprocessing that is fitted on training data and applied to any other dataset."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, expr, row_number

from evenhand.functions import sql_text
from evenhand.operators.prepare import count_levels
from evenhand.sources import files

# Each level is encoded as a column. A predictor with higher cardinality is likely an identifier.
MAX_LEVELS = 1000

Levels = Mapping[str, tuple[str, ...]]


def text_sql(feature: str) -> str:
    """Return SQL that casts a categorical feature to string, as levels are compared as strings."""
    return f"CAST({sql_text.quote_identifier(feature)} AS STRING)"


def input_sql(feature: str, level: str | None) -> str:
    """Return SQL for a numeric predictor, or for the 0/1 indicator of a categorical level."""
    if level is None:
        return f"CAST({sql_text.quote_identifier(feature)} AS DOUBLE)"
    return f"CAST({text_sql(feature)} = {sql_text.text(level)} AS DOUBLE)"


@dataclass(frozen=True)
class Term:
    """A model input and its scaling parameters, which are None if it was constant in training."""

    feature: str
    level: str | None = None
    center: float | None = None
    spread: float | None = None

    @property
    def name(self) -> str:
        """The predictor name, suffixed with the level for an indicator."""
        return self.feature if self.level is None else f"{self.feature}_{self.level}"

    @property
    def kept(self) -> bool:
        """Whether this term is used as a model input."""
        return self.spread is not None

    @property
    def raw_sql(self) -> str:
        """SQL for the value before scaling."""
        return input_sql(self.feature, self.level)

    @property
    def scaled_sql(self) -> str:
        """SQL for the value after scaling."""
        center = sql_text.number(self.center)
        spread = sql_text.number(self.spread)
        return f"(({self.raw_sql} - {center}) / {spread})"


@dataclass(frozen=True)
class Recipe:
    """A model's predictors, their categorical levels, and the terms derived from them."""

    predictors: tuple[str, ...]
    levels: Levels
    terms: tuple[Term, ...] = ()

    @property
    def input_schema(self) -> dict[str, str]:
        """The Spark SQL type that each predictor is cast to."""
        return {
            name: "string" if name in self.levels else "double"
            for name in self.predictors
        }

    @property
    def kept_terms(self) -> list[Term]:
        """The terms used as model inputs, in coefficient order."""
        return [term for term in self.terms if term.kept]

    def without(self, excluded: Collection[str]) -> Recipe:
        """Return a copy without the given predictors and their terms."""
        return Recipe(
            predictors=tuple(name for name in self.predictors if name not in excluded),
            levels={
                name: levels
                for name, levels in self.levels.items()
                if name not in excluded
            },
            terms=tuple(term for term in self.terms if term.feature not in excluded),
        )

    def unscaled(self) -> Recipe:
        """Return a copy with only the kept terms and with scaling disabled."""
        unscaled_terms = (
            replace(term, center=0.0, spread=1.0) for term in self.kept_terms
        )
        return replace(self, terms=tuple(unscaled_terms))

    def _is_known_sql(self, feature: str) -> str:
        if feature not in self.levels:
            return f"{sql_text.quote_identifier(feature)} IS NOT NULL"
        levels = ", ".join(map(sql_text.text, self.levels[feature]))
        return f"{text_sql(feature)} IN ({levels})" if levels else "false"

    def accepts(self) -> Column:
        """Return a predicate for scorable records: no null predictors and no unknown levels."""
        return expr(" AND ".join(self._is_known_sql(name) for name in self.predictors))

    def inputs(self) -> dict[str, Column]:
        """Return the predictor columns, cast to the input schema."""
        return {
            name: col(name).cast(dtype) for name, dtype in self.input_schema.items()
        }

    def conform(self, records: DataFrame) -> DataFrame:
        """Filter to scorable records and cast their predictors to the input schema."""
        return records.filter(self.accepts()).withColumns(self.inputs())

    def scaled(self) -> dict[str, Column]:
        """Return each kept term's scaled value; null where its predictor is null or unknown."""
        return {
            term.name: expr(
                f"IF({self._is_known_sql(term.feature)}, {term.scaled_sql}, NULL)"
            )
            for term in self.kept_terms
        }

    def save(self, spark: SparkSession, directory: str) -> None:
        """Write ``recipe.json``, which also documents the input schema for callers."""
        payload = {
            "input_schema": self.input_schema,
            "levels": dict(self.levels),
            "terms": [asdict(term) for term in self.terms],
        }
        files.write_json(spark, f"{directory}/recipe.json", payload)

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> Recipe:
        """Load a recipe that was saved on its own or with a model."""
        payload = files.read_json(spark, f"{directory}/recipe.json")
        return cls(
            predictors=tuple(payload["input_schema"]),
            levels={name: tuple(levels) for name, levels in payload["levels"].items()},
            terms=tuple(Term(**term) for term in payload["terms"]),
        )


def learn_levels(
    records: DataFrame,
    categories: Mapping[str, Sequence[str] | None],
    max_levels: int = MAX_LEVELS,
) -> Levels:
    """Return each categorical column's declared levels, or else its sorted values in ``records``.

    Raises ValueError if a column without declared levels has over ``max_levels`` distinct values.
    """
    levels = {name: list(declared or ()) for name, declared in categories.items()}
    undeclared_cols = [
        name for name, declared in categories.items() if declared is None
    ]
    if undeclared_cols:
        rank = row_number().over(
            Window.partitionBy("column_name").orderBy("number", "category")
        )
        ranked_df = count_levels(records, undeclared_cols).withColumn("place", rank)
        level_rows = ranked_df.filter(col("place") <= max_levels + 1).collect()
        for row in sorted(level_rows, key=lambda row: row.place):
            if row.place > max_levels:
                name = row.column_name
                raise ValueError(
                    f"{name} has over {max_levels} levels, too many to encode."
                )
            levels[row.column_name].append(row.category)
    return {name: tuple(values) for name, values in levels.items()}


def build_terms(predictors: Sequence[str], levels: Levels) -> list[Term]:
    """Build a term per numeric predictor and dummy-encode the rest, dropping the first level."""
    return [
        Term(name, level)
        for name in predictors
        for level in (levels[name][1:] if name in levels else [None])
    ]


def fit_recipe(
    train_df: DataFrame, predictors: Sequence[str], levels: Levels
) -> Recipe:
    """Fit the mean and sample standard deviation of each non-constant term in a single pass."""
    terms = build_terms(predictors, levels)
    scaling_stats = train_df.selectExpr(
        *[
            f"IF(min({x}) < max({x}), struct(avg({x}) AS center, stddev({x}) AS spread), NULL)"
            for x in (term.raw_sql for term in terms)
        ]
    ).first()
    fitted_terms = [
        replace(term, **stats.asDict()) if stats else term
        for term, stats in zip(terms, scaling_stats)
    ]
    return Recipe(tuple(predictors), levels, tuple(fitted_terms))
