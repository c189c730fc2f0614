"""Read and write tables and reports as directories of CSV files with headers."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, every, struct
from pyspark.sql.types import StructType

from evenhand.cluster import run_concurrently
from evenhand.functions.csv_text import NULL_TEXT, clean_text, has_unclosed_quote
from evenhand.functions.encoding import is_decimal, parse_decimal, parse_whole
from evenhand.functions.sql_text import quote_identifier
from evenhand.sources import files

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "nullValue": NULL_TEXT,
    "encoding": "UTF-8",
}

# Cap the file size because a multiline CSV file is not splittable and is read by a single task.
_ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with headers to a new directory, using ``NA`` for null."""
    df.write.options(
        **_CSV_OPTIONS,
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=_ROWS_PER_FILE,
    ).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    line_ending: str | None = None,
    multi_line: bool | None = None,
) -> DataFrame:
    """Read CSV files with headers, trimming strings and treating empty strings and ``NA`` as null.

    Without a schema, an extra pass infers bigint for integer columns and double for other numeric
    columns. If ``line_ending`` is omitted, it is detected and line breaks inside values become
    ``\\n``. Multiline parsing limits each file to one task, so if ``multi_line`` is omitted, the
    lines are scanned first to check whether it is needed.
    """
    if multi_line is None:
        multi_line = (
            not spark.read.text(path)
            .filter(has_unclosed_quote(F.col("value")))
            .isEmpty()
        )
    reader = spark.read.options(**_CSV_OPTIONS, multiLine=multi_line)
    df = reader.csv(path, schema, lineSep=line_ending)
    string_cols = {
        name: F.col(quote_identifier(name))
        for name, dtype in df.dtypes
        if dtype == "string"
    }
    df = df.withColumns({name: clean_text(col) for name, col in string_cols.items()})
    return df if schema else _cast_numeric_columns(df, string_cols)


def _cast_numeric_columns(df: DataFrame, string_cols: dict[str, Column]) -> DataFrame:
    type_checks = [
        struct(every(is_decimal(col)), count(parse_whole(col)) == count(col))
        for col in string_cols.values()
    ]
    numeric_cols = {
        name: parse_whole(col) if is_integer else parse_decimal(col)
        for (name, col), (is_numeric, is_integer) in zip(
            string_cols.items(), df.agg(*type_checks).first()
        )
        if is_numeric
    }
    return df.withColumns(numeric_cols)


def write_report(report: DataFrame, path: str) -> None:
    """Write a report as CSV. The schema file is written last and serves as the commit marker."""
    write_csv(report, path)
    files.write_json(
        report.sparkSession, f"{path}/_schema.json", report.schema.jsonValue()
    )


def write_reports(
    spark: SparkSession, reports: Mapping[str, Callable[[], DataFrame]], output_dir: str
) -> None:
    """Compute and write independent reports concurrently, one subdirectory per report name."""
    run_concurrently(
        spark,
        lambda name: write_report(reports[name](), f"{output_dir}/{name}"),
        reports,
    )


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a report using its saved schema."""
    if not files.exists(spark, f"{path}/_schema.json"):
        raise FileNotFoundError(
            f"No finished report at {path}; run the job that writes it first."
        )
    schema = StructType.fromJson(files.read_json(spark, f"{path}/_schema.json"))
    return read_csv(spark, path, schema, line_ending="\n", multi_line=True)
