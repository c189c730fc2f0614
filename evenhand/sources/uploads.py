"""Parse and validate uploaded CSV files line by line.

Uploads are represented as a table of lines (``file_id``, ``line_no``, ``dataset``, ``line_text``),
where line 1 of each file is the header. Records never span lines, so one large file is parsed with
the same parallelism as many small ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    when,
)

from evenhand.cluster import materialize
from evenhand.datasets import Dataset, Field
from evenhand.functions.csv_text import has_field_count, is_blank, split_fields
from evenhand.functions.encoding import (
    cast_integer,
    is_decimal,
    parse_decimal,
    parse_whole,
)
from evenhand.functions.reshape import prevent_filter_pushdown
from evenhand.operators.columns import filter_cohort
from evenhand.operators.joins import join_group_summary
from evenhand.operators.ordering import with_running_totals, sum_preceding

_CONVERTERS = {
    "string": lambda text: text,
    "double": parse_decimal,
    "int": cast_integer,
    "bigint": parse_whole,
}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read numbered lines from all files under ``path``, using the file path as ``file_id``.

    The lines are materialized because a second scan might split the files into different blocks.
    """
    lines = materialize(
        spark.read.text(path, recursiveFileLookup=True).select(
            col("_metadata.file_path").alias("file_id"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("row"),
            col("value").alias("line_text"),
        )
    )
    block_offsets = (
        lines.groupBy("file_id", "block")
        .agg(count("*").alias("n_lines"), F.min("row").alias("first_row"))
        .withColumn("earlier", sum_preceding("n_lines", ["file_id"], ["block"]))
    )
    return join_group_summary(
        lines, block_offsets, ["file_id", "block"], "n_lines", ["row"]
    ).select(
        "file_id",
        (col("earlier") + col("row") - col("first_row") + 1).alias("line_no"),
        "line_text",
    )


def read_upload_files(spark: SparkSession, path: str, dataset: Dataset) -> DataFrame:
    """Read the lines of the CSV files at ``path`` and tag them with the dataset name."""
    return read_lines(spark, path).withColumn("dataset", lit(dataset.name))


def _is_data_line() -> Column:
    return (col("line_no") != 1) & ~is_blank(col("line_text"))


def _filter_data_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(_is_data_line())


def _with_fields(lines: DataFrame) -> DataFrame:
    return lines.withColumn(
        "fields", prevent_filter_pushdown(split_fields(col("line_text")))
    )


def _line_error(expected_count: Column | int) -> Column:
    """Return the error code for an unclosed quote or wrong field count, or null if valid."""
    field_count = array_size("fields")
    return (
        when(field_count.isNull(), "unclosed_quote")
        .when(field_count < expected_count, "too_few_fields")
        .when(field_count > expected_count, "too_many_fields")
    )


def _values(fields: Sequence[Field], positions: Sequence[Column | int]) -> list[Column]:
    return [
        _CONVERTERS[field.dtype](get("fields", position)).alias(field.name)
        for field, position in zip(fields, positions)
    ]


def get_valid_lines(lines: DataFrame, dataset: Dataset) -> DataFrame:
    """Return a dataset's well-formed data lines, with their ``fields`` as strings."""
    data_lines = _filter_data_lines(filter_cohort(lines, dataset=dataset.name))
    return _with_fields(
        data_lines.filter(has_field_count(col("line_text"), len(dataset.fields)))
    )


def get_malformed_lines(lines: DataFrame, dataset: Dataset) -> DataFrame:
    """Return a dataset's lines to quarantine, with their source location and ``problem`` code."""
    data_lines = _filter_data_lines(filter_cohort(lines, dataset=dataset.name))
    n_fields = len(dataset.fields)
    return _with_fields(
        data_lines.filter(~has_field_count(col("line_text"), n_fields))
    ).select(
        "dataset",
        "file_id",
        "line_no",
        "line_text",
        _line_error(n_fields).alias("problem"),
    )


def parse_records(
    lines: DataFrame, dataset: Dataset, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse valid lines using the dataset's schema. Invalid numeric values become null."""
    typed_cols = _values(dataset.fields, range(len(dataset.fields)))
    return get_valid_lines(lines, dataset).select(*keep, *typed_cols)


def _with_file_layouts(
    lines: DataFrame, fields: Sequence[Field], optional: Sequence[str]
) -> DataFrame:
    """Add ``width``, field ``positions`` and any ``missing_column`` from each file's header."""
    header = F.max(when(col("line_no") == 1, col("line_text"))).alias("line_text")
    headers = _with_fields(
        lines.groupBy("file_id").agg(header, count("*").alias("n_lines"))
    )
    positions = [
        coalesce(array_position("fields", f.header), lit(0)) - 1 for f in fields
    ]
    required = [
        (field, pos)
        for field, pos in zip(fields, positions)
        if field.name not in optional
    ]
    missing = [when(pos < 0, field.header) for field, pos in required]
    layouts = headers.select(
        "file_id",
        "n_lines",
        array_size("fields").alias("width"),
        array(*positions).cast("array<int>").alias("positions"),
        coalesce(*missing, lit(None).cast("string")).alias("missing_column"),
    )
    return join_group_summary(lines, layouts, ["file_id"], "n_lines", ["line_no"])


def validate_lines(
    lines: DataFrame,
    fields: Sequence[Field],
    by_header: bool,
    optional: Sequence[str] = (),
) -> DataFrame:
    """Parse each line once and materialize the result for the record and quarantine outputs.

    Fields are matched by position or, with ``by_header``, by exact header name in any order.
    When matching by header, extra columns are ignored and a file is rejected entirely if it is
    missing a field that is not listed in ``optional``.

    Returns:
        ``file_id``, ``line_no`` and the typed ``record`` (null for headers and blank lines).
        Invalid lines also have ``problem``, ``line_text`` and any ``missing_column`` set.
    """
    if by_header:
        lines = _with_file_layouts(lines, fields, optional)
        n_fields = col("width")
        positions = [col("positions")[index] for index in range(len(fields))]
    else:
        lines = lines.withColumn("missing_column", lit(None).cast("string"))
        n_fields = len(fields)
        positions = range(len(fields))
    header_error = when(col("missing_column").isNotNull(), "missing_column")
    error = when(_is_data_line(), coalesce(header_error, _line_error(n_fields)))
    validated_df = _with_fields(lines).select(
        "file_id",
        "line_no",
        when(_is_data_line(), struct(*_values(fields, positions))).alias("record"),
        error.alias("problem"),
        when(error.isNotNull(), col("line_text")).alias("line_text"),
        "missing_column",
    )
    return materialize(validated_df)


def with_record_ids(lines: DataFrame) -> DataFrame:
    """Assign each line a unique ``record_id`` in file and line order.

    Each file is allocated an ID range, which avoids sorting the lines and keeps IDs
    deterministic for the same uploads.
    """
    file_spans = lines.groupBy("file_id").agg(
        F.min("line_no").alias("_first"),
        (F.max("line_no") - F.min("line_no") + 1).alias("_span"),
    )
    id_ranges = with_running_totals(file_spans, [], ["file_id"], ["_span"])
    record_id = col("_span_before") + (col("line_no") - col("_first")) + 1
    joined_df = join_group_summary(lines, id_ranges, ["file_id"], "_span", ["line_no"])
    return joined_df.select(record_id.alias("record_id"), *lines.columns)


def load_records(
    lines: DataFrame,
    dataset: Dataset,
    quarantine_path: str,
    keyed: bool = True,
    by_header: bool = False,
) -> DataFrame:
    """Write a dataset's malformed lines to ``quarantine_path`` and return its typed records.

    With ``by_header``, identifier columns are optional. Any other missing column raises
    ValueError so that a study never silently drops a file.
    """
    dataset_lines = filter_cohort(lines, dataset=dataset.name)
    validated_df = validate_lines(
        dataset_lines, dataset.fields, by_header, optional=dataset.identifiers
    )
    if by_header and (
        rejected_row := validated_df.filter("missing_column IS NOT NULL").first()
    ):
        raise ValueError(
            f"{rejected_row.file_id} has no column {rejected_row.missing_column}."
        )
    validated_df.filter("problem IS NOT NULL").select(
        lit(dataset.name).alias("dataset"), "file_id", "line_no", "line_text", "problem"
    ).write.parquet(quarantine_path)
    records, key_cols = (
        (with_record_ids(validated_df), ["record_id"]) if keyed else (validated_df, [])
    )
    return records.filter("record IS NOT NULL AND problem IS NULL").select(
        *key_cols, "record.*"
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Count null, non-null and non-numeric values per file and column, and infer the column type.

    Values are aggregated by line width (field count) before joining on the header's width, so
    only counts are shuffled regardless of file size.
    """
    join_keys = ["file_id", "width", "position"]
    exploded_fields = posexplode("fields").alias("position", "value")
    counts = (
        _with_fields(_filter_data_lines(lines))
        .withColumn("width", size("fields"))
        .select("file_id", "width", exploded_fields)
        .groupBy(*join_keys)
        .agg(
            count_if(col("value").isNull()).alias("n_null"),
            count("value").alias("n_values"),
            count_if(~is_decimal(col("value"))).alias("n_text"),
        )
    )
    headers = _with_fields(filter_cohort(lines, line_no=1)).select(
        "file_id", size("fields").alias("width"), exploded_fields
    )
    inferred_type = (
        when(col("n_values") == 0, "unknown")
        .when(col("n_text") > 0, "string")
        .otherwise("double")
    )
    return (
        headers.join(counts, join_keys, "left")
        .fillna(0, ["n_null", "n_values", "n_text"])
        .select(
            "file_id",
            (col("position") + 1).alias("position"),
            col("value").alias("column_name"),
            "n_null",
            "n_values",
            "n_text",
            inferred_type.alias("inferred_type"),
        )
    )
