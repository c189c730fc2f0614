"""Remove boilerplate lines that repeat across a site's pages, such as menus and footers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_size,
    array_union,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    expr,
    get,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from evenhand.cluster import materialize
from evenhand.llm.batches import named
from evenhand.llm.words import WHITESPACE
from evenhand.operators.joins import join_group_summary

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)"
)
_ADDED_COLUMNS = ("n_lines", "n_dropped_lines")


def extract_host(url: Column | str) -> Column:
    """Return a URL's lowercase host without user, port, ``www.`` or trailing dot, or null."""
    host = lower(regexp_extract(url, _HOST_PATTERN, 1))
    return nullif(regexp_replace(host, r"^www\.|\.$", ""), lit(""))


def _fingerprint(line: Column) -> Column:
    return xxhash64(btrim(line, lit(WHITESPACE)))


def _split_lines(text: str) -> Column:
    return split(nullif(col(text), lit("")), "\n")


def _find_boilerplate(
    pages: DataFrame, text: str, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return ``n_pages`` and the sorted ``boilerplate`` line fingerprints for each ``site``.

    A site's number of boilerplate lines is below its mean lines per page divided by ``max_ratio``.
    """
    # Add a blank sentinel line to every page, so its count equals the site's page count.
    blank_hash = _fingerprint(lit(""))
    line_hashes = coalesce(transform(_split_lines(text), _fingerprint), array())
    counts = materialize(
        pages.select(
            "site", explode(array_union(line_hashes, array(blank_hash))).alias("line")
        )
        .groupBy("site", "line")
        .agg(count("*").alias("n"))
        .filter((col("n") >= min_pages) | (col("line") == blank_hash))
    )
    totals = counts.groupBy("site").agg(
        F.max("n").alias("n_pages"), count("*").alias("rows")
    )
    is_frequent = (col("line") != blank_hash) & (col("n") / col("n_pages") > max_ratio)
    exponents = expr("sequence(int(log2(size(boilerplate) + 1)), 0, -1)")
    return (
        join_group_summary(counts, totals, ["site"], "rows", ["line"])
        .groupBy("site", "n_pages")
        .agg(
            sort_array(collect_list(when(is_frequent, col("line")))).alias(
                "boilerplate"
            )
        )
        .withColumn(
            "strides", transform(exponents, lambda power: F.pow(2, power).cast("int"))
        )
    )


def _is_boilerplate_fingerprint(fingerprint: Column) -> Column:
    """Binary-search ``boilerplate``, which can be large if a site has duplicates of a long page."""

    def advance(index: Column, stride: Column) -> Column:
        return when(
            get("boilerplate", index + stride) <= fingerprint, index + stride
        ).otherwise(index)

    return get("boilerplate", aggregate("strides", lit(0), advance)).eqNullSafe(
        fingerprint
    )


def _is_boilerplate(line: Column) -> Column:
    # Wrap the fingerprint in an array so it is computed once rather than at every search step.
    return exists(array(_fingerprint(line)), _is_boilerplate_fingerprint)


def _join_site_boilerplate(pages: DataFrame, site_boilerplate: DataFrame) -> DataFrame:
    hashable_cols = [
        name
        for name, dtype in pages.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    return join_group_summary(
        pages, site_boilerplate, ["site"], "n_pages", hashable_cols
    )


def _extract_boilerplate_lines(
    joined_pages: DataFrame, text: str, copy_share: float
) -> DataFrame:
    """Return each page's boilerplate lines, or null if they exceed ``copy_share`` of its text."""
    boilerplate_text = array_join(F.filter(_split_lines(text), _is_boilerplate), "\n")
    return joined_pages.withColumn("frequent", boilerplate_text).select(
        "site",
        when(length("frequent") <= copy_share * length(text), col("frequent")).alias(
            text
        ),
    )


def remove_boilerplate_lines(
    pages: DataFrame,
    site: Column | str,
    text: str = "text",
    max_ratio: float = 0.05,
    min_pages: int = 3,
    copy_share: float | None = None,
) -> DataFrame:
    """Drop lines that appear on more than ``max_ratio`` of their site's pages.

    A line must also appear on at least ``min_pages`` pages, or a small site would lose all its
    text. Lines are compared after trimming whitespace and count once per page. Only their hashes
    are shuffled, after partial aggregation. Pages are shuffled only if the per-site boilerplate
    lists are too large to broadcast, and a large site is then spread over many tasks.

    Every row is returned, with ``text`` cleaned and with ``n_lines`` and ``n_dropped_lines``
    replacing any columns of those names. Blank lines and lines at exactly ``max_ratio`` are kept.
    A null or empty text is unchanged, has no lines and counts as a page. Pages with a null site
    form one site. Duplicate rows count as separate pages. Empty input returns no rows.

    Args:
        copy_share: Protects pages duplicated so often within a site that their body looks like
            boilerplate. Pages with more than this fraction of their characters in frequent lines
            are treated as duplicates, and line frequencies are recomputed without their lines.
            They then lose only lines that other pages also repeat, so near-duplicate removal can
            still keep one of them.
    """
    if not 0 < max_ratio <= 1:
        raise ValueError("max_ratio must be above 0 and at most 1")
    if copy_share is not None and not 0 < copy_share < 1:
        raise ValueError("copy_share must be between 0 and 1")
    input_cols = pages.columns
    temp_cols = [f"_{i}" for i in range(len(input_cols))]
    text_col = temp_cols[input_cols.index(text)]
    site_pages = pages.select("*", named(site) if isinstance(site, str) else site).toDF(
        *temp_cols, "site"
    )
    site_boilerplate = _find_boilerplate(site_pages, text_col, max_ratio, min_pages)
    if copy_share is not None:
        boilerplate_only = _extract_boilerplate_lines(
            _join_site_boilerplate(site_pages, site_boilerplate), text_col, copy_share
        )
        site_boilerplate = _find_boilerplate(
            boilerplate_only, text_col, max_ratio, min_pages
        )

    def count_lines(lines_col: str) -> Column:
        return coalesce(array_size(lines_col), lit(0)).cast("long")

    cleaned = (
        _join_site_boilerplate(site_pages, site_boilerplate)
        .withColumn("lines", _split_lines(text_col))
        .withColumn("left", F.filter("lines", lambda line: ~_is_boilerplate(line)))
        .withColumn(text_col, coalesce(array_join("left", "\n"), text_col))
    )
    return cleaned.select(
        *[
            col(temp_col).alias(name)
            for temp_col, name in zip(temp_cols, input_cols)
            if name.lower() not in _ADDED_COLUMNS
        ],
        count_lines("lines").alias("n_lines"),
        (count_lines("lines") - count_lines("left")).alias("n_dropped_lines"),
    )
