"""Tests for column expressions."""

import csv
import io
import random
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col

from evenhand.functions import csv_text, encoding, sql_text, utc
from evenhand.functions.rates import Rate, adverse_impact, impact_ratio


@pytest.fixture
def check(table):
    """Return a helper that asserts a column function maps each key of ``cases`` to its value."""

    def assert_cases(column_fn, cases, dtype="string"):
        results = table(f"x {dtype}", zip(cases)).select(column_fn(col("x"))).collect()
        assert dict(zip(cases, (row[0] for row in results))) == cases

    return assert_cases


def test_binary_encoding_matches_exactly_and_preserves_nulls(check):
    cases = {"Male": 1, "male": 0, "Male ": 0, "Female": 0, "": 0, None: None}
    check(lambda x: encoding.encode_binary(x, "Male"), cases)


def test_undeclared_levels_become_null(check):
    levels = ("Bachelors", "Masters")
    check(
        lambda x: encoding.restrict_to_levels(x, levels),
        {"Masters": "Masters", "PhD": None},
    )
    check(
        lambda x: encoding.encode_ordinal(x, levels),
        {"Masters": 2, "PhD": None, None: None},
    )


def test_parse_decimal_accepts_only_finite_decimal_literals(check):
    valid = {"+7": 7.0, "-.5": -0.5, "5.": 5.0, "7.5000e+01": 75.0}
    invalid = [
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x1p3",
        "3,5",
        " 1",
        "1\n",
        ".",
        "1e",
        "",
        None,
    ]
    check(encoding.parse_decimal, valid | dict.fromkeys(invalid))


def test_integers_truncate_toward_zero_within_32_bits(check):
    cases = {
        "1.9": 1,
        "-1.9": -1,
        "2147483647.5": 2147483647,
        "2147483648": None,
        "n/a": None,
    }
    check(encoding.cast_integer, cases)
    check(encoding.cast_integer, {2.7: 2, 1e8: 100_000_000, 1e30: None}, "double")


def test_predicted_class_threshold_is_inclusive(check):
    check(
        encoding.predicted_class, {0.5: 1, 0.49999999999999994: 0, None: None}, "double"
    )


def test_only_clean_lines_use_split_fast_path(check):
    clean = {"1,2.5": ["1", "2.5"], "a b,NAN,na": ["a b", "NAN", "na"], "é": ["é"]}
    dirty = dict.fromkeys(
        [" a,b", "a ,b", "a, b", "a,b ", "a\t,b", '"a",b'], ["a", "b"]
    )
    dirty |= {
        "": [None],
        "NA": [None],
        ",a": [None, "a"],
        "a,": ["a", None],
        "a,NA": ["a", None],
    }
    check(csv_text.is_tidy, dict.fromkeys(clean, True) | dict.fromkeys(dirty, False))
    check(csv_text.split_fields, clean | dirty | {None: None})


def test_fields_are_unquoted_trimmed_and_nulled(check):
    cases = {
        "a, b ,\tc\t,,NA,na": ["a", "b", "c", None, None, "na"],
        ' "a,b" ," c ","say ""hi""","","NA",a\\': [
            "a,b",
            "c",
            'say "hi"',
            None,
            None,
            "a\\",
        ],
        'a,"b': None,
    }
    check(csv_text.split_fields, cases)


def test_split_fields_parses_csv_writer_output(check):
    # Generate random fields with a high proportion of CSV special characters.
    rng, cases = random.Random(1), {}
    for _ in range(300):
        fields = [
            "".join(rng.choices('a,"\\ \té', k=rng.randrange(7))) for _ in range(4)
        ]
        line = io.StringIO()
        csv.writer(
            line, quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        ).writerow(fields)
        cases[line.getvalue().rstrip("\r\n")] = [
            field.strip(" \t") or None for field in fields
        ]
    check(csv_text.split_fields, cases)


def test_long_quoted_field_is_not_truncated(check):
    check(csv_text.split_fields, {'a,"' + 'x"",' * 50_000 + '"': ["a", 'x",' * 50_000]})


def test_four_fifths_rule_is_exact_for_any_counts(table):
    large_count = 10**17
    cases = {
        (8, 15, 10, 15): (0.8, False),
        (4 * large_count - 1, 9 * large_count, 5 * large_count, 9 * large_count): (
            0.8,
            True,
        ),
        (3, 4, 0, 4): (0.0, True),
        (0, 4, 0, 4): (None, None),
        (0, 0, 1, 4): (None, None),
    }
    rates = Rate(col("a"), col("b")), Rate(col("c"), col("d"))
    counts_df = table("a long, b long, c long, d long", cases)
    results = counts_df.select(impact_ratio(*rates), adverse_impact(*rates)).collect()
    assert list(map(tuple, results)) == [pytest.approx(case) for case in cases.values()]


def test_periods_are_in_utc(check):
    sunday_night = datetime(2025, 8, 31, 23, 59, 59, 999999, UTC)
    check(utc.month_start, {sunday_night: date(2025, 8, 1), None: None}, "timestamp")
    check(utc.week_start, {sunday_night: date(2025, 8, 25)}, "timestamp")


def test_sql_literals_and_identifiers_round_trip(spark):
    name = "odd `name`.x"
    text = "it's \\ ''"
    number = -1.2345678901234567e-300
    df = spark.range(1).selectExpr(
        f"{sql_text.text(text)} AS {sql_text.quote_identifier(name)}",
        f"{sql_text.number(number)} AS n",
    )
    assert df.first().asDict() == {name: text, "n": number}
