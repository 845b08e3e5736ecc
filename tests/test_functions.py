"""Column rules on small literal rows, including odd values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from starledger.functions import (
    calendar_columns,
    code_normalize,
    column,
    column_trim_sql,
    compact_date_decode,
    identifier_normalize,
    per_capita_rate,
    signed_measure,
    strict_integer,
    surrogate_key,
    text_trim,
    tolerant_decimal,
    tolerant_integer,
    trim_sql,
)

FAILURES = (PySparkException, Py4JJavaError)


def _one(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_compact_dates_use_a_fixed_century(spark):
    assert _one(spark, ["930101", "50101", None, " 981231 "], compact_date_decode("v")) == [
        dt.date(1993, 1, 1), dt.date(1905, 1, 1), None, dt.date(1998, 12, 31)
    ]


@pytest.mark.parametrize("bad", ["000229", "931301", "930100", "x"])
def test_impossible_dates_fail_the_job(spark, bad):
    with pytest.raises(FAILURES):
        _one(spark, [bad], compact_date_decode("v"))


def test_leap_days(spark):
    assert _one(spark, ["960229", "040229"], compact_date_decode("v", century=1900)) == [dt.date(1996, 2, 29), dt.date(1904, 2, 29)]


def test_codes_are_trimmed_with_unicode_spaces_and_missing_becomes_na(spark):
    values = [None, "", " ", " ", " SIPO ", "sipo", "　HOUSE ", "A  B", "\tTAB"]
    assert _one(spark, values, code_normalize("v")) == ["N/A", "N/A", "N/A", "N/A", "SIPO", "sipo", "HOUSE", "A  B", "\tTAB"]


def test_columns_are_trimmed_alike_with_and_without_other_letters(spark):
    values = ["", " ", None, " a b ", "\ta ", "\u00a0a\u3000", " \u010d ", "a\u2003 ", " \U0001f600", "\u00a0"]
    expected = ["", "", None, "a b", "\ta", "a", "\u010d", "a", "\U0001f600", ""]
    assert _one(spark, values, column(column_trim_sql("v"))) == _one(spark, values, column(trim_sql("v"))) == expected


def test_text_trim_keeps_empty_or_turns_it_null(spark):
    assert _one(spark, ["  ", " AB ", None], text_trim("v")) == ["", "AB", None]
    assert _one(spark, ["  ", " AB ", None], text_trim("v", blank_to_null=True)) == [None, "AB", None]


def test_identifiers_become_canonical_integer_text(spark):
    values = ["41403269.0", "007", "0", "0.0", "x", "3.5", "2.5", "0.4", None, "", "0060618077", "1092525176026820605"]
    assert _one(spark, values, identifier_normalize("v")) == [
        "41403269", "7", None, None, None, "4", "2", "0", None, None, "60618077", "1092525176026820608"
    ]


def test_integers_accept_spaces_and_zero_fractions(spark):
    assert _one(spark, [" 12 ", "12.0", "-7.", "1.5", "-2.5", "1e3", "9" * 40], tolerant_integer("v")) == [12, 12, -7, None, None, None, None]
    assert _one(spark, ["?", "99999999999"], tolerant_integer("v")) == [None, None]
    with pytest.raises(FAILURES):
        _one(spark, ["?"], strict_integer("v"))


def test_tolerant_decimals(spark):
    assert _one(spark, ["?", "123.4", "1.5", None], tolerant_decimal("v", 4, 2)) == [None, None, Decimal("1.50"), None]


def test_surrogate_key_is_md5_of_the_key_text(spark):
    df = spark.createDataFrame([(7, "a", None), (None, "a", "b")], "k int, x string, y string")
    rows = df.select(surrogate_key("k").alias("one"), surrogate_key("x", "y").alias("two"), surrogate_key("y", "x").alias("three")).collect()
    assert rows[0]["one"] == "8f14e45fceea167a5a36dedd4bea2543"
    assert rows[0]["two"] != rows[0]["three"]


def test_signed_measure(spark):
    df = spark.createDataFrame([(Decimal("10.00"), "CREDIT"), (Decimal("10.00"), "DEBIT"), (Decimal("10.00"), "UNKNOWN")],
                               "a decimal(12,2), d string")
    assert [r[0] for r in df.select(signed_measure("a", "d")).collect()] == [Decimal("10.00"), Decimal("-10.00"), None]


def test_per_capita_rate(spark):
    df = spark.createDataFrame([(23, 20000), (23, 0), (None, 5)], "n int, d int")
    assert [r[0] for r in df.select(per_capita_rate("n", "d")).collect()] == [1.2, None, None]


def test_calendar_names_and_weekend(spark):
    df = spark.createDataFrame([(dt.date(1993, 1, d),) for d in (1, 2, 3)], "d date")
    rows = df.select(*[c.alias(n) for n, c in calendar_columns("d").items()]).collect()
    assert [r["day_of_week_name"] for r in rows] == ["Friday", "Saturday", "Sunday"]
    assert [r["is_weekend"] for r in rows] == [False, True, True]
    assert rows[0]["month_name"] == "January" and rows[0]["date_key"] == 19930101
    assert rows[0]["month_start_date"] == dt.date(1993, 1, 1)
