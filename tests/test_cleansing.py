"""Table-level cleansing operators on small built rows with odd values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from starledger.operators.cleansing import (
    add_per_capita_rate,
    add_signed_measure,
    add_surrogate_key,
    calendar_attributes,
    code_normalize_columns,
    compact_date_decode_columns,
    identifier_normalize_column,
    predicate_filter,
    text_trim_columns,
    tolerant_cast,
    typed_projection,
)
from starledger.plans.staging import stg_trans
from starledger.sources.raw import TABLE_COLUMNS

FAILURES = (PySparkException, Py4JJavaError)


@pytest.fixture
def raw(spark):
    rows = [(" 12 ", "930101", "700", " SIPO ", "41403269.0", "?"), ("12.0", "981231", "1234.56", None, "0", "1.5")]
    return spark.createDataFrame(rows, "id string, d string, money string, code string, partner string, stat string")


def test_typed_projection_and_tolerant_cast(spark, raw):
    typed = typed_projection(raw, {"key": ("id", "int"), "day": ("d", "yymmdd_date"), "amount": ("money", "decimal(12,2)")})
    assert typed.columns == ["key", "day", "amount"]
    assert [tuple(r) for r in typed.collect()] == [
        (12, dt.date(1993, 1, 1), Decimal("700.00")), (12, dt.date(1998, 12, 31), Decimal("1234.56"))
    ]
    assert [r["stat"] for r in tolerant_cast(raw, {"stat": "decimal(4,2)"}).collect()] == [None, Decimal("1.50")]
    with pytest.raises(FAILURES):
        typed_projection(raw, {"s": ("stat", "int")}).collect()


def test_cleansing_columns(spark, raw):
    out = code_normalize_columns(raw, ["code"])
    out = identifier_normalize_column(out, "partner")
    out = text_trim_columns(out, ["id"])
    out = compact_date_decode_columns(out, ["d"])
    rows = out.collect()
    assert out.columns == raw.columns
    assert [r["code"] for r in rows] == ["SIPO", "N/A"]
    assert [r["partner"] for r in rows] == ["41403269", None]
    assert [r["id"] for r in rows] == ["12", "12.0"]
    assert [r["d"] for r in rows] == [dt.date(1993, 1, 1), dt.date(1998, 12, 31)]


def test_keys_measures_rates_and_calendar(spark):
    df = spark.createDataFrame([(7, Decimal("10.00"), "DEBIT", 23, 20000, dt.date(1993, 1, 2))],
                               "k int, a decimal(12,2), dir string, n int, p int, day date")
    out = calendar_attributes(add_per_capita_rate(add_signed_measure(add_surrogate_key(df, ["k"], "key"), "a", "dir"), "n", "p", "rate"), "day")
    row = out.collect()[0]
    assert row["key"] == "8f14e45fceea167a5a36dedd4bea2543"
    assert row["signed_amount"] == Decimal("-10.00") and row["rate"] == 1.2
    assert row["day_of_week_name"] == "Saturday" and row["is_weekend"] and row["date_key"] == 19930102


def test_predicate_filter_is_three_valued(spark):
    df = spark.createDataFrame([(1,), (None,), (3,)], "k int")
    assert predicate_filter(df, "k <> 1").count() == 1
    assert predicate_filter(df, "k NOT IN (1)").count() == 1
    assert predicate_filter(df, "k IS NULL").count() == 1


def test_a_filter_on_the_staged_date_parses_each_value_a_few_times_only(spark, tmp_path):
    spark.createDataFrame([("1", "930105")], "trans_id string, date string").selectExpr(
        "*", *[f"cast(null as string) as {c}" for c in TABLE_COLUMNS["raw_trans"] if c not in ("trans_id", "date")]).write.parquet(f"{tmp_path}/raw")
    outside = stg_trans(spark.read.parquet(f"{tmp_path}/raw")).where("transaction_date < date'1993-01-05' OR transaction_date > date'1993-01-05'")
    plan = outside._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("try_cast(") < 60
    assert outside.count() == 0
