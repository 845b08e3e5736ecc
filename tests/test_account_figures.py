"""Clients, arrears, closed months, compared deliveries and default risk, against rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starledger.plans.build import warehouse_store
from starledger.plans.changes import accept_delivery, delivery_changes
from starledger.plans.clients import client_star_build_job
from starledger.plans.default_risk import loan_default_model
from starledger.plans.drill_across import account_drill_across_job
from starledger.plans.month_close import month_close_restatement
from starledger.plans.repayment import loan_repayment_arrears
from starledger.plans.staging import stg_loan, stg_person
from starledger.sources.layers import LayerStore
from tests.small_ledger import write_ledger
from tests.test_loans_and_cards import LOAN, booking, signed

# All rows below are made up for the tests.
SMALL_TABLES = {
    "raw_client": ("client_id string, birth_number string, district_id string", [
        ("5", "705223", "2"), (" 6", "000101", "1"), ("7", "991231", "77"), ("8", "455101", "1")]),
    "raw_disp": ("disp_id string, client_id string, account_id string, type string", [
        ("1", "5", "1", "OWNER"), ("2", "6", "1", "DISPONENT"), ("3", "6", "1", "OWNER"), ("4", "6", "2", "OWNER"),
        ("5", "404", "2", "OWNER"), ("6", "7", "12", "OWNER")]),
    "raw_card": ("card_id string, disp_id string, type string, issued string", [
        ("1", "1", "gold", "930105 00:00:00"), ("2", "3", "gold", "930105 00:00:00"), ("3", "99", "gold", "930105 00:00:00")]),
    "raw_loan": (LOAN, [("1", "1", "930105", "1000", "12", "90", "B"), ("2", "1", "930105", "0.5", "12", "90", "A")]),
    "raw_order": ("order_id string, account_id string, bank_to string, account_to string, amount string, k_symbol string", [
        ("1", "2", "AB", "1", "10.5", None), ("1.0", "2", "AB", "1", "10.5", None), ("2", "2", None, None, "1", None), ("3", "77", None, None, "1", None)]),
}


@pytest.fixture()
def folder(spark, tmp_path):
    written = write_ledger(str(tmp_path))
    for name, (schema, rows) in SMALL_TABLES.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{written}/{name}.parquet")
    return written


def test_figures_of_one_table_never_repeat_those_of_another(spark, folder):
    found = {r[0]: tuple(float(v) for v in r[1:]) for r in account_drill_across_job(spark, folder).collect()}
    assert found == {1: (3, 70.5, 2, 1000.5, 2, 2, 0, 0), 2: (2, 30, 0, 0, 2, 0, 2, 11.5), 3: (1, 5, 0, 0, 0, 0, 0, 0)}


def test_shared_accounts_count_once_over_all_clients(spark, folder):
    rows = {r["client_id"]: r for r in client_star_build_job(spark, folder).collect()}
    assert {c: (r["birth_date"], r["sex"], r["accounts"], r["net_flow"]) for c, r in rows.items()} == {
        5: (dt.date(1970, 2, 23), "F", 1, 35.25), 6: (dt.date(1900, 1, 1), "M", 2, 65.25),
        7: (dt.date(1999, 12, 31), "M", 1, 0), 8: (dt.date(1945, 1, 1), "F", 0, 0)}
    assert rows[7]["home_district_key"] is None and rows[6]["home_district_key"] == "c4ca4238a0b923820dcc509a6f75849b"
    bridge = warehouse_store(spark, folder).read("marts", "bridge_client_account").collect()
    assert {(r["client_id"], r["account_id"]): r["share"] for r in bridge} == {(5, 1): 0.5, (6, 1): 0.5, (6, 2): 1, (7, 12): 1}


@pytest.mark.parametrize("number", ["701301", "706301", "700230", "x"])
def test_impossible_birth_numbers_fail(spark, number):
    with pytest.raises(PySparkException, match="birth_number"):
        stg_person(spark.createDataFrame([("1", number, "1")], SMALL_TABLES["raw_client"][0])).collect()


def repaid(number, account, date, amount, kind="DEBI", purpose="LOAN"):
    return (*booking(number, account, date, kind, amount, 0)[:7], purpose, None, None)


def test_arrears_carry_forward(spark):
    loans = [("1", "1", "980831", "1", "2", "10.5", "A"), ("2", "1", "980901", "1", "12", "1", "A"), ("3", "2", "981201", "1", "9", "1", "A"), ("4", "3", "981130", "1", "1", "7", "A")]
    paid = [
        repaid(1, 1, "980831", 500), repaid(2, 1, "980930", 10), repaid(3, 1, "980901", 3), repaid(4, 1, "981101", 2, kind="CRED"),
        repaid(5, 1, "981101", 2, purpose="loan"), repaid(6, 1, "990101", 9), repaid(7, 9, "981001", 9), repaid(8, 1, "981231", 1.25)]
    found = loan_repayment_arrears(stg_loan(spark.createDataFrame(loans, LOAN)), signed(spark, paid)).collect()
    assert sorted((r[0], r[1].month, *[float(v) for v in r[2:]]) for r in found) == [
        (1, 9, 10.5, 13, -2.5), (1, 10, 11.5, 0, 9), (1, 11, 1, 0, 10), (1, 12, 1, 1.25, 9.75), (3, 12, 7, 0, 7)]


def test_late_rows_are_those_after_the_first_of_a_later_month(spark):
    rows = [
        booking(12, 1, "930131", "CRED", 1, 0), booking(2, 1, "930105", "CRED", 10, 0), booking(9, 1, "930301", "CRED", 5, 0), booking(10, 2, "930201", "DEBI", 3, 0),
        booking(11, 2, "930202", "XXXX", 3, 0), booking(8, 2, "930203", "CRED", 7, 0), booking(13, 1, "930102", "DEBI", 4, 0), booking(100, 1, "930302", "CRED", 1, 0)]
    found = month_close_restatement(signed(spark, rows)).collect()
    assert sorted((r[0].month, r[1], float(r[2]), r[3], float(r[4]), r[5]) for r in found) == [(1, 3, 7, 2, -3, 1), (2, 3, 4, 2, -3, 1), (3, 2, 6, 0, 0, 0)]


def test_closing_the_months_reads_the_transactions_twice(spark):
    read = spark.sparkContext.accumulator(0)

    def seen(number):
        read.add(1)
        return number

    rows = signed(spark, [booking(n, 1, f"93{n:02d}01", "CRED", 1, 0) for n in range(1, 10)])
    counted = rows.withColumn("transaction_id", F.udf(seen, "bigint")("transaction_id"))
    assert len(month_close_restatement(counted).collect()) == 9
    assert read.value == 18


def test_changes_compare_delivered_text(spark, tmp_path):
    schema = "id string, a string, b string"
    old = spark.createDataFrame([("1", "x", None), ("2", "x", "7"), ("3", None, ""), ("4", "x", "y"), ("5", None, None)], schema)
    new = spark.createDataFrame([("5", None, None), ("1.0", "X", None), ("2", "x", "7.0"), ("3", None, None), ("6", None, None)], schema)
    expected = {1: ("CHANGED", ["id", "a"]), 2: ("CHANGED", ["b"]), 3: ("CHANGED", ["b"]), 4: ("REMOVED", []), 6: ("ADDED", [])}
    assert {r[0]: tuple(r)[1:] for r in delivery_changes(old, new, "id").collect()} == expected
    store = LayerStore(spark, str(tmp_path))
    store.write(old, "raw", "things")
    assert accept_delivery(store, new, "things", "id").count() == 5
    assert accept_delivery(store, new, "things", "id").count() == 0


def made_up_loans(spark, defaulted, earlier=1500, later=400):
    """Loans whose accounts have balances between -50 and 50, which ``defaulted`` turns into a status."""
    rows = spark.range(earlier + later).selectExpr(
        "cast(id as int) AS loan_id", f"if(id < {earlier}, date'1996-01-01', date'1998-01-01') AS grant_date",
        "cast(1000 + abs(hash(id, 'a')) % 90000 as decimal(12,2)) AS amount", "cast(12 + abs(hash(id, 'd')) % 48 as int) AS duration_months",
        "cast(10 + abs(hash(id, 'p')) % 900 as decimal(12,2)) AS monthly_payment", "cast(abs(hash(id, 't')) % 90 as bigint) AS transactions",
        "cast(abs(hash(id, 'c')) % 9000 as decimal(38,2)) AS credit_total", "cast(abs(hash(id, 'e')) % 9000 as decimal(38,2)) AS debit_total",
        "cast(abs(hash(id, 'l')) % 100 - 20 as decimal(12,2)) AS lowest_balance", "cast(abs(hash(id, 'b')) % 5000 as decimal(12,2)) AS last_balance",
    ).selectExpr("*", f"if({defaulted}, 'B', 'A') AS status_code")
    terms = ("amount", "duration_months", "monthly_payment")
    return rows.select("loan_id", *terms), rows.drop(*terms), rows


def test_default_risk_ranks_overdrawn_accounts_first(spark):
    loans, history, rows = made_up_loans(spark, "lowest_balance < 0")
    risk = {r["loan_id"]: r["default_probability"] for r in loan_default_model(loans, history).collect()}
    bad = {r[0] for r in rows.where("lowest_balance < 0").select("loan_id").collect()} & set(risk)
    assert len(risk) == 400 and bad
    assert min(risk[i] for i in bad) > max(p for i, p in risk.items() if i not in bad)


@pytest.mark.parametrize("share", [10, 50])
def test_default_risk_by_chance_is_the_share_of_defaults(spark, share):
    loans, history, _ = made_up_loans(spark, f"abs(hash(loan_id, 'chance')) % 100 < {share}")
    found = [r["default_probability"] for r in loan_default_model(loans, history).collect()]
    assert abs(sum(found) / len(found) - share / 100) < 0.05


def test_default_risk_with_few_earlier_loans(spark):
    for earlier, expected in ((0, 0.5), (2, 0.25)):
        loans, history, _ = made_up_loans(spark, "false", earlier, 3)
        assert [r["default_probability"] for r in loan_default_model(loans, history).collect()] == [expected] * 3
