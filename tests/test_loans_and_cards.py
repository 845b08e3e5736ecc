"""Loan history, loan and card stars and the monthly snapshot, against rows worked out by hand."""

from __future__ import annotations

import datetime as dt

from starledger.operators.joins import JoinSizing
from starledger.plans.cards import card_star_build_job
from starledger.plans.loans import loan_history_before_grant, loan_star_build_job
from starledger.plans.build import warehouse_store
from starledger.plans.marts import signed_transactions
from starledger.plans.snapshots import monthly_balance_snapshot, monthly_balance_snapshot_job
from starledger.plans.staging import stg_loan, stg_trans
from tests.small_ledger import TRANS, write_ledger

LOAN = "loan_id string, account_id string, date string, amount string, duration string, payments string, status string"
TYPES = [("CRED", "Credit", "CREDIT"), ("DEBI", "Debit", "DEBIT")]


def booking(number, account, date, kind, amount, balance):
    return (str(number), str(account), date, kind, None, str(amount), str(balance), None, None, None)


def signed(spark, rows):
    types = spark.createDataFrame(TYPES, "code string, name string, direction string")
    return signed_transactions(stg_trans(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in TRANS))), types)


# Made up: account 1 books twice on the day of its second loan and once later; the late delivery 9 comes last.
BOOKED = [
    booking(1, 1, "930105", "CRED", 100, 100), booking(2, 1, "930110", "DEBI", 130, -30), booking(3, 1, "930110", "CRED", 50, 20),
    booking(4, 1, "930301", "CRED", 5, 25), booking(5, 1, "930301", "DEBI", 6, 19), booking(6, 1, "930601", "DEBI", 900, -881),
    booking(7, 2, "930601", "XXXX", 7, 7), booking(9, 1, "930107", "CRED", 1, 101),
]


def test_history_stops_before_each_grant(spark):
    loans = [("1", "1", "930105"), ("2", "1", "930301"), ("3", "1", "930302"), ("4", "1", "930302"), ("5", "2", "940101"), ("6", "3", "940101"), ("7", "1", "930201")]
    table = stg_loan(spark.createDataFrame([(*loan, "10", "12", "1.0", " A ") for loan in loans], LOAN))
    expected = {
        1: (0, 0, 0, None, None), 2: (4, 151, 130, -30, 20), 3: (6, 156, 136, -30, 19), 4: (6, 156, 136, -30, 19),
        5: (1, 0, 0, 7, 7), 6: (0, 0, 0, None, None), 7: (4, 151, 130, -30, 20),
    }
    for sizing in (JoinSizing(), JoinSizing(max_broadcast_rows=0, max_broadcast_bytes=0, hot_key_min_rows=2, max_key_rows=2)):
        rows = loan_history_before_grant(table, signed(spark, BOOKED), sizing).collect()
        assert {r["loan_id"]: tuple(r)[4:] for r in rows} == expected
        assert len(rows) == 7 and rows[0]["status_code"] == "A"


def test_snapshot_fills_idle_months(spark):
    bridge = spark.createDataFrame([(1, "one", "north")], "account_id int, account_key string, branch_district_key string")
    rows = [*BOOKED, booking(10, 1, "930901", "CRED", 1, 5), booking(11, 4, "921231", "CRED", 3, 3), booking(12, 5, "930801", "CRED", 3, 3)]
    found = monthly_balance_snapshot(signed(spark, rows), bridge, "1993-01-01", "1993-08-01").collect()
    by_account = {a: [tuple(r)[4:] for r in sorted(found) if r["account_id"] == a] for a in (1, 2, 4, 5)}
    assert by_account == {
        1: [(4, 21, 20), (0, 0, 20), (2, -1, 19), (0, 0, 19), (0, 0, 19), (1, -900, -881), (0, 0, -881)],
        2: [(1, 0, 7), (0, 0, 7)],  # its type has no direction
        4: [(0, 0, 3)] * 7,  # booked before the first month
        5: [],
    }
    assert {(r["account_key"], r["branch_district_key"]) for r in found if r["account_id"] == 1} == {("one", "north")}
    assert min(r["month_start_date"] for r in found if r["account_id"] == 2) == dt.date(1993, 6, 1)


def add_tables(spark, folder):
    tables = {
        "raw_loan": (LOAN, [("1", "1", "930105", "1000", "12", "90.5", "B"), ("2.0", "9", "990101", "10", "1", "10", " ")]),
        "raw_card": ("card_id string, disp_id string, type string, issued string", [("1", "1", "gold", "930105 00:00:00"), ("2", "8", " ", "990101 00:00:00"), ("3", "2", "junior", "930106 00:00:00")]),
        "raw_disp": ("disp_id string, client_id string, account_id string, type string", [("1", " 5", "1", "OWNER"), ("2", "6", "9", "OWNER")]),
        "raw_client": ("client_id string, birth_number string, district_id string", [("5", "700101", "2")]),
    }
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")


def test_loan_and_card_stars(spark, tmp_path):
    folder = write_ledger(str(tmp_path))
    add_tables(spark, folder)
    key = {1: "c4ca4238a0b923820dcc509a6f75849b", 2: "c81e728d9d4c2f636f067f89cc14862c"}  # MD5 of the ids
    loans = [tuple(r) for r in loan_star_build_job(spark, folder).orderBy("loan_id").collect()]
    assert [(*r[:5], float(r[5]), r[6], float(r[7])) for r in loans] == [(1, 19930105, key[1], key[1], "B", 1000, 12, 90.5), (2, None, None, None, "N/A", 10, 1, 10)]
    cards = [tuple(r) for r in card_star_build_job(spark, folder).orderBy("card_id").collect()]
    # The holder of card 1 lives in another district than the branch's; the chains of cards 2 and 3 are broken.
    assert cards == [(1, 19930105, 5, key[1], key[1], key[2], "gold"), (2, None, None, None, None, None, "N/A"), (3, 19930106, 6, None, None, None, "junior")]
    assert warehouse_store(spark, folder).read("marts", "fact_card").count() == 3


def test_snapshot_is_stored(spark, tmp_path):
    folder = write_ledger(str(tmp_path))
    rows = monthly_balance_snapshot_job(spark, folder).where("month_start_date = '1998-12-01'").collect()
    assert {r["account_id"]: float(r["closing_balance"]) for r in rows} == {1: 69.5, 2: 31, 3: 5, 9: 7.25}
    assert warehouse_store(spark, folder).exists("marts", "monthly_balance_snapshot")
