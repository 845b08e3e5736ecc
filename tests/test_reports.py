"""Models and reports over a small ledger, against rows worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from starledger.functions import compact_date_is_valid, identifier_normalize
from starledger.operators.merge import upsert
from starledger.plans import analyses, checks, models, reconciliation
from tests.small_ledger import BOOKINGS, write_ledger

DAY = dt.date
EXPECTED = {
    analyses.net_flow_by_year_job: [(1993, 3, D("119.50")), (1994, 3, D("-7.75"))],
    analyses.net_flow_by_month_job: [(1993, 1, "January", 3, D("119.50")), (1994, 2, "February", 3, D("-7.75"))],
    analyses.daily_net_flow_job: [(DAY(1993, 1, 1), 1, D("100")), (DAY(1993, 1, 2), 2, D("19.50")), (DAY(1994, 2, 1), 2, D("-12.75")), (DAY(1994, 2, 2), 1, D("5"))],
    analyses.weekend_flow_by_year_job: [(1993, False, 1, D("100")), (1993, True, 2, D("19.50")), (1994, False, 3, D("-7.75"))],
    analyses.net_flow_by_region_year_job: [("North", 1993, 2, D("69.50")), ("South", 1993, 1, D("50")), ("South", 1994, 2, D("-15"))],
    analyses.net_flow_by_district_job: [(1, "Old Town", 3, D("70.50"), D("101"), D("30.50")), (2, "Mill", 3, D("35"), D("55"), D("20"))],
    analyses.flow_by_transaction_profile_job: [
        ("CRED", "Credit", "DEP", "Deposit", "N/A", "None", "CREDIT", 4, D("156"), D("156")),
        ("CRED", "Credit", "N/A", "None", "N/A", "None", "CREDIT", 1, D("7.25"), D("7.25")),
        ("DEBI", "Debit", "WDR", "Withdrawal", "FEE", "Fee", "DEBIT", 1, D("30.50"), D("-30.50")),
        ("DEBI", "Debit", "WDR", "Withdrawal", "N/A", "None", "DEBIT", 1, D("20"), D("-20")),
    ],
    analyses.open_year_cohort_flow_job: [(1993, 1993, 3, D("119.50"), 2), (1993, 1994, 1, D("-20"), 1), (1994, 1994, 1, D("5"), 1)],
    analyses.statement_frequency_flow_job: [("Monthly", 1993, 3, D("119.50")), ("Monthly", 1994, 1, D("-20")), ("Unknown", 1994, 1, D("5"))],
    analyses.partner_bank_flow_job: [("AB", 2, D("80.50"), D("19.50"), 1), (None, 5, D("133.25"), D("93.25"), 1)],
    analyses.district_flow_per_thousand_job: [(1, "Old Town", 1000, D("70.50"), 70.5, 20.0, D("1.20")), (2, "Mill", 4000, D("35"), 8.75, 5.0, D("1.20"))],
    analyses.credit_debit_by_year_job: [(1993, 2, D("150"), 1, D("30.50"), D("119.50")), (1994, 2, D("12.25"), 1, D("20"), D("-7.75"))],
    analyses.total_net_flow_job: [(7, D("112.75"), D("163.25"), D("50.50"))],
    reconciliation.balance_drift_rows_job: [(4, 2, DAY(1994, 2, 1), D("31"), D("30"), D("1"))],
    reconciliation.account_year_end_balance_job: [(1, 1993, 2, D("69.50")), (1, 1999, 1, D("70.50")), (2, 1993, 1, D("50")), (2, 1994, 1, D("31")), (3, 1994, 1, D("5")), (9, 1994, 1, D("7.25"))],
    reconciliation.transactions_outside_calendar_job: [(6, 1, DAY(1999, 1, 5), D("1"))],
    reconciliation.orphan_account_transactions_job: [(5, 9, DAY(1994, 2, 1), D("7.25"))],
    checks.fact_null_keys_job: [(5, "account_key"), (5, "branch_district_key"), (6, "transaction_date_key")],
}


def ordered(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=lambda row: [(value is None, str(value)) for value in row])


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_report(spark, tmp_path, job):
    assert ordered(tuple(r) for r in job(spark, write_ledger(tmp_path)).collect()) == ordered_decimals(EXPECTED[job])


def ordered_decimals(rows) -> list[tuple]:
    return ordered(tuple(v.quantize(D("0.01")) if isinstance(v, D) else v for v in row) for row in rows)


def test_reconciled_totals(spark, tmp_path):
    rows = reconciliation.balance_reconciliation_accounts_job(spark, write_ledger(tmp_path)).collect()
    assert {r["account_id"]: r["difference"] for r in rows} == {1: 0, 2: -1, 3: 0, 9: 0}


def test_a_report_follows_its_files(spark, tmp_path):
    assert analyses.total_net_flow_job(spark, write_ledger(tmp_path, BOOKINGS[:1])).first()["debit_total"] is None
    assert tuple(analyses.total_net_flow_job(spark, write_ledger(tmp_path)).first()) == (7, D("112.75"), D("163.25"), D("50.50"))


def test_dimensions_need_only_their_own_tables(spark, tmp_path):
    folder = write_ledger(tmp_path, without=("raw_trans",))
    assert {r["district_id"]: r["unemployment_rate_1995"] for r in models.dim_district_job(spark, folder).collect()} == {1: None, 2: D("0.50")}
    assert {r["account_id"]: r["statement_frequency_name"] for r in models.dim_account_job(spark, folder).collect()} == {1: "Monthly", 2: "Monthly", 3: "Unknown"}


def test_number_and_date_text(spark):
    rows = spark.createDataFrame([("930101",), ("19930101",), ("930101.4",), ("930101.0",), ("1" + "0" * 39,)], "v string")
    assert [r[0] for r in rows.select(compact_date_is_valid("v")).collect()] == [True, False, False, True, False]
    assert rows.select(identifier_normalize("v")).collect()[-1][0] == "1" + "0" * 39


def test_a_key_delivered_twice_stays_once(spark):
    stored = spark.createDataFrame([(1, 5), (2, 6)], "id int, value int")
    delivery = spark.createDataFrame([(2, 7), (2, 8), (3, 9)], "id int, value int")
    assert sorted(map(tuple, upsert(stored, delivery, ["id"]).collect())) == [(1, 5), (2, 8), (3, 9)]
