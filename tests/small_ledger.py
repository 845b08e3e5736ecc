"""A ledger of three accounts and seven bookings, made up for the tests, small enough to work out by hand."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq

LOOKUPS = {
    "lookup_transaction_type": (("code", "name", "direction"), [("CRED", "Credit", "CREDIT"), ("DEBI", "Debit", "DEBIT")]),
    "lookup_operation": (("code", "name"), [("DEP", "Deposit"), ("WDR", "Withdrawal"), ("N/A", "None")]),
    "lookup_purpose": (("code", "name"), [("FEE", "Fee"), ("N/A", "None")]),
    "lookup_statement_frequency": (("code", "name"), [("M", "Monthly")]),
}
TRANS = ("trans_id", "account_id", "date", "type", "operation", "amount", "balance", "k_symbol", "bank", "account")
BOOKINGS = [
    # 1993-01-01 was a Friday, 1993-01-02 a Saturday.
    ("1", "1", "930101", "CRED", "DEP", "100.0", "100.0", None, None, None),
    ("2", "1", "930102", "DEBI", "WDR", "30.5", "69.5", " FEE ", "AB", "0041403269"),
    ("3", "2", "930102", "CRED", "DEP", "50", "50", "", "AB", "41403269.0"),
    ("4", "2", "940201", "DEBI", "WDR", "20", "31", None, None, "0"),
    ("5", "9", "940201", "CRED", None, "7.25", "7.25", None, None, None),
    ("6", "1", "990105", "CRED", "DEP", "1", "70.5", None, None, None),
    ("7", "3", "940202", "CRED", "DEP", "5", "5", None, None, "1" + "0" * 39),
]
ACCOUNTS = [("1", "1", "M ", "930101"), ("2", "2", "M", "930102"), ("3", "2", None, "940101")]


def district(number: str, name: str, region: str, people: str, unemployment: str) -> tuple:
    return (number, name, region, people, "1", "2", "3", "4", "5", "50.0", "9000", unemployment, "1.20", "100", "10", "20")


def write_ledger(folder: str, bookings: list[tuple] = BOOKINGS, without: tuple[str, ...] = ()) -> str:
    tables = {
        "raw_trans": (TRANS, bookings),
        "raw_account": (("account_id", "district_id", "frequency", "date"), ACCOUNTS),
        "raw_district": (tuple(f"A{i}" for i in range(1, 17)), [district("1", "Old Town ", "North", "1000", "?"), district("2", "Mill", "South", "4000.0", "0.50")]),
        **LOOKUPS,
    }
    for name, (columns, rows) in tables.items():
        if name not in without:
            values = [pa.array(list(c), pa.string()) for c in zip(*rows, strict=True)]
            pq.write_table(pa.table(values, names=list(columns)), f"{folder}/{name}.parquet")
    return str(folder)
