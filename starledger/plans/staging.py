"""Staging models: typed, cleaned copies of the raw ledger text, one row per raw row.

Each model parses its typed columns once in a first projection and checks and shapes them in a
second; the optimiser keeps the projections apart because each parsed value is used twice, so a
strict check never parses a value twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from starledger.functions import (
    code_sql,
    column,
    column_trim_sql,
    compact_int_date_sql,
    decimal_parse_sql,
    integer_parse_sql,
    number_identifier_sql,
    number_parse_sql,
    ref,
    strict_sql,
    trim_sql,
)

CENTURY = 1900

STG_TRANS_COLUMNS = (
    "transaction_id",
    "account_id",
    "transaction_date",
    "transaction_type_code",
    "operation_code",
    "k_symbol_code",
    "amount",
    "balance_after",
    "partner_bank_code",
    "partner_account",
)


def _parsed(name: str) -> str:
    return f"_parsed_{name}"


#: How to parse raw columns, and the staged columns made of them, as (expression, name).
Rules = tuple[dict[str, str], list[tuple[str, str]]]


def _two_step(raw: DataFrame, rules: Rules) -> DataFrame:
    parsers, final = rules
    first = raw.select("*", *[column(sql, _parsed(name)) for name, sql in parsers.items()])
    return first.select(*[column(sql, name) for sql, name in final])


def _query(table: str, rules: Rules) -> str:
    """The same two steps as the text of a view over ``{table}``."""
    parsers, final = rules
    first = ", ".join(["*", *[f"{sql} AS {_parsed(name)}" for name, sql in parsers.items()]])
    second = ", ".join(f"{sql} AS {name}" for sql, name in final)
    first, second = (x.replace("{", "{{").replace("}", "}}") for x in (first, second))
    return f"SELECT {second} FROM (SELECT {first} FROM {{{table}}})"


def _strict(raw_col: str, label: str) -> str:
    return strict_sql(raw_col, _parsed(raw_col), label)


def _strict_date(raw_col: str, label: str, century: int) -> str:
    return strict_sql(raw_col, f"({compact_int_date_sql(_parsed(raw_col), century)})", label)


def trans_rules(century: int = CENTURY) -> Rules:
    parsers = {
        "trans_id": integer_parse_sql("trans_id", "bigint"),
        "account_id": integer_parse_sql("account_id", "int"),
        "date": integer_parse_sql("date", "bigint"),
        "amount": decimal_parse_sql("amount", 12, 2),
        "balance": decimal_parse_sql("balance", 12, 2),
        "account": number_parse_sql("account"),
    }
    return parsers, [
        (_strict("trans_id", "raw_trans.trans_id"), "transaction_id"),
        (_strict("account_id", "raw_trans.account_id"), "account_id"),
        (_strict_date("date", "raw_trans.date", century), "transaction_date"),
        (code_sql("type"), "transaction_type_code"),
        (code_sql("operation"), "operation_code"),
        (code_sql("k_symbol"), "k_symbol_code"),
        (_strict("amount", "raw_trans.amount"), "amount"),
        (_strict("balance", "raw_trans.balance"), "balance_after"),
        (f"nullif({column_trim_sql('bank')}, '')", "partner_bank_code"),
        (number_identifier_sql(_parsed("account")), "partner_account"),
    ]


def stg_trans(raw_trans: DataFrame, century: int = CENTURY) -> DataFrame:
    """Transactions with typed keys, decoded booking date, codes normalised to 'N/A' when missing,
    exact money and canonical partner fields. Bad key, date or money text fails the job."""
    return _two_step(raw_trans, trans_rules(century))


def account_rules(century: int = CENTURY) -> Rules:
    parsers = {
        "account_id": integer_parse_sql("account_id", "int"),
        "district_id": integer_parse_sql("district_id", "int"),
        "date": integer_parse_sql("date", "bigint"),
    }
    return parsers, [
        (_strict("account_id", "raw_account.account_id"), "account_id"),
        (_strict("district_id", "raw_account.district_id"), "branch_district_id"),
        (_strict_date("date", "raw_account.date", century), "account_open_date"),
        (trim_sql("frequency"), "statement_frequency_code"),
    ]


def stg_account(raw_account: DataFrame, century: int = CENTURY) -> DataFrame:
    """Accounts with integer ids, the branch district, the opening date and the trimmed
    statement-frequency code (NULL stays NULL)."""
    return _two_step(raw_account, account_rules(century))


# Raw district column -> (staged name, type). Types: int, decimal(p,s), or text (trimmed).
DISTRICT_COLUMNS = (
    ("A1", "district_id", "int"),
    ("A2", "district_name", "text"),
    ("A3", "region", "text"),
    ("A4", "population", "int"),
    ("A5", "municipalities_under_500", "int"),
    ("A6", "municipalities_500_1999", "int"),
    ("A7", "municipalities_2000_9999", "int"),
    ("A8", "municipalities_over_10000", "int"),
    ("A9", "number_of_cities", "int"),
    ("A10", "urban_ratio_pct", "decimal(5,1)"),
    ("A11", "average_salary", "int"),
    ("A12", "unemployment_rate_1995", "decimal(4,2)"),
    ("A13", "unemployment_rate_1996", "decimal(4,2)"),
    ("A14", "entrepreneurs_per_1000", "int"),
    ("A15", "crimes_1995", "int"),
    ("A16", "crimes_1996", "int"),
)
# The 1995 statistics are unknown for some districts ('?'); they parse tolerantly to NULL.
TOLERANT_DISTRICT_COLUMNS = ("A12", "A15")


def decimal_parts(dtype: str) -> tuple[int, int]:
    p, s = dtype[len("decimal("):-1].split(",")
    return int(p), int(s)


def district_rules() -> Rules:
    parsers: dict[str, str] = {}
    final: list[tuple[str, str]] = []
    for raw, name, dtype in DISTRICT_COLUMNS:
        if dtype == "text":
            final.append((trim_sql(raw), name))
            continue
        if dtype == "int":
            parsers[raw] = integer_parse_sql(raw, "int")
        else:
            parsers[raw] = decimal_parse_sql(raw, *decimal_parts(dtype))
        tolerant = raw in TOLERANT_DISTRICT_COLUMNS
        final.append((ref(_parsed(raw)) if tolerant else _strict(raw, f"raw_district.{raw}"), name))
    return parsers, final


def stg_district(raw_district: DataFrame) -> DataFrame:
    """The sixteen coded district columns renamed and typed; only the 1995 statistics are
    tolerant of unknown values."""
    return _two_step(raw_district, district_rules())


def stg_loan(raw_loan: DataFrame, century: int = CENTURY) -> DataFrame:
    """Loans with integer ids, the grant date, exact amounts and the cleaned repayment status."""
    parsers = {
        "loan_id": integer_parse_sql("loan_id", "int"),
        "account_id": integer_parse_sql("account_id", "int"),
        "date": integer_parse_sql("date", "bigint"),
        "amount": decimal_parse_sql("amount", 12, 2),
        "duration": integer_parse_sql("duration", "int"),
        "payments": decimal_parse_sql("payments", 12, 2),
    }
    return _two_step(raw_loan, (parsers, [
        (_strict("loan_id", "raw_loan.loan_id"), "loan_id"),
        (_strict("account_id", "raw_loan.account_id"), "account_id"),
        (_strict_date("date", "raw_loan.date", century), "grant_date"),
        (code_sql("status"), "status_code"),
        (_strict("amount", "raw_loan.amount"), "amount"),
        (_strict("duration", "raw_loan.duration"), "duration_months"),
        (_strict("payments", "raw_loan.payments"), "monthly_payment"),
    ]))


def stg_card(raw_card: DataFrame, century: int = CENTURY) -> DataFrame:
    """Cards with integer ids, the day of issue (the ``YYMMDD`` before the time) and the cleaned type."""
    parsers = {
        "card_id": integer_parse_sql("card_id", "int"),
        "disp_id": integer_parse_sql("disp_id", "int"),
        "issued": integer_parse_sql(f"split_part({trim_sql('issued')}, ' ', 1)", "bigint"),
    }
    return _two_step(raw_card, (parsers, [
        (_strict("card_id", "raw_card.card_id"), "card_id"),
        (_strict("disp_id", "raw_card.disp_id"), "disp_id"),
        (_strict_date("issued", "raw_card.issued", century), "issue_date"),
        (code_sql("type"), "card_type_code"),
    ]))


def _ids(raw: DataFrame, table: str, columns: tuple[str, ...]) -> DataFrame:
    parsers = {c: integer_parse_sql(c, "int") for c in columns}
    return _two_step(raw, (parsers, [(_strict(c, f"{table}.{c}"), c) for c in columns]))


def stg_disp(raw_disp: DataFrame) -> DataFrame:
    """The rights of clients on accounts, as integer ids."""
    return _ids(raw_disp, "raw_disp", ("disp_id", "client_id", "account_id"))


def stg_client(raw_client: DataFrame) -> DataFrame:
    """Clients and their home districts, as integer ids."""
    return _ids(raw_client, "raw_client", ("client_id", "district_id"))


def stg_account_id(raw_account: DataFrame) -> DataFrame:
    """The account ids alone, as integers."""
    return _ids(raw_account, "raw_account", ("account_id",))


def stg_person(raw_client: DataFrame, century: int = CENTURY) -> DataFrame:
    """Clients with integer ids, and the day of birth and the sex that the birth number holds: ``YYMMDD``,
    with 50 added to a woman's month."""
    parsers = {c: integer_parse_sql(c, "int") for c in ("client_id", "district_id")}
    parsers["birth_number"] = integer_parse_sql("birth_number", "bigint")
    number = _parsed("birth_number")
    woman = f"({number} div 100) % 100 > 50"
    day = compact_int_date_sql(f"({number} - CASE WHEN {woman} THEN 5000 ELSE 0 END)", century)
    return _two_step(raw_client, (parsers, [
        (_strict("client_id", "raw_client.client_id"), "client_id"),
        (strict_sql("birth_number", f"({day})", "raw_client.birth_number"), "birth_date"),
        (f"CASE WHEN {woman} THEN 'F' WHEN {number} IS NOT NULL THEN 'M' END", "sex"),
        (_strict("district_id", "raw_client.district_id"), "district_id"),
    ]))


def stg_order(raw_order: DataFrame) -> DataFrame:
    """Standing orders with integer ids and exact amounts."""
    parsers = {c: integer_parse_sql(c, "int") for c in ("order_id", "account_id")} | {"amount": decimal_parse_sql("amount", 12, 2)}
    return _two_step(raw_order, (parsers, [(_strict(c, f"raw_order.{c}"), c) for c in parsers]))


#: The staging models as views: name, the raw table that each reads, and its query.
STAGING_VIEWS = (
    ("stg_trans", "raw_trans", _query("raw_trans", trans_rules())),
    ("stg_account", "raw_account", _query("raw_account", account_rules())),
    ("stg_district", "raw_district", _query("raw_district", district_rules())),
)
