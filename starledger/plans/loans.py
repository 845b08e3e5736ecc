"""The loan star, and how accounts behaved before a loan was granted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starledger.operators.aggregates import MONEY_TOTAL, money_sum_where
from starledger.operators.joins import DEFAULT_SIZING, JoinSizing, dimension_key_lookup, sized_join
from starledger.operators.quality import DataTest
from starledger.plans.build import warehouse_store, written_and_tested
from starledger.plans.ledger import staged_trans, star_dimensions
from starledger.plans.marts import account_bridge, signed_transactions
from starledger.plans.staging import stg_loan
from starledger.sources.raw import read_table


def loan_history_before_grant(loans: DataFrame, signed: DataFrame, sizing: JoinSizing = DEFAULT_SIZING) -> DataFrame:
    """Per staged loan, what its account had booked before the grant day.

    ``signed`` are the staged transactions with their signed amounts. Each booking counts once, for the
    account's first grant after it; these sums, one row for each grant, then add up from grant to grant. So
    an account with many loans or bookings needs neither copies of its bookings nor one task for all of
    them. A loan without earlier bookings has counts and totals of 0 and no balances.
    """
    grants = loans.groupBy("account_id").agg(F.sort_array(F.collect_set("grant_date")).alias("grants"))  # at most one for each day
    booked = signed.select("account_id", "transaction_date", "transaction_id", "amount", "signed_amount", "balance_after")
    booked = sized_join(booked, grants, "account_id", "inner", sizing=sizing)
    following = F.expr("get(filter(grants, g -> g > transaction_date), 0)").alias("grant_date")
    periods = booked.select("*", following).where("grant_date IS NOT NULL").groupBy("account_id", "grant_date").agg(
        F.count("*").alias("transactions"),
        money_sum_where("amount", F.col("signed_amount") > 0).alias("credit_total"),
        money_sum_where("amount", F.col("signed_amount") < 0).alias("debit_total"),
        F.min("balance_after").alias("lowest_balance"),
        F.max(F.struct("transaction_date", "transaction_id", "balance_after")).alias("last"),
    )
    keys = ["account_id", "grant_date"]
    so_far = Window.partitionBy("account_id").orderBy("grant_date").rowsBetween(Window.unboundedPreceding, 0)
    history = loans.select(*keys).distinct().join(periods, keys, "left").select(
        *keys,
        *[F.sum(c).over(so_far).alias(c) for c in ("transactions", "credit_total", "debit_total")],
        F.min("lowest_balance").over(so_far).alias("lowest_balance"),
        F.max("last").over(so_far)["balance_after"].alias("last_balance"),
    )
    return loans.join(history, keys, "left").select(
        "loan_id", *keys, "status_code",
        F.coalesce("transactions", F.lit(0)).alias("transactions"),
        *[F.coalesce(c, F.lit(0)).cast(MONEY_TOTAL).alias(c) for c in ("credit_total", "debit_total")],
        "lowest_balance", "last_balance",
    )


def fact_loan(loans: DataFrame, dim_date: DataFrame, bridge: DataFrame, calendar_rows: int | None = None, sizing: JoinSizing = DEFAULT_SIZING) -> DataFrame:
    """One row per staged loan, keyed like the transaction fact; a key without a match is NULL.

    ``bridge`` holds the account and branch district keys of each account id.
    """
    dated = dimension_key_lookup(loans, dim_date, "grant_date", "full_date", "date_key", "grant_date_key", calendar_rows, sizing)
    return sized_join(dated, bridge, "account_id", "left", sizing=sizing).select(
        "loan_id", "grant_date_key", "account_key", "branch_district_key", "status_code", "amount", "duration_months", "monthly_payment")


LOAN_TESTS = (
    DataTest("fact_loan", "loan_id", "unique"),
    *[DataTest("fact_loan", c, "not_null") for c in ("loan_id", "grant_date_key", "account_key", "branch_district_key")],
    DataTest("fact_loan", "grant_date_key", "relationships", parent="dim_date", parent_field="date_key"),
    DataTest("fact_loan", "account_key", "relationships", parent="dim_account", parent_field="account_key"),
    DataTest("fact_loan", "branch_district_key", "relationships", parent="dim_district", parent_field="district_key"),
)


def loan_history_before_grant_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The history before each loan of ``source_dir``."""
    types = read_table(spark, source_dir, "lookup_transaction_type", balance=False)
    return loan_history_before_grant(stg_loan(read_table(spark, source_dir, "raw_loan")), signed_transactions(staged_trans(spark, source_dir), types))


def loan_star_build_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the loan fact from ``source_dir``, write it to the marts, test it and return it as stored."""
    accounts, dims = star_dimensions(spark, source_dir)
    bridge = account_bridge(accounts, dims["dim_account"], dims["dim_district"])
    fact = fact_loan(stg_loan(read_table(spark, source_dir, "raw_loan")), dims["dim_date"], bridge)
    return written_and_tested(warehouse_store(spark, source_dir), "fact_loan", fact, dims, LOAN_TESTS)
