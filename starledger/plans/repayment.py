"""What borrowing accounts owe each month, what they paid, and how the arrears add up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starledger.operators.aggregates import MONEY_TOTAL
from starledger.plans.ledger import staged_trans
from starledger.plans.marts import CALENDAR_END, signed_transactions
from starledger.plans.staging import stg_loan
from starledger.sources.raw import read_table

REPAYMENT_PURPOSE = "LOAN"


def loan_repayment_arrears(loans: DataFrame, signed: DataFrame, end: dt.date | str = CALENDAR_END) -> DataFrame:
    """One row per borrowing account and month, from its first instalment until before the month of ``end``.

    A loan owes its monthly payment once in each month of its duration, beginning after the month of its
    grant. Repayments are debits with the purpose code of loans; those before the account's first instalment
    and those of accounts without a loan are left out. Instalments, repayments and idle months are stacked
    and summed by account and month, so the transactions meet no join and are summed before they move.
    """
    end = F.trunc(F.lit(str(end)).cast("date"), "month")
    zero = F.lit(0).cast(MONEY_TOTAL)
    terms = loans.where("duration_months > 0").select(
        "account_id", "monthly_payment", F.add_months(F.trunc("grant_date", "month"), 1).alias("first_due"), "duration_months",
    ).where(F.col("first_due") < end)
    last_due = F.least(F.add_months("first_due", F.col("duration_months") - 1), F.add_months(end, -1))
    month = F.expr("interval 1 month")
    due = terms.select("account_id", F.explode(F.sequence("first_due", last_due, month)).alias("month_start_date"),
                       F.col("monthly_payment").alias("due"), zero.alias("paid"), F.lit(False).alias("listed"))
    listed = terms.groupBy("account_id").agg(F.min("first_due").alias("first_due")).select(
        "account_id", F.explode(F.sequence("first_due", F.add_months(end, -1), month)).alias("month_start_date"),
        zero.alias("due"), zero.alias("paid"), F.lit(True).alias("listed"))
    paid = signed.where((F.col("k_symbol_code") == REPAYMENT_PURPOSE) & (F.col("direction") == "DEBIT")).select(
        "account_id", F.trunc("transaction_date", "month").alias("month_start_date"), zero.alias("due"), F.col("amount").alias("paid"), F.lit(False).alias("listed"))
    keys = ["account_id", "month_start_date"]
    months = due.unionByName(listed).unionByName(paid).groupBy(*keys).agg(
        *[F.coalesce(F.sum(c), zero).cast(MONEY_TOTAL).alias(c) for c in ("due", "paid")], F.max("listed").alias("listed"))
    so_far = Window.partitionBy("account_id").orderBy("month_start_date").rowsBetween(Window.unboundedPreceding, 0)
    return months.where("listed").select(*keys, "due", "paid", F.sum(F.col("due") - F.col("paid")).over(so_far).cast(MONEY_TOTAL).alias("arrears"))


def loan_repayment_arrears_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly arrears of the borrowing accounts of ``source_dir``."""
    types = read_table(spark, source_dir, "lookup_transaction_type", balance=False)
    return loan_repayment_arrears(stg_loan(read_table(spark, source_dir, "raw_loan")), signed_transactions(staged_trans(spark, source_dir), types))
