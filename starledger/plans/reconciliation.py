"""Balance reconciliation and account-level history: signed amounts against the balances the
source reports. Balances are semi-additive, so the 'last' balance is taken, never summed over time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.operators.aggregates import MONEY_TOTAL, last_value_by, money_sum, money_sum_where, ordered_result
from starledger.operators.joins import DEFAULT_SIZING, JoinSizing, hot_keys, sized_join
from starledger.operators.running import running_total
from starledger.plans.ledger import staged_account, staged_trans, star_from_source
from starledger.plans.marts import CALENDAR_END, CALENDAR_START, Star

# Transaction ids per running-total block: with unique ids a block never holds more rows.
RUNNING_BLOCK_IDS = 1 << 20


def _pct(difference: str, base: str):
    base_d = F.col(base).cast("double")
    return F.when(base_d != 0, F.lit(100.0) * F.col(difference).cast("double") / base_d)


def balance_reconciliation_accounts(star: Star) -> DataFrame:
    """Per account id seen in the transactions: the sum of signed amounts against the balance
    reported by its last transaction (greatest booking day, then transaction id), with the gap and
    its percentage of the signed total. Accounts start at zero, so the two should agree."""
    signed = star.signed_transactions()
    per_account = signed.groupBy("account_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("transactions"),
        money_sum("signed_amount").alias("signed_total"),
        last_value_by("balance_after", "transaction_date", "transaction_id").alias("final_balance"),
    )
    result = per_account.withColumn("difference", (F.col("signed_total") - F.col("final_balance")).cast(MONEY_TOTAL))
    return ordered_result(result.withColumn("difference_pct", _pct("difference", "signed_total")), ["account_id"])


def balance_reconciliation_total(star: Star) -> DataFrame:
    """Whole-bank reconciliation from the per-account rows: total signed amount against the total
    of final balances. A wrong direction for a whole type moves the gap by millions; source
    rounding by cents per account."""
    accounts = balance_reconciliation_accounts(star)
    total = accounts.agg(
        F.count(F.lit(1)).cast("bigint").alias("accounts"),
        F.sum("signed_total").cast(MONEY_TOTAL).alias("signed_total"),
        F.sum("final_balance").cast(MONEY_TOTAL).alias("final_balance_total"),
    )
    total = total.withColumn("difference", (F.col("signed_total") - F.col("final_balance_total")).cast(MONEY_TOTAL))
    return total.withColumn("difference_pct", _pct("difference", "signed_total"))


def balance_drift_rows(star: Star, block_ids: int = RUNNING_BLOCK_IDS, sizing: JoinSizing = DEFAULT_SIZING) -> DataFrame:
    """Transactions whose reported balance differs from the account's running total of signed
    amounts (NULL counted as 0) over all its rows up to and including this one, in (booking day,
    transaction id) order.

    An account with more rows than one task should take is cut into blocks of (booking day,
    transaction-id range), which are spread over many tasks, and so are rows without an account.
    Every other account is a single block.
    """
    signed = star.signed_transactions().select(
        "transaction_id", "account_id", "transaction_date", "balance_after", "signed_amount"
    )
    busy = hot_keys(signed.select("account_id"), ["account_id"], sizing)
    if busy is None:
        signed = signed.withColumn("busy", F.lit(True))
    else:
        signed = signed.join(F.broadcast(busy.select("account_id", F.lit(True).alias("busy"))), "account_id", "left")
    cut = F.col("busy").isNotNull() | F.col("account_id").isNull()
    blocks = [F.when(cut, F.col("transaction_date")), F.when(cut, F.floor(F.col("transaction_id") / F.lit(block_ids)))]
    running = running_total(
        signed, ["account_id"], ["transaction_date", "transaction_id"], "signed_amount", "running_total", blocks
    )
    drifted = running.where(~F.col("balance_after").eqNullSafe(F.col("running_total")))
    return ordered_result(
        drifted.select(
            "transaction_id", "account_id", "transaction_date", "balance_after", "running_total",
            (F.col("balance_after") - F.col("running_total")).cast(MONEY_TOTAL).alias("drift"),
        ),
        ["transaction_id"],
    )


def account_activity_summary(star: Star) -> DataFrame:
    """Per account: counts and totals by direction, first and last booking day, last balance."""
    signed = star.signed_transactions()
    credit, debit = F.col("signed_amount") > 0, F.col("signed_amount") < 0
    summary = signed.groupBy("account_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("transactions"),
        F.count_if(credit).cast("bigint").alias("credit_count"),
        money_sum_where("amount", credit).alias("credit_total"),
        F.count_if(debit).cast("bigint").alias("debit_count"),
        money_sum_where("amount", debit).alias("debit_total"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
        last_value_by("balance_after", "transaction_date", "transaction_id").alias("final_balance"),
    )
    return ordered_result(summary, ["account_id"])


def account_year_end_balance(stg_trans: DataFrame) -> DataFrame:
    """Per account and booking year: rows and the balance reported by the year's last transaction."""
    yearly = stg_trans.groupBy("account_id", F.year("transaction_date").cast("bigint").alias("year")).agg(
        F.count(F.lit(1)).cast("bigint").alias("transactions"),
        last_value_by("balance_after", "transaction_date", "transaction_id").alias("year_end_balance"),
    )
    return ordered_result(yearly, ["account_id", "year"])


def transactions_outside_calendar(
    stg_trans: DataFrame, start: dt.date | str = CALENDAR_START, end: dt.date | str = CALENDAR_END
) -> DataFrame:
    """Transactions booked before ``start`` or on/after ``end``: they get no date key and vanish
    from calendar analyses. The filter runs right after the date is decoded, before anything is
    shuffled, and the scan reads only the four columns it needs."""
    start_d = start if isinstance(start, dt.date) else dt.date.fromisoformat(start)
    end_d = end if isinstance(end, dt.date) else dt.date.fromisoformat(end)
    outside = (F.col("transaction_date") < F.lit(start_d)) | (F.col("transaction_date") >= F.lit(end_d))
    return ordered_result(
        stg_trans.where(outside).select("transaction_id", "account_id", "transaction_date", "amount"), ["transaction_id"]
    )


def orphan_account_transactions(stg_trans: DataFrame, stg_account: DataFrame) -> DataFrame:
    """Transactions whose account id has no account row (they keep a fact row with NULL account
    and district keys)."""
    orphans = sized_join(stg_trans, stg_account.select("account_id"), "account_id", "left_anti")
    return ordered_result(orphans.select("transaction_id", "account_id", "transaction_date", "amount"), ["transaction_id"])


def balance_reconciliation_accounts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-account reconciliation over the raw tables in ``source_dir``."""
    return balance_reconciliation_accounts(star_from_source(spark, source_dir))


def balance_reconciliation_total_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole-bank reconciliation over the raw tables in ``source_dir``."""
    return balance_reconciliation_total(star_from_source(spark, source_dir))


def balance_drift_rows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Balance drift rows over the raw tables in ``source_dir``."""
    return balance_drift_rows(star_from_source(spark, source_dir))


def account_activity_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-account activity over the raw tables in ``source_dir``."""
    return account_activity_summary(star_from_source(spark, source_dir))


def account_year_end_balance_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year-end balances over the raw transactions in ``source_dir``."""
    return account_year_end_balance(staged_trans(spark, source_dir))


def transactions_outside_calendar_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions outside the 1993-1998 calendar over the raw transactions in ``source_dir``."""
    return transactions_outside_calendar(staged_trans(spark, source_dir))


def orphan_account_transactions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions without an account row, over the raw tables in ``source_dir``."""
    return orphan_account_transactions(staged_trans(spark, source_dir), staged_account(spark, source_dir))
