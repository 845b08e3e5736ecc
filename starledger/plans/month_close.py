"""How much transactions that arrive after a month was closed change its published figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starledger.operators.aggregates import MONEY_TOTAL, money_sum_where
from starledger.operators.joins import DEFAULT_SIZING, JoinSizing, sized_join
from starledger.plans.ledger import staged_trans
from starledger.plans.marts import signed_transactions
from starledger.sources.raw import read_table


def month_closings(dated: DataFrame) -> DataFrame:
    """``month_start_date, closing_id``: the first transaction delivered for any later month, NULL for the latest month.

    Transactions are delivered in the order of their ids. The window has one row for each month.
    """
    firsts = dated.groupBy("month_start_date").agg(F.min("transaction_id").alias("first_id"), F.max("transaction_date").alias("last_date"))
    firsts = firsts.where("last_date IS NOT NULL")
    later = Window.orderBy(F.desc("month_start_date")).rowsBetween(Window.unboundedPreceding, -1)
    return firsts.select("month_start_date", F.min("first_id").over(later).alias("closing_id"))


def month_close_restatement(signed: DataFrame, sizing: JoinSizing = DEFAULT_SIZING) -> DataFrame:
    """One row per month with transactions: all of them, and those delivered after the month was closed.

    The difference between both is what stood at the close. Rows are summed by month and late account before they
    are moved. The closings, one row for each month, are found once; the transactions are read twice in all.
    """
    dated = signed.withColumn("month_start_date", F.trunc("transaction_date", "month"))
    closings = month_closings(dated)
    found = closings.collect()
    closings = signed.sparkSession.createDataFrame(found, closings.schema)
    late = F.coalesce(F.col("transaction_id") > F.col("closing_id"), F.lit(False))
    # Rows without a date are left out at the end: a filter on the date before would parse each date once more.
    return sized_join(dated, closings, "month_start_date", "left", len(found), sizing).groupBy("month_start_date").agg(
        F.count("*").alias("transactions"),
        F.coalesce(F.sum("signed_amount"), F.lit(0)).cast(MONEY_TOTAL).alias("net_flow"),
        F.count_if(late).alias("late_transactions"),
        money_sum_where("signed_amount", late).alias("late_net_flow"),
        F.count_distinct(F.when(late, F.col("account_id"))).alias("late_accounts"),
        F.max("transaction_date").alias("last_date"),
    ).where("last_date IS NOT NULL").drop("last_date")


def month_close_restatement_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The restated months of ``source_dir``."""
    types = read_table(spark, source_dir, "lookup_transaction_type", balance=False)
    return month_close_restatement(signed_transactions(staged_trans(spark, source_dir), types))
