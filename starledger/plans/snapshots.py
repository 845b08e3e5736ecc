"""The monthly balance snapshot: every account's balance at each month's end."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starledger.operators.aggregates import MONEY_TOTAL, money_sum_where
from starledger.operators.joins import DEFAULT_SIZING, JoinSizing, sized_join
from starledger.plans.build import warehouse_store
from starledger.plans.ledger import star_from_source
from starledger.plans.marts import CALENDAR_END, CALENDAR_START


def monthly_balance_snapshot(
    signed: DataFrame,
    bridge: DataFrame,
    start: dt.date | str = CALENDAR_START,
    end: dt.date | str = CALENDAR_END,
    sizing: JoinSizing = DEFAULT_SIZING,
) -> DataFrame:
    """One row per account and month of ``[start, end)``, from the account's first booking on.

    Bookings are first summed by account and month, wherever they lie. Each of these months then fills
    the months up to the next one with its closing balance. Bookings before ``start`` only give a
    balance, those from ``end`` on nothing. ``bridge`` holds the keys of each account id.
    """
    month = F.trunc("transaction_date", "month").alias("booked")
    months = signed.where(F.col("transaction_date") < F.lit(str(end)).cast("date")).groupBy("account_id", month).agg(
        F.count("*").alias("transactions"),
        money_sum_where("signed_amount", F.col("signed_amount").isNotNull()).alias("net_flow"),
        F.max_by("balance_after", F.struct("transaction_date", "transaction_id")).alias("closing_balance"),
    )
    months = sized_join(months, bridge, "account_id", "left", sizing=sizing)
    following = F.lead("booked").over(Window.partitionBy("account_id", "account_key", "branch_district_key").orderBy("booked"))
    spans = months.withColumn("until", F.coalesce(following, F.lit(str(end)).cast("date"))).withColumn("since", F.greatest("booked", F.lit(str(start)).cast("date")))
    filled = spans.where("since < until").withColumn("month_start_date", F.explode(F.expr("sequence(trunc(since, 'month'), until - interval 1 day, interval 1 month)")))
    booked = F.col("booked") == F.col("month_start_date")
    return filled.select(
        "month_start_date", "account_id", "account_key", "branch_district_key",
        F.when(booked, F.col("transactions")).otherwise(0).alias("transactions"),
        F.when(booked, F.col("net_flow")).otherwise(0).cast(MONEY_TOTAL).alias("net_flow"),
        "closing_balance",
    )


def monthly_balance_snapshot_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the snapshot from ``source_dir``, write it to the marts and return it as stored."""
    star, store = star_from_source(spark, source_dir), warehouse_store(spark, source_dir)
    store.write(monthly_balance_snapshot(star.signed_transactions(), star.bridge), "marts", "monthly_balance_snapshot")
    return store.read("marts", "monthly_balance_snapshot")
