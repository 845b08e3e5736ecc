"""Figures of every star side by side, one row per account."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.operators.aggregates import MONEY_TOTAL
from starledger.operators.joins import DEFAULT_SIZING, JoinSizing, sized_join
from starledger.plans.ledger import staged_trans
from starledger.plans.marts import signed_transactions
from starledger.plans.staging import stg_account_id, stg_card, stg_disp, stg_loan, stg_order
from starledger.sources.raw import read_table

#: The reported columns; all are sums over what single tables give.
FIGURES = {
    "transactions": "bigint", "net_flow": MONEY_TOTAL, "loans": "bigint", "loan_amount": MONEY_TOTAL, "holders": "bigint",
    "cards": "bigint", "standing_orders": "bigint", "standing_order_amount": MONEY_TOTAL,
}


def account_drill_across(
    accounts: DataFrame,
    signed: DataFrame,
    loans: DataFrame,
    rights: DataFrame,
    cards: DataFrame,
    orders: DataFrame,
    sizing: JoinSizing = DEFAULT_SIZING,
) -> DataFrame:
    """One row per account with the counts and sums of its transactions, loans, holders, cards and standing orders.

    Each table is summed by account on its own, and the sums are stacked and added up, so that no table
    repeats another's rows. Orders with the same id are copies of one order. Missing figures are 0.
    """
    def totals(table: DataFrame, count: str, amount: str | None = None, total: str | None = None) -> DataFrame:
        sums = [F.sum(amount).alias(total)] if amount else []
        return table.groupBy("account_id").agg(F.count("*").alias(count), *sums)

    holders = rights.where("client_id IS NOT NULL").select("account_id", "client_id").distinct()
    held = sized_join(cards.select("card_id", "disp_id"), rights.select("disp_id", "account_id").distinct(), "disp_id", "inner", sizing=sizing)
    parts = [
        totals(signed, "transactions", "signed_amount", "net_flow"),
        totals(loans, "loans", "amount", "loan_amount"),
        totals(holders, "holders"),
        totals(held, "cards"),
        totals(orders.dropDuplicates(["order_id"]), "standing_orders", "amount", "standing_order_amount"),
    ]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    figures = stacked.groupBy("account_id").agg(*[F.sum(c).alias(c) for c in FIGURES])
    return sized_join(accounts.select("account_id"), figures, "account_id", "left", sizing=sizing).select(
        "account_id", *[F.coalesce(c, F.lit(0)).cast(kind).alias(c) for c, kind in FIGURES.items()])


def account_drill_across_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """All figures of each account of ``source_dir``."""
    raw = {name: read_table(spark, source_dir, name) for name in ("raw_account", "raw_loan", "raw_disp", "raw_card", "raw_order")}
    types = read_table(spark, source_dir, "lookup_transaction_type", balance=False)
    return account_drill_across(
        stg_account_id(raw["raw_account"]), signed_transactions(staged_trans(spark, source_dir), types), stg_loan(raw["raw_loan"]),
        stg_disp(raw["raw_disp"]), stg_card(raw["raw_card"]), stg_order(raw["raw_order"]))
