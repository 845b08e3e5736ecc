"""Refreshing a stored warehouse: each table is read by its name, and replaced as a whole."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.functions import strict_decimal
from starledger.operators.aggregates import MONEY_TOTAL
from starledger.plans.build import define_staging, rebuild_marts
from starledger.sources.layers import LayerStore

TRACKED = (("raw", "raw_trans"), ("staging", "stg_trans"), ("marts", "fact_transaction"))


def first_build(store: LayerStore, raw: dict[str, DataFrame], lookups: dict[str, DataFrame]) -> None:
    """Load raw tables and lookups, define the staging views and build the marts."""
    store.write_all(raw, "raw")
    store.write_all(lookups, "seed")
    define_staging(store)
    rebuild_marts(store)


def amount_totals(store: LayerStore) -> DataFrame:
    """``table_name, rows, amount_total`` of the transactions in each layer, as a job that starts now reads them."""

    def total(layer: str, name: str) -> DataFrame:
        amount = strict_decimal("amount", 12, 2) if layer == "raw" else F.col("amount")
        return store.read(layer, name).select(amount.alias("amount")).agg(
            F.lit(name).alias("table_name"), F.count("*").alias("rows"), F.sum("amount").cast(MONEY_TOTAL).alias("amount_total"))

    return reduce(DataFrame.unionByName, [total(layer, name) for layer, name in TRACKED])
