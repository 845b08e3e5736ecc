"""Incremental loads: merging a later delivery of transactions into the fact, and type-1 updates
of the account dimension. Both replace the stored table and equal a full rebuild."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.operators.joins import sized_join
from starledger.operators.merge import upsert
from starledger.plans.marts import FACT_COLUMNS, Star, fact_transaction
from starledger.plans.staging import stg_trans
from starledger.session import new_work_folder
from starledger.sources.layers import LayerStore, write_table


def fact_rows(raw_trans: DataFrame, star: Star) -> DataFrame:
    """Fact rows for raw transaction rows, keyed against the star's (fixed) dimensions."""
    fact = fact_transaction(
        stg_trans(raw_trans), star.dim_date, star.bridge, star.dim_transaction_profile,
        calendar_rows=star.calendar_days, bridge_rows=star.bridge_rows, profile_rows=star.profile_rows,
    )
    return fact.select(*FACT_COLUMNS)


def merge_fact_delivery(store: LayerStore, delivery: DataFrame, layer: str = "marts") -> DataFrame:
    """Merge delivered fact rows into the stored fact by transaction id (an id already present is
    replaced, a new id inserted, nothing deleted), write the result in place of the old table and
    return it as stored."""
    store.write(upsert(store.read(layer, "fact_transaction"), delivery, ["transaction_id"]), layer, "fact_transaction")
    return store.read(layer, "fact_transaction")


def booking_month() -> Column:
    """A fact row's month as ``YYYYMM``, 0 for a booking outside the calendar."""
    return F.expr("coalesce(cast(transaction_date_key div 100 as int), 0)")


def write_fact_months(store: LayerStore, fact: DataFrame, layer: str = "marts") -> None:
    """Store the whole fact in one part for each booking month."""
    store.write_parts(fact, layer, "fact_transaction", booking_month())


def merge_fact_months(store: LayerStore, delivery: DataFrame, layer: str = "marts") -> DataFrame:
    """Merge delivered fact rows by transaction id into a fact kept by month, and return it as stored.

    Only months that the delivery touches are read in full and written anew: those of its own rows, and those where
    the replaced versions stand, which a search over the stored ids and dates finds.
    """
    folder = new_work_folder(store.spark, "delivered-fact")
    delivered = write_table(delivery, folder)  # read several times below, mostly its ids alone
    delivery = store.spark.read.schema(delivery.schema).parquet(folder)
    stored = store.read(layer, "fact_transaction").select("transaction_id", "transaction_date_key")
    former = sized_join(stored, delivery.select("transaction_id"), "transaction_id", "left_semi", delivered)
    months = former.select(booking_month().alias("month")).union(delivery.select(booking_month())).distinct()
    touched = [r["month"] for r in months.collect()]  # no more than the calendar has
    merged = upsert(store.read(layer, "fact_transaction", touched), delivery, ["transaction_id"])
    store.write_parts(merged, layer, "fact_transaction", booking_month(), touched)
    return store.read(layer, "fact_transaction")


def merge_dimension_type1(store: LayerStore, name: str, changes: DataFrame, key: str, layer: str = "marts") -> DataFrame:
    """Type-1 merge: changed rows overwrite every attribute of their key, new keys are inserted,
    no row is deleted and no history is kept. Written in place; returns the stored dimension."""
    store.write(upsert(store.read(layer, name), changes, [key]), layer, name)
    return store.read(layer, name)
