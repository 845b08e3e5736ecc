"""Reading the ledger's delivered tables and composing the star schema from them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from starledger.operators.joins import DEFAULT_SIZING, JoinSizing
from starledger.plans.marts import CALENDAR_END, CALENDAR_START, FACT_COLUMNS, Star, build_star, dim_account, dim_date, dim_district
from starledger.plans.staging import stg_account, stg_district, stg_trans
from starledger.sources.layers import LayerStore
from starledger.sources.raw import LOOKUP_NAMES, RAW_TABLE_NAMES, read_named_tables, read_table


def raw_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return read_named_tables(spark, source_dir, RAW_TABLE_NAMES)


def lookup_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return read_named_tables(spark, source_dir, LOOKUP_NAMES, balance=False)


def staged_trans(spark: SparkSession, source_dir: str) -> DataFrame:
    return stg_trans(read_table(spark, source_dir, "raw_trans"))


def staged_account(spark: SparkSession, source_dir: str) -> DataFrame:
    return stg_account(read_table(spark, source_dir, "raw_account"))


def staged_district(spark: SparkSession, source_dir: str) -> DataFrame:
    return stg_district(read_table(spark, source_dir, "raw_district"))


def star_dimensions(spark: SparkSession, source_dir: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The staged accounts and the dimensions that all stars share; reads no transactions."""
    accounts = staged_account(spark, source_dir)
    frequency = read_table(spark, source_dir, "lookup_statement_frequency", balance=False)
    return accounts, {"dim_date": dim_date(spark), "dim_account": dim_account(accounts, frequency), "dim_district": dim_district(staged_district(spark, source_dir))}


def star_from_source(
    spark: SparkSession,
    source_dir: str,
    calendar_start: dt.date | str = CALENDAR_START,
    calendar_end: dt.date | str = CALENDAR_END,
    sizing: JoinSizing = DEFAULT_SIZING,
) -> Star:
    """The star schema over the raw tables in ``source_dir`` (one Parquet file per table).

    Each call reads the files as they are now; nothing is kept for later calls. To build the marts
    once and report often, write them with the warehouse build and use :func:`star_from_store`.
    """
    return build_star(
        spark,
        staged_trans(spark, source_dir),
        staged_account(spark, source_dir),
        staged_district(spark, source_dir),
        lookup_tables(spark, source_dir),
        calendar_start,
        calendar_end,
        sizing,
    )


def star_from_store(store: LayerStore, staging_layer: str = "staging", marts_layer: str = "marts") -> Star:
    """The star schema as written by the warehouse build, for reports over stored tables.

    Nothing is recomputed from raw text; the small dimension sizes used to choose join strategies
    are counted from the stored files.
    """
    staged = {name: store.read(staging_layer, name) for name in ("stg_trans", "stg_account", "stg_district")}
    marts = {name: store.read(marts_layer, name) for name in
             ("dim_date", "dim_account", "dim_district", "dim_transaction_profile", "fact_transaction")}
    return Star(
        staged["stg_trans"], staged["stg_account"], staged["stg_district"],
        marts["dim_date"], marts["dim_account"], marts["dim_district"],
        stored_profiles=marts["dim_transaction_profile"],
        stored_fact=marts["fact_transaction"].select(*FACT_COLUMNS),
        calendar_days=marts["dim_date"].count(),
    )
