"""The card star: cards by their account, its branch district and the district where the holder lives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.operators.joins import DEFAULT_SIZING, JoinSizing, bridged_key_lookup, dimension_key_lookup, sized_join
from starledger.operators.quality import DataTest
from starledger.plans.build import warehouse_store, written_and_tested
from starledger.plans.ledger import star_dimensions
from starledger.plans.marts import account_bridge
from starledger.plans.staging import stg_card, stg_client, stg_disp
from starledger.sources.raw import read_table


def fact_card(
    cards: DataFrame,
    rights: DataFrame,
    clients: DataFrame,
    dim_date: DataFrame,
    dim_district: DataFrame,
    bridge: DataFrame,
    calendar_rows: int | None = None,
    sizing: JoinSizing = DEFAULT_SIZING,
) -> DataFrame:
    """One row per staged card. The right that a card belongs to names its account and client; the district
    dimension is met twice, as the branch's and as the client's. A broken chain leaves its keys NULL.
    """
    dated = dimension_key_lookup(cards, dim_date, "issue_date", "full_date", "date_key", "issue_date_key", calendar_rows, sizing)
    held = sized_join(dated, rights, "disp_id", "left", sizing=sizing)
    homes = clients.withColumnRenamed("district_id", "home_district_id")
    held = bridged_key_lookup(held, homes, dim_district, "client_id", "home_district_id", "district_id", "district_key", "client_district_key", sizing)
    return sized_join(held, bridge, "account_id", "left", sizing=sizing).select(
        "card_id", "issue_date_key", "client_id", "account_key", "branch_district_key", "client_district_key", "card_type_code")


CARD_TESTS = (
    DataTest("fact_card", "card_id", "unique"),
    *[DataTest("fact_card", c, "not_null") for c in ("card_id", "issue_date_key", "account_key", "branch_district_key", "client_district_key")],
    DataTest("fact_card", "issue_date_key", "relationships", parent="dim_date", parent_field="date_key"),
    DataTest("fact_card", "account_key", "relationships", parent="dim_account", parent_field="account_key"),
    *[DataTest("fact_card", c, "relationships", parent="dim_district", parent_field="district_key") for c in ("branch_district_key", "client_district_key")],
)


def card_star_build_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the card fact from ``source_dir``, write it to the marts, test it and return it as stored."""
    accounts, dims = star_dimensions(spark, source_dir)
    fact = fact_card(
        stg_card(read_table(spark, source_dir, "raw_card")),
        stg_disp(read_table(spark, source_dir, "raw_disp")),
        stg_client(read_table(spark, source_dir, "raw_client")),
        dims["dim_date"], dims["dim_district"],
        account_bridge(accounts, dims["dim_account"], dims["dim_district"]),
    )
    return written_and_tested(warehouse_store(spark, source_dir), "fact_card", fact, dims, CARD_TESTS)
