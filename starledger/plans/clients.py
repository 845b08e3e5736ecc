"""The client star: clients, and the many-to-many bridge that shares out each account among its clients."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.operators.joins import DEFAULT_SIZING, JoinSizing, dimension_key_lookup, sized_join
from starledger.operators.quality import DataTest
from starledger.plans.build import warehouse_store, written_and_tested
from starledger.plans.ledger import staged_district, staged_trans
from starledger.plans.marts import dim_district, signed_transactions
from starledger.plans.staging import stg_disp, stg_person
from starledger.sources.raw import read_table


def dim_client(people: DataFrame, districts: DataFrame, sizing: JoinSizing = DEFAULT_SIZING) -> DataFrame:
    """One row per staged client with the key of the district where it lives, NULL without a match."""
    keyed = dimension_key_lookup(people, districts, "district_id", "district_id", "district_key", "home_district_key", sizing=sizing)
    return keyed.select("client_id", "birth_date", "sex", "home_district_key")


def client_bridge(rights: DataFrame, people: DataFrame, sizing: JoinSizing = DEFAULT_SIZING) -> DataFrame:
    """One row per known client and account: the number of the account's clients, and the client's equal share.

    The shares of an account add up to 1, so figures weighted by them can be summed over clients.
    """
    links = rights.where("account_id IS NOT NULL").select("client_id", "account_id").distinct()
    links = sized_join(links, people, "client_id", "left_semi", sizing=sizing)
    holders = links.groupBy("account_id").agg(F.count("*").alias("account_clients"))
    return sized_join(links, holders, "account_id", "inner", sizing=sizing).select(
        "client_id", "account_id", "account_clients", (1 / F.col("account_clients")).alias("share"))


def client_flows(clients: DataFrame, bridge: DataFrame, signed: DataFrame, sizing: JoinSizing = DEFAULT_SIZING) -> DataFrame:
    """Each client with its number of accounts and its share of their net flow.

    Transactions are summed by account before they meet the bridge, so no booking is repeated for a further client.
    """
    accounts = signed.groupBy("account_id").agg(F.sum("signed_amount").cast("double").alias("flow"))
    shared = sized_join(bridge, accounts, "account_id", "left", sizing=sizing).groupBy("client_id").agg(
        F.count("*").alias("accounts"), F.sum(F.col("flow") / F.col("account_clients")).alias("net_flow"))
    return clients.join(shared, "client_id", "left").select(
        *clients.columns, F.coalesce("accounts", F.lit(0)).alias("accounts"), F.coalesce("net_flow", F.lit(0.0)).alias("net_flow"))


CLIENT_TESTS = (DataTest("dim_client", "client_id", "unique"), DataTest("dim_client", "client_id", "not_null"))


def client_star_build_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and test the client dimension of ``source_dir``, write its bridge, and return each client's flows."""
    store = warehouse_store(spark, source_dir)
    people = stg_person(read_table(spark, source_dir, "raw_client"))
    clients = written_and_tested(store, "dim_client", dim_client(people, dim_district(staged_district(spark, source_dir))), {}, CLIENT_TESTS)
    store.write(client_bridge(stg_disp(read_table(spark, source_dir, "raw_disp")), clients), "marts", "bridge_client_account")
    types = read_table(spark, source_dir, "lookup_transaction_type", balance=False)
    return client_flows(clients, store.read("marts", "bridge_client_account"), signed_transactions(staged_trans(spark, source_dir), types))
