"""Planted defects and which check exposes each one."""

from __future__ import annotations

from pyspark.sql import functions as F

from starledger.plans.checks import fact_orphan_keys, staging_layer_tests
from starledger.plans.ledger import lookup_tables
from starledger.plans.marts import build_star
from starledger.plans.profiles import code_frequencies
from starledger.plans.reconciliation import balance_reconciliation_total
from starledger.plans.staging import stg_account, stg_district, stg_trans
from starledger.sources.raw import read_table
from tests.conftest import table_dir


def _star(spark, folder, raw_trans=None, lookups=None):
    trans = raw_trans if raw_trans is not None else read_table(spark, folder, "raw_trans")
    return build_star(
        spark, stg_trans(trans), stg_account(read_table(spark, folder, "raw_account")),
        stg_district(read_table(spark, folder, "raw_district")), lookups or lookup_tables(spark, folder),
    )


def test_undocumented_operation_is_labelled_and_flagged_but_passes_the_tests(spark, data_root):
    folder = table_dir(data_root, "sf0.001")
    # A new operation code, made up for the test.
    raw = read_table(spark, folder, "raw_trans").withColumn(
        "operation", F.when(F.col("operation") == "WDR CARD", F.lit("WDR ATM")).otherwise(F.col("operation"))
    )
    star = _star(spark, folder, raw)
    names = {r["operation_name"] for r in star.dim_transaction_profile.where("operation_code = 'WDR ATM'").collect()}
    assert names == {"Unknown"}
    flagged = code_frequencies(star.stg_trans, lookup_tables(spark, folder)).where("NOT operation_known").collect()
    assert {r["operation_code"] for r in flagged} >= {"WDR ATM"}
    staged = {"stg_trans": star.stg_trans, "stg_account": star.stg_account, "stg_district": star.stg_district}
    failed = [r for r in staging_layer_tests(spark, staged).collect() if r["status"] == "FAIL"]
    assert failed == []


def test_wrong_direction_for_a_whole_type_shows_only_in_reconciliation(spark, data_root):
    folder = table_dir(data_root, "sf0.001")
    lookups = lookup_tables(spark, folder)
    right_gap = balance_reconciliation_total(_star(spark, folder)).first()["difference"]
    # Cash withdrawals mapped to money in: a wrong lookup, made up for the test.
    wrong = dict(lookups)
    wrong["lookup_transaction_type"] = lookups["lookup_transaction_type"].withColumn(
        "direction", F.when(F.col("code") == "CASH", F.lit("CREDIT")).otherwise(F.col("direction"))
    )
    wrong_gap = balance_reconciliation_total(_star(spark, folder, lookups=wrong)).first()["difference"]
    assert abs(wrong_gap) > abs(right_gap) + 1000


def test_dimension_row_removed_after_the_fact_is_caught(spark, data_root):
    folder = table_dir(data_root, "sf0.001")
    star = _star(spark, folder)
    marts = star.tables()
    assert fact_orphan_keys(marts).count() == 0
    removed = marts["dim_district"].where("district_id <> 1")
    orphans = fact_orphan_keys(dict(marts, dim_district=removed)).collect()
    assert orphans and {r["column_name"] for r in orphans} == {"branch_district_key"}
