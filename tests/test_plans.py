"""Physical plans: no Python evaluation, broadcast lookups, pushed filters; strictness without ANSI."""

from __future__ import annotations

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from starledger.plans import analyses, checks, reconciliation
from starledger.plans.ledger import star_from_source
from starledger.plans.staging import stg_trans
from starledger.sources.layers import LayerStore
from tests.conftest import table_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_and_broadcast_dimensions(spark, data_root):
    star = star_from_source(spark, table_dir(data_root, "sf0.001"))
    frames = [
        star.fact_transaction,
        analyses.net_flow_by_year(star),
        analyses.net_flow_by_region_year(star),
        reconciliation.balance_drift_rows(star),
        checks.unaccepted_code_values(star.stg_trans, star.dim_account, star.dim_transaction_profile),
    ]
    for df in frames:
        df.collect()
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan
    assert "BroadcastHashJoin" in _plan(star.fact_transaction) or "BroadcastExchange" in _plan(star.fact_transaction)


def test_scans_read_only_the_needed_columns(spark, data_root):
    # A filter keeps this plan apart from the staged rows other reports keep cached.
    raw = spark.read.parquet(f"{table_dir(data_root, 'sf0.001')}/raw_trans.parquet").where("amount IS NOT NULL")
    df = stg_trans(raw).select("transaction_id", "amount")
    df.collect()
    scan = [line for line in _plan(df).splitlines() if "FileScan" in line or "Scan parquet" in line]
    assert scan and all("bank" not in line and "k_symbol" not in line for line in scan)


def test_strict_parsing_does_not_depend_on_ansi_mode(spark):
    # An impossible booking date (31 February), made up for the test.
    raw = spark.createDataFrame([("1", "1", "930231", "CRED", None, "1", "1", None, None, None)],
                                "trans_id string, account_id string, date string, type string, operation string, "
                                "amount string, balance string, k_symbol string, bank string, account string")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises((PySparkException, Py4JJavaError)):
            stg_trans(raw).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")


def test_layer_tables_accept_reserved_words(spark, tmp_path):
    store = LayerStore(spark, str(tmp_path))
    assert store.write(spark.createDataFrame([(1,)], "order_id int"), "raw", "order") == 1
    assert store.write(spark.createDataFrame([(1,), (2,)], "order_id int"), "raw", "order") == 2
    assert store.read("raw", "order").count() == 2 and store.exists("raw", "order")
