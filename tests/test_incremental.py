"""Incremental merges and streaming loads equal the full batch build."""

from __future__ import annotations

from pyspark.sql import functions as F

from starledger.operators.merge import upsert
from starledger.plans.analyses import net_flow_by_year
from starledger.plans.ledger import star_from_source
from starledger.plans.marts import dim_account
from starledger.plans.merges import fact_rows, merge_dimension_type1, merge_fact_delivery, merge_fact_months, write_fact_months
from starledger.plans.staging import stg_account
from starledger.sources.layers import LayerStore
from starledger.sources.raw import read_table
from starledger.streaming.ledger_stream import raw_trans_stream, start_fact_append, start_yearly_flow
from tests.conftest import normalized, table_dir


def _ids(df):
    return df.withColumn("_id", F.col("trans_id").cast("bigint"))


def test_fact_merge_with_redelivered_rows_equals_full_build(spark, data_root, tmp_path):
    folder = table_dir(data_root, "sf0.001")
    star = star_from_source(spark, folder)
    raw = _ids(read_table(spark, folder, "raw_trans"))
    cut = raw.agg(F.percentile_approx("_id", 0.5)).first()[0]
    first = raw.where(F.col("_id") < cut).drop("_id")
    # Re-deliver the first load's last month together with everything after the cut.
    last_month = first.agg(F.max(F.substring("date", 1, 4))).first()[0]
    delivery = raw.where(F.col("_id") >= cut).drop("_id").unionByName(first.where(F.substring("date", 1, 4) == last_month))
    store = LayerStore(spark, str(tmp_path))
    store.write(fact_rows(first, star), "marts", "fact_transaction")
    merged = merge_fact_delivery(store, fact_rows(delivery, star))
    assert merged.groupBy("transaction_id").count().where("count > 1").count() == 0
    full = star.fact_transaction.select(*merged.columns)
    assert normalized(merged.collect()) == normalized(full.collect())


def test_type1_merge_overwrites_and_inserts(spark, data_root, tmp_path):
    folder = table_dir(data_root, "sf0.001")
    raw = read_table(spark, folder, "raw_account")
    frequency = read_table(spark, folder, "lookup_statement_frequency", balance=False)
    even = raw.where(F.col("account_id").cast("int") % 2 == 0).withColumn("frequency", F.lit(None).cast("string"))
    store = LayerStore(spark, str(tmp_path))
    store.write(dim_account(stg_account(even), frequency), "marts", "dim_account")
    assert {r[0] for r in store.read("marts", "dim_account").select("statement_frequency_name").distinct().collect()} == {"Unknown"}
    merged = merge_dimension_type1(store, "dim_account", dim_account(stg_account(raw), frequency), "account_id")
    assert normalized(merged.collect()) == normalized(dim_account(stg_account(raw), frequency).collect())


def _landing(spark, folder, tmp_path, files=4):
    raw = read_table(spark, folder, "raw_trans", balance=False)
    path = str(tmp_path / "landing")
    raw.repartitionByRange(files, F.col("trans_id").cast("bigint")).write.parquet(path)
    return path


def test_streamed_fact_and_yearly_flow_equal_batch_and_survive_restart(spark, data_root, tmp_path):
    folder = table_dir(data_root, "sf0.001")
    star = star_from_source(spark, folder)
    landing = _landing(spark, folder, tmp_path)
    fact, fact_ckpt = str(tmp_path / "fact"), str(tmp_path / "fact_ckpt")
    first = start_fact_append(raw_trans_stream(spark, landing, 1), star, fact, fact_ckpt, available_now=False)
    while first.lastProgress is None:
        first.awaitTermination(1)
    first.stop()
    start_fact_append(raw_trans_stream(spark, landing, 1), star, fact, fact_ckpt).awaitTermination()
    got = spark.read.parquet(fact)
    assert normalized(got.collect()) == normalized(star.fact_transaction.select(*got.columns).collect())

    yearly, yearly_ckpt = str(tmp_path / "yearly"), str(tmp_path / "yearly_ckpt")
    start_yearly_flow(raw_trans_stream(spark, landing, 2), star, yearly, yearly_ckpt).awaitTermination()
    assert normalized(spark.read.parquet(yearly).collect()) == normalized(net_flow_by_year(star).collect())


def test_delivered_rows_without_a_key_all_stay(spark):
    existing = spark.createDataFrame([(1, "old"), (None, "first")], "id long, value string")
    delivery = spark.createDataFrame([(1, "new"), (None, "second"), (None, "third")], "id long, value string")
    found = sorted(r["value"] for r in upsert(existing, delivery, ["id"]).collect())
    assert found == ["first", "new", "second", "third"]


def test_months_that_a_delivery_does_not_touch_keep_their_files(spark, tmp_path):
    schema = "transaction_id long, transaction_date_key int, amount int"
    store = LayerStore(spark, str(tmp_path))
    write_fact_months(store, spark.createDataFrame([(1, 19930105, 1), (2, 19930106, 2), (3, 19930201, 3), (4, 19930301, 4), (5, None, 5), (None, 19930301, 6)], schema))
    before = store.parts("marts", "fact_transaction")
    assert sorted(before) == [0, 199301, 199302, 199303]
    # Transaction 3 moves from February, which is then empty, to April.
    delivery = spark.createDataFrame([(3, 19930401, 30), (2, 19930106, 20), (7, 19930131, 7), (None, 19930105, 8)], schema)
    merged = merge_fact_months(store, delivery)
    after = store.parts("marts", "fact_transaction")
    assert sorted(after) == [0, 199301, 199303, 199304]
    assert {m for m in after if after[m] == before.get(m)} == {0, 199303}
    assert sorted(r["amount"] for r in merged.collect()) == [1, 4, 5, 6, 7, 8, 20, 30]
    assert merged.schema == delivery.schema


def test_a_table_in_parts_can_be_empty(spark, tmp_path):
    store = LayerStore(spark, str(tmp_path))
    write_fact_months(store, spark.createDataFrame([], "transaction_id long, transaction_date_key int"))
    assert store.read("marts", "fact_transaction").columns == ["transaction_id", "transaction_date_key"]
    assert merge_fact_months(store, spark.createDataFrame([(1, 19930105)], "transaction_id long, transaction_date_key int")).count() == 1
