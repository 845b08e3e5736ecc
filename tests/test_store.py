"""Stored tables and views: whole replacement, lasting names, refreshes and the audited rebuild."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starledger.plans.audit import audited_build
from starledger.plans.build import STAGED, lookup_seed_load_job, read_layer, rebuild_marts, warehouse_build, warehouse_store
from starledger.plans.ledger import lookup_tables
from starledger.plans.refresh import amount_totals, first_build
from starledger.plans.staging import stg_account, stg_district, stg_trans
from starledger.sources.delimited import write_delimited_text
from starledger.sources.layers import LayerStore
from starledger.sources.raw import LOOKUP_NAMES, read_named_tables
from tests.conftest import normalized, table_dir
from tests.small_ledger import write_ledger

RAW = ("raw_trans", "raw_account", "raw_district")


def test_a_broken_write_leaves_the_old_table(spark, tmp_path):
    store = LayerStore(spark, str(tmp_path))
    store.write(spark.range(3), "marts", "numbers")
    reader = store.read("marts", "numbers")
    # Fails in the last of four tasks, after others have written their files.
    broken = spark.range(0, 400, 1, 4).withColumn("id", F.when(F.col("id") == 399, F.raise_error(F.lit("stop"))).otherwise(F.col("id")).cast("long"))
    with pytest.raises(PySparkException):
        store.write(broken, "marts", "numbers")
    assert LayerStore(spark, str(tmp_path)).read("marts", "numbers").count() == 3
    store.write(store.read("marts", "numbers").union(spark.range(2)), "marts", "numbers")
    assert (store.read("marts", "numbers").count(), reader.count()) == (5, 3)


def test_missing_tables_fail_by_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="marts/absent"):
        LayerStore(spark, str(tmp_path)).read("marts", "absent")


def test_staging_views_equal_the_staging_models(spark, data_root, tmp_path):
    raw = read_named_tables(spark, table_dir(data_root, "odd"), RAW)
    store = LayerStore(spark, str(tmp_path))
    first_build(store, raw, lookup_tables(spark, table_dir(data_root, "odd")))
    for name, model in (("stg_trans", stg_trans), ("stg_account", stg_account), ("stg_district", stg_district)):
        expected = model(raw[name.replace("stg", "raw")])
        assert store.read("staging", name).schema == expected.schema
        assert normalized(store.read("staging", name).collect()) == normalized(expected.collect())


def test_a_refresh_shows_each_layer_as_last_completed(spark, tmp_path):
    folder, root = write_ledger(str(tmp_path)), str(tmp_path / "store")
    raw = read_named_tables(spark, folder, RAW)

    def totals():
        return {r["table_name"]: (r["rows"], float(r["amount_total"])) for r in amount_totals(LayerStore(spark, root)).collect()}

    early, full = (2, 130.5), (7, 213.75)
    store = LayerStore(spark, root)
    first_build(store, raw | {"raw_trans": raw["raw_trans"].where("trans_id < 3")}, lookup_tables(spark, folder))
    assert totals() == dict.fromkeys(("raw_trans", "stg_trans", "fact_transaction"), early)
    store.write(raw["raw_trans"], "raw", "raw_trans")
    after_reload = {"raw_trans": full, "stg_trans": full, "fact_transaction": early}
    assert totals() == after_reload
    staged = read_layer(store, "staging", STAGED)
    staged["stg_trans"] = staged["stg_trans"].withColumn("partner_account", F.raise_error(F.lit("stop")).cast("string"))
    with pytest.raises(PySparkException):
        warehouse_build(staged, read_layer(store, "seed", LOOKUP_NAMES), store)
    assert totals() == after_reload
    rebuild_marts(store)
    assert totals() == dict.fromkeys(after_reload, full)


def test_a_later_job_reads_the_seeds_by_name(spark, tmp_path):
    folder = write_ledger(str(tmp_path))
    for _ in range(2):
        assert lookup_seed_load_job(spark, folder).count() == 8
    assert warehouse_store(spark, folder + "/").read("seed", "lookup_operation").count() == 3


def test_runs_are_recorded_with_their_failures(spark, data_root, tmp_path):
    folder, files, manifest = table_dir(data_root, "sf0.001"), {}, {}
    for name, table in read_named_tables(spark, folder, RAW, balance=False).items():
        files[name], manifest[name] = str(tmp_path / f"{name}.csv"), table.count()
        write_delimited_text(table, files[name])
    store, lookups = LayerStore(spark, str(tmp_path / "store")), lookup_tables(spark, folder)

    def run(manifest, run_no=None, files=files):
        rows = audited_build(spark, files, lookups, store, manifest, run_no).orderBy("run_no", "step_no").collect()
        return {n: [r["status"][:2] for r in rows if r["run_no"] == n] for n in {r["run_no"] for r in rows}}, rows

    wrong = manifest | {"raw_account": 1}
    assert run(wrong)[0] == {1: ["FA"] + ["SK"] * 6}
    # A file that has gone missing is an error, not a failed test.
    assert run(manifest, files=files | {"raw_trans": str(tmp_path / "gone.csv")})[0][2] == ["FA"] + ["SK"] * 6
    statuses, rows = run(manifest, 3)
    assert statuses[1] == statuses[2] == ["FA"] + ["SK"] * 6 and statuses[3][:6] == ["SU"] * 6
    assert [r["rows_written"] for r in rows if r["run_no"] == 3][0] == sum(manifest.values())
    again = run(wrong, 3)[0]
    assert again == dict.fromkeys((1, 2, 3), ["FA"] + ["SK"] * 6)
    alerts = store.read("audit", "alerts").orderBy("run_no").collect()
    assert [(r["run_no"], r["step"]) for r in alerts] == [(n, "raw_ingest_manifest") for n in (1, 2, 3)]
    assert "raw_account" in alerts[0]["message"]
