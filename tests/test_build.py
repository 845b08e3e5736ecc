"""Delimited ingest, manifest loads and the gated rebuild, with planted defects."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from starledger.plans.build import ManifestMismatch, gated_warehouse_build, manifest_load
from starledger.plans.ledger import lookup_tables
from starledger.sources.delimited import csv_text_ingest, write_delimited_text
from starledger.sources.layers import LayerStore
from starledger.sources.raw import RAW_TABLE_NAMES, read_table
from tests.conftest import normalized, table_dir

FAILURES = (PySparkException, Py4JJavaError)


def test_text_round_trip_keeps_values(spark, tmp_path):
    rows = [("1", 'say "hi"', " ", None), ("2", "", "a;b", "x"), ("3", "plain", "  pad  ", "")]
    df = spark.createDataFrame(rows, "id string, a string, b string, c string")
    path = str(tmp_path / "t.csv")
    write_delimited_text(df, path)
    back = csv_text_ingest(spark, path)
    assert back.columns == ["id", "a", "b", "c"]
    # Empty text comes back NULL; a quoted space stays a space.
    assert normalized(back.collect()) == [("1", 'say "hi"', " ", None), ("2", None, "a;b", "x"), ("3", "plain", "  pad  ", None)]


def test_ragged_line_fails(spark, tmp_path):
    # Deliberately malformed files, made up for the test.
    path = tmp_path / "ragged.csv"
    path.write_text('"a";"b"\n"1";"2"\n"3";"4";"5"\n')
    with pytest.raises(FAILURES):
        csv_text_ingest(spark, str(path)).collect()
    # Reading only some fields, or only counting, must not skip the check.
    with pytest.raises(FAILURES):
        csv_text_ingest(spark, str(path)).select("a").collect()
    with pytest.raises(FAILURES):
        csv_text_ingest(spark, str(path)).count()
    short = tmp_path / "short.csv"
    short.write_text('"a";"b"\n"1"\n')
    with pytest.raises(FAILURES):
        csv_text_ingest(spark, str(short)).collect()


def test_missing_file_fails(spark, tmp_path):
    with pytest.raises(FAILURES):
        csv_text_ingest(spark, str(tmp_path / "absent.csv"))


def _deliver(spark, data_root, folder, change=None):
    files, counts = {}, {}
    for name in RAW_TABLE_NAMES:
        df = read_table(spark, table_dir(data_root, "sf0.001"), name, balance=False)
        if change and name in change:
            df = change[name](df)
        files[name] = f"{folder}/{name}.csv"
        write_delimited_text(df, files[name])
        counts[name] = df.count()
    return files, counts


def test_manifest_reports_every_table_before_failing(spark, data_root, tmp_path):
    files, counts = _deliver(spark, data_root, str(tmp_path / "files"))
    # The wrong expected count below is made up for the test.
    store = LayerStore(spark, str(tmp_path / "wh"))
    good = manifest_load(spark, files, counts, store)
    assert {r["status"] for r in good.collect()} == {"OK"}
    wrong = dict(counts, raw_card=counts["raw_card"] + 1)
    with pytest.raises(ManifestMismatch) as caught:
        manifest_load(spark, files, wrong, store)
    assert [t for t, a, e in caught.value.report if a != e] == ["raw_card"]
    assert len(caught.value.report) == len(RAW_TABLE_NAMES)
    # Mismatched tables stay written, and a rerun replaces instead of doubling.
    assert store.read("raw", "raw_card").count() == counts["raw_card"]
    assert store.read("raw", "raw_trans").count() == counts["raw_trans"]


def test_gated_build_passes_and_is_idempotent(spark, data_root, tmp_path):
    files, _ = _deliver(spark, data_root, str(tmp_path / "files"))
    lookups = lookup_tables(spark, table_dir(data_root, "sf0.001"))
    store = LayerStore(spark, str(tmp_path / "wh"))
    first = gated_warehouse_build(spark, files, lookups, store)
    assert first.count() == 45
    fact_rows = store.read("marts", "fact_transaction").count()
    again = gated_warehouse_build(spark, files, lookups, store)
    assert normalized(first.collect()) == normalized(again.collect())
    assert store.read("marts", "fact_transaction").count() == fact_rows


def test_gated_build_stops_at_a_failing_staging_layer(spark, data_root, tmp_path):
    # A second district with unknown 1995 statistics (made up for the test) fails staging.
    planted = {"raw_district": lambda df: df.withColumn("A12", F.when(F.col("A1") == "3", F.lit("?")).otherwise(F.col("A12")))}
    files, _ = _deliver(spark, data_root, str(tmp_path / "files"), planted)
    store = LayerStore(spark, str(tmp_path / "wh"))
    report = gated_warehouse_build(spark, files, lookup_tables(spark, table_dir(data_root, "sf0.001")), store)
    rows = report.collect()
    assert len(rows) == 17
    failed = [(r["table_name"], r["test"]) for r in rows if r["status"] == "FAIL"]
    assert failed == [("stg_district", "nulls_only_for")]
    assert not store.exists("marts", "fact_transaction")


def test_gated_build_stops_at_duplicate_raw_keys(spark, data_root, tmp_path):
    # A repeated account row, made up for the test.
    planted = {"raw_account": lambda df: df.unionByName(df.limit(1))}
    files, _ = _deliver(spark, data_root, str(tmp_path / "files"), planted)
    store = LayerStore(spark, str(tmp_path / "wh"))
    rows = gated_warehouse_build(spark, files, lookup_tables(spark, table_dir(data_root, "sf0.001")), store).collect()
    assert len(rows) == 6
    assert [(r["table_name"], r["test"]) for r in rows if r["status"] == "FAIL"] == [("raw_account", "unique")]
    assert not store.exists("staging", "stg_trans")


def test_staging_fails_on_bad_date_text(spark, tmp_path):
    from starledger.plans.build import staging_build

    # An impossible booking date (30 February), made up for the test.
    trans = spark.createDataFrame([("1", "1", "930230", "CRED", None, "10", "10", None, None, None)],
                                  "trans_id string, account_id string, date string, type string, operation string, "
                                  "amount string, balance string, k_symbol string, bank string, account string")
    account = spark.createDataFrame([("1", "1", None, "930101")], "account_id string, district_id string, frequency string, date string")
    district = spark.createDataFrame([tuple(str(i) for i in range(1, 17))], ", ".join(f"A{i} string" for i in range(1, 17)))
    with pytest.raises(FAILURES):
        staging_build({"raw_trans": trans, "raw_account": account, "raw_district": district}, LayerStore(spark, str(tmp_path)))


def test_reports_over_written_marts_equal_reports_over_raw(spark, data_root, tmp_path):
    from starledger.plans.analyses import credit_debit_by_year, net_flow_by_year
    from starledger.plans.build import read_layer, staging_build, warehouse_build
    from starledger.plans.ledger import star_from_source, star_from_store
    from starledger.plans.reconciliation import balance_drift_rows

    folder = table_dir(data_root, "odd")
    store = LayerStore(spark, str(tmp_path / "wh"))
    raw = {n: read_table(spark, folder, n) for n in ("raw_trans", "raw_account", "raw_district")}
    staging_build(raw, store)
    warehouse_build(read_layer(store, "staging", ("stg_trans", "stg_account", "stg_district")), lookup_tables(spark, folder), store)
    stored, lazy = star_from_store(store), star_from_source(spark, folder)
    for report in (net_flow_by_year, credit_debit_by_year, balance_drift_rows):
        assert normalized(report(stored).collect()) == normalized(report(lazy).collect())


def test_lookup_load_keeps_text_codes(spark, tmp_path):
    from starledger.sources.lookups import lookup_load, lookup_union

    path = tmp_path / "operation.csv"
    path.write_text("code,name\nDEP CASH,Cash Deposit\nN/A,Not specified\n007,Zero padded\n")
    lookup = lookup_load(spark, str(path), ("code", "name"))
    assert [tuple(r) for r in lookup.orderBy("code").collect()] == [("007", "Zero padded"), ("DEP CASH", "Cash Deposit"), ("N/A", "Not specified")]
    rows = lookup_load(spark, [("CRED", "Credit", "CREDIT")], ("code", "name", "direction"))
    union = lookup_union({"lookup_operation": lookup, "lookup_transaction_type": rows})
    assert union.where("lookup = 'transaction_type'").first()["direction"] == "CREDIT"
    assert union.where("lookup = 'operation'").where("direction IS NOT NULL").count() == 0


def test_month_partitioned_fact_gives_the_same_reports(spark, data_root, tmp_path):
    from starledger.plans.analyses import net_flow_by_month
    from starledger.plans.build import read_layer, staging_build, warehouse_build
    from starledger.plans.ledger import star_from_source, star_from_store

    folder = table_dir(data_root, "sf0.001")
    store = LayerStore(spark, str(tmp_path / "wh"))
    raw = {n: read_table(spark, folder, n) for n in ("raw_trans", "raw_account", "raw_district")}
    staging_build(raw, store)
    staged = read_layer(store, "staging", ("stg_trans", "stg_account", "stg_district"))
    _, counts = warehouse_build(staged, lookup_tables(spark, folder), store, partition_fact_by_month=True)
    assert list((tmp_path / "wh" / "marts" / "fact_transaction").glob("version-*/booking_month=199301"))
    stored = star_from_store(store)
    assert stored.fact_transaction.count() == counts["fact_transaction"]
    assert normalized(net_flow_by_month(stored).collect()) == normalized(net_flow_by_month(star_from_source(spark, folder)).collect())


def test_a_missing_column_fails(spark, tmp_path):
    spark.createDataFrame([("1", "2", "M")], "account_id string, district_id string, frequency string").write.parquet(f"{tmp_path}/raw_account.parquet")
    with pytest.raises(ValueError, match="lacks the columns date"):
        read_table(spark, str(tmp_path), "raw_account")


def test_quoted_line_breaks_are_kept_when_allowed(spark, tmp_path):
    (tmp_path / "notes.csv").write_text('id;note\n1;"two\nlines"\n2;plain\n')
    rows = csv_text_ingest(spark, str(tmp_path / "notes.csv"), line_breaks=True).collect()
    assert sorted(map(tuple, rows)) == [("1", "two\nlines"), ("2", "plain")]


def test_a_large_delivery_is_read_by_several_tasks(spark, tmp_path):
    rows = [(str(i), "two\nlines") for i in range(10)]
    write_delimited_text(spark.createDataFrame(rows, "k string, v string").coalesce(1), str(tmp_path / "t.csv"), rows_per_file=4, compression="gzip")
    read = csv_text_ingest(spark, str(tmp_path / "t.csv"), line_breaks=True)
    assert sorted(tuple(r) for r in read.collect()) == rows
    assert len(read.inputFiles()) == 3


def test_fastest_gzip_files_are_larger_and_hold_the_same_rows(spark, tmp_path):
    rows = spark.range(20_000).selectExpr("cast(id AS string) AS k", "cast(id * id AS string) AS v").coalesce(1)
    sizes = []
    for level in ("DEFAULT_COMPRESSION", "BEST_SPEED"):
        write_delimited_text(rows, str(tmp_path / level), compression="gzip", gzip_level=level)
        sizes.append(sum(f.stat().st_size for f in (tmp_path / level).glob("*.gz")))
        assert csv_text_ingest(spark, str(tmp_path / level)).exceptAll(rows).isEmpty()
    assert sizes[0] < sizes[1]
