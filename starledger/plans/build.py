"""Layered builds: raw files to the raw layer, lookups to the seed layer, staging models, the star
schema in the marts layer, and the gated daily rebuild that tests each layer before the next.

Every table is written with a full replace, so a rerun never duplicates rows. Row counts are
observed while writing; only counts and test results reach the driver.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starledger.operators.joins import DEFAULT_SIZING, JoinSizing
from starledger.operators.quality import DataTest, any_failed, run_tests
from starledger.plans.checks import (
    ALLOWED_UNKNOWN_1995_DISTRICTS,
    raw_layer_tests,
    staging_layer_tests,
    warehouse_layer_tests,
)
from starledger.plans.marts import (
    CALENDAR_END,
    CALENDAR_START,
    account_bridge,
    dim_account,
    dim_date,
    dim_district,
    dim_transaction_profile,
    fact_transaction,
)
from starledger.plans.ledger import lookup_tables
from starledger.plans.staging import STAGING_VIEWS, stg_account, stg_district, stg_trans
from starledger.session import checkpoint_root
from starledger.sources.delimited import csv_text_ingest
from starledger.sources.layers import LayerStore
from starledger.sources.lookups import lookup_union
from starledger.sources.raw import LOOKUP_NAMES, RAW_TABLE_NAMES, read_table

LOG = logging.getLogger(__name__)

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("actual_rows", T.LongType()),
        T.StructField("expected_rows", T.LongType()),
    ]
)


class ManifestMismatch(RuntimeError):
    """Raised after every table was loaded and reported, when a count differs from the manifest."""

    def __init__(self, report: list[tuple[str, int, int]]):
        self.report = report
        bad = [f"{t}: {a} rows, expected {e}" for t, a, e in report if a != e]
        super().__init__("row counts differ from the manifest: " + "; ".join(bad))


def manifest_load(
    spark: SparkSession,
    files: dict[str, str],
    manifest: dict[str, int],
    store: LayerStore,
    layer: str = "raw",
    sep: str = ";",
    fail_on_mismatch: bool = True,
) -> DataFrame:
    """Load each delimited file of the manifest as untouched text into ``layer`` and compare its
    row count with the manifest.

    Every table is loaded, written (replacing an earlier copy) and reported, even after a mismatch;
    only then does the job fail (``ManifestMismatch``) if any count differs. A missing file or a
    ragged line fails at once. Returns (table_name, actual_rows, expected_rows, status).
    """
    written = store.write_all({table: csv_text_ingest(spark, files[table], sep) for table in manifest}, layer)
    rows = [(table, written[table], int(expected)) for table, expected in manifest.items()]
    report = spark.createDataFrame(rows, MANIFEST_SCHEMA).withColumn(
        "status", F.when(F.col("actual_rows") == F.col("expected_rows"), "OK").otherwise("MISMATCH")
    )
    for table, actual, expected in rows:
        LOG.info("%s: %d rows loaded, %d expected, %s", table, actual, expected, "OK" if actual == expected else "MISMATCH")
    if fail_on_mismatch and any(a != e for _, a, e in rows):
        raise ManifestMismatch(rows)
    return report


def load_seeds(lookups: dict[str, DataFrame], store: LayerStore, layer: str = "seed") -> DataFrame:
    """Write each lookup to the seed layer (replacing earlier copies) and return all of them as
    (lookup, code, name, direction), read back from the layer."""
    store.write_all(dict(lookups), layer)
    return lookup_union({name: store.read(layer, name) for name in lookups})


def staging_build(raw: dict[str, DataFrame], store: LayerStore, layer: str = "staging") -> DataFrame:
    """Build stg_trans, stg_account and stg_district, write them to the staging layer and return
    (model, rows). Writing evaluates every staged column, so bad text fails the build here."""
    models = {
        "stg_trans": stg_trans(raw["raw_trans"]),
        "stg_account": stg_account(raw["raw_account"]),
        "stg_district": stg_district(raw["raw_district"]),
    }
    written = store.write_all(models, layer)
    return store.spark.createDataFrame([(name, written[name]) for name in models], "model string, rows bigint")


STAGED = ("stg_trans", "stg_account", "stg_district")


def define_staging(store: LayerStore, layer: str = "staging", raw_layer: str = "raw") -> None:
    """Define the staging models as views over the raw layer. They store no rows: every job that reads
    them sees the raw tables as last loaded, and bad text fails that job."""
    for name, table, query in STAGING_VIEWS:
        store.define_view(layer, name, query, {table: raw_layer})


def read_layer(store: LayerStore, layer: str, names) -> dict[str, DataFrame]:
    return {name: store.read(layer, name) for name in names}


def rebuild_marts(store: LayerStore) -> dict[str, int]:
    """Build the star schema from the store's own staging and seed layers; returns rows by table."""
    return warehouse_build(read_layer(store, "staging", STAGED), read_layer(store, "seed", LOOKUP_NAMES), store)[1]


def warehouse_build(
    staged: dict[str, DataFrame],
    lookups: dict[str, DataFrame],
    store: LayerStore,
    layer: str = "marts",
    calendar_start: dt.date | str = CALENDAR_START,
    calendar_end: dt.date | str = CALENDAR_END,
    sizing: JoinSizing = DEFAULT_SIZING,
    partition_fact_by_month: bool = False,
) -> tuple[DataFrame, dict[str, int]]:
    """Build the four dimensions, write them, then build the fact from the written dimensions and
    write it. Returns ((table_name, rows) report, counts by table).

    With ``partition_fact_by_month`` the fact is stored in one folder per booking month (an added
    ``booking_month`` column, YYYYMM of the date key; rows outside the calendar form their own
    folder), which large installations use so month and year reports read only their folders.
    """
    spark = store.spark
    dims = {
        "dim_date": dim_date(spark, calendar_start, calendar_end),
        "dim_account": dim_account(staged["stg_account"], lookups["lookup_statement_frequency"], sizing),
        "dim_district": dim_district(staged["stg_district"]),
        "dim_transaction_profile": dim_transaction_profile(
            staged["stg_trans"], lookups["lookup_transaction_type"], lookups["lookup_operation"],
            lookups["lookup_purpose"], sizing,
        ),
    }
    counts = store.write_all(dims, layer)
    written = read_layer(store, layer, dims)
    bridge = account_bridge(staged["stg_account"], written["dim_account"], written["dim_district"])
    fact = fact_transaction(
        staged["stg_trans"], written["dim_date"], bridge, written["dim_transaction_profile"],
        calendar_rows=counts["dim_date"],
        bridge_rows=None,
        profile_rows=counts["dim_transaction_profile"],
        sizing=sizing,
    )
    if partition_fact_by_month:
        fact = fact.withColumn("booking_month", (F.col("transaction_date_key") / 100).cast("int"))
        counts["fact_transaction"] = store.write(fact, layer, "fact_transaction", ["booking_month"])
    else:
        counts["fact_transaction"] = store.write(fact, layer, "fact_transaction")
    report = spark.createDataFrame(list(counts.items()), "table_name string, rows bigint")
    return report, counts


def written_and_tested(store: LayerStore, name: str, table: DataFrame, dims: dict[str, DataFrame], tests: Sequence[DataTest]) -> DataFrame:
    """Write a table to the marts layer, test it against its dimensions and return it as stored. Failed
    tests are logged; the table stays written."""
    store.write(table, "marts", name)
    stored = store.read("marts", name)
    for failed in run_tests(store.spark, "marts", {name: stored, **dims}, tests).where("status != 'PASS'").collect():
        LOG.warning("%s.%s: test %s failed %d times", name, failed["column_name"], failed["test"], failed["failures"])
    return stored


MARTS = ("dim_date", "dim_account", "dim_district", "dim_transaction_profile", "fact_transaction")


BUILD_STEPS = (
    "raw_ingest_manifest", "raw_layer_tests", "lookup_seed_load", "staging_build", "staging_layer_tests", "warehouse_build",
    "warehouse_layer_tests",
)


def build_steps(
    spark: SparkSession,
    files: dict[str, str],
    lookups: dict[str, DataFrame],
    store: LayerStore,
    manifest: dict[str, int] | None = None,
    allowed_districts=ALLOWED_UNKNOWN_1995_DISTRICTS,
    sizing: JoinSizing = DEFAULT_SIZING,
) -> Iterator[tuple[int, DataFrame | None]]:
    """Take the ``BUILD_STEPS`` one by one; after each, give the rows written and the report of its tests, if any.

    A step begins when the next result is asked for, so whoever stops asking stops the build.
    """
    if manifest is None:
        loaded = store.write_all({t: csv_text_ingest(spark, files[t]) for t in RAW_TABLE_NAMES if t in files}, "raw")
    else:
        report = manifest_load(spark, files, manifest, store)
        loaded = {r["table_name"]: r["actual_rows"] for r in report.collect()}
    yield sum(loaded.values()), None
    raw = read_layer(store, "raw", loaded)
    yield 0, raw_layer_tests(spark, raw).cache()
    yield sum(store.write_all(dict(lookups), "seed").values()), None
    yield staging_build(raw, store).agg(F.sum("rows")).first()[0], None
    staged = read_layer(store, "staging", STAGED)
    yield 0, staging_layer_tests(spark, staged, allowed_districts).cache()
    counts = warehouse_build(staged, read_layer(store, "seed", LOOKUP_NAMES), store, sizing=sizing)[1]
    yield sum(counts.values()), None
    row_counts = counts | {t: n for t, n in loaded.items() if t == "raw_trans"}
    yield 0, warehouse_layer_tests(spark, read_layer(store, "marts", MARTS), raw["raw_trans"], row_counts).cache()


def gated_warehouse_build(
    spark: SparkSession,
    files: dict[str, str],
    lookups: dict[str, DataFrame],
    store: LayerStore,
    manifest: dict[str, int] | None = None,
    allowed_districts=ALLOWED_UNKNOWN_1995_DISTRICTS,
    sizing: JoinSizing = DEFAULT_SIZING,
) -> DataFrame:
    """The daily rebuild: load raw files, test raw, load lookups, build and test staging, build and
    test marts, stopping at the first layer whose tests fail.

    Later layers of a stopped run are neither built nor written. A manifest mismatch stops the job
    after loading and returns no rows; without a manifest there are no counts to compare. The result
    is the union of the test rows of every layer tested (6, 17 or 45 rows). Each table is replaced in
    full, so a rerun after a stop or crash yields the same tables and report.
    """
    reports = [spark.createDataFrame([], "layer string, table_name string, column_name string, test string, failures bigint, status string")]
    try:
        for _, report in build_steps(spark, files, lookups, store, manifest, allowed_districts, sizing):
            if report is not None:
                reports.append(report)
                if any_failed(report):
                    break
    except ManifestMismatch as mismatch:
        LOG.error("stopped after loading: %s", mismatch)
    return _union(reports)


def _union(reports: list[DataFrame]) -> DataFrame:
    result = reports[0]
    for r in reports[1:]:
        result = result.unionByName(r)
    return result


# ---------------------------------------------------------------- jobs over a source folder

def warehouse_store(spark: SparkSession, source_dir: str) -> LayerStore:
    """The lasting store that belongs to a source folder, under the shared folder of the session."""
    return LayerStore(spark, f"{checkpoint_root(spark)}/warehouse-{hashlib.md5(source_dir.rstrip('/').encode()).hexdigest()[:12]}")


def lookup_seed_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the four lookups of ``source_dir`` to its store's seed layer and return them unioned."""
    return load_seeds(lookup_tables(spark, source_dir), warehouse_store(spark, source_dir))


def staging_build_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and write the staging layer from the raw tables of ``source_dir``."""
    raw = {name: read_table(spark, source_dir, name) for name in ("raw_trans", "raw_account", "raw_district")}
    return staging_build(raw, warehouse_store(spark, source_dir))


def warehouse_build_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the staging layer and the star schema from ``source_dir`` and write the marts."""
    store = warehouse_store(spark, source_dir)
    staging_build_job(spark, source_dir)
    report, _ = warehouse_build(read_layer(store, "staging", STAGED), lookup_tables(spark, source_dir), store)
    return report
