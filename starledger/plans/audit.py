"""The daily rebuild with a lasting record: what each step wrote, where a run failed, and an alert for each failure."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.plans.build import BUILD_STEPS, ManifestMismatch, build_steps
from starledger.sources.layers import LayerStore

LOG = logging.getLogger(__name__)

RUNS = "run_no int, step_no int, step string, status string, rows_written bigint, failures bigint"
ALERTS = "run_no int, step_no int, step string, message string"


def record(store: LayerStore, name: str, schema: str, run_no: int, rows: list[tuple]) -> None:
    """Add a run's rows to an audit table. Recording a run again replaces its own rows, so that a
    repeated commit leaves one record; the table has a few rows for each run and is written anew."""
    added = store.spark.createDataFrame(rows, schema)
    if store.exists("audit", name):
        added = store.read("audit", name).where(F.col("run_no") != run_no).unionByName(added)
    store.write(added.coalesce(1), "audit", name)


def audited_build(
    spark: SparkSession,
    files: dict[str, str],
    lookups: dict[str, DataFrame],
    store: LayerStore,
    manifest: dict[str, int] | None = None,
    run_no: int | None = None,
) -> DataFrame:
    """Run the gated rebuild and record every step in the store's table ``audit/warehouse_runs``.

    A step fails on a row count that differs from the manifest, on a failing test, or on an error; all later
    steps are skipped. A failed run also adds a row to ``audit/alerts`` and to the error log. The run
    takes the next number unless it is given one. Returns all runs recorded so far.
    """
    if run_no is None:
        known = store.read("audit", "warehouse_runs").agg(F.max("run_no")).first()[0] if store.exists("audit", "warehouse_runs") else 0
        run_no = known + 1
    steps = build_steps(spark, files, lookups, store, manifest)
    rows, message = [], None
    for step_no, step in enumerate(BUILD_STEPS, 1):
        written, failures, status = 0, 0, "SKIPPED"
        if message is None:
            try:
                written, report = next(steps)
                failures = report.agg(F.sum("failures")).first()[0] if report is not None else 0
                message = f"{failures} test failures" if failures else None
            except ManifestMismatch as mismatch:
                written, message = sum(actual for _, actual, _ in mismatch.report), str(mismatch)
            except Exception as error:
                LOG.exception("run %d, step %s", run_no, step)
                message = str(error)
            status = "FAILED" if message is not None else "SUCCEEDED"
            if message is not None:
                LOG.error("run %d failed at step %d, %s: %s", run_no, step_no, step, message)
                record(store, "alerts", ALERTS, run_no, [(run_no, step_no, step, message)])
        rows.append((run_no, step_no, step, status, written, failures))
    record(store, "warehouse_runs", RUNS, run_no, rows)
    return store.read("audit", "warehouse_runs")
