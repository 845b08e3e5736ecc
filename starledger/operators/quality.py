"""Data tests. Each ``check_*`` returns the violating rows (no rows means the test passes); the
``*_failures`` helpers count them, and :func:`test_report` turns counts into PASS/FAIL rows.

Row-level rules over one table (not-null, accepted values, nulls-only-for) are fused into a single
aggregate per table, so a suite scans each table once for them; uniqueness needs one grouped
aggregate per column and relationships one anti join per reference.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starledger.operators.joins import DEFAULT_SIZING, JoinSizing, sized_join


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """One row per non-NULL value occurring more than once: (value, n_records)."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def check_accepted_values(df: DataFrame, column: str, values: Iterable[str]) -> DataFrame:
    """One row per distinct non-NULL value outside ``values`` (exact match): (value, n_records)."""
    allowed = list(values)
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(allowed))
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_records"))
    )


def check_relationships(
    child: DataFrame, column: str, parent: DataFrame, field: str, sizing: JoinSizing = DEFAULT_SIZING
) -> DataFrame:
    """Child rows whose non-NULL ``column`` has no parent row with an equal ``field``."""
    parents = parent.select(F.col(field).alias(column))
    return sized_join(child.where(F.col(column).isNotNull()), parents, column, "left_anti", sizing=sizing)


def nulls_only_for_condition(columns: Sequence[str], key: str, allowed: Iterable) -> Column:
    """True for rows with a NULL in any of ``columns`` whose non-NULL ``key`` is not allowed."""
    any_null = F.lit(False)
    for c in columns:
        any_null = any_null | F.col(c).isNull()
    allowed_list = list(allowed)
    key_ok = F.col(key).isin(allowed_list) if allowed_list else F.lit(False)
    return any_null & F.col(key).isNotNull() & ~key_ok


def check_nulls_only_for(df: DataFrame, columns: Sequence[str], key: str, allowed: Iterable) -> DataFrame:
    """Rows with a NULL in any listed column, except for allowed keys; a NULL key is not reported."""
    return df.where(nulls_only_for_condition(columns, key, allowed))


def check_row_count_match(source: DataFrame, target: DataFrame, source_name: str = "source_rows",
                          target_name: str = "target_rows") -> DataFrame:
    """One row (source count, target count) when they differ; no row when equal. Catches both
    lost rows and fan-out. Both counts come from one aggregate over the two tables' rows."""
    tagged = source.select(F.lit(1).alias("_s"), F.lit(0).alias("_t")).unionByName(
        target.select(F.lit(0).alias("_s"), F.lit(1).alias("_t"))
    )
    counts = tagged.agg(
        F.coalesce(F.sum("_s"), F.lit(0)).cast("bigint").alias(source_name),
        F.coalesce(F.sum("_t"), F.lit(0)).cast("bigint").alias(target_name),
    )
    return counts.where(F.col(source_name) != F.col(target_name))


@dataclass(frozen=True)
class DataTest:
    """A declared test: ``kind`` is unique, not_null, accepted_values, relationships,
    nulls_only_for or row_count_match."""

    table: str
    column: str
    kind: str
    values: tuple = ()
    parent: str | None = None
    parent_field: str | None = None
    columns: tuple = ()
    key: str | None = None


REPORT_SCHEMA = T.StructType(
    [
        T.StructField("layer", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("test", T.StringType()),
        T.StructField("failures", T.LongType()),
    ]
)


def _fused_row_failures(tests: list[DataTest]) -> list[Column]:
    exprs = []
    for t in tests:
        if t.kind == "not_null":
            e = F.count_if(F.col(t.column).isNull())
        elif t.kind == "accepted_values":
            c = F.col(t.column)
            e = F.count_distinct(F.when(c.isNotNull() & ~c.isin(list(t.values)), c))
        elif t.kind == "nulls_only_for":
            e = F.count_if(nulls_only_for_condition(t.columns, t.key, t.values))
        else:
            raise ValueError(t.kind)
        exprs.append(e.cast("bigint"))
    return exprs


def _failure_frames(tables: dict[str, DataFrame], tests: Sequence[DataTest], row_counts: dict[str, int],
                    sizing: JoinSizing) -> list[DataFrame]:
    """One small frame of (test index, failures) per table or test, to be unioned.

    Row-level tests and relationship tests of one table share a single pass: each parent's
    distinct keys are left-joined with a found-flag (no fan-out), and one aggregate counts NULLs,
    unaccepted values and keys without a parent together.
    """
    frames: list[DataFrame] = []
    fused = ("not_null", "accepted_values", "nulls_only_for", "relationships")
    by_table: dict[str, list[tuple[int, DataTest]]] = {}
    for i, t in enumerate(tests):
        if t.kind in fused:
            by_table.setdefault(t.table, []).append((i, t))
    for table, items in by_table.items():
        frame = tables[table]
        aggs = []
        for i, t in items:
            if t.kind == "relationships":
                flag = f"_found_{i}"
                parent_keys = tables[t.parent].select(F.col(t.parent_field).alias(t.column)).distinct().withColumn(flag, F.lit(True))
                frame = sized_join(frame, parent_keys, t.column, "left", sizing=sizing)
                aggs.append(F.count_if(F.col(t.column).isNotNull() & F.col(flag).isNull()).cast("bigint").alias(f"t{i}"))
            else:
                aggs.append(_fused_row_failures([t])[0].alias(f"t{i}"))
        one = frame.agg(*aggs)
        pairs = F.array(*[F.struct(F.lit(i).alias("test_index"), F.col(f"t{i}").alias("failures")) for i, _ in items])
        frames.append(one.select(F.explode(pairs).alias("r")).select("r.*"))
    unique = [(i, t) for i, t in enumerate(tests) if t.kind == "unique"]
    if unique:
        # Tests of whole numbers share one shuffle, and all others a second: (test, value) pairs are counted together.
        pairs: dict[str, DataFrame] = {}
        for i, t in unique:
            whole = isinstance(tables[t.table].select(t.column).schema[0].dataType, T.IntegralType)
            kind = "bigint" if whole else "string"
            part = tables[t.table].where(F.col(t.column).isNotNull()).select(
                F.lit(i).alias("test_index"), F.col(t.column).cast(kind).alias("value"))
            pairs[kind] = pairs[kind].unionByName(part) if kind in pairs else part
        repeated = [p.groupBy("test_index", "value").count().where(F.col("count") > 1).select("test_index") for p in pairs.values()]
        per_test = reduce(DataFrame.unionByName, repeated).groupBy("test_index").agg(F.count(F.lit(1)).cast("bigint").alias("failures"))
        zeros = tables[unique[0][1].table].sparkSession.createDataFrame(
            [(i, 0) for i, _ in unique], "test_index int, failures bigint")
        frames.append(per_test.unionByName(zeros))
    for i, t in enumerate(tests):
        if t.kind == "unique":
            continue
        elif t.kind == "row_count_match":
            known = [row_counts.get(name) for name in (t.table, t.parent)]
            if all(n is not None for n in known):
                frames.append(tables[t.table].sparkSession.range(1).select(
                    F.lit(i).alias("test_index"), F.lit(int(known[0] != known[1])).cast("bigint").alias("failures")))
            else:
                differ = check_row_count_match(tables[t.table], tables[t.parent])
                frames.append(differ.agg(F.lit(i).alias("test_index"), F.count(F.lit(1)).cast("bigint").alias("failures")))
        elif t.kind not in fused:
            raise ValueError(f"unknown test kind {t.kind}")
    return frames


def run_tests(
    spark: SparkSession,
    layer: str,
    tables: dict[str, DataFrame],
    tests: Sequence[DataTest],
    row_counts: dict[str, int] | None = None,
    sizing: JoinSizing = DEFAULT_SIZING,
) -> DataFrame:
    """Evaluate every test and return (layer, table_name, column_name, test, failures, status).

    ``failures`` counts the rows the test returns: unique, one per repeated value; not_null, one
    per NULL row; accepted_values, one per distinct value outside the list; relationships, one per
    child row without a parent; row_count_match, 1 when the counts differ; nulls_only_for, one per
    offending row. All tests are evaluated by a single job whose one-row results are unioned; only
    these counts reach the driver. ``row_counts`` may pass table sizes already known (for example
    observed when the tables were written).
    """
    frames = _failure_frames(tables, tests, dict(row_counts or {}), sizing)
    combined = frames[0]
    for f in frames[1:]:
        combined = combined.unionByName(f)
    failures: dict[int, int] = {}
    for r in combined.collect():
        failures[int(r["test_index"])] = failures.get(int(r["test_index"]), 0) + int(r["failures"])
    rows = [(layer, t.table, t.column, t.kind, failures[i]) for i, t in enumerate(tests)]
    report = spark.createDataFrame(rows, REPORT_SCHEMA)
    return report.withColumn("status", F.when(F.col("failures") == 0, "PASS").otherwise("FAIL"))


CHECK_SCHEMA = T.StructType(
    [
        T.StructField("check", T.StringType()),
        T.StructField("actual", T.LongType()),
        T.StructField("expected", T.LongType()),
    ]
)


def scalar_checks(spark: SparkSession, checks: Sequence[tuple[str, int | DataFrame | Column, int | DataFrame | Column]]) -> DataFrame:
    """Report rows (check, actual, expected, status); every check is reported, PASS when equal.

    Each side is a constant, a one-row one-column DataFrame (a query's scalar), or an aggregate
    Column over a frame given as ``(frame, column)``. All query sides are evaluated by one job
    (their one-row results are unioned), so only the scalars reach the driver.
    """
    pending: list[DataFrame] = []
    values: dict[tuple[int, int], int] = {}
    for i, check in enumerate(checks):
        for side in (1, 2):
            value = check[side]
            if isinstance(value, int):
                values[(i, side)] = value
                continue
            frame = value[0].agg(value[1]) if isinstance(value, tuple) else value
            pending.append(frame.select(F.lit(i).alias("i"), F.lit(side).alias("side"),
                                        F.col(frame.columns[0]).cast("bigint").alias("v")))
    if pending:
        combined = pending[0]
        for p in pending[1:]:
            combined = combined.unionByName(p)
        for row in combined.collect():
            values[(int(row["i"]), int(row["side"]))] = int(row["v"]) if row["v"] is not None else None
    rows = [(c[0], values[(i, 1)], values[(i, 2)]) for i, c in enumerate(checks)]
    report = spark.createDataFrame(rows, CHECK_SCHEMA)
    return report.withColumn("status", F.when(F.col("actual") == F.col("expected"), "PASS").otherwise("FAIL"))


def row_count_of(df: DataFrame) -> DataFrame:
    """A one-row query side: the row count of ``df``."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def count_where(df: DataFrame, condition: Column) -> DataFrame:
    """A one-row query side: rows of ``df`` where ``condition`` holds."""
    return df.agg(F.count_if(condition).alias("rows"))


def any_failed(report: DataFrame) -> bool:
    return report.where(F.col("status") != "PASS").limit(1).count() > 0
