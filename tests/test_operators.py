"""Operators against brute-force versions on small built rows, including skewed and odd keys."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from starledger.operators.joins import JoinSizing, sized_join
from starledger.operators.merge import upsert
from starledger.operators.quality import (
    DataTest,
    _failure_frames,
    check_accepted_values,
    check_not_null,
    check_nulls_only_for,
    check_relationships,
    check_row_count_match,
    check_unique,
    run_tests,
)
from starledger.operators.running import running_total
from starledger.sources.layers import LayerStore
from tests.conftest import normalized

SPLIT = JoinSizing(max_broadcast_rows=0, hot_key_share=0.2, hot_key_min_rows=1)


def _skewed(spark):
    # One hot key holding most rows, some cold keys, NULL keys and a key without a partner.
    rows = [(i, 1 if i % 10 < 7 else i % 10, f"v{i}") for i in range(200)] + [(1000, None, "null"), (1001, 99, "orphan")]
    left = spark.createDataFrame(rows, "id int, k int, v string")
    right = spark.createDataFrame([(1, "hot"), (2, "two"), (3, "three"), (3, "three again"), (5, "five")], "k int, label string")
    return left, right


def test_skew_split_join_equals_plain_join(spark):
    left, right = _skewed(spark)
    for how in ("left", "inner", "left_semi", "left_anti"):
        split = sized_join(left, right, "k", how, sizing=SPLIT)
        plain = left.join(right, "k", how)
        cols = sorted(plain.columns)
        assert normalized(split.select(*cols).collect()) == normalized(plain.select(*cols).collect()), how


def test_broadcast_join_is_chosen_for_small_sides(spark):
    left, right = _skewed(spark)
    plan = sized_join(left, right, "k", "left")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_running_total_equals_window_sum(spark):
    rows = []
    for i in range(300):
        account = 1 if i % 3 else (i % 7) + 2
        rows.append((i, account, f"1993-01-{(i % 28) + 1:02d}", None if i % 17 == 0 else Decimal(i % 50) - Decimal("12.5")))
    df = spark.createDataFrame(rows, "id bigint, account int, day string, amount decimal(12,2)").withColumn("day", F.to_date("day"))
    got = running_total(df, ["account"], ["day", "id"], "amount", "run", [F.col("day"), F.floor(F.col("id") / 16)])
    w = Window.partitionBy("account").orderBy("day", "id")
    want = df.withColumn("run", F.sum(F.coalesce("amount", F.lit(0))).over(w).cast("decimal(38,2)"))
    assert normalized(got.select("id", "run").collect()) == normalized(want.select("id", "run").collect())


def test_upsert_moves_a_delivery_only_to_choose_between_versions(spark):
    old = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    once = spark.createDataFrame([(2, "B"), (3, "c"), (None, "n")], "k int, v string")
    twice = once.union(spark.createDataFrame([(3, "d")], "k int, v string"))
    plans = [upsert(old, delivery, ["k"])._jdf.queryExecution().optimizedPlan().toString() for delivery in (once, twice)]
    assert ["max(" in plan for plan in plans] == [False, True]


def test_upsert_replaces_inserts_and_keeps(spark):
    old = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k int, v string")
    new = spark.createDataFrame([(2, "B"), (4, "D")], "k int, v string")
    assert normalized(upsert(old, new, ["k"]).collect()) == [(1, "a"), (2, "B"), (3, "c"), (4, "D")]


def test_replace_table_that_is_read_by_its_replacement(spark, tmp_path):
    store = LayerStore(spark, str(tmp_path))
    store.write(spark.createDataFrame([(1, "a")], "k int, v string"), "marts", "t")
    merged = upsert(store.read("marts", "t"), spark.createDataFrame([(1, "z"), (2, "y")], "k int, v string"), ["k"])
    assert store.write(merged, "marts", "t") == 2
    assert normalized(store.read("marts", "t").collect()) == [(1, "z"), (2, "y")]


def test_quality_checks_catch_planted_defects(spark):
    # A repeated key, a NULL key, an unknown code and a missing statistic, made up for the test.
    df = spark.createDataFrame([(1, "A", None), (1, "B", 5), (None, "Z", 7), (3, "A", None)], "k int, code string, stat int")
    assert normalized(check_unique(df, "k").collect()) == [(1, 2)]
    assert check_not_null(df, "k").count() == 1
    assert normalized(check_accepted_values(df, "code", ["A", "B"]).collect()) == [("Z", 1)]
    assert normalized(check_nulls_only_for(df, ["stat"], "k", [1]).select("k").collect()) == [(3,)]
    parent = spark.createDataFrame([(1,)], "k int")
    assert normalized(check_relationships(df, "k", parent, "k").select("k").collect()) == [(3,)]
    assert check_row_count_match(df, parent, "a", "b").collect()[0] == (4, 1)
    assert check_row_count_match(df, df).count() == 0


def test_hot_keys_by_rows_per_task_and_bounded_list(spark):
    from starledger.operators.joins import hot_keys

    rows = [(1,)] * 50 + [(k,) for k in range(2, 2000)] + [(None,)] * 100
    df = spark.createDataFrame(rows, "k int")
    # Key 1 has under 3% of the rows, far below the 50% share, but more than one task should take.
    by_task = JoinSizing(hot_key_share=0.5, hot_key_min_rows=1, max_key_rows=40)
    assert [r["k"] for r in hot_keys(df, ["k"], by_task).collect()] == [1]
    # When more keys are hot than may be broadcast, no list is returned.
    too_many = JoinSizing(max_broadcast_rows=2, hot_key_share=0.5, hot_key_min_rows=1, max_key_rows=1)
    assert hot_keys(df, ["k"], too_many) is None
    left = spark.createDataFrame([(i, 1) for i in range(10)] + [(20, 2), (21, None)], "id int, k int")
    right = spark.createDataFrame([(1, "one"), (2, "two")], "k int, label string")
    joined = sized_join(left, right, "k", "left", sizing=too_many)
    assert normalized(joined.select("id", "label").collect()) == normalized(left.join(right, "k", "left").select("id", "label").collect())


def test_running_total_with_null_keys_matches_window(spark):
    rows = [(i, None if i % 5 == 0 else i % 3, None if i % 11 == 0 else f"1993-02-{(i % 20) + 1:02d}", Decimal(i)) for i in range(120)]
    df = spark.createDataFrame(rows, "id bigint, account int, day string, amount decimal(12,2)").withColumn("day", F.to_date("day"))
    got = running_total(df, ["account"], ["day", "id"], "amount", "run", [F.col("day"), F.floor(F.col("id") / 8)])
    w = Window.partitionBy("account").orderBy("day", "id")
    want = df.withColumn("run", F.sum(F.coalesce("amount", F.lit(0))).over(w).cast("decimal(38,2)"))
    assert normalized(got.select("id", "run").collect()) == normalized(want.select("id", "run").collect())


def test_uniqueness_compares_whole_numbers_as_numbers(spark, capsys):
    table = spark.createDataFrame([(1, 7, "1"), (1, 8, "01"), (2, 8, "1"), (2, 7, None), (None, 9, None)], "a int, b bigint, c string")
    tests = [DataTest("t", c, "unique") for c in ("a", "b", "c")]
    assert [r["failures"] for r in run_tests(spark, "raw", {"t": table}, tests).collect()] == [2, 2, 1]
    _failure_frames({"t": table}, tests[:2], {}, SPLIT)[0].explain()
    assert "as string" not in capsys.readouterr().out
