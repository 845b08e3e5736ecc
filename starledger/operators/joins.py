"""Joins that keep every driving row, with broadcasts only behind a size check.

A dimension is broadcast only when its row count is known to be at most ``max_broadcast_rows``.
Beyond that the join is a salted shuffle join: hot keys (keys carrying a fixed share of the
driving rows, or more rows than one task should take) are spread over several salt values on the
driving side while their dimension rows are repeated once per salt, and rows with a NULL key are
spread too, so no single task receives a hot key's rows or all NULL keys. The big side is read once
for the key counts and once for the join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.stats import planned_size_bytes

DEFAULT_MAX_BROADCAST_ROWS = 500_000


@dataclass(frozen=True)
class JoinSizing:
    """How to pick a join strategy.

    ``max_broadcast_rows`` bounds what is ever broadcast; a side whose planned size (Spark's own
    statistics, e.g. the Parquet files behind a lookup) is below ``max_broadcast_bytes`` is taken
    as small without a counting job. A key is hot when it carries at least ``hot_key_min_rows``
    rows and either ``hot_key_share`` of the driving rows or ``max_key_rows`` rows (more than one
    task should take). At most ``total / min(share * total, max_key_rows)`` keys can be hot; the
    hot list is counted before it is collected and broadcast, like any other small side.
    """

    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS
    max_broadcast_bytes: int = 8 * 1024 * 1024
    hot_key_share: float = 0.01
    hot_key_min_rows: int = 100_000
    max_key_rows: int = 1 << 24
    max_salts: int = 1 << 16
    null_key_salts: int = 256


DEFAULT_SIZING = JoinSizing()


def _keys(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def _any_null(keys: list[str]) -> Column:
    cond = F.col(keys[0]).isNull()
    for k in keys[1:]:
        cond = cond | F.col(k).isNull()
    return cond


def hot_keys(df: DataFrame, keys: list[str], sizing: JoinSizing = DEFAULT_SIZING) -> DataFrame | None:
    """Keys carrying more rows than one task should take, with ``_salts``, the number of parts
    to split each into, as a small local frame; None when there are more of them than may be
    broadcast.

    One pass over ``df``: rows per key are aggregated (partially, before the shuffle) and kept, the
    total comes from those counts, and the hot keys are counted before they are collected.
    """
    counts = (
        df.where(~_any_null(keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        keyed_total = counts.agg(F.sum("_rows")).first()[0] or 0
        threshold = max(sizing.hot_key_min_rows, min(int(keyed_total * sizing.hot_key_share) + 1, sizing.max_key_rows))
        salts = F.least(F.lit(sizing.max_salts), F.greatest(F.lit(2), F.ceil(F.col("_rows") / F.lit(threshold)))).cast("int")
        hot = counts.where(F.col("_rows") >= threshold).select(*keys, salts.alias("_salts"))
        if hot.count() > sizing.max_broadcast_rows:
            return None
        return df.sparkSession.createDataFrame(hot.collect(), hot.schema)
    finally:
        counts.unpersist()


def sized_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    right_rows: int | None = None,
    sizing: JoinSizing = DEFAULT_SIZING,
) -> DataFrame:
    """Equi-join ``left`` (the large, driving side) with ``right``.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. ``right_rows`` may pass a
    known row count of ``right`` (for example the count observed when it was written); otherwise
    it is counted.
    """
    keys = _keys(on)
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError("sized_join supports left, inner, left_semi and left_anti joins")
    if how in ("left_semi", "left_anti"):
        right = right.select(*keys).distinct()
    if right_rows is None:
        planned = planned_size_bytes(right)
        if planned is not None and planned <= sizing.max_broadcast_bytes:
            return left.join(F.broadcast(right), keys, how)
    n_right = right.count() if right_rows is None else right_rows
    if n_right <= sizing.max_broadcast_rows:
        return left.join(F.broadcast(right), keys, how)
    if left.isStreaming:
        # A stream cannot be counted up front to find hot keys; a stream-static shuffle join is
        # planned per micro-batch, where adaptive execution splits skewed partitions.
        return left.join(right, keys, how)
    return skew_split_join(left, right, keys, how, sizing)


def skew_split_join(left: DataFrame, right: DataFrame, keys: list[str], how: str, sizing: JoinSizing = DEFAULT_SIZING) -> DataFrame:
    """Salted shuffle join: hot keys and NULL keys are spread over several tasks.

    A driving row of a hot key takes a salt from a hash of its own values (deterministic, so a
    retried task sends every row to the same place), and each dimension row of that key is
    repeated once per salt; every other row has salt 0. Rows with a NULL key match nothing, so they
    are simply spread. The result equals the plain join for left, inner, semi and anti joins.
    """
    hot = hot_keys(left, keys, sizing)
    if hot is None or not hot.take(1):
        hot_left, hot_right = left.withColumn("_salts", F.lit(None).cast("int")), right.withColumn("_salts", F.lit(None).cast("int"))
    else:
        hot_left = left.join(F.broadcast(hot), keys, "left")
        hot_right = right.join(F.broadcast(hot), keys, "left")
    row_hash = F.abs(F.xxhash64(*[F.col(c) for c in left.columns]))
    left_salt = (
        F.when(_any_null(keys), row_hash % F.lit(sizing.null_key_salts))
        .when(F.col("_salts").isNotNull(), row_hash % F.col("_salts"))
        .otherwise(F.lit(0))
        .cast("int")
    )
    salted_left = hot_left.withColumn("_salt", left_salt).drop("_salts")
    right_salts = F.when(F.col("_salts").isNotNull(), F.sequence(F.lit(0), F.col("_salts") - 1)).otherwise(F.array(F.lit(0)))
    salted_right = hot_right.withColumn("_salt", F.explode(right_salts)).drop("_salts")
    return salted_left.join(salted_right, keys + ["_salt"], how).drop("_salt")


def lookup_enrich(
    df: DataFrame,
    lookup: DataFrame,
    code_col: str,
    attributes: dict[str, tuple[str, str]],
    lookup_code: str = "code",
    lookup_rows: int | None = None,
    sizing: JoinSizing = DEFAULT_SIZING,
) -> DataFrame:
    """Left join that keeps ``code_col`` and adds labels from ``lookup``.

    ``attributes`` maps an output column to (lookup column, default when there is no match);
    the match is exact and case-sensitive, and a NULL code never matches.
    """
    renamed = lookup.select(
        F.col(lookup_code).alias(code_col),
        *[F.col(src).alias(f"_lk_{out}") for out, (src, _default) in attributes.items()],
    )
    joined = sized_join(df, renamed, code_col, "left", lookup_rows, sizing)
    out = joined
    for name, (_src, default) in attributes.items():
        out = out.withColumn(name, F.coalesce(F.col(f"_lk_{name}"), F.lit(default))).drop(f"_lk_{name}")
    return out


def dimension_key_lookup(
    fact: DataFrame,
    dim: DataFrame,
    fact_col: str,
    dim_col: str,
    key_col: str,
    out_col: str | None = None,
    dim_rows: int | None = None,
    sizing: JoinSizing = DEFAULT_SIZING,
) -> DataFrame:
    """Add the surrogate key of ``dim`` matching ``fact_col``; an orphan keeps its row with a NULL
    key. A key repeated in ``dim`` repeats fact rows (nothing is deduplicated)."""
    slim = dim.select(F.col(dim_col).alias(fact_col), F.col(key_col).alias(out_col or key_col))
    return sized_join(fact, slim, fact_col, "left", dim_rows, sizing)


def bridged_key_lookup(
    fact: DataFrame,
    bridge: DataFrame,
    dim: DataFrame,
    fact_col: str,
    bridge_to: str,
    dim_col: str,
    key_col: str,
    out_col: str,
    sizing: JoinSizing = DEFAULT_SIZING,
) -> DataFrame:
    """Two hops, fact -> bridge -> dimension, as two left joins; resolved on the small side first
    so the fact is joined once. NULL when either hop fails."""
    hop = bridge.select(fact_col, bridge_to).join(
        dim.select(F.col(dim_col).alias(bridge_to), F.col(key_col).alias(out_col)), bridge_to, "left"
    )
    return sized_join(fact, hop.select(fact_col, out_col), fact_col, "left", None, sizing)


def composite_key_lookup(
    fact: DataFrame,
    dim: DataFrame,
    on: Sequence[str],
    columns: Sequence[str],
    dim_rows: int | None = None,
    sizing: JoinSizing = DEFAULT_SIZING,
) -> DataFrame:
    """Left join on several columns, adding ``columns`` of ``dim``. Keys must be NULL-free to
    match (cleaned codes are)."""
    slim = dim.select(*on, *columns)
    return sized_join(fact, slim, list(on), "left", dim_rows, sizing)


def star_join(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    columns: Sequence[str],
    dim_rows: int | None = None,
    sizing: JoinSizing = DEFAULT_SIZING,
) -> DataFrame:
    """Inner join for analysis: fact rows with a NULL or unmatched key drop out."""
    slim = dim.select(F.col(dim_key).alias(fact_key), *columns)
    return sized_join(fact, slim, fact_key, "inner", dim_rows, sizing)
