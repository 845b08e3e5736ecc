"""Aggregations with exact decimal money and a fixed result schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONEY_TOTAL = "decimal(38,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def row_count(df: DataFrame, where: Column | None = None) -> DataFrame:
    """One row, ``rows``: all rows, or those where ``where`` is true."""
    expr = F.count(F.lit(1)) if where is None else F.count_if(where)
    return df.agg(expr.cast("bigint").alias("rows"))


def distinct_combinations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Combinations that occur (not the Cartesian product); deduplicated map-side first."""
    return df.select(*cols).distinct()


def money_sum(c: Column | str) -> Column:
    """Exact decimal sum; NULLs ignored, NULL when there is no value."""
    return F.sum(_col(c)).cast(MONEY_TOTAL)


def money_sum_where(amount: Column | str, condition: Column) -> Column:
    """Exact sum of ``amount`` over rows where ``condition`` holds; 0 when there are none."""
    return F.coalesce(F.sum(F.when(condition, _col(amount))), F.lit(0)).cast(MONEY_TOTAL)


def grouped_flow(
    df: DataFrame,
    by: Sequence[Column | str],
    measure: str = "signed_amount",
    count_col: str = "transactions",
    sum_col: str = "net_flow",
) -> DataFrame:
    """Row count and exact decimal sum per group; a NULL measure is counted but not summed.

    Spark aggregates partially before the shuffle, so only one row per group and input partition
    crosses the network.
    """
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).cast("bigint").alias(count_col),
        money_sum(measure).alias(sum_col),
    )


def total_flow(df: DataFrame, measure: str = "signed_amount", alias: str = "total") -> DataFrame:
    """Global exact sum of ``measure``; NULL for an empty table."""
    return df.agg(money_sum(measure).alias(alias))


def ordered_result(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Ascending total order with NULLs last."""
    return df.orderBy(*[F.asc_nulls_last(c) for c in cols])


def last_value_by(value: Column | str, *order: Column | str) -> Column:
    """Value of the row with the greatest ordering tuple (a semi-additive 'last' measure).

    Runs as a partial aggregate, so a hot group is reduced on every input partition first.
    """
    return F.max_by(_col(value), F.struct(*[_col(o) for o in order]))
