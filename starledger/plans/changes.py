"""What a new full delivery of a table changes in the stored one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.functions import strict_integer
from starledger.sources.layers import LayerStore


def delivery_changes(stored: DataFrame, delivered: DataFrame, key: str) -> DataFrame:
    """One row per record that differs: its key as a number, ``change`` and ``changed_columns``.

    ``change`` is ADDED, REMOVED or CHANGED. Records are matched by their key's number; all columns, the key's
    text included, are compared as delivered, where NULL equals NULL only. The key must be unique in both.
    """
    def side(table: DataFrame, name: str) -> DataFrame:
        return table.select(strict_integer(key, "bigint", key).alias("number"), F.struct(*stored.columns).alias(name))

    both = side(stored, "old").join(side(delivered, "new"), "number", "full_outer")
    differing = F.array_compact(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in stored.columns]))
    change = F.when(F.col("old").isNull(), "ADDED").when(F.col("new").isNull(), "REMOVED").when(F.size(differing) > 0, "CHANGED")
    return both.select(
        F.col("number").alias(key), change.alias("change"),
        F.when(change == "CHANGED", differing).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
    ).where("change IS NOT NULL")


def accept_delivery(store: LayerStore, delivered: DataFrame, table: str, key: str) -> DataFrame:
    """Report how ``delivered`` differs from the stored raw table, then store it in that table's place.

    The report is written first, so a run that breaks off before the replacement can simply be repeated.
    """
    store.write(delivery_changes(store.read("raw", table), delivered, key), "audit", f"{table}_changes")
    store.write(delivered, "raw", table)
    return store.read("audit", f"{table}_changes")
