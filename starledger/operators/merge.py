"""Upserts by key without history (type-1)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.operators.joins import sized_join


def upsert(existing: DataFrame, delivery: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``delivery`` replace rows of ``existing`` with the same key; new keys are inserted
    and nothing is deleted.

    The existing rows whose key is delivered again are removed with an anti join against the
    distinct delivered keys (broadcast while small, otherwise a shuffle with hot keys split off),
    then the delivery is appended. A key that is delivered more than once keeps one version, that
    with the greatest values from left to right. Delivered rows with a null in their key match nothing
    and are all appended.
    """
    keys = list(keys)
    rest = [c for c in existing.columns if c not in keys]
    known = F.expr(" and ".join(f"`{k}` is not null" for k in keys))
    settled = delivery.where(known)
    n_keys, most = settled.groupBy(*keys).agg(F.count("*").alias("n")).agg(F.count("*"), F.max("n")).first()
    kept = sized_join(existing, settled.select(*keys), keys, "left_anti", n_keys).select(*existing.columns)
    if n_keys and most > 1:  # choosing a version moves and sorts all delivered rows
        settled = settled.groupBy(*keys).agg(F.max(F.struct(*rest)).alias("_last")).select(*keys, "_last.*")
    return kept.unionByName(settled.select(*existing.columns)).unionByName(delivery.where(~known).select(*existing.columns))

