"""Size estimates taken from Spark's own plan statistics (no job runs)."""

from __future__ import annotations

from pyspark.sql import DataFrame


def planned_size_bytes(df: DataFrame) -> int | None:
    """Spark's size estimate of ``df`` from its optimised plan; None if unavailable.

    For a Parquet scan this is the size of the files behind it, scaled to the selected columns.
    """
    try:
        return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return None
