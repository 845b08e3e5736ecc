"""Generated calendar rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def day_count(start: str | dt.date, end: str | dt.date) -> int:
    return max((_as_date(end) - _as_date(start)).days, 0)


def date_spine(spark: SparkSession, start: str | dt.date, end: str | dt.date, column: str = "date_day") -> DataFrame:
    """One row per day in ``[start, end)``; an empty frame when ``end`` is not after ``start``."""
    first = _as_date(start)
    n = day_count(first, end)
    return spark.range(0, n, numPartitions=max(1, min(8, n // 4096 + 1))).select(
        F.date_add(F.lit(first), F.col("id").cast("int")).alias(column)
    )
