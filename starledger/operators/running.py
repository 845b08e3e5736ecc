"""Running totals that stay parallel when one partition key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    value: str,
    out: str,
    blocks: Sequence[Column],
    result_type: str = "decimal(38,2)",
) -> DataFrame:
    """Add ``out``: the sum of ``value`` (NULL counted as 0) over rows of the same partition whose
    ordering tuple is less than or equal to the row's own, starting from zero.

    A plain window over ``partition_by`` would send all rows of a key to one task. Instead rows are
    cut into ``blocks`` -- columns that coarsen the order, so each block is a contiguous run of the
    ordering (for example the booking day and a range of transaction ids):

    1. within each (partition, block) a window gives the running sum inside the block;
    2. block totals are aggregated (map-side first) and a window over the block totals of each
       partition key gives the sum of all earlier blocks, touching one row per block;
    3. the two are joined on (partition, block); the row side is already partitioned by those
       columns, so only the small block side moves.
    """
    block_names = [f"_blk{i}" for i in range(len(blocks))]
    group = list(partition_by) + block_names
    # One struct column identifies a (partition, block) pair. NULL parts compare equal inside a
    # struct, and partitioning the row window by the same column lets the final join reuse it.
    tagged = df.select("*", *[b.alias(n) for b, n in zip(blocks, block_names)])
    tagged = tagged.withColumn("_group", F.struct(*[F.col(c) for c in group]))
    amount = F.coalesce(F.col(value), F.lit(0)).cast(result_type)

    within = Window.partitionBy("_group").orderBy(*[F.col(c) for c in order_by])
    rows = tagged.withColumn("_within", F.sum(amount).over(within))

    block_totals = tagged.groupBy("_group").agg(F.sum(amount).alias("_block_total"))
    earlier = (
        Window.partitionBy(*[F.col(f"_group.{c}") for c in partition_by])
        .orderBy(*[F.col(f"_group.{n}") for n in block_names])
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = block_totals.select("_group", F.coalesce(F.sum("_block_total").over(earlier), F.lit(0)).alias("_offset"))

    joined = rows.join(offsets, "_group", "left")
    total = (F.col("_offset") + F.col("_within")).cast(result_type)
    return joined.select(*[F.col(c) for c in df.columns], total.alias(out))
