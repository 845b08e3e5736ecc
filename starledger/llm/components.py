"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.llm.tables import written


def components(links: DataFrame) -> DataFrame:
    """``id, component``: the smallest id that can be reached from each id in ``links`` (``a, b``).

    Each pass hangs every node's neighbours on the least of them, which halves long chains, and ends
    when only stars are left. A node with many links is summed up before it is shuffled.
    """
    edges = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct(), "links")
    while True:
        both = edges.union(edges.select("b", "a")).toDF("a", "b")
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        hung = both.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.toDF("a", "b"))
        following = written(hung.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct(), "links")
        # Only stars are left once no node has two parents and no parent has a parent.
        parents = following.groupBy("a").agg(F.count("*").alias("n"))
        if parents.filter("n > 1").isEmpty() and following.join(parents.select(F.col("a").alias("b")), "b", "left_semi").isEmpty():
            return following.toDF("id", "component")
        edges = following
