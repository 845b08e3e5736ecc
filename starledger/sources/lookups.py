"""Code-to-label lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Lookup table name -> its text columns.
LOOKUP_TABLES = {
    "lookup_transaction_type": ("code", "name", "direction"),
    "lookup_operation": ("code", "name"),
    "lookup_purpose": ("code", "name"),
    "lookup_statement_frequency": ("code", "name"),
}


def lookup_load(spark: SparkSession, source: str | list[tuple], columns: tuple[str, ...], sep: str = ",") -> DataFrame:
    """A lookup as text: from a delimited file with a header, or from literal rows.

    Every column is a string; nothing is inferred, so codes like ``N/A`` stay text.
    """
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    if isinstance(source, str):
        return spark.read.schema(schema).option("header", True).option("sep", sep).option("mode", "FAILFAST").csv(source)
    return spark.createDataFrame(source, schema)


def lookup_union(lookups: dict[str, DataFrame], prefix: str = "lookup_") -> DataFrame:
    """All lookups in one frame: ``lookup`` (name without the prefix), code, name, direction
    (NULL for lookups that have none). Values are copied unchanged."""
    frames = []
    for table, df in lookups.items():
        short = table[len(prefix):] if table.startswith(prefix) else table
        direction = F.col("direction").cast("string") if "direction" in df.columns else F.lit(None).cast("string")
        frames.append(
            df.select(
                F.lit(short).alias("lookup"),
                F.col("code").cast("string").alias("code"),
                F.col("name").cast("string").alias("name"),
                direction.alias("direction"),
            )
        )
    result = frames[0]
    for f in frames[1:]:
        result = result.unionByName(f)
    return result
