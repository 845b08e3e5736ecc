"""Reading the corpus tables and the small helpers that several operators share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.session import new_work_folder


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def id_and_text(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` alone; a null text counts as empty."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared folder and read again, so that a lost executor costs no recomputation."""
    folder = new_work_folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def scratch(df: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """``df`` written as :func:`written` does, for the steps of one block, which must write what they make of it.

    The new folder is removed at the end, so that large tables needed only once don't fill the disk.
    """
    spark, folder = df.sparkSession, new_work_folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(folder)
    yield spark.read.schema(df.schema).parquet(folder)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def small_blocks(batches: Iterator[pa.RecordBatch], text: str, most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in blocks of about ``most_bytes`` of text, at least one row each."""
    for batch in batches:
        held = batch.column(text).nbytes
        rows = max(1, int(batch.num_rows * most_bytes / max(held, 1)))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
