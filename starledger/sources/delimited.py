"""Delimited text files: untouched-text ingest and the matching writer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


_MALFORMED = "_malformed_line"


def _text_reader(spark: SparkSession, sep: str, quote: str, line_breaks: bool):
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("sep", sep)
        .option("quote", quote)
        .option("escape", quote)
        .option("multiLine", line_breaks)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )


def csv_text_ingest(spark: SparkSession, path: str, sep: str = ";", quote: str = '"', line_breaks: bool = False) -> DataFrame:
    """Read a delimited file with a header line into a table of text columns.

    Column names come from the header, in file order; no type is inferred and no value is trimmed.
    Doubled quotes inside a quoted value become one quote; an empty field and ``""`` both load as
    NULL while a quoted space stays a space. A missing path fails at once. A line with too many or
    too few fields fails the job whenever rows are read, whatever columns a later step selects:
    every row passes a check that refers to all fields and to the parser's malformed-line column,
    which keeps the parser from skipping fields.

    ``line_breaks`` allows quoted values that contain line breaks. Each file is then read by one
    task, so leave it off for large files without such values.
    """
    header = _text_reader(spark, sep, quote, line_breaks).csv(path).columns
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in header] + [T.StructField(_MALFORMED, T.StringType(), True)])
    rows = (
        _text_reader(spark, sep, quote, line_breaks)
        .schema(schema)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", _MALFORMED)
        .csv(path)
    )
    fields = F.length(F.concat_ws("", *[F.col(f"`{c}`") for c in header])) >= 0
    malformed = F.raise_error(F.concat(F.lit(f"malformed line in {path}: "), F.col(_MALFORMED)))
    return rows.where(F.when(F.col(_MALFORMED).isNotNull(), malformed).otherwise(fields)).drop(_MALFORMED)


def write_delimited_text(
    df: DataFrame, path: str, sep: str = ";", quote: str = '"', rows_per_file: int = 1_000_000, compression: str = "none",
    gzip_level: str = "DEFAULT_COMPRESSION",
) -> None:
    """Write every column as quoted text with a header; inner quotes are doubled and NULL is an
    empty field, so :func:`csv_text_ingest` reads back the same values (empty text comes back
    NULL). Overwrites ``path``.

    No file gets more than ``rows_per_file`` rows, because a compressed file, or one with line breaks in
    its values, is read by one task. The ``gzip_level`` ``BEST_SPEED`` suits files that are read once: they take less time and more room."""
    text = df.select([F.col(c).cast("string").alias(c) for c in df.columns])
    (
        text.write.mode("overwrite")
        .option("maxRecordsPerFile", rows_per_file)
        .option("compression", compression)
        .option("zlib.compress.level", gzip_level)
        .option("header", True)
        .option("sep", sep)
        .option("quote", quote)
        .option("escape", quote)
        .option("quoteAll", True)
        .option("nullValue", None)
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
