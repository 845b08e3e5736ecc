"""A content-addressed archive of web captures in two tables.

``payloads`` holds each distinct payload once, under its SHA-256 digest. ``headers`` holds the exact
WARC/1.1 header block of every record. The capture with the largest id among those with an equal
payload is the response; the others are revisits that refer to it. Joining the two tables by digest
gives the original records back, byte for byte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm.tables import read_table
from starledger.session import new_work_folder

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
LINE = "\r\n"


def base32_sha1(payload: str) -> Column:
    """The SHA-1 digest of a binary column in upper-case base 32, from four groups of 40 bits."""
    groups = [f"lpad(conv(substr(sha1({payload}), {1 + 10 * i}, 10), 16, 32), 8, '0')" for i in range(4)]
    return F.expr(f"translate(concat({', '.join(groups)}), '0123456789ABCDEFGHIJKLMNOPQRSTUV', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567')")


def write_archive(pages: DataFrame, folder: str, least_bytes: int = 0, captured: str = "1970-01-01T00:00:00Z") -> None:
    """Writes the captures ``page_id, url, html`` to ``folder`` as the tables ``payloads`` and ``headers``.

    A null html is an empty payload; a null url becomes an empty target. Payloads under ``least_bytes``
    are never revisits. Repeated rows each get a record; rows with the largest id of their payload are
    all responses. A capture without an id ranks below all others. No pages give two empty tables.
    """
    spark = pages.sparkSession
    captures = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    captures = captures.withColumn("digest", F.sha2("payload", 256))
    once = captures.groupBy("digest").agg(F.first("payload").alias("payload"), F.max("page_id").alias("response_id"))
    once.withColumn("payload_digest", base32_sha1("payload")).write.parquet(f"{folder}/payloads")
    stored = spark.read.parquet(f"{folder}/payloads").select("digest", "response_id", "payload_digest")
    records = captures.select("page_id", "url", "digest", F.octet_length("payload").cast("long").alias("payload_bytes")).join(stored, "digest")
    revisit = (F.col("payload_bytes") >= least_bytes) & ~F.col("page_id").eqNullSafe(F.col("response_id"))
    record_id = lambda page: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("none")), F.lit(">"))
    header = F.concat_ws(
        LINE,
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), record_id(F.col("page_id"))),
        F.lit(f"WARC-Date: {captured}"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("payload_digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), record_id(F.col("response_id")))),
        F.when(revisit, F.lit(f"WARC-Profile: {REVISIT_PROFILE}")),
        F.lit("Content-Type: text/html; charset=utf-8"),
        F.concat(F.lit("Content-Length: "), F.when(revisit, 0).otherwise(F.col("payload_bytes")).cast("string")),
        F.lit(LINE),
    )
    records.select("page_id", "digest", F.encode(header, "UTF-8").alias("header")).write.parquet(f"{folder}/headers")


def read_headers(spark: SparkSession, folder: str) -> DataFrame:
    """The named fields of every record's header block, with the digest that its payload is stored under."""
    text = F.decode("header", "UTF-8")
    field = lambda name, value: F.nullif(F.regexp_extract(text, rf"(?m)^{name}: {value}$", 1), F.lit(""))
    return spark.read.parquet(f"{folder}/headers").select(
        field("WARC-Record-ID", r"<urn:page:(-?\d+)>").cast("long").alias("page_id"),
        field("WARC-Type", r"(\w+)").alias("record_type"),
        field("WARC-Payload-Digest", r"sha1:(\w+)").alias("payload_digest"),
        field("WARC-Refers-To", r"<urn:page:(-?\d+)>").cast("long").alias("refers_to"),
        "digest",
        "header",
    )


def read_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored payload; a payload that no longer matches its digest fails the job."""
    intact = F.sha2("payload", 256) == F.col("digest")
    damaged = F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest")))
    return spark.read.parquet(f"{folder}/payloads").select("digest", F.when(intact, F.col("payload")).otherwise(damaged).alias("payload"))


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """The original captures: header fields, the full ``payload``, and ``record``, the bytes of a WARC file's record."""
    body = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.lit(b""))
    end = F.lit((LINE * 2).encode())
    return read_headers(spark, folder).join(read_payloads(spark, folder), "digest").withColumn("record", F.concat("header", body, end))


def archive_pages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archives every page, reads the archive back and lists its records.

    Size and digest come from the payload as stored, measured once for each distinct payload.
    """
    folder = new_work_folder(spark, "archive")
    write_archive(read_table(spark, source_dir, "pages"), folder)
    measured = read_payloads(spark, folder).select("digest", F.octet_length("payload").cast("long").alias("payload_bytes"), base32_sha1("payload").alias("payload_digest"))
    return read_headers(spark, folder).drop("payload_digest").join(measured, "digest").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
