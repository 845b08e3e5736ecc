"""Streaming loads of the ledger.

Raw transaction files arriving in a landing folder are read as a stream, staged and keyed against
fixed dimensions exactly like the batch fact, and either appended to the fact table or folded into
the yearly net flow. Progress is kept in a checkpoint folder, so a stopped job restarts where it
left off and neither loses nor repeats rows. No watermark is set: late bookings are never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starledger.operators.aggregates import grouped_flow
from starledger.operators.joins import star_join
from starledger.plans.marts import FACT_COLUMNS, Star, fact_transaction
from starledger.plans.staging import stg_trans
from starledger.sources.raw import TABLE_COLUMNS, text_schema


def raw_trans_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw transaction Parquet files of ``landing_dir`` as a stream of text rows."""
    reader = spark.readStream.schema(text_schema(TABLE_COLUMNS["raw_trans"]))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def keyed_fact_stream(raw_stream: DataFrame, star: Star) -> DataFrame:
    """Fact rows for a stream of raw transactions; the dimensions are static and broadcast when
    their recorded size allows (stream-static joins)."""
    fact = fact_transaction(
        stg_trans(raw_stream), star.dim_date, star.bridge, star.dim_transaction_profile,
        calendar_rows=star.calendar_days, bridge_rows=star.bridge_rows, profile_rows=star.profile_rows,
    )
    return fact.select(*FACT_COLUMNS)


def start_fact_append(
    raw_stream: DataFrame, star: Star, fact_path: str, checkpoint_path: str, available_now: bool = True
) -> StreamingQuery:
    """Append each micro-batch's fact rows to the Parquet fact table. The file sink commits a batch
    together with its progress, so a restart from ``checkpoint_path`` is exactly-once."""
    writer = (
        keyed_fact_stream(raw_stream, star)
        .writeStream.format("parquet")
        .option("path", fact_path)
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def yearly_flow_stream(raw_stream: DataFrame, star: Star) -> DataFrame:
    """Running yearly transaction count and net flow over a stream of raw transactions; rows dated
    outside the calendar are not counted. State holds one row per year."""
    dated = star_join(keyed_fact_stream(raw_stream, star), star.dim_date, "transaction_date_key", "date_key", ["year"], star.calendar_days)
    return grouped_flow(dated, ["year"])


def start_yearly_flow(
    raw_stream: DataFrame, star: Star, table_path: str, checkpoint_path: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the yearly table current: after every micro-batch the complete yearly result replaces
    the published table (an idempotent overwrite, so a replayed batch changes nothing)."""

    def publish(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table_path)

    writer = (
        yearly_flow_stream(raw_stream, star)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(publish)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
