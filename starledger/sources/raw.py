"""Reading the delivered tables of the bank ledger from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starledger.stats import planned_size_bytes

# The eight raw ledger files, and the four code lookups, by table name.
RAW_TABLE_NAMES = (
    "raw_trans",
    "raw_account",
    "raw_district",
    "raw_client",
    "raw_disp",
    "raw_card",
    "raw_loan",
    "raw_order",
)
LOOKUP_NAMES = (
    "lookup_transaction_type",
    "lookup_operation",
    "lookup_purpose",
    "lookup_statement_frequency",
)


def spread_partitions(spark: SparkSession, df: DataFrame, min_bytes: int = 1 << 20, bytes_per_core: int = 4 << 20) -> DataFrame:
    """Spread a small input over all cores so the parsing that follows runs in parallel.

    A file written as a single row group is read by one task however many cores there are. An input
    between ``min_bytes`` and ``bytes_per_core`` per core of the session is cheap to redistribute
    and gains from it; larger inputs already split into many tasks and are returned unchanged, as
    are tiny ones. The size comes from Spark's plan statistics, so deciding runs no job.
    """
    parallelism = spark.sparkContext.defaultParallelism
    size = planned_size_bytes(df)
    if size is None or size < min_bytes or size > parallelism * bytes_per_core:
        return df
    # Hash partitioning on the identifying first column needs no local sort, unlike round robin.
    return df.repartition(parallelism, df.columns[0])


# Column names of the delivered tables; every column is text.
TABLE_COLUMNS = {
    "raw_trans": ("trans_id", "account_id", "date", "type", "operation", "amount", "balance", "k_symbol", "bank", "account"),
    "raw_account": ("account_id", "district_id", "frequency", "date"),
    "raw_district": tuple(f"A{i}" for i in range(1, 17)),
    "raw_client": ("client_id", "birth_number", "district_id"),
    "raw_disp": ("disp_id", "client_id", "account_id", "type"),
    "raw_card": ("card_id", "disp_id", "type", "issued"),
    "raw_loan": ("loan_id", "account_id", "date", "amount", "duration", "payments", "status"),
    "raw_order": ("order_id", "account_id", "bank_to", "account_to", "amount", "k_symbol"),
    "lookup_transaction_type": ("code", "name", "direction"),
    "lookup_operation": ("code", "name"),
    "lookup_purpose": ("code", "name"),
    "lookup_statement_frequency": ("code", "name"),
}


def text_schema(columns: tuple[str, ...]) -> str:
    return ", ".join(f"`{c}` STRING" for c in columns)


def read_table(spark: SparkSession, folder: str, name: str, balance: bool = True) -> DataFrame:
    """One table stored as ``<folder>/<name>.parquet``; under-split inputs are spread over the
    session's cores (see :func:`spread_partitions`). Known tables are read as text; one that lacks
    an expected column fails at once instead of reading as NULL."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    df = spark.read.parquet(path)
    if name in TABLE_COLUMNS:
        missing = [c for c in TABLE_COLUMNS[name] if c not in df.columns]
        if missing:
            raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
        df = spark.read.schema(text_schema(TABLE_COLUMNS[name])).parquet(path)
    return spread_partitions(spark, df) if balance else df


def read_named_tables(spark: SparkSession, folder: str, names: tuple[str, ...] | list[str], balance: bool = True) -> dict[str, DataFrame]:
    return {name: read_table(spark, folder, name, balance) for name in names}
