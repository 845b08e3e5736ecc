"""Each staging model and star-schema table as a job over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starledger.plans.ledger import lookup_tables, staged_account, staged_district, staged_trans, star_from_source
from starledger.plans.marts import FACT_COLUMNS, dim_account, dim_district, dim_transaction_profile


def stg_trans_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed, cleaned transactions from ``source_dir``."""
    return staged_trans(spark, source_dir)


def stg_account_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed accounts from ``source_dir``."""
    return staged_account(spark, source_dir)


def stg_district_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed districts from ``source_dir``."""
    return staged_district(spark, source_dir)


def dim_account_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The account dimension built from ``source_dir``."""
    return dim_account(staged_account(spark, source_dir), lookup_tables(spark, source_dir)["lookup_statement_frequency"])


def dim_district_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The district dimension built from ``source_dir``."""
    return dim_district(staged_district(spark, source_dir))


def dim_transaction_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The transaction-profile junk dimension built from ``source_dir``."""
    lookups = lookup_tables(spark, source_dir)
    codes = (lookups[f"lookup_{name}"] for name in ("transaction_type", "operation", "purpose"))
    return dim_transaction_profile(staged_trans(spark, source_dir), *codes)


def fact_transaction_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The transaction fact built from ``source_dir``."""
    return star_from_source(spark, source_dir).fact_transaction.select(*FACT_COLUMNS)
