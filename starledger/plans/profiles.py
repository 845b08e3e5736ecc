"""Profiles of the delivered ledger files: missing values, parse failures, code combinations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions import code_normalize, compact_int_valid_sql, decimal_parse_sql, integer_parse_sql
from starledger.operators.aggregates import ordered_result
from starledger.operators.profiling import code_frequency_profile, missing_value_profile, parse_failure_profile
from starledger.plans.ledger import lookup_tables, raw_tables, staged_trans
from starledger.plans.marts import PROFILE_CODES
from starledger.plans.staging import DISTRICT_COLUMNS, decimal_parts
from starledger.sources.raw import read_table


def _int_parser(dtype: str):
    return lambda c: integer_parse_sql(c, dtype)


def _decimal_parser(precision: int, scale: int):
    return lambda c: decimal_parse_sql(c, precision, scale)


def _date_parser(c: str) -> str:
    return f"CASE WHEN {compact_int_valid_sql('(' + integer_parse_sql(c, 'bigint') + ')')} THEN true END"


def typed_raw_columns() -> list[tuple[str, list[tuple[str, str, object]]]]:
    """The raw columns the staging models type, with their target type and parse rule."""
    district = []
    for raw, _name, dtype in DISTRICT_COLUMNS:
        if dtype == "int":
            district.append((raw, "int", _int_parser("int")))
        elif dtype.startswith("decimal"):
            district.append((raw, dtype, _decimal_parser(*decimal_parts(dtype))))
    return [
        ("raw_trans", [
            ("trans_id", "bigint", _int_parser("bigint")),
            ("account_id", "int", _int_parser("int")),
            ("date", "YYMMDD date", _date_parser),
            ("amount", "decimal(12,2)", _decimal_parser(12, 2)),
            ("balance", "decimal(12,2)", _decimal_parser(12, 2)),
        ]),
        ("raw_account", [
            ("account_id", "int", _int_parser("int")),
            ("district_id", "int", _int_parser("int")),
            ("date", "YYMMDD date", _date_parser),
        ]),
        ("raw_district", district),
    ]


def parse_failures(raw: dict[str, DataFrame]) -> DataFrame:
    """Per typed raw column: values the staging rules cannot parse, before a strict cast fails."""
    specs = [(table, raw[table], cols) for table, cols in typed_raw_columns()]
    return parse_failure_profile(specs)


def raw_code_combinations(raw_trans: DataFrame) -> DataFrame:
    """Each raw (type, operation, purpose) triple, NULL kept as its own value, with its cleaned
    form and row count; shows how cleaning merges combinations."""
    counted = raw_trans.groupBy(
        F.col("type").alias("raw_type"), F.col("operation").alias("raw_operation"), F.col("k_symbol").alias("raw_k_symbol")
    ).agg(F.count(F.lit(1)).cast("bigint").alias("n_records"))
    result = counted.select(
        "raw_type", "raw_operation", "raw_k_symbol",
        code_normalize("raw_type").alias("clean_type"),
        code_normalize("raw_operation").alias("clean_operation"),
        code_normalize("raw_k_symbol").alias("clean_k_symbol"),
        "n_records",
    )
    return ordered_result(result, ["raw_type", "raw_operation", "raw_k_symbol"])


def code_frequencies(stg_trans: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    """Rows per cleaned code combination, flagging codes the lookups do not document."""
    profile = code_frequency_profile(
        stg_trans,
        PROFILE_CODES,
        [lookups["lookup_transaction_type"], lookups["lookup_operation"], lookups["lookup_purpose"]],
        ["type_known", "operation_known", "k_symbol_known"],
    )
    return ordered_result(profile, list(PROFILE_CODES))


def missing_value_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing values in every column of the eight raw tables in ``source_dir``."""
    return ordered_result(missing_value_profile(raw_tables(spark, source_dir)), ["table_name", "column_name"])


def parse_failure_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse failures of the typed raw columns in ``source_dir``."""
    return ordered_result(parse_failures(raw_tables(spark, source_dir)), ["table_name", "column_name"])


def raw_code_combinations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw code triples and their cleaned forms in ``source_dir``."""
    return raw_code_combinations(read_table(spark, source_dir, "raw_trans"))


def code_frequency_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned code combinations with documentation flags in ``source_dir``."""
    return code_frequencies(staged_trans(spark, source_dir), lookup_tables(spark, source_dir))
