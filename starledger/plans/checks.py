"""Data tests and scalar checks of the ledger's layers, and standalone test queries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions import integer_text_parse, unicode_trim
from starledger.operators.aggregates import ordered_result
from starledger.operators.joins import sized_join
from starledger.operators.quality import (
    DataTest,
    check_accepted_values,
    check_nulls_only_for,
    check_row_count_match,
    count_where,
    row_count_of,
    run_tests,
    scalar_checks,
)
from starledger.plans.ledger import lookup_tables, raw_tables, staged_account, staged_district, staged_trans, star_from_source
from starledger.plans.marts import dim_account, dim_transaction_profile

# Transaction types the staging layer accepts, account frequency labels, money directions.
ACCEPTED_TRANSACTION_TYPES = ("CRED", "DEBI", "CASH")
ACCEPTED_FREQUENCY_NAMES = ("Monthly", "Weekly", "After Transaction")
ACCEPTED_DIRECTIONS = ("CREDIT", "DEBIT")
# District ids allowed to have unknown 1995 statistics in the delivered data.
ALLOWED_UNKNOWN_1995_DISTRICTS = (54,)

# The identifying column of each raw table.
RAW_KEYS = {
    "raw_trans": "trans_id",
    "raw_account": "account_id",
    "raw_district": "A1",
    "raw_client": "client_id",
    "raw_disp": "disp_id",
    "raw_card": "card_id",
    "raw_loan": "loan_id",
    "raw_order": "order_id",
}

# Child column -> parent column references between the raw tables.
RAW_REFERENCES = (
    ("raw_trans", "account_id", "raw_account", "account_id"),
    ("raw_disp", "account_id", "raw_account", "account_id"),
    ("raw_loan", "account_id", "raw_account", "account_id"),
    ("raw_order", "account_id", "raw_account", "account_id"),
    ("raw_account", "district_id", "raw_district", "A1"),
    ("raw_client", "district_id", "raw_district", "A1"),
    ("raw_disp", "client_id", "raw_client", "client_id"),
    ("raw_card", "disp_id", "raw_disp", "disp_id"),
)

# Row counts of the eight raw files as documented for the original ledger delivery.
DOCUMENTED_RAW_COUNTS = {
    "raw_account": 4500,
    "raw_card": 892,
    "raw_client": 5369,
    "raw_disp": 5369,
    "raw_district": 77,
    "raw_loan": 682,
    "raw_order": 6471,
    "raw_trans": 1056320,
}
DOCUMENTED_CALENDAR_DAYS = 2191
DOCUMENTED_PROFILES = 15


# ---------------------------------------------------------------- declared tests per layer

RAW_TESTS = tuple(
    DataTest(table, column, kind)
    for table, column in (("raw_trans", "trans_id"), ("raw_account", "account_id"), ("raw_district", "A1"))
    for kind in ("unique", "not_null")
)


def staging_tests(allowed_districts=ALLOWED_UNKNOWN_1995_DISTRICTS) -> tuple[DataTest, ...]:
    return (
        DataTest("stg_account", "account_id", "unique"),
        DataTest("stg_account", "account_id", "not_null"),
        DataTest("stg_account", "account_open_date", "not_null"),
        DataTest("stg_district", "district_id", "unique"),
        DataTest("stg_district", "district_id", "not_null"),
        DataTest("stg_district", "1995_statistics", "nulls_only_for",
                 values=tuple(allowed_districts), columns=("unemployment_rate_1995", "crimes_1995"), key="district_id"),
        DataTest("stg_trans", "transaction_id", "unique"),
        DataTest("stg_trans", "transaction_id", "not_null"),
        DataTest("stg_trans", "transaction_date", "not_null"),
        DataTest("stg_trans", "amount", "not_null"),
        DataTest("stg_trans", "transaction_type_code", "accepted_values", values=ACCEPTED_TRANSACTION_TYPES),
    )


def warehouse_tests() -> tuple[DataTest, ...]:
    keys = (
        ("dim_date", "date_key"), ("dim_date", "full_date"),
        ("dim_district", "district_key"), ("dim_district", "district_id"),
        ("dim_account", "account_key"), ("dim_account", "account_id"),
        ("dim_transaction_profile", "transaction_profile_key"),
        ("fact_transaction", "transaction_id"),
    )
    tests = [DataTest(t, c, k) for t, c in keys for k in ("unique", "not_null")]
    tests += [
        DataTest("dim_account", "statement_frequency_name", "accepted_values", values=ACCEPTED_FREQUENCY_NAMES),
        DataTest("dim_transaction_profile", "direction", "accepted_values", values=ACCEPTED_DIRECTIONS),
    ]
    fks = (
        ("transaction_date_key", "dim_date", "date_key"),
        ("account_key", "dim_account", "account_key"),
        ("branch_district_key", "dim_district", "district_key"),
        ("transaction_profile_key", "dim_transaction_profile", "transaction_profile_key"),
    )
    tests += [DataTest("fact_transaction", c, "not_null") for c, _, _ in fks]
    tests += [DataTest("fact_transaction", "signed_amount", "not_null")]
    tests += [DataTest("fact_transaction", c, "relationships", parent=p, parent_field=f) for c, p, f in fks]
    tests += [DataTest("fact_transaction", "*", "row_count_match", parent="raw_trans")]
    return tuple(tests)


def raw_layer_tests(spark: SparkSession, raw: dict[str, DataFrame]) -> DataFrame:
    """The six raw tests: the key of raw_trans, raw_account, raw_district is unique and present
    (raw text compared exactly)."""
    return run_tests(spark, "raw", raw, RAW_TESTS)


def staging_layer_tests(spark: SparkSession, staged: dict[str, DataFrame],
                        allowed_districts=ALLOWED_UNKNOWN_1995_DISTRICTS) -> DataFrame:
    """The eleven staging tests over stg_account, stg_district and stg_trans."""
    return run_tests(spark, "staging", staged, staging_tests(allowed_districts))


def warehouse_layer_tests(spark: SparkSession, marts: dict[str, DataFrame], raw_trans: DataFrame,
                          row_counts: dict[str, int] | None = None) -> DataFrame:
    """The 28 star-schema tests, including the fact's row count against the raw transactions."""
    tables = dict(marts)
    tables["raw_trans"] = raw_trans
    return run_tests(spark, "marts", tables, warehouse_tests(), row_counts)


# ---------------------------------------------------------------- standalone test queries

def duplicate_key_values(raw: dict[str, DataFrame], keys: dict[str, str] = RAW_KEYS) -> DataFrame:
    """Every non-NULL raw key text delivered more than once, with its count, per table."""
    parts = []
    for table, column in keys.items():
        parts.append(
            raw[table].where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("key_value"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_records"))
            .where(F.col("n_records") > 1)
            .select(F.lit(table).alias("table_name"), "key_value", "n_records")
        )
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return ordered_result(result, ["table_name", "key_value"])


FACT_NOT_NULL_COLUMNS = ("transaction_date_key", "account_key", "branch_district_key", "transaction_profile_key", "signed_amount")


def fact_null_keys(fact: DataFrame, columns=FACT_NOT_NULL_COLUMNS) -> DataFrame:
    """One row per (fact row, column) where the column is NULL, in a single pass over the fact."""
    missing = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]), lambda x: x.isNotNull())
    return ordered_result(
        fact.select("transaction_id", F.explode(missing).alias("column_name")), ["transaction_id", "column_name"]
    )


def unaccepted_code_values(stg_trans: DataFrame, dim_account: DataFrame, dim_profile: DataFrame) -> DataFrame:
    """Accepted-values tests: staged types, account frequency labels and profile directions
    outside their lists, one row per offending value with its row count."""
    specs = (
        ("stg_trans", "transaction_type_code", stg_trans, ACCEPTED_TRANSACTION_TYPES),
        ("dim_account", "statement_frequency_name", dim_account, ACCEPTED_FREQUENCY_NAMES),
        ("dim_transaction_profile", "direction", dim_profile, ACCEPTED_DIRECTIONS),
    )
    parts = [
        check_accepted_values(df, column, values).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "n_records"
        )
        for table, column, df, values in specs
    ]
    result = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return ordered_result(result, ["table_name", "column_name", "value"])


def orphan_references(raw: dict[str, DataFrame], references=RAW_REFERENCES) -> DataFrame:
    """Raw child ids without a parent row, per reference; ids compared as integers after
    trimming. One row per (reference, distinct child id) with the child rows carrying it."""
    parts = []
    for child, column, parent, field in references:
        ids = raw[child].select(integer_text_parse(column, "bigint").alias("id")).where(F.col("id").isNotNull())
        # Count per id first (map-side), so the anti join meets one row per distinct id.
        per_id = ids.groupBy("id").agg(F.count(F.lit(1)).cast("bigint").alias("n_records"))
        parents = raw[parent].select(integer_text_parse(field, "bigint").alias("id"))
        missing = sized_join(per_id, parents, "id", "left_anti")
        parts.append(
            missing.select(
                F.lit(f"{child}.{column}").alias("child"), F.lit(f"{parent}.{field}").alias("parent"), "id", "n_records"
            )
        )
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return ordered_result(result, ["child", "parent", "id"])


FACT_REFERENCES = (
    ("transaction_date_key", "dim_date", "date_key"),
    ("account_key", "dim_account", "account_key"),
    ("branch_district_key", "dim_district", "district_key"),
    ("transaction_profile_key", "dim_transaction_profile", "transaction_profile_key"),
)


def fact_orphan_keys(marts: dict[str, DataFrame]) -> DataFrame:
    """Fact rows whose non-NULL foreign key has no row in its dimension (catches dimensions
    changed after the fact was built)."""
    # All keys of a row are looked up in one join, so the fact is built once.
    references = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("key_value")) for c, _, _ in FACT_REFERENCES])
    used = marts["fact_transaction"].select("transaction_id", F.explode(references).alias("key")).select("transaction_id", "key.*").where("key_value IS NOT NULL")
    known = [marts[dim].select(F.lit(c).alias("column_name"), F.col(field).cast("string").alias("key_value")) for c, dim, field in FACT_REFERENCES]
    orphans = sized_join(used, reduce(DataFrame.unionByName, known), ["column_name", "key_value"], "left_anti")
    return ordered_result(orphans.select("transaction_id", "column_name", "key_value"), ["transaction_id", "column_name"])


def district_unknown_statistics(stg_district: DataFrame, allowed_districts=ALLOWED_UNKNOWN_1995_DISTRICTS) -> DataFrame:
    """Districts with an unknown 1995 unemployment rate or crime count that are not allowed one."""
    offending = check_nulls_only_for(stg_district, ("unemployment_rate_1995", "crimes_1995"), "district_id", allowed_districts)
    return ordered_result(
        offending.select("district_id", "district_name", "unemployment_rate_1995", "crimes_1995"), ["district_id"]
    )


def fact_row_count_match(raw_trans: DataFrame, fact: DataFrame) -> DataFrame:
    """One row (source_rows, fact_rows) when the fact and the raw transactions differ in size."""
    return check_row_count_match(raw_trans, fact, "source_rows", "fact_rows")


# ---------------------------------------------------------------- scalar checks

def verify_raw_checks(spark: SparkSession, raw: dict[str, DataFrame], expected: dict[str, int] = DOCUMENTED_RAW_COUNTS) -> DataFrame:
    """'<table> loaded': each raw table's row count against the expected count; all reported."""
    return scalar_checks(spark, [(f"{t} loaded", row_count_of(raw[t]), n) for t, n in sorted(expected.items())])


def verify_staging_checks(spark: SparkSession, raw: dict[str, DataFrame], staged: dict[str, DataFrame],
                          expected_unknown_districts: int = 1) -> DataFrame:
    """Six checks: no staged row lost, no NULL booking date, no blank code, and the number of
    districts with unknown 1995 statistics."""
    trans, district = staged["stg_trans"], staged["stg_district"]
    blank = F.lit(False)
    for c in ("transaction_type_code", "operation_code", "k_symbol_code"):
        blank = blank | (unicode_trim(c) == F.lit(""))
    unknown = F.col("unemployment_rate_1995").isNull() | F.col("crimes_1995").isNull()
    return scalar_checks(spark, [
        ("stg_trans rows", row_count_of(trans), row_count_of(raw["raw_trans"])),
        ("stg_account rows", row_count_of(staged["stg_account"]), row_count_of(raw["raw_account"])),
        ("stg_district rows", row_count_of(district), row_count_of(raw["raw_district"])),
        ("null transaction dates", count_where(trans, F.col("transaction_date").isNull()), 0),
        ("blank codes", count_where(trans, blank), 0),
        ("districts with unknown 1995 statistics", count_where(district, unknown), expected_unknown_districts),
    ])


def verify_warehouse_checks(spark: SparkSession, marts: dict[str, DataFrame], staged: dict[str, DataFrame],
                            raw_trans: DataFrame, expected_days: int = DOCUMENTED_CALENDAR_DAYS,
                            expected_profiles: int = DOCUMENTED_PROFILES) -> DataFrame:
    """Seven checks on the star schema's grain, profiles, directions and keys."""
    profiles, fact = marts["dim_transaction_profile"], marts["fact_transaction"]
    unknown_direction = ~F.coalesce(F.col("direction").isin(list(ACCEPTED_DIRECTIONS)), F.lit(False))
    key_null = F.lit(False)
    for c in ("transaction_date_key", "account_key", "branch_district_key", "transaction_profile_key"):
        key_null = key_null | F.col(c).isNull()
    return scalar_checks(spark, [
        ("calendar days", row_count_of(marts["dim_date"]), expected_days),
        ("account grain", row_count_of(marts["dim_account"]), row_count_of(staged["stg_account"])),
        ("district grain", row_count_of(marts["dim_district"]), row_count_of(staged["stg_district"])),
        ("profiles", row_count_of(profiles), expected_profiles),
        ("unknown directions", count_where(profiles, unknown_direction), 0),
        ("fact grain", row_count_of(fact), row_count_of(raw_trans)),
        ("null foreign keys", count_where(fact, key_null), 0),
    ])


# ---------------------------------------------------------------- jobs over a source folder

def _staged(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {"stg_trans": staged_trans(spark, source_dir), "stg_account": staged_account(spark, source_dir), "stg_district": staged_district(spark, source_dir)}


def duplicate_key_values_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated raw key values across the eight raw tables in ``source_dir``."""
    return duplicate_key_values(raw_tables(spark, source_dir))


def fact_null_keys_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing fact keys over the star built from ``source_dir``."""
    return fact_null_keys(star_from_source(spark, source_dir).fact_transaction)


def unaccepted_code_values_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted-values violations in the staged transactions, accounts and profiles of ``source_dir``."""
    lookups, trans = lookup_tables(spark, source_dir), staged_trans(spark, source_dir)
    accounts = dim_account(staged_account(spark, source_dir), lookups["lookup_statement_frequency"])
    codes = (lookups[f"lookup_{name}"] for name in ("transaction_type", "operation", "purpose"))
    return unaccepted_code_values(trans, accounts, dim_transaction_profile(trans, *codes))


def orphan_references_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw ids without a parent over the raw tables in ``source_dir``."""
    return orphan_references(raw_tables(spark, source_dir))


def fact_orphan_keys_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact keys without a dimension row over the star built from ``source_dir``."""
    return fact_orphan_keys(star_from_source(spark, source_dir).tables())


def district_unknown_statistics_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Districts with unexpected unknown 1995 statistics in ``source_dir``."""
    return district_unknown_statistics(staged_district(spark, source_dir))


def fact_row_count_match_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row-count test of the fact built from ``source_dir`` against its raw transactions."""
    star = star_from_source(spark, source_dir)
    return fact_row_count_match(raw_tables(spark, source_dir)["raw_trans"], star.fact_transaction)


def raw_layer_tests_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The six raw-layer tests over the raw tables in ``source_dir``."""
    return raw_layer_tests(spark, raw_tables(spark, source_dir))


def staging_layer_tests_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The eleven staging tests over the staging models built from ``source_dir``."""
    return staging_layer_tests(spark, _staged(spark, source_dir))


def warehouse_layer_tests_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 28 star-schema tests over the star built from ``source_dir``."""
    star = star_from_source(spark, source_dir)
    return warehouse_layer_tests(spark, star.tables(), raw_tables(spark, source_dir)["raw_trans"])


def verify_raw_checks_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw row counts in ``source_dir`` against the documented counts."""
    return verify_raw_checks(spark, raw_tables(spark, source_dir))


def verify_staging_checks_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staging checks over the models built from ``source_dir``."""
    return verify_staging_checks(spark, raw_tables(spark, source_dir), _staged(spark, source_dir))


def verify_warehouse_checks_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Warehouse checks over the star built from ``source_dir``."""
    star = star_from_source(spark, source_dir)
    return verify_warehouse_checks(spark, star.tables(), _staged(spark, source_dir), raw_tables(spark, source_dir)["raw_trans"])
