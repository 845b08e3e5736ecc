"""The star schema: calendar, account, district and transaction-profile dimensions, and the
transaction fact with exact signed amounts."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions import calendar_columns, per_capita_rate, signed_measure, surrogate_key
from starledger.operators.aggregates import distinct_combinations
from starledger.operators.joins import DEFAULT_SIZING, JoinSizing, lookup_enrich, sized_join
from starledger.session import checkpoint_root
from starledger.sources.calendar import date_spine, day_count

# The calendar of the ledger: 1993-01-01 up to, not including, 1999-01-01 (2,191 days).
CALENDAR_START = dt.date(1993, 1, 1)
CALENDAR_END = dt.date(1999, 1, 1)

PROFILE_CODES = ("transaction_type_code", "operation_code", "k_symbol_code")

FACT_COLUMNS = (
    "transaction_id",
    "transaction_date_key",
    "account_key",
    "branch_district_key",
    "transaction_profile_key",
    "partner_bank_code",
    "partner_account",
    "amount",
    "signed_amount",
    "balance_after",
)


def dim_date(spark: SparkSession, start: dt.date | str = CALENDAR_START, end: dt.date | str = CALENDAR_END) -> DataFrame:
    """One row per day in ``[start, end)`` with a ``YYYYMMDD`` integer key and calendar labels."""
    days = date_spine(spark, start, end, "full_date")
    return days.select(*[expr.alias(name) for name, expr in calendar_columns("full_date").items()])


def dim_account(stg_account: DataFrame, frequency_lookup: DataFrame, sizing: JoinSizing = DEFAULT_SIZING) -> DataFrame:
    """One row per staged account: MD5 key of the id, opening date and year, and the frequency
    label ('Unknown' without a match, NULL codes included). Holds no district on purpose."""
    keyed = stg_account.select(
        surrogate_key("account_id").alias("account_key"),
        "account_id",
        "account_open_date",
        F.year("account_open_date").cast("bigint").alias("account_open_year"),
        "statement_frequency_code",
    )
    labelled = lookup_enrich(
        keyed,
        frequency_lookup,
        "statement_frequency_code",
        {"statement_frequency_name": ("name", "Unknown")},
        sizing=sizing,
    )
    return labelled.select(
        "account_key",
        "account_id",
        "account_open_date",
        "account_open_year",
        "statement_frequency_code",
        "statement_frequency_name",
    )


def dim_district(stg_district: DataFrame) -> DataFrame:
    """Staged districts with an MD5 key and crimes per 1,000 inhabitants in 1996 (double, one
    decimal, NULL for a zero or NULL population)."""
    return stg_district.select(
        surrogate_key("district_id").alias("district_key"),
        *stg_district.columns,
        per_capita_rate("crimes_1996", "population", 1000, 1).alias("crimes_per_1000_1996"),
    )


def dim_transaction_profile(
    stg_trans: DataFrame,
    type_lookup: DataFrame,
    operation_lookup: DataFrame,
    purpose_lookup: DataFrame,
    sizing: JoinSizing = DEFAULT_SIZING,
) -> DataFrame:
    """Junk dimension: one row per observed combination of the three cleaned codes, with labels
    and the money direction, which comes from the transaction type alone.

    The combinations are deduplicated before the label joins, so the lookups meet a few hundred
    rows rather than every transaction.
    """
    combos = distinct_combinations(stg_trans, PROFILE_CODES)
    labelled = lookup_enrich(
        combos, type_lookup, "transaction_type_code",
        {"transaction_type_name": ("name", "Unknown"), "direction": ("direction", "UNKNOWN")}, sizing=sizing,
    )
    labelled = lookup_enrich(labelled, operation_lookup, "operation_code", {"operation_name": ("name", "Unknown")}, sizing=sizing)
    labelled = lookup_enrich(labelled, purpose_lookup, "k_symbol_code", {"k_symbol_name": ("name", "Unknown")}, sizing=sizing)
    return labelled.select(
        surrogate_key(*PROFILE_CODES).alias("transaction_profile_key"),
        "transaction_type_code",
        "transaction_type_name",
        "operation_code",
        "operation_name",
        "k_symbol_code",
        "k_symbol_name",
        "direction",
    )


def account_bridge(stg_account: DataFrame, dim_account: DataFrame, dim_district: DataFrame) -> DataFrame:
    """Per account id: its account key and its branch district's key, resolved on the small side.

    Equivalent to joining the fact to the account dimension and, separately, through the staged
    account to the district dimension: a full outer join of the two lookups keeps ids known to only
    one of them, and repeated ids multiply exactly as the separate joins would.
    """
    keys = dim_account.select("account_id", "account_key")
    branches = stg_account.select("account_id", F.col("branch_district_id").alias("district_id")).join(
        dim_district.select("district_id", F.col("district_key").alias("branch_district_key")), "district_id", "left"
    ).select("account_id", "branch_district_key")
    return keys.join(branches, "account_id", "full_outer").select("account_id", "account_key", "branch_district_key")


def fact_transaction(
    stg_trans: DataFrame,
    dim_date: DataFrame,
    bridge: DataFrame,
    dim_profile: DataFrame,
    calendar_rows: int | None = None,
    bridge_rows: int | None = None,
    profile_rows: int | None = None,
    sizing: JoinSizing = DEFAULT_SIZING,
) -> DataFrame:
    """One row per staged transaction with four foreign keys and the signed amount.

    Every join is a left join, so a transaction is never dropped: a date outside the calendar or an
    account without a row gets a NULL key. The calendar and the profiles are broadcast when their
    counted size allows; the account bridge, which grows with the data, is broadcast only while it
    is small and otherwise joined by a shuffle with hot accounts split off.
    """
    dates = dim_date.select(F.col("full_date").alias("transaction_date"), F.col("date_key").alias("transaction_date_key"))
    fact = sized_join(stg_trans, dates, "transaction_date", "left", calendar_rows, sizing)
    fact = sized_join(fact, bridge, "account_id", "left", bridge_rows, sizing)
    profiles = dim_profile.select(*PROFILE_CODES, "transaction_profile_key", "direction")
    fact = sized_join(fact, profiles, list(PROFILE_CODES), "left", profile_rows, sizing)
    return fact.select(
        "transaction_id",
        "transaction_date_key",
        "account_key",
        "branch_district_key",
        "transaction_profile_key",
        "partner_bank_code",
        "partner_account",
        "amount",
        signed_measure("amount", "direction").alias("signed_amount"),
        "balance_after",
    )


def signed_transactions(stg_trans: DataFrame, type_lookup: DataFrame, sizing: JoinSizing = DEFAULT_SIZING) -> DataFrame:
    """Staged transactions with ``direction``, which comes from the type alone, and ``signed_amount``
    exactly as the fact has them; one row per staged row, read once."""
    typed = lookup_enrich(stg_trans, type_lookup, "transaction_type_code", {"direction": ("direction", "UNKNOWN")}, sizing=sizing)
    return typed.withColumn("signed_amount", signed_measure("amount", "direction"))


def repeated_ids(stg_account: DataFrame, stg_district: DataFrame) -> bool:
    """Whether an account or district id occurs twice, so that looking it up would repeat bookings."""
    ids = stg_account.select(F.lit("account").alias("kind"), F.col("account_id").alias("id")).unionByName(
        stg_district.select(F.lit("district").alias("kind"), F.col("district_id").alias("id")))
    return not ids.where("id IS NOT NULL").groupBy("kind", "id").count().where("count > 1").isEmpty()


@dataclass
class Star:
    """The staged inputs and the star schema over them. What a report doesn't ask for isn't built.

    ``stored_fact`` and ``stored_profiles`` are set if the marts have been written before; else both are
    built from the staged inputs and ``lookups``.
    """

    stg_trans: DataFrame
    stg_account: DataFrame
    stg_district: DataFrame
    dim_date: DataFrame
    dim_account: DataFrame
    dim_district: DataFrame
    lookups: dict[str, DataFrame] | None = None
    stored_profiles: DataFrame | None = None
    stored_fact: DataFrame | None = None
    calendar_days: int | None = None
    sizing: JoinSizing = DEFAULT_SIZING

    @cached_property
    def dim_transaction_profile(self) -> DataFrame:
        if self.stored_profiles is not None:
            return self.stored_profiles
        checkpoint_root(self.stg_trans.sparkSession)
        names = ("lookup_transaction_type", "lookup_operation", "lookup_purpose")
        return dim_transaction_profile(self.stg_trans, *[self.lookups[n] for n in names], self.sizing).checkpoint()

    @cached_property
    def profile_rows(self) -> int:
        return self.dim_transaction_profile.count()

    @cached_property
    def bridge(self) -> DataFrame:
        """Per account id, the keys of its account and branch district; written once, since its size decides how it is joined."""
        checkpoint_root(self.stg_trans.sparkSession)
        return account_bridge(self.stg_account, self.dim_account, self.dim_district).checkpoint()

    @cached_property
    def bridge_rows(self) -> int:
        return self.bridge.count()

    @cached_property
    def fact_transaction(self) -> DataFrame:
        if self.stored_fact is not None:
            return self.stored_fact
        return sized_join(self._dated_flows(), self.bridge, "account_id", "left", self.bridge_rows, self.sizing).select(*FACT_COLUMNS)

    @cached_property
    def flows(self) -> DataFrame:
        """The fact without account and district keys, for reports that need neither. It spares the join
        with the accounts, unless repeated ids make that join repeat bookings."""
        if self.stored_fact is not None or repeated_ids(self.stg_account, self.stg_district):
            return self.fact_transaction.drop("account_key", "branch_district_key")
        return self._dated_flows().drop("account_id")

    def _dated_flows(self) -> DataFrame:
        """Bookings with the keys that follow from their own columns. The profile dimension holds every
        combination of codes that occurs, so its key needs no join."""
        dates = self.dim_date.select(F.col("full_date").alias("transaction_date"), F.col("date_key").alias("transaction_date_key"))
        dated = sized_join(self.signed_transactions(), dates, "transaction_date", "left", self.calendar_days, self.sizing)
        keyed = dated.withColumn("transaction_profile_key", surrogate_key(*PROFILE_CODES))
        return keyed.select("account_id", *[c for c in FACT_COLUMNS if c not in ("account_key", "branch_district_key")])

    def signed_transactions(self) -> DataFrame:
        if self.lookups is not None:
            return signed_transactions(self.stg_trans, self.lookups["lookup_transaction_type"], self.sizing)
        types = self.dim_transaction_profile.select(F.col("transaction_type_code").alias("code"), "direction").distinct()
        return signed_transactions(self.stg_trans, types, self.sizing)

    def tables(self) -> dict[str, DataFrame]:
        return {
            "dim_date": self.dim_date,
            "dim_account": self.dim_account,
            "dim_district": self.dim_district,
            "dim_transaction_profile": self.dim_transaction_profile,
            "fact_transaction": self.fact_transaction,
        }


def build_star(
    spark: SparkSession,
    stg_trans_df: DataFrame,
    stg_account_df: DataFrame,
    stg_district_df: DataFrame,
    lookups: dict[str, DataFrame],
    calendar_start: dt.date | str = CALENDAR_START,
    calendar_end: dt.date | str = CALENDAR_END,
    sizing: JoinSizing = DEFAULT_SIZING,
) -> Star:
    """Lazily compose the dimensions and the fact from staged frames and the four lookups."""
    return Star(
        stg_trans_df, stg_account_df, stg_district_df,
        dim_date(spark, calendar_start, calendar_end),
        dim_account(stg_account_df, lookups["lookup_statement_frequency"], sizing),
        dim_district(stg_district_df),
        lookups=lookups,
        calendar_days=day_count(calendar_start, calendar_end),
        sizing=sizing,
    )
