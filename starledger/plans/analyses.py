"""Analyses over the transaction fact: flows by year, month, day, region, district, profile, cohort
and more. Dimensions are joined with size-checked joins, and every aggregate runs partially before
its shuffle, so only one row per group and input partition crosses the network."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.operators.aggregates import MONEY_TOTAL, grouped_flow, money_sum, money_sum_where, ordered_result
from starledger.operators.joins import star_join
from starledger.plans.ledger import star_from_source
from starledger.plans.marts import Star


def _credit() -> Column:
    return F.col("signed_amount") > 0


def _debit() -> Column:
    return F.col("signed_amount") < 0


def calendar_facts(star: Star, columns: list[str], accounts: bool = False) -> DataFrame:
    """Fact rows with a calendar match, carrying the requested calendar columns, and the account and
    district keys if asked for; rows dated outside the calendar (NULL date key) drop out."""
    facts = star.fact_transaction if accounts else star.flows
    return star_join(facts, star.dim_date, "transaction_date_key", "date_key", columns, star.calendar_days)


def _with_district(facts: DataFrame, star: Star, columns: list[str]) -> DataFrame:
    return star_join(facts, star.dim_district, "branch_district_key", "district_key", columns)


def _with_account(facts: DataFrame, star: Star, columns: list[str]) -> DataFrame:
    # The account bridge has at least one row per account key, so its count bounds the dimension.
    return star_join(facts, star.dim_account, "account_key", "account_key", columns, star.bridge_rows)


def net_flow_by_year(star: Star) -> DataFrame:
    """Net money flow and transaction count per calendar year, years ascending. A NULL signed
    amount is counted but not summed; years without transactions do not appear."""
    return ordered_result(grouped_flow(calendar_facts(star, ["year"]), ["year"]), ["year"])


def net_flow_by_month(star: Star) -> DataFrame:
    """Net flow and count per calendar month; the months of a year add up to its yearly row."""
    flows = grouped_flow(calendar_facts(star, ["year", "month", "month_name"]), ["year", "month", "month_name"])
    return ordered_result(flows.select("year", "month", "month_name", "transactions", "net_flow"), ["year", "month"])


def daily_net_flow(star: Star) -> DataFrame:
    """Net flow and count per calendar day that has bookings."""
    return ordered_result(grouped_flow(calendar_facts(star, ["full_date"]), ["full_date"]), ["full_date"])


def weekend_flow_by_year(star: Star) -> DataFrame:
    """Net flow and count per year, split into weekend (Saturday, Sunday) and weekday bookings."""
    flows = grouped_flow(calendar_facts(star, ["year", "is_weekend"]), ["year", "is_weekend"])
    return ordered_result(flows, ["year", "is_weekend"])


def net_flow_by_region_year(star: Star) -> DataFrame:
    """Net flow per region of the account's branch district and year; rows without a calendar
    date or without a branch district drop out."""
    facts = _with_district(calendar_facts(star, ["year"], accounts=True), star, ["region"])
    flows = grouped_flow(facts, ["region", "year"])
    return ordered_result(flows.select("region", "year", "transactions", "net_flow"), ["region", "year"])


def net_flow_by_district(star: Star) -> DataFrame:
    """Money in, money out and net flow per branch district over the whole history."""
    facts = _with_district(star.fact_transaction, star, ["district_id", "district_name"])
    flows = facts.groupBy("district_id", "district_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("transactions"),
        money_sum("signed_amount").alias("net_flow"),
        money_sum(F.when(_credit(), F.col("amount"))).alias("credit_total"),
        money_sum(F.when(_debit(), F.col("amount"))).alias("debit_total"),
    )
    return ordered_result(flows, ["district_id"])


def flow_by_transaction_profile(star: Star) -> DataFrame:
    """Count, gross amount and net flow per combination of type, operation and purpose."""
    attrs = [
        "transaction_type_code", "transaction_type_name", "operation_code", "operation_name",
        "k_symbol_code", "k_symbol_name", "direction",
    ]
    # Aggregate the fact by its profile key first (a few hundred groups), then label the result.
    by_key = star.flows.groupBy("transaction_profile_key").agg(
        F.count(F.lit(1)).cast("bigint").alias("transactions"),
        money_sum("amount").alias("amount_total"),
        money_sum("signed_amount").alias("net_flow"),
    )
    labelled = by_key.join(star.dim_transaction_profile.select("transaction_profile_key", *attrs), "transaction_profile_key")
    # A profile key repeated in the dimension would repeat the fact rows; fold such copies back.
    flows = labelled.groupBy(*attrs).agg(
        F.sum("transactions").cast("bigint").alias("transactions"),
        F.sum("amount_total").cast(MONEY_TOTAL).alias("amount_total"),
        F.sum("net_flow").cast(MONEY_TOTAL).alias("net_flow"),
    )
    return ordered_result(flows, ["transaction_type_code", "operation_code", "k_symbol_code"])


def open_year_cohort_flow(star: Star) -> DataFrame:
    """Net flow per account-opening-year cohort and calendar year, with the number of accounts."""
    facts = _with_account(calendar_facts(star, ["year"], accounts=True), star, ["account_open_year"])
    flows = facts.groupBy("account_open_year", "year").agg(
        F.count(F.lit(1)).cast("bigint").alias("transactions"),
        money_sum("signed_amount").alias("net_flow"),
        F.count_distinct("account_key").cast("bigint").alias("accounts"),
    )
    return ordered_result(flows, ["account_open_year", "year"])


def statement_frequency_flow(star: Star) -> DataFrame:
    """Net flow per statement-frequency label of the account and calendar year ('Unknown' is a
    label like the others)."""
    facts = _with_account(calendar_facts(star, ["year"], accounts=True), star, ["statement_frequency_name"])
    flows = grouped_flow(facts, ["statement_frequency_name", "year"])
    return ordered_result(flows, ["statement_frequency_name", "year"])


def partner_bank_flow(star: Star) -> DataFrame:
    """Count, gross amount, net flow and distinct partner accounts per partner bank code; rows
    without a partner bank form one group."""
    flows = star.flows.groupBy("partner_bank_code").agg(
        F.count(F.lit(1)).cast("bigint").alias("transactions"),
        money_sum("amount").alias("amount_total"),
        money_sum("signed_amount").alias("net_flow"),
        F.count_distinct("partner_account").cast("bigint").alias("partner_accounts"),
    )
    return ordered_result(flows, ["partner_bank_code"])


def district_flow_per_thousand(star: Star) -> DataFrame:
    """Every district with its net flow, the flow per thousand inhabitants, and its crime and
    unemployment statistics. Districts without transactions keep a NULL flow."""
    by_key = star.fact_transaction.where(F.col("branch_district_key").isNotNull()).groupBy("branch_district_key").agg(
        money_sum("signed_amount").alias("net_flow")
    )
    d = star.dim_district
    joined = d.join(by_key, d["district_key"] == by_key["branch_district_key"], "left")
    population = F.col("population").cast("double")
    per_1000 = F.when((population != 0) & F.col("net_flow").isNotNull(), F.col("net_flow").cast("double") * 1000.0 / population)
    result = joined.select(
        "district_id", "district_name", "population", "net_flow",
        per_1000.alias("net_flow_per_1000"), "crimes_per_1000_1996", "unemployment_rate_1996",
    )
    return ordered_result(result, ["district_id"])


def credit_debit_by_year(star: Star) -> DataFrame:
    """Money in and money out per calendar year with counts, beside the net flow."""
    facts = calendar_facts(star, ["year"])
    flows = facts.groupBy("year").agg(
        F.count_if(_credit()).cast("bigint").alias("credit_transactions"),
        money_sum_where("amount", _credit()).alias("credit_total"),
        F.count_if(_debit()).cast("bigint").alias("debit_transactions"),
        money_sum_where("amount", _debit()).alias("debit_total"),
        money_sum("signed_amount").alias("net_flow"),
    )
    return ordered_result(flows, ["year"])


def total_net_flow(star: Star) -> DataFrame:
    """One row: all fact rows, the total signed amount, and gross money in and out."""
    return star.flows.agg(
        F.count(F.lit(1)).cast("bigint").alias("transactions"),
        money_sum("signed_amount").alias("total_signed_amount"),
        money_sum(F.when(_credit(), F.col("amount"))).alias("credit_total"),
        money_sum(F.when(_debit(), F.col("amount"))).alias("debit_total"),
    )


def _job(analysis):
    def run(spark: SparkSession, source_dir: str) -> DataFrame:
        return analysis(star_from_source(spark, source_dir))

    run.__name__ = f"{analysis.__name__}_job"
    run.__doc__ = f"{analysis.__name__} over the raw tables in ``source_dir``. " + (analysis.__doc__ or "")
    return run


net_flow_by_year_job = _job(net_flow_by_year)
net_flow_by_month_job = _job(net_flow_by_month)
daily_net_flow_job = _job(daily_net_flow)
weekend_flow_by_year_job = _job(weekend_flow_by_year)
net_flow_by_region_year_job = _job(net_flow_by_region_year)
net_flow_by_district_job = _job(net_flow_by_district)
flow_by_transaction_profile_job = _job(flow_by_transaction_profile)
open_year_cohort_flow_job = _job(open_year_cohort_flow)
statement_frequency_flow_job = _job(statement_frequency_flow)
partner_bank_flow_job = _job(partner_bank_flow)
district_flow_per_thousand_job = _job(district_flow_per_thousand)
credit_debit_by_year_job = _job(credit_debit_by_year)
total_net_flow_job = _job(total_net_flow)
