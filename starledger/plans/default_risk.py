"""The risk that a loan ends in default, learned from earlier loans and known on the day of the grant."""

from __future__ import annotations

import datetime as dt
import math
import operator
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.plans.ledger import staged_trans
from starledger.plans.loans import loan_history_before_grant
from starledger.plans.marts import signed_transactions
from starledger.plans.staging import stg_loan
from starledger.session import checkpoint_root
from starledger.sources.raw import read_table

DEFAULTED = ("B", "D")
FIRST_SCORED = dt.date(1998, 1, 1)


def _scaled(amount: Column) -> Column:
    """The logarithm of an amount with its sign, which tames very large ones."""
    value = F.coalesce(amount.cast("double"), F.lit(0.0))
    return F.signum(value) * F.log1p(F.abs(value))


def risk_features() -> dict[str, Column]:
    """What a loan's terms and its account's history before the grant say about it; none is ever NULL."""
    bookings = F.greatest(F.col("transactions"), F.lit(1))
    return {
        "size": _scaled(F.col("loan_amount")),
        "duration": _scaled(F.col("duration_months")),
        "instalment": _scaled(F.col("monthly_payment")),
        "activity": _scaled(F.col("transactions")),
        "mean_credit": _scaled(F.col("credit_total") / bookings),
        "mean_debit": _scaled(F.col("debit_total") / bookings),
        "was_overdrawn": F.coalesce(F.col("lowest_balance") < 0, F.lit(False)).cast("double"),
        "is_overdrawn": F.coalesce(F.col("last_balance") < 0, F.lit(False)).cast("double"),
        "lowest_balance_level": _scaled(F.col("lowest_balance")),
        "last_balance_level": _scaled(F.col("last_balance")),
    }


def loan_default_model(loans: DataFrame, history: DataFrame, first_scored: dt.date | str = FIRST_SCORED) -> DataFrame:
    """``loan_id, grant_date, default_probability`` of each loan granted from ``first_scored`` on.

    A logistic model learns from all earlier loans. Its penalty is twice the correlation that chance alone gives
    among so many loans, so it keeps only features that say more than chance, and few loans give hardly more
    than their share of defaults. If the earlier loans all ended alike, or there are none, every loan gets
    that share, smoothed by one loan of each kind.
    """
    checkpoint_root(loans.sparkSession)
    features = risk_features()
    terms = loans.select("loan_id", F.col("amount").alias("loan_amount"), "duration_months", "monthly_payment")
    known = history.join(terms, "loan_id").select(
        "loan_id", "grant_date", F.coalesce(F.col("status_code").isin(*DEFAULTED), F.lit(False)).cast("double").alias("defaulted"),
        *[c.alias(name) for name, c in features.items()])
    # The fit reads the rows many times, and the history behind them is dear.
    rows, since = known.checkpoint(), F.lit(str(first_scored)).cast("date")
    earlier, later = rows.where(F.col("grant_date") < since), rows.where(F.col("grant_date") >= since)
    count, defaults = earlier.agg(F.count("*"), F.coalesce(F.sum("defaulted"), F.lit(0.0))).first()
    if defaults in (0, count):
        return later.select("loan_id", "grant_date", F.lit((defaults + 1) / (count + 2)).alias("default_probability"))
    share = defaults / count
    penalty = 2 * math.sqrt(share * (1 - share) / count)
    assembled = VectorAssembler(inputCols=list(features), outputCol="features").transform(earlier)
    model = LogisticRegression(labelCol="defaulted", regParam=penalty, elasticNetParam=1.0).fit(assembled)
    weighed = [F.col(name) * float(weight) for name, weight in zip(features, model.coefficients, strict=True)]
    evidence = reduce(operator.add, weighed, F.lit(float(model.intercept)))
    return later.select("loan_id", "grant_date", (1 / (1 + F.exp(-evidence))).alias("default_probability"))


def loan_default_model_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The default risk of the newer loans of ``source_dir``."""
    loans = stg_loan(read_table(spark, source_dir, "raw_loan"))
    types = read_table(spark, source_dir, "lookup_transaction_type", balance=False)
    return loan_default_model(loans, loan_history_before_grant(loans, signed_transactions(staged_trans(spark, source_dir), types)))
