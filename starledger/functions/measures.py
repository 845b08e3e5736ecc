"""Measures derived from other columns."""

from __future__ import annotations

from pyspark.sql import Column

from starledger.functions.sql import column, quote, ref


def signed_sql(amount: str, direction: str, credit: str = "CREDIT", debit: str = "DEBIT") -> str:
    a, d = ref(amount), ref(direction)
    return f"CASE WHEN {d} = {quote(credit)} THEN {a} WHEN {d} = {quote(debit)} THEN -{a} END"


def signed_measure(amount: str, direction: str, credit: str = "CREDIT", debit: str = "DEBIT") -> Column:
    """``amount`` for a credit, minus ``amount`` for a debit, NULL for any other direction."""
    return column(signed_sql(amount, direction, credit, debit))


def per_capita_rate(numerator: str, denominator: str, per: int = 1000, digits: int = 1) -> Column:
    """``numerator * per / denominator`` in double precision, rounded; NULL when the denominator
    is 0 or either input is NULL."""
    num, den = f"CAST({ref(numerator)} AS DOUBLE)", f"CAST({ref(denominator)} AS DOUBLE)"
    return column(f"round(CASE WHEN {den} <> 0 THEN {num} * CAST({per} AS DOUBLE) / {den} END, {digits})")
