"""Dates: compact ``YYMMDD`` text with a fixed century, and calendar attributes."""

from __future__ import annotations

from pyspark.sql import Column

from starledger.functions.numeric import integer_parse_sql, strict_sql
from starledger.functions.sql import column, ref


def compact_int_valid_sql(v: str, century: int = 1900) -> str:
    """True when the integer ``YYMMDD``, of six digits at most, names a real day of the given century."""
    return f"({compact_int_date_sql(v, century)}) IS NOT NULL"


def compact_int_date_sql(v: str, century: int = 1900) -> str:
    """The date of an integer ``YYMMDD`` with year = century + v div 10000; NULL when it names no real day.

    ``v`` stands in the text three times only, since a filter on the date is moved below the projection that
    parses ``v``, where every mention parses the value again.
    """
    v = ref(v)
    year = f"CAST({century} + try_cast({v} div 10000 AS DECIMAL(2,0)) AS INT)"  # NULL beyond six digits
    return f"CAST(try_make_timestamp_ntz({year}, CAST({v} div 100 % 100 AS INT), CAST({v} % 100 AS INT), 0, 0, 0) AS DATE)"


def compact_int_is_valid(v: str, century: int = 1900) -> Column:
    return column(compact_int_valid_sql(v, century))


def compact_int_to_date(v: str, century: int = 1900) -> Column:
    return column(compact_int_date_sql(v, century))


def compact_date_is_valid(c: str, century: int = 1900) -> Column:
    """True when the text is an integer ``YYMMDD`` naming a real day of the given century."""
    return column(compact_int_valid_sql(f"({integer_parse_sql(c, 'bigint')})", century))


def compact_date_decode(c: str, century: int = 1900, label: str = "YYMMDD date") -> Column:
    """Decode ``YYMMDD`` text with a fixed century. NULL stays NULL; anything else that is not a
    real date fails the job (1900 is no leap year, so '000229' fails).

    For wide tables, parse the integer in one projection and call :func:`compact_int_to_date` on
    it in the next, so the parse runs once per value.
    """
    parsed = compact_int_date_sql(f"({integer_parse_sql(c, 'bigint')})", century)
    return column(strict_sql(c, parsed, label))


def calendar_columns(date_col: str) -> dict[str, Column]:
    """Calendar attributes of a date: readable integer key, parts, English names, weekend flag.

    Sunday and Saturday are the weekend (``dayofweek`` numbers Sunday 1 .. Saturday 7).
    """
    d = ref(date_col)
    return {
        "date_key": column(f"CAST(date_format({d}, 'yyyyMMdd') AS INT)"),
        "full_date": column(d),
        "year": column(f"CAST(year({d}) AS BIGINT)"),
        "quarter": column(f"CAST(quarter({d}) AS BIGINT)"),
        "month": column(f"CAST(month({d}) AS BIGINT)"),
        "month_name": column(f"date_format({d}, 'MMMM')"),
        "month_start_date": column(f"trunc({d}, 'MM')"),
        "day_of_week_name": column(f"date_format({d}, 'EEEE')"),
        "is_weekend": column(f"dayofweek({d}) IN (1, 7)"),
    }
