"""Table-level cleansing and typing over any set of columns, built on the column rules.

Each operator returns a new DataFrame; columns not named are kept unchanged and in place.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame

from starledger.functions import (
    calendar_columns,
    code_sql,
    column,
    compact_int_date_sql,
    decimal_parse_sql,
    identifier_sql,
    integer_parse_sql,
    per_capita_rate,
    ref,
    signed_sql,
    strict_sql,
    surrogate_key_sql,
    trim_sql,
)

_INTEGER_TYPES = ("int", "bigint")


def _parse_sql(src: str, dtype: str, century: int) -> str:
    """SQL parsing text ``src`` into ``dtype``: int, bigint, decimal(p,s), double, yymmdd_date
    (a compact date with a fixed century) or string (unchanged)."""
    t = dtype.lower().replace(" ", "")
    if t in _INTEGER_TYPES:
        return integer_parse_sql(src, t)
    if t.startswith("decimal("):
        p, s = t[len("decimal("):-1].split(",")
        return decimal_parse_sql(src, int(p), int(s))
    if t == "double":
        return f"try_cast({trim_sql(src)} AS DOUBLE)"
    if t == "yymmdd_date":
        return compact_int_date_sql(f"({integer_parse_sql(src, 'bigint')})", century)
    if t == "string":
        return ref(src)
    raise ValueError(f"unsupported type {dtype}")


def typed_projection(df: DataFrame, spec: Mapping[str, tuple[str, str]], century: int = 1900) -> DataFrame:
    """Select, rename and strictly type: ``spec`` maps an output column to (source column, type).
    A present value that does not parse (or overflows) fails the job with the column and value."""
    parsed = {out: _parse_sql(src, dtype, century) for out, (src, dtype) in spec.items()}
    first = df.select("*", *[column(sql, f"_typed_{out}") for out, sql in parsed.items()])
    return first.select(*[column(strict_sql(src, f"_typed_{out}", f"{src} as {dtype}"), out) for out, (src, dtype) in spec.items()])


def tolerant_cast(df: DataFrame, spec: Mapping[str, str], century: int = 1900) -> DataFrame:
    """Cast columns in place; anything unparseable (such as '?') or out of range becomes NULL."""
    return df.withColumns({c: column(_parse_sql(c, dtype, century)) for c, dtype in spec.items()})


def code_normalize_columns(df: DataFrame, cols: Iterable[str], missing: str = "N/A") -> DataFrame:
    """Trim codes with the Unicode space separators; NULL, empty and all-space become ``missing``.
    Case and inner spaces are kept."""
    return df.withColumns({c: column(code_sql(c, missing)) for c in cols})


def text_trim_columns(df: DataFrame, cols: Iterable[str], blank_to_null: bool = False) -> DataFrame:
    """Trim text; optionally turn text that is empty after trimming into NULL."""
    return df.withColumns({c: column(f"nullif({trim_sql(c)}, '')" if blank_to_null else trim_sql(c)) for c in cols})


def identifier_normalize_column(df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    """Canonical integer text of an identifier; zero and non-numeric values become NULL."""
    return df.withColumn(out or col, column(identifier_sql(col)))


def compact_date_decode_columns(df: DataFrame, cols: Iterable[str], century: int = 1900) -> DataFrame:
    """Decode ``YYMMDD`` text columns into dates in place; an impossible date fails the job."""
    cols = list(cols)
    parsed = df.withColumns({f"_typed_{c}": column(_parse_sql(c, "yymmdd_date", century)) for c in cols})
    checked = parsed.withColumns({c: column(strict_sql(c, f"_typed_{c}", f"{c} as YYMMDD date")) for c in cols})
    return checked.drop(*[f"_typed_{c}" for c in cols])


def add_surrogate_key(df: DataFrame, cols: Sequence[str], out: str) -> DataFrame:
    """Add a deterministic MD5 key of one or several business key columns."""
    return df.withColumn(out, column(surrogate_key_sql(*cols)))


def add_signed_measure(df: DataFrame, amount: str, direction: str, out: str = "signed_amount") -> DataFrame:
    """Add ``amount`` signed by ``direction``: CREDIT keeps it, DEBIT negates it, anything else NULL."""
    return df.withColumn(out, column(signed_sql(amount, direction)))


def add_per_capita_rate(df: DataFrame, numerator: str, denominator: str, out: str, per: int = 1000, digits: int = 1) -> DataFrame:
    """Add a rounded rate per ``per`` units of ``denominator``; NULL for a zero denominator."""
    return df.withColumn(out, per_capita_rate(numerator, denominator, per, digits))


def calendar_attributes(df: DataFrame, date_col: str, prefix: str = "") -> DataFrame:
    """Add the calendar attributes of ``date_col`` (key, year, quarter, month, names, weekend)."""
    attrs = {f"{prefix}{name}": expr for name, expr in calendar_columns(date_col).items() if name != "full_date"}
    return df.withColumns(attrs)


def predicate_filter(df: DataFrame, condition: Column | str) -> DataFrame:
    """Rows where ``condition`` is true (three-valued: NULL drops the row). A string is Spark SQL."""
    return df.where(column(condition) if isinstance(condition, str) else condition)
