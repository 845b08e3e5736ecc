"""Typed parsing of text columns.

Strict parsers raise a job error naming the column and the offending text when a non-NULL value
cannot be parsed; tolerant parsers return NULL. Strictness is expressed with ``raise_error`` so it
holds whatever the session's ANSI setting is.
"""

from __future__ import annotations

from pyspark.sql import Column

from starledger.functions.sql import column, quote, ref
from starledger.functions.text import trim_sql

def strict_sql(source: str, parsed: str, label: str) -> str:
    """``parsed``, or a job failure when ``source`` is present but ``parsed`` is NULL."""
    message = f"concat({quote('cannot parse ' + label + ': ')}, {ref(source)})"
    return f"coalesce({ref(parsed)}, CASE WHEN {ref(source)} IS NOT NULL THEN raise_error({message}) END)"


def integer_parse_sql(x: str, dtype: str = "int") -> str:
    """Integer from text: surrounding spaces and a fraction of zeros are accepted ('123.0' is 123);
    NULL when unparseable, out of range, or with any other fraction. Plain integer text takes the
    fast cast; only other text is trimmed and meets the pattern."""
    plain = f"regexp_replace({trim_sql(x)}, '^([+-]?[0-9]+)[.]0*$', '$1')"
    return f"coalesce(try_cast({ref(x)} AS {dtype.upper()}), try_cast({plain} AS {dtype.upper()}))"


def decimal_parse_sql(x: str, precision: int, scale: int) -> str:
    dtype = f"DECIMAL({precision},{scale})"
    return f"coalesce(try_cast({ref(x)} AS {dtype}), try_cast({trim_sql(x)} AS {dtype}))"


def integer_text_parse(c: str, dtype: str = "int") -> Column:
    return column(integer_parse_sql(c, dtype))


def strict_integer(c: str, dtype: str = "int", label: str | None = None) -> Column:
    return column(strict_sql(c, integer_parse_sql(c, dtype), label or f"{dtype} value"))


def tolerant_integer(c: str, dtype: str = "int") -> Column:
    return column(integer_parse_sql(c, dtype))


def tolerant_decimal(c: str, precision: int, scale: int) -> Column:
    """Decimal from trimmed text, NULL when unparseable or too large for the type."""
    return column(decimal_parse_sql(c, precision, scale))


def strict_decimal(c: str, precision: int, scale: int, label: str | None = None) -> Column:
    return column(strict_sql(c, decimal_parse_sql(c, precision, scale), label or f"decimal({precision},{scale}) value"))


def strict(source: str, parsed: str, label: str) -> Column:
    return column(strict_sql(source, parsed, label))


# Decimal number text: optional sign, digits with an optional fraction (or a bare fraction), an
# optional exponent, surrounding whitespace. Java's double parser would also take '12d' or '1f'.
NUMBER_TEXT = r"^\\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\\s*$"


def number_parse_sql(x: str) -> str:
    """Double from number text, NULL for any other text."""
    return f"CASE WHEN {ref(x)} RLIKE '{NUMBER_TEXT}' THEN try_cast({ref(x)} AS DOUBLE) END"


def identifier_sql(x: str) -> str:
    return number_identifier_sql(number_parse_sql(x))


def number_identifier_sql(d: str) -> str:
    """Canonical integer text of a number parsed with :func:`number_parse_sql`."""
    d = ref(d)
    r = f"bround({d}, 0)"
    # Doubles of 2**53 and more are already integers; above the bigint range divide by 1024
    # (exact for them), convert, and multiply back in decimal arithmetic.
    scaled = f"CAST(CAST(CAST(bround({r} / 1024.0D, 0) AS BIGINT) AS DECIMAL(38,0)) * 1024 AS DECIMAL(38,0))"
    return (
        f"CASE WHEN {d} IS NULL OR isnan({d}) OR abs({d}) = CAST('Infinity' AS DOUBLE) OR {d} = 0 THEN NULL "
        f"WHEN abs({r}) < 9.2E18D THEN CAST(CAST({r} AS BIGINT) AS STRING) "
        f"WHEN abs({r}) < 9.4208E21D THEN CAST({scaled} AS STRING) "
        f"WHEN abs({r}) < 1E38D THEN CAST(CAST({r} AS DECIMAL(38,0)) AS STRING) "
        f"ELSE format_string('%.0f', {r}) END"
    )


def identifier_normalize(c: str) -> Column:
    """Canonical integer text of a numeric identifier.

    The text is read as a double; NULL, unparseable, non-finite and zero values give NULL, anything
    else the nearest integer (ties to even) as plain decimal text: '41403269.0' and '0041403269'
    both give '41403269'.
    """
    return column(identifier_sql(c))
