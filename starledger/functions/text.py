"""Text cleansing: trimming with the Unicode space separators and code normalisation."""

from __future__ import annotations

from pyspark.sql import Column

from starledger.functions.sql import column, quote, ref

# The Unicode "space separator" characters (general category Zs), in code point order:
# U+0020, U+00A0, U+1680, U+2000..U+200A, U+202F, U+205F, U+3000. Tabs and newlines are not in it.
UNICODE_SPACE_SEPARATORS = (
    " \u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u202f\u205f\u3000"
)


def trim_sql(x: str) -> str:
    return f"btrim({ref(x)}, {quote(UNICODE_SPACE_SEPARATORS)})"


def column_trim_sql(x: str) -> str:
    """The same as :func:`trim_sql`, many times faster for ASCII text, where the blank is the only separator.

    ``x`` stands in the text several times, so it should be a column."""
    return f"CASE WHEN octet_length({ref(x)}) = char_length({ref(x)}) THEN btrim({ref(x)}) ELSE {trim_sql(x)} END"


def code_sql(x: str, missing: str = "N/A") -> str:
    return f"coalesce(nullif({column_trim_sql(x)}, ''), {quote(missing)})"


def unicode_trim(c: str) -> Column:
    """Remove leading and trailing space separators; inner spaces, tabs and case are kept."""
    return column(trim_sql(c))


def text_trim(c: str, blank_to_null: bool = False) -> Column:
    """Trim; optionally turn text that is empty after trimming into NULL."""
    return column(f"nullif({trim_sql(c)}, '')" if blank_to_null else trim_sql(c))


def code_normalize(c: str, missing: str = "N/A") -> Column:
    """Trim a code; NULL, empty and all-space values become the ``missing`` sentinel."""
    return column(code_sql(c, missing))
