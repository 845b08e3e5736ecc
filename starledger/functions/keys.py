"""Deterministic surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column

from starledger.functions.sql import column, quote, ref

# Text that stands for a NULL part inside a composite key, as the widely used dbt-utils
# surrogate-key macro writes it; keeps (a, NULL) and (NULL, a) apart.
NULL_KEY_TOKEN = "_dbt_utils_surrogate_key_null_"


def surrogate_key_sql(*cols: str, null_token: str = NULL_KEY_TOKEN, separator: str = "-") -> str:
    parts = ", ".join(f"coalesce(CAST({ref(c)} AS STRING), {quote(null_token)})" for c in cols)
    return f"md5(concat_ws({quote(separator)}, {parts}))"


def surrogate_key(*cols: str, null_token: str = NULL_KEY_TOKEN, separator: str = "-") -> Column:
    """Lower-case hex MD5 of the key parts cast to text and joined by ``separator``.

    A single integer key 7 gives md5('7'). Stable across rebuilds because it depends only on the
    business key values.
    """
    return column(surrogate_key_sql(*cols, null_token=null_token, separator=separator))
