"""Composing Spark SQL expression text.

The column rules are written as SQL expression text and turned into a Column once, with one
``expr`` call, instead of a chain of Column calls. Inputs are column names or SQL expressions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_IDENTIFIER = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def ref(c: str) -> str:
    """SQL text for a column name (quoted) or an expression (unchanged)."""
    return f"`{c}`" if _IDENTIFIER.match(c) else c


def quote(value: str) -> str:
    """A SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def column(sql: str, alias: str | None = None) -> Column:
    c = F.expr(sql)
    return c.alias(alias) if alias else c
