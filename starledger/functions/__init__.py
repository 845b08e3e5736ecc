"""Column rules: each is Spark SQL expression text turned into a Column, evaluated in codegen.

Inputs are column names (or SQL expressions); the ``*_sql`` helpers return the text so rules can be
composed before a single ``expr`` call.
"""

from starledger.functions.dates import (
    calendar_columns,
    compact_date_decode,
    compact_date_is_valid,
    compact_int_date_sql,
    compact_int_is_valid,
    compact_int_to_date,
    compact_int_valid_sql,
)
from starledger.functions.keys import NULL_KEY_TOKEN, surrogate_key, surrogate_key_sql
from starledger.functions.measures import per_capita_rate, signed_measure, signed_sql
from starledger.functions.numeric import (
    decimal_parse_sql,
    identifier_normalize,
    identifier_sql,
    integer_parse_sql,
    integer_text_parse,
    number_identifier_sql,
    number_parse_sql,
    strict,
    strict_decimal,
    strict_integer,
    strict_sql,
    tolerant_decimal,
    tolerant_integer,
)
from starledger.functions.sql import column, quote, ref
from starledger.functions.text import UNICODE_SPACE_SEPARATORS, code_normalize, code_sql, column_trim_sql, text_trim, trim_sql, unicode_trim

__all__ = [
    "NULL_KEY_TOKEN",
    "UNICODE_SPACE_SEPARATORS",
    "calendar_columns",
    "code_normalize",
    "code_sql",
    "column",
    "column_trim_sql",
    "compact_date_decode",
    "compact_date_is_valid",
    "compact_int_date_sql",
    "compact_int_is_valid",
    "compact_int_to_date",
    "compact_int_valid_sql",
    "decimal_parse_sql",
    "identifier_normalize",
    "identifier_sql",
    "integer_parse_sql",
    "integer_text_parse",
    "number_identifier_sql",
    "number_parse_sql",
    "per_capita_rate",
    "quote",
    "ref",
    "signed_measure",
    "signed_sql",
    "strict",
    "strict_decimal",
    "strict_integer",
    "strict_sql",
    "surrogate_key",
    "surrogate_key_sql",
    "text_trim",
    "tolerant_decimal",
    "tolerant_integer",
    "trim_sql",
    "unicode_trim",
]
