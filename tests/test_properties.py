"""Column rules against plain-Python versions on generated text, including odd characters."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starledger.functions import UNICODE_SPACE_SEPARATORS, code_normalize, compact_date_is_valid, identifier_normalize

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))

pieces = st.sampled_from(list(UNICODE_SPACE_SEPARATORS) + ["\t", "A", "b", "N/A", "X Y", "7", "-", ""])
codes = st.lists(st.one_of(st.none(), st.lists(pieces, max_size=6).map("".join)), min_size=1, max_size=80)


def _spark_values(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[1] for r in df.select("i", expr).orderBy("i").collect()]


@SETTINGS
@given(values=codes)
def test_code_normalize_matches_python(spark, values):
    expected = [(v.strip(UNICODE_SPACE_SEPARATORS) if v is not None else "") or "N/A" for v in values]
    assert _spark_values(spark, values, code_normalize("v")) == expected


numbers = st.one_of(
    st.integers(min_value=-(10**18), max_value=10**18).map(str),
    st.floats(min_value=-1e15, max_value=1e15, allow_nan=False).map(lambda f: f"{f:.3f}"),
    st.integers(min_value=0, max_value=10**9).map(lambda n: f"00{n}.0"),
    st.sampled_from(["0", "0.0", "x", "", " 12 ", "1e3", "12d", "2.5", "3.5", "-0.5"]),
)

_NUMBER = re.compile(r"^\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$")


def _python_identifier(v):
    if v is None or not _NUMBER.match(v):
        return None
    d = float(v)
    return None if d == 0 else str(int(round(d)))


@SETTINGS
@given(values=st.lists(numbers, min_size=1, max_size=80))
def test_identifier_normalize_matches_python(spark, values):
    assert _spark_values(spark, values, identifier_normalize("v")) == [_python_identifier(v) for v in values]


def _python_valid(v: int) -> bool:
    try:
        dt.date(1900 + v // 10000, (v // 100) % 100, v % 100)
        return True
    except ValueError:
        return False


@SETTINGS
@given(values=st.lists(st.integers(min_value=0, max_value=999999), min_size=1, max_size=80))
def test_compact_date_validity_matches_python(spark, values):
    got = _spark_values(spark, [str(v) for v in values], compact_date_is_valid("v"))
    assert got == [_python_valid(v) for v in values]
