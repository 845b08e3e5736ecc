"""Profiles of raw text: missing values, parse failures and code frequencies. Each table is
scanned once by a single aggregate, then the one-row result is unpivoted into one row per column."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.functions.sql import column, quote, ref
from starledger.functions.text import trim_sql

# Text that stands for a missing value in the raw files, after trimming.
DEFAULT_PLACEHOLDERS = ("?", "0")


def _unpivot_stats(one_row: DataFrame, columns: Sequence[str], stats: Sequence[str], table: str) -> DataFrame:
    """Turn a one-row frame with fields ``<stat>__<column>`` into rows per column."""
    structs = [
        F.struct(F.lit(c).alias("column_name"), *[F.col(f"{s}__{i}").alias(s) for s in stats])
        for i, c in enumerate(columns)
    ]
    exploded = one_row.select(*[c for c in one_row.columns if "__" not in c], F.explode(F.array(*structs)).alias("_s"))
    return exploded.select(F.lit(table).alias("table_name"), "*").select(
        "table_name", *[c for c in exploded.columns if c != "_s"], "_s.*"
    )


def missing_value_profile(tables: dict[str, DataFrame], placeholders: Sequence[str] = DEFAULT_PLACEHOLDERS) -> DataFrame:
    """Per (table, column): rows, NULLs, blanks (empty after trimming Unicode space separators)
    and placeholders (trimmed text equal to one of ``placeholders``)."""
    parts = []
    listed = ", ".join(quote(p) for p in placeholders)
    for table, df in tables.items():
        aggs = [F.count(F.lit(1)).cast("bigint").alias("rows")]
        for i, c in enumerate(df.columns):
            trimmed = trim_sql(f"CAST({ref(c)} AS STRING)")
            aggs += [
                column(f"CAST(count_if({ref(c)} IS NULL) AS BIGINT)", f"null_count__{i}"),
                column(f"CAST(count_if({trimmed} = '') AS BIGINT)", f"blank_count__{i}"),
                column(f"CAST(count_if({trimmed} IN ({listed})) AS BIGINT)", f"placeholder_count__{i}"),
            ]
        parts.append(_unpivot_stats(df.agg(*aggs), df.columns, ("null_count", "blank_count", "placeholder_count"), table))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result.select("table_name", "column_name", "rows", "null_count", "blank_count", "placeholder_count")


def parse_failure_profile(specs: Sequence[tuple[str, DataFrame, Sequence[tuple[str, str, Callable[[str], str]]]]]) -> DataFrame:
    """Per typed raw column: non-NULL values a parser rejects, and the smallest rejected text.

    ``specs`` lists (table name, frame, [(column, target type label, parser)]); a parser maps a
    column name to SQL text that is NULL exactly when the value cannot be parsed.
    """
    parts = []
    for table, df, columns in specs:
        aggs = []
        for i, (c, _label, parser) in enumerate(columns):
            failed = f"({ref(c)} IS NOT NULL AND ({parser(c)}) IS NULL)"
            aggs += [
                column(f"CAST(count_if({failed}) AS BIGINT)", f"failures__{i}"),
                column(f"min(CASE WHEN {failed} THEN {ref(c)} END)", f"min_failing_value__{i}"),
            ]
        one = df.agg(*aggs)
        profile = _unpivot_stats(one, [c for c, _, _ in columns], ("failures", "min_failing_value"), table)
        labels = ", ".join(f"{quote(c)}, {quote(label)}" for c, label, _ in columns)
        parts.append(profile.withColumn("target_type", column(f"map({labels})[column_name]")))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result.select("table_name", "column_name", "target_type", "failures", "min_failing_value")


def code_frequency_profile(
    df: DataFrame,
    code_columns: Sequence[str],
    lookups: Sequence[DataFrame],
    flag_names: Sequence[str],
    lookup_code: str = "code",
) -> DataFrame:
    """Rows per combination of codes, with a flag per code telling whether its lookup documents it.

    Combinations are counted first (partial aggregation), so each lookup meets one row per
    combination rather than one per input row.
    """
    counted = df.groupBy(*code_columns).agg(F.count(F.lit(1)).cast("bigint").alias("n_records"))
    for c, lookup, flag in zip(code_columns, lookups, flag_names):
        known = lookup.select(F.col(lookup_code).alias(c)).distinct().withColumn(flag, F.lit(True))
        counted = counted.join(known, c, "left")
    flags = [F.coalesce(F.col(f), F.lit(False)).alias(f) for f in flag_names]
    return counted.select(*code_columns, "n_records", *flags)
