"""Counts of rows, optionally under many predicates at once.

Every predicate report is one scan: each test becomes a ``count_if`` in a single
aggregate, and the one-row result is turned into one row per test.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_rows(df: DataFrame) -> DataFrame:
    """One row, ``row_count``.  No column is read: Parquet answers from row-group counts."""
    return df.groupBy().agg(F.count(F.lit(1)).alias("row_count"))


def count_where(df: DataFrame, condition: Column | str) -> DataFrame:
    """One row, ``row_count``, of the rows where ``condition`` is true (NULL is not true)."""
    cond = F.expr(condition) if isinstance(condition, str) else condition
    return df.where(cond).groupBy().agg(F.count(F.lit(1)).alias("row_count"))


def count_tests(df: DataFrame, tests: dict[str, Column], name: str = "test", count: str = "rows") -> DataFrame:
    """One row per named predicate with the number of rows where it is true."""
    agg = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"_t{i}") for i, cond in enumerate(tests.values())])
    rows = F.array(*[
        F.struct(F.lit(label).alias(name), F.col(f"_t{i}").cast("bigint").alias(count))
        for i, label in enumerate(tests)
    ])
    return agg.select(F.explode(rows).alias("r")).select("r.*")


def count_and_sum_tests(df: DataFrame, tests: dict[str, Column], value: str,
                        name: str = "op", count: str = "matched", total: str | None = None) -> DataFrame:
    """Per predicate: rows where it holds and the sum of ``value`` over them (0 if none)."""
    total = total or f"{value}_sum"
    aggs = []
    for i, cond in enumerate(tests.values()):
        hit = F.coalesce(cond, F.lit(False))
        aggs += [F.count_if(hit).alias(f"_c{i}"), F.sum(F.when(hit, F.col(value))).alias(f"_s{i}")]
    agg = df.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(label).alias(name),
            F.col(f"_c{i}").cast("bigint").alias(count),
            F.coalesce(F.col(f"_s{i}"), F.lit(0)).cast("bigint").alias(total),
        )
        for i, label in enumerate(tests)
    ])
    return agg.select(F.explode(rows).alias("r")).select("r.*")
