"""Grouped aggregates: totals, frequencies, arg-max per group, ratios, summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sum_by(df: DataFrame, key: str, value: str, alias: str | None = None) -> DataFrame:
    """Total of ``value`` per ``key``, largest first (partial sums combine map-side)."""
    alias = alias or f"{value}_sum"
    return df.groupBy(key).agg(F.sum(value).cast("bigint").alias(alias)).orderBy(F.desc(alias))


def frequency(df: DataFrame, key: str, alias: str = "count") -> DataFrame:
    """Rows per key, largest first.

    Counting combines partial counts in each map task, so a key holding a large
    share of the rows sends one row per task to the shuffle, never its rows.
    """
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(alias)).orderBy(F.desc(alias))


def top_per_group(df: DataFrame, group: str, score: str, item: str,
                  item_alias: str = "item", score_alias: str = "score") -> DataFrame:
    """Per group, the item with the largest score; ties go to the greater item.

    One pass over the table: each task sends its best row per group.
    """
    best = df.groupBy(_c(group).alias(group)).agg(F.max(F.struct(_c(score).alias("s"), _c(item).alias("i"))).alias("best"))
    return best.select(group, F.col("best.i").alias(item_alias), F.col("best.s").alias(score_alias))


def ratio_of_sums(df: DataFrame, key: str, numerator: str, denominator: str, alias: str = "ratio",
                  numerator_alias: str | None = None, denominator_alias: str | None = None) -> DataFrame:
    """Per key: the two sums (NULLs skipped, 0 when all NULL) and their ratio.

    The sums have the type that Spark gives them, so fractions stay.  The ratio is NULL when the denominator sum is 0.
    """
    na = numerator_alias or numerator
    da = denominator_alias or denominator
    agg = df.groupBy(key).agg(
        F.coalesce(F.sum(denominator), F.lit(0)).alias(da),
        F.coalesce(F.sum(numerator), F.lit(0)).alias(na),
    )
    return agg.withColumn(alias, F.try_divide(F.col(na).cast("double"), F.col(da).cast("double")))


def describe_columns(df: DataFrame, columns: list[str], accuracy: int = 10_000) -> DataFrame:
    """Count, mean, sample standard deviation, min, quartiles and max per column.

    ``min`` and ``max`` are whole numbers if all columns are, otherwise doubles.  One aggregate pass over the table; quartiles use ``percentile_approx`` whose
    rank error is at most 1/``accuracy`` of the count, with bounded memory per
    task whatever the table size.
    """
    aggs = []
    for i, c in enumerate(columns):
        col = F.col(f"`{c}`")
        aggs += [
            F.count(col).alias(f"n{i}"),
            F.avg(col.cast("double")).alias(f"mean{i}"),
            F.stddev_samp(col.cast("double")).alias(f"sd{i}"),
            F.min(col).alias(f"min{i}"),
            F.percentile_approx(col, [0.25, 0.5, 0.75], accuracy).alias(f"q{i}"),
            F.max(col).alias(f"max{i}"),
        ]
    wide = df.agg(*aggs)
    kind = "bigint" if all(isinstance(df.schema[c].dataType, T.IntegralType) for c in columns) else "double"
    rows = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"n{i}").cast("bigint").alias("count"),
            F.col(f"mean{i}").alias("mean"),
            F.when(F.col(f"n{i}") >= 2, F.col(f"sd{i}")).alias("stddev"),
            F.col(f"min{i}").cast(kind).alias("min"),
            F.col(f"q{i}")[0].cast("double").alias("p25"),
            F.col(f"q{i}")[1].cast("double").alias("p50"),
            F.col(f"q{i}")[2].cast("double").alias("p75"),
            F.col(f"max{i}").cast(kind).alias("max"),
        )
        for i, c in enumerate(columns)
    ])
    return wide.select(F.explode(rows).alias("r")).select("r.*")


def unnest_counts(df: DataFrame, column: str, delimiter: str, top: int = 10,
                  item_alias: str = "tag", count_alias: str = "c") -> DataFrame:
    """Split a delimited column, count every element, keep the ``top`` commonest.

    The delimiter is literal (escaped for the regex split); trailing delimiters
    give empty elements; NULL gives none.  Ties go to the smaller element.
    """
    import re

    parts = F.explode(F.split(F.col(f"`{column}`"), re.escape(delimiter), -1)).alias(item_alias)
    counted = df.select(parts).groupBy(item_alias).agg(F.count(F.lit(1)).alias(count_alias))
    return counted.orderBy(F.desc(count_alias), F.asc(item_alias)).limit(top)


def grouped_transpose(df: DataFrame, keys: list[str], measures: list[str], groups: list[tuple] | None = None,
                      separator: str = "_") -> DataFrame:
    """Sum ``measures`` by ``keys``, with measures as rows.

    With ``groups``, a list of key values, there is one row per measure and one column per group, named by joining its
    values; groups without rows are NULL, and a group that isn't listed is an error.  Two groups whose names would be
    equal are refused.  Without ``groups`` the rows are ``measure``, the keys and ``value``, for any number of groups.
    """
    sums = df.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])
    long = sums.unpivot(keys, measures, "measure", "value")
    if groups is None:
        return long.select("measure", *keys, "value")
    names = [separator.join("null" if v is None else str(v) for v in g) for g in groups]
    if len(set(names)) < len(names):
        raise ValueError("two groups would share a column name; choose another separator")

    def is_group(values: tuple) -> Column:
        same = F.lit(True)
        for k, v in zip(keys, values):
            same = same & F.col(k).eqNullSafe(F.lit(v))
        return same

    unlisted = F.raise_error(F.concat(F.lit("group not listed: "), F.to_json(F.struct(*keys))))
    nth = F.coalesce(*[F.when(is_group(g), F.lit(i)) for i, g in enumerate(groups)], unlisted)
    return long.select("measure", "value", nth.alias("nth")).groupBy("measure").agg(
        *[F.max(F.when(F.col("nth") == i, F.col("value"))).alias(n) for i, n in enumerate(names)])


def one_hot(df: DataFrame, column: str, categories: list | None = None, prefix: str | None = None) -> DataFrame:
    """Add one 0/1 column per value in ``categories``; NULL gives all zeros, and a value that isn't listed is an error.

    Without ``categories`` the rows stay as they are, with ``category`` (the value's text) beside them, for any number of values.
    """
    if categories is None:
        return df.withColumn("category", F.col(column).cast("string"))
    prefix = prefix if prefix is not None else f"{column}_"
    value = F.when(F.col(column).isNull() | F.col(column).isin(categories), F.col(column)).otherwise(
        F.raise_error(F.concat(F.lit(f"value of {column} not listed: "), F.col(column).cast("string"))).cast(df.schema[column].dataType))
    return df.select("*", *[F.coalesce((value == F.lit(v)).cast("int"), F.lit(0)).alias(f"{prefix}{v}") for v in categories])
