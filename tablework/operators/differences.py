"""What changed between two versions of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_differences(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` that differs: ``change`` (added, removed or changed) and, if changed, the ``columns`` that differ.

    Keys are unique and not NULL.  Values are equal when both are NULL, both are NaN, or they agree at every depth.  Both versions
    are shuffled once, on the key.
    """
    values = [c for c in new.columns if c != key]
    a = old.select(F.col(key).alias("_old"), *[F.col(c).alias(f"_old_{i}") for i, c in enumerate(values)])
    b = new.select(F.col(key).alias("_new"), *[F.col(c).alias(f"_new_{i}") for i, c in enumerate(values)])
    differs = F.array_compact(F.array(*[F.when(~F.col(f"_old_{i}").eqNullSafe(F.col(f"_new_{i}")), F.lit(c)) for i, c in enumerate(values)]))
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").when(F.size("columns") > 0, "changed")
    both = a.join(b, F.col("_old") == F.col("_new"), "full").select("_old", "_new", differs.alias("columns")).withColumn("change", change)
    return both.where("change IS NOT NULL").select(F.coalesce("_new", "_old").alias(key), "change", F.when(F.col("change") == "changed", F.col("columns")).alias("columns"))
