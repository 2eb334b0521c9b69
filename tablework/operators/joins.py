"""Joins of a large fact table to a dimension that stay balanced under skew.

Spark broadcasts the dimension if its size in bytes allows.  Otherwise both sides are shuffled, and keys
that hold a large share of the fact rows are spread over as many tasks as their share calls for.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is heavy when it holds at least this share of the fact rows (so at most 1/share keys).
HEAVY_SHARE = 0.01


def heavy_keys(fact: DataFrame, key: str, share: float = HEAVY_SHARE) -> dict:
    """Keys holding at least ``share`` of the fact rows, each with its number of salts.

    A key gets one salt per average shuffle partition that its rows would fill.  Only per-key counts are
    shuffled, and at most ``1 / share`` keys reach the driver.
    """
    counts = fact.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n")).persist()  # the facts are read once
    try:
        total = counts.agg(F.sum("_n")).first()[0] or 0
        rows = counts.where(F.col("_n") >= F.lit(total * share)).collect() if total else []
    finally:
        counts.unpersist()
    parts = int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return {r[key]: max(2, math.ceil(parts * r["_n"] / total)) for r in rows}


def is_broadcast(df: DataFrame) -> bool:
    """Whether Spark would send ``df`` whole to every task, by its own estimate of the size."""
    session = df.sparkSession._jsparkSession.sessionState()
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return size <= session.conf().autoBroadcastJoinThreshold()


def salted_join(fact: DataFrame, dim: DataFrame, key: str, how: str = "inner", hot: dict | None = None) -> DataFrame:
    """Join ``fact`` to ``dim`` on ``key``, spreading the heavy keys.

    Fact rows of a heavy key get a salt from a hash of the row; the dimension rows of that key are repeated
    once per salt; all other rows have salt 0.  Every fact row still meets each matching dimension row exactly
    once, so the result equals the plain join.  A dimension small enough to be broadcast is joined as it is.  Only inner and left joins (the fact side kept) are supported.
    """
    if how not in ("inner", "left", "left_outer"):
        raise ValueError("salted joins keep the fact side: use an inner or left join")
    if hot is None:
        hot = {} if is_broadcast(dim) else heavy_keys(fact, key)
    if not hot:
        return fact.join(dim, key, how)
    salts = F.lit(1)
    for value, n in hot.items():
        salts = F.when(F.col(key) == F.lit(value), F.lit(n)).otherwise(salts)
    row_hash = F.xxhash64(*[F.col(f"`{c}`") for c in fact.columns])
    salted_fact = fact.withColumn("_salt", F.pmod(row_hash, salts).cast("bigint"))
    salted_dim = dim.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("bigint"), salts.cast("bigint") - 1)))
    return salted_fact.join(salted_dim, [key, "_salt"], how).drop("_salt")
