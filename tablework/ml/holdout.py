"""Repeatable random buckets and hold-out flags derived from a key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Buckets held back for evaluation (about a tenth of the 101 buckets' mass).
HOLDOUT_BUCKETS = (5, 22, 23, 25, 38, 39, 47, 55, 71, 98)

_UNIT = 2**53


def uniform(key) -> Column:
    """A pseudo-random number in [0, 1) fixed by ``key`` (64-bit xxHash; reruns agree)."""
    k = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.xxhash64(k), F.lit(_UNIT)).cast("double") / F.lit(float(_UNIT))


def bucket(key) -> Column:
    """Bucket 0..100 distributed like round(100u) for uniform u."""
    return F.round(uniform(key) * F.lit(100.0)).cast("int")


def is_holdout(bucket_col, buckets=HOLDOUT_BUCKETS) -> Column:
    b = F.col(bucket_col) if isinstance(bucket_col, str) else bucket_col
    return b.isin(list(buckets))


def threshold_label(score, threshold: float) -> Column:
    """1.0 when score is above ``threshold``, else 0.0."""
    s = F.col(score) if isinstance(score, str) else score
    return F.when(s > F.lit(threshold), F.lit(1.0)).otherwise(F.lit(0.0))
