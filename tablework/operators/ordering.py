"""Top-k with a unique tie-break."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: list[Column], columns: list[str], rank: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order`` with a 1-based ``rank``.

    ``orderBy(...).limit(k)`` runs as a per-partition top-k followed by a merge
    of k rows per task, never a full sort.  The rank is numbered over those k
    rows only.
    """
    best = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return best.select(F.row_number().over(w).alias(rank), *columns)
