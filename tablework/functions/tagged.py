"""Columns whose warehouse type is carried as a mark in the field metadata.

Big decimals (76 digits, 38 after the point) and geography values have no
Spark type that holds them exactly, so they travel as text.  The mark tells a
reader what the text stands for; Spark keeps field metadata through Parquet
files and catalog tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TYPE_KEY = "warehouse_type"
BIGNUMERIC = "BIGNUMERIC"
GEOGRAPHY = "GEOGRAPHY"

# Largest big-decimal magnitude (exclusive): 2^255 / 10^38, split at the point.
_LIMIT = str(2**255)
BIGNUMERIC_LIMIT_INT = _LIMIT[:-38]
BIGNUMERIC_LIMIT_FRAC = _LIMIT[-38:]
BIGNUMERIC_PATTERN = r"^-?[0-9]+(\.[0-9]{0,38})?\z"


def mark(df: DataFrame, column: str, warehouse_type: str) -> DataFrame:
    """Tag ``column`` with a warehouse type in its metadata."""
    meta = dict(next(f.metadata for f in df.schema.fields if f.name == column))
    meta[TYPE_KEY] = warehouse_type
    return df.withColumn(column, F.col(f"`{column}`").alias(column, metadata=meta))


def marked_columns(df: DataFrame, warehouse_type: str) -> list[str]:
    return [f.name for f in df.schema.fields if f.metadata.get(TYPE_KEY) == warehouse_type]


def is_big_decimal_text(c) -> Column:
    """True when text is a big decimal: optional '-', digits, optional point and
    up to 38 digits, magnitude below 2^255 / 10^38.  NULL for NULL input."""
    text = F.col(c) if isinstance(c, str) else c
    unsigned = F.regexp_replace(text, "^-", "")
    int_part = F.regexp_replace(F.split(unsigned, r"\.").getItem(0), "^0+", "")
    frac = F.coalesce(F.try_element_at(F.split(unsigned, r"\."), F.lit(2)), F.lit(""))
    frac38 = F.rpad(frac, 38, "0")
    n = len(BIGNUMERIC_LIMIT_INT)
    below = (F.length(int_part) < n) | (
        (F.length(int_part) == n)
        & ((int_part < F.lit(BIGNUMERIC_LIMIT_INT))
           | ((int_part == F.lit(BIGNUMERIC_LIMIT_INT)) & (frac38 < F.lit(BIGNUMERIC_LIMIT_FRAC))))
    )
    return text.rlike(BIGNUMERIC_PATTERN) & below


def require_big_decimals(df: DataFrame, columns: list[str]) -> DataFrame:
    """Fail the job that consumes ``df`` on the first malformed big decimal.

    The check runs inside the same scan as the write, so a load makes one pass
    and a failing load commits no files.
    """
    out = df
    for c in columns:
        col = F.col(f"`{c}`")
        meta = next(f.metadata for f in df.schema.fields if f.name == c)
        guarded = F.when(
            col.isNull() | is_big_decimal_text(col), col
        ).otherwise(F.raise_error(F.concat(F.lit(f"malformed big decimal in {c}: "), col)).cast("string"))
        out = out.withColumn(c, guarded.alias(c, metadata=meta))
    return mark_all(out, columns, BIGNUMERIC)


def mark_all(df: DataFrame, columns: list[str], warehouse_type: str) -> DataFrame:
    for c in columns:
        df = mark(df, c, warehouse_type)
    return df
