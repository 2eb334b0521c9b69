"""Conformance of DataFrames to the warehouse's type system.

The warehouse holds 64-bit integers, doubles, DECIMAL(38,9), strings, booleans,
bytes, dates, timestamps, records (structs) and repeated fields (arrays).
``conform_types`` widens every column to those kinds at every depth and refuses
what cannot be held: maps, arrays of arrays, nesting of 15 levels or more, and
decimals with more than nine fractional digits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC = T.DecimalType(38, 9)
MAX_NESTING = 15  # records may nest at most 14 levels deep
NUMERIC_INTEGER_DIGITS = 29


class UnsupportedTypeError(ValueError):
    """A column type the warehouse cannot hold."""


def warehouse_type(dt: T.DataType, path: str = "", depth: int = 1) -> T.DataType:
    """The warehouse type a Spark type is stored as, or raise UnsupportedTypeError."""
    if depth >= MAX_NESTING and isinstance(dt, T.StructType):
        raise UnsupportedTypeError(f"{path}: nesting of {MAX_NESTING} levels or more is not supported")
    if isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return T.LongType()
    if isinstance(dt, (T.FloatType, T.DoubleType)):
        return T.DoubleType()
    if isinstance(dt, T.DecimalType):
        if dt.scale > 9:
            raise UnsupportedTypeError(f"{path}: decimal scale {dt.scale} is above 9")
        return NUMERIC
    if isinstance(dt, (T.StringType, T.BooleanType, T.BinaryType, T.DateType, T.TimestampType,
                       T.TimestampNTZType)):
        return dt
    if isinstance(dt, T.StructType):
        return T.StructType(
            [T.StructField(f.name, warehouse_type(f.dataType, f"{path}.{f.name}", depth + 1), f.nullable,
                           f.metadata) for f in dt.fields]
        )
    if isinstance(dt, T.ArrayType):
        if isinstance(dt.elementType, T.ArrayType):
            raise UnsupportedTypeError(f"{path}: arrays of arrays are not supported")
        return T.ArrayType(warehouse_type(dt.elementType, path + "[]", depth), dt.containsNull)
    if isinstance(dt, T.MapType):
        raise UnsupportedTypeError(f"{path}: maps are not supported")
    if isinstance(dt, T.UserDefinedType):
        return dt
    raise UnsupportedTypeError(f"{path}: type {dt.simpleString()} is not supported")


def warehouse_schema(schema: T.StructType) -> T.StructType:
    return T.StructType(
        [T.StructField(f.name, warehouse_type(f.dataType, f.name), f.nullable, f.metadata) for f in schema.fields]
    )


def _guarded_cast(c: Column, name: str, src: T.DataType, dst: T.DataType) -> Column:
    casted = c.cast(dst)
    if isinstance(src, T.DecimalType) and src.precision - src.scale > NUMERIC_INTEGER_DIGITS:
        # Without ANSI mode an overflowing cast yields NULL; fail loudly instead.
        casted = F.when(c.isNotNull() & casted.isNull(),
                        F.raise_error(F.lit(f"{name}: value does not fit DECIMAL(38,9)"))
                        ).otherwise(casted).cast(dst)
    return casted


def conform_types(df: DataFrame) -> DataFrame:
    """Widen every column, at every depth, to its warehouse type.

    One projection of casts: names, field order, values, NULLs and NaN are kept.
    """
    target = warehouse_schema(df.schema)
    cols = []
    for src, dst in zip(df.schema.fields, target.fields):
        c = F.col(f"`{src.name}`")
        if src.dataType != dst.dataType:
            c = _guarded_cast(c, src.name, src.dataType, dst.dataType)
        cols.append(c.alias(src.name, metadata=src.metadata))
    return df.select(*cols)


def conform_numeric(c, name: str = "value", src_type: T.DataType | None = None) -> Column:
    """A decimal column as DECIMAL(38,9) with the same value; refuses scales above 9."""
    col = F.col(c) if isinstance(c, str) else c
    if src_type is not None:
        warehouse_type(src_type, name)
        return _guarded_cast(col, name, src_type, NUMERIC)
    return col.cast(NUMERIC)


def numeric_text(c) -> Column:
    """Plain text of a DECIMAL(38,9): nine decimals, leading '-', no exponent."""
    col = F.col(c) if isinstance(c, str) else c
    return F.call_function("format_number", col.cast(NUMERIC), F.lit("0.000000000"))


def _drop_null_elements(c: Column, dt: T.DataType) -> Column:
    if isinstance(dt, T.ArrayType):
        inner = dt.elementType
        kept = F.filter(c, lambda x: x.isNotNull())
        if isinstance(inner, (T.ArrayType, T.StructType)):
            kept = F.transform(kept, lambda x: _drop_null_elements(x, inner))
        return kept
    if isinstance(dt, T.StructType) and any(
        isinstance(f.dataType, (T.ArrayType, T.StructType)) for f in dt.fields
    ):
        rebuilt = F.struct(*[_drop_null_elements(c.getField(f.name), f.dataType).alias(f.name) for f in dt.fields])
        return F.when(c.isNotNull(), rebuilt)
    return c


def conform_repeated(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Remove NULL elements from arrays at every depth, keeping element order.

    A NULL array stays NULL; a struct element whose fields are NULL is kept.
    """
    names = columns or [f.name for f in df.schema.fields]
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.select(
        *[
            _drop_null_elements(F.col(f"`{n}`"), types[n]).alias(n) if n in names else F.col(f"`{n}`")
            for n in df.columns
        ]
    )


def null_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column: column_name and null_count, in a single pass."""
    agg = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in columns])
    return agg.select(
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("bigint").alias("null_count"))
            for c in columns
        ])).alias("r")
    ).select("r.*")


class RequiredFieldError(ValueError):
    """NULL values were found in columns that must be filled."""


def check_required(df: DataFrame, columns: list[str]) -> dict[str, int]:
    """Count NULLs in required columns and raise when any is found."""
    if not columns:
        return {}
    row = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in columns]).first()
    counts = {c: int(row[c]) for c in columns}
    bad = {c: n for c, n in counts.items() if n}
    if bad:
        raise RequiredFieldError(f"NULL values in required columns: {bad}")
    return counts
