"""ML vectors and matrices stored as marked records.

A vector or matrix column is written as its plain record form (the struct that
Spark's ML types serialize to) with a mark in the field metadata.  Reading
restores the ML type by applying a schema with the UDT to the stored files, so
no Python runs per row in either direction.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import MatrixUDT, VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MARK_KEY = "spark.type"
VECTOR = "vector"
MATRIX = "matrix"


def dense_vector(array_col) -> Column:
    """An array of numbers as a dense ML vector (NULL stays NULL; a NULL element fails)."""
    c = F.col(array_col) if isinstance(array_col, str) else array_col
    vector = array_to_vector(F.transform(c, lambda x: x.cast("double")))
    return F.when(c.isNull(), F.lit(None)).when(
        F.exists(c, lambda x: x.isNull()), F.raise_error(F.lit("a vector cannot hold a NULL element"))
    ).otherwise(vector)


def dense_matrix(array_col, num_rows: int, num_cols: int) -> Column:
    """An array of ``num_rows * num_cols`` numbers (column-major) as the record
    form of a dense ML matrix."""
    c = F.col(array_col) if isinstance(array_col, str) else array_col
    values = F.transform(c, lambda x: x.cast("double"))
    record = F.struct(
        F.lit(1).cast("tinyint").alias("type"),
        F.lit(num_rows).alias("numRows"),
        F.lit(num_cols).alias("numCols"),
        F.lit(None).cast("array<int>").alias("colPtrs"),
        F.lit(None).cast("array<int>").alias("rowIndices"),
        values.alias("values"),
        F.lit(False).alias("isTransposed"),
    )
    size_ok = F.size(c) == num_rows * num_cols
    guarded = F.when(size_ok, record).otherwise(
        F.raise_error(F.lit(f"a {num_rows}x{num_cols} matrix needs {num_rows * num_cols} values"))
    )
    return F.when(c.isNotNull(), guarded)


def to_records(df: DataFrame) -> DataFrame:
    """Mark vector and matrix columns; files store them as their plain record struct."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, VectorUDT):
            cols.append(c.alias(f.name, metadata={**f.metadata, MARK_KEY: VECTOR}))
        elif isinstance(f.dataType, MatrixUDT):
            cols.append(c.alias(f.name, metadata={**f.metadata, MARK_KEY: MATRIX}))
        else:
            cols.append(c)
    return df.select(*cols)


def mark_record(df: DataFrame, column: str, kind: str) -> DataFrame:
    """Mark an already built record column as a vector or matrix."""
    meta = next(f.metadata for f in df.schema.fields if f.name == column)
    return df.withColumn(column, F.col(f"`{column}`").alias(column, metadata={**meta, MARK_KEY: kind}))


def restored_schema(schema: T.StructType) -> T.StructType:
    """The schema with marked record columns turned back into ML types."""
    fields = []
    for f in schema.fields:
        kind = f.metadata.get(MARK_KEY)
        if kind == VECTOR:
            fields.append(T.StructField(f.name, VectorUDT(), f.nullable, f.metadata))
        elif kind == MATRIX:
            fields.append(T.StructField(f.name, MatrixUDT(), f.nullable, f.metadata))
        else:
            fields.append(f)
    return T.StructType(fields)


def read_restored(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read files written with marked records, restoring vector and matrix types."""
    stored = spark.read.format(fmt).load(path).schema
    return spark.read.format(fmt).schema(restored_schema(stored)).load(path)
