"""CSV exports that read back to the same rows.

Spark's CSV writer trims leading and trailing blanks by default, escapes
quotes with a backslash and writes NULL and the empty string alike.  An export
here keeps blanks, doubles embedded quotes, quotes an empty string, writes NULL
as ``\\N`` (so a value that is exactly ``\\N`` cannot be told from NULL) and
writes a header; ``read_csv_export`` applies the matching options, reads values
spanning lines, and uses the caller's schema (no inference pass).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\\N",
}


def export_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as a folder of CSV files with a header."""
    df.write.options(**CSV_OPTIONS).mode(mode).csv(path)


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export written by ``export_csv`` with the given schema."""
    return spark.read.options(**CSV_OPTIONS).option("multiLine", "true").schema(schema).csv(path)
