"""Catalog reads: tables by name, views, SQL text, and per-table statistics."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablework.workspace import quote, shared_dir, source_database, sql_text


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored in ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def register_tables(spark: SparkSession, tables_dir: str, names: list[str]) -> str:
    """Expose the Parquet tables of a folder as external catalog tables.

    Nothing is copied: each catalog entry points at the existing files, so the
    read plans are the same as a path read.  Returns the database name.
    """
    db = source_database(tables_dir)
    location = f"{shared_dir(spark)}/tablework/catalog/{db}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(db)} LOCATION {sql_text(location)}")
    for name in names:
        path = f"{tables_dir.rstrip('/')}/{name}.parquet"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {quote(db + '.' + name)} USING parquet LOCATION {sql_text(path)}"
        )
    return db


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table with its stored schema.

    A missing name raises Spark's table-not-found ``AnalysisException`` at once,
    before any job runs.
    """
    return spark.table(name)


def create_view(spark: SparkSession, view: str, source: str, columns: list[str]) -> str:
    """Define a persistent view exposing ``columns`` of ``source``."""
    cols = ", ".join(quote(c) for c in columns)
    spark.sql(f"CREATE OR REPLACE VIEW {quote(view)} AS SELECT {cols} FROM {quote(source)}")
    return view


def scan_view(spark: SparkSession, view: str, columns: list[str], condition) -> DataFrame:
    """Read ``columns`` of a view, filtered on any of its columns (returned or not).

    Spark inlines the view, so the filter and projection reach the scan of the
    underlying table.
    """
    return spark.table(view).where(condition).select(*columns)


def scan_query(spark: SparkSession, sql: str) -> DataFrame:
    """Run SQL text (SELECT or WITH) as given and return the lazy result."""
    return spark.sql(sql)


STATS_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("exists", T.BooleanType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("is_empty", T.BooleanType()),
    ]
)


def _stored_bytes(spark: SparkSession, table: str) -> int:
    """Bytes of a table's data files, from a file listing (no data read)."""
    spark.sql(f"ANALYZE TABLE {quote(table)} COMPUTE STATISTICS NOSCAN")
    for row in spark.sql(f"DESCRIBE TABLE EXTENDED {quote(table)}").collect():
        if row.col_name == "Statistics":
            return int(row.data_type.split()[0])
    return 0


def table_stats(spark: SparkSession, database: str, names: list[str]) -> DataFrame:
    """Existence, row count, stored bytes and emptiness for each requested name.

    Row counts for all present tables run as one job (a union of metadata-only
    counts); sizes come from file listings.  A missing table is reported as
    existing=false, 0 rows, 0 bytes, empty.
    """
    present = [n for n in names if spark.catalog.tableExists(f"{database}.{n}")]
    sizes = {n: _stored_bytes(spark, f"{database}.{n}") for n in present}
    info = spark.createDataFrame(
        [(n, n in sizes, sizes.get(n, 0)) for n in names],
        "table_name string, exists boolean, size_bytes bigint",
    )
    if present:
        counts = reduce(
            DataFrame.unionByName,
            [
                spark.table(f"{database}.{n}").groupBy().count().select(
                    F.lit(n).alias("table_name"), F.col("count").alias("row_count")
                )
                for n in present
            ],
        )
        info = info.join(F.broadcast(counts), "table_name", "left")
    else:
        info = info.withColumn("row_count", F.lit(None).cast("bigint"))
    row_count = F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint")
    return info.select(
        "table_name", "exists", row_count.alias("row_count"), "size_bytes",
        (row_count == 0).alias("is_empty"),
    )


def partition_stats(spark: SparkSession, table: str) -> DataFrame:
    """Rows and stored bytes of each ``partition_id`` of a table; reads file metadata and no other column."""
    files = spark.table(table).select("partition_id", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("bytes"))
    per_file = files.groupBy("partition_id", "file").agg(F.count("*").alias("n"), F.first("bytes").alias("bytes"))
    return per_file.groupBy("partition_id").agg(F.sum("n").alias("rows"), F.sum("bytes").alias("size_bytes"))
