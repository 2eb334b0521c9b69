"""Erasing rows for good from a partitioned table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.sinks.layout import PARTITION_COLUMN, one_of
from tablework.sinks.partitioned import restate_partitions
from tablework.sinks.tables import stored_name
from tablework.workspace import quote, sql_text


def erase_rows(table: str, column: str, values: DataFrame, staging: str) -> DataFrame:
    """Erase the rows of ``table`` whose ``column`` equals one of ``values`` (one column); NULL equals nothing.

    Only partitions that hold such rows are rewritten, and their old files go.  What stays of them is first written to the
    folder ``staging``, so a failure before the rewrite keeps the old rows, and running it again completes the work.  Returns a row
    per partition: ``partition_id``, ``rows_before``, ``rows_left`` and ``changed``; a partition left empty is dropped.  Files
    that other functions have replaced, and that stay for their readers, are not part of the table: remove those first.
    """
    spark = values.sparkSession
    table = stored_name(spark, table)
    erased = values.select(F.col(values.columns[0]).alias("_value")).where("_value IS NOT NULL").distinct().withColumn("_gone", F.lit(True))
    marked = spark.table(table).join(erased, F.col(column) == F.col("_value"), "left")
    counts = marked.groupBy(PARTITION_COLUMN).agg(F.count("*").alias("rows_before"), F.count_if(F.col("_gone").isNull()).alias("rows_left"))
    counts.withColumn("changed", F.col("rows_left") < F.col("rows_before")).write.parquet(f"{staging}/counts")
    counts = spark.read.parquet(f"{staging}/counts")

    changed = [tuple(r) for r in counts.where("changed").select(PARTITION_COLUMN, "rows_left").collect()]  # one per partition
    within = one_of(F.col(PARTITION_COLUMN), [p for p, n in changed if n])
    if any(n for _, n in changed):
        marked.where(within & F.col("_gone").isNull()).select(*spark.table(table).columns).write.parquet(f"{staging}/kept")
        restate_partitions(spark.read.parquet(f"{staging}/kept"), table)
    for p, n in changed:
        if not n:
            spark.sql(f"ALTER TABLE {quote(table)} DROP IF EXISTS PARTITION ({PARTITION_COLUMN}={'NULL' if p is None else sql_text(p)})")
    spark.catalog.refreshTable(table)
    return counts
