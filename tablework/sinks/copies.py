"""Copying a database of tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.functions.types import conform_types
from tablework.sinks.tables import reconciled_load


def copy_database(spark: SparkSession, source: str, target: str, names: list[str] | None = None) -> list[str]:
    """Copy the tables ``names`` (all by default) of one database into another, widened to the warehouse's types.

    Each copy replaces an earlier one; a copy whose rows differ in number from those read fails the job.
    """
    names = names or sorted(t.name for t in spark.catalog.listTables(source) if not t.isTemporary)
    for name in names:
        reconciled_load(conform_types(spark.table(f"{source}.{name}")), f"{target}.{name}", mode="overwrite")
    return names


def column_report(spark: SparkSession, database: str, names: list[str]) -> DataFrame:
    """A row per table and column: its ``position`` and ``type``, the table's ``rows`` and the column's ``nulls``.  One pass over each table."""
    parts = []
    for name in names:
        table = spark.table(f"{database}.{name}")
        columns = [F.struct(F.lit(f.name).alias("column_name"), F.lit(i).alias("position"), F.lit(f.dataType.simpleString()).alias("type"),
                            F.count_if(F.col(f"`{f.name}`").isNull()).alias("nulls")) for i, f in enumerate(table.schema.fields, 1)]
        one = table.agg(F.count("*").alias("rows"), F.array(*columns).alias("columns"))
        parts.append(one.select("rows", F.explode("columns").alias("c")).select(F.lit(name).alias("table_name"), "c.column_name", "c.position", "c.type", "rows", "c.nulls"))
    return reduce(DataFrame.unionByName, parts)
