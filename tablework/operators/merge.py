"""Keyed merges (upserts) and restatement of the partitions late rows touch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablework.sinks.layout import cluster, folder_columns
from tablework.sinks.partitioned import PARTITION_COLUMN, PROP_FIELD, PROP_GRAIN, restate_partitions, with_partition_id
from tablework.sinks.rewrites import in_partitions, swap_files
from tablework.sinks.tables import stored_name, table_exists, table_properties, write_table
from tablework.workspace import quote, sql_text

#: The folder column of tables that are merged in place.
KEY_PART = "key_part"


def upsert(target: DataFrame | None, updates: DataFrame, key: str, batch_order: Column) -> DataFrame:
    """Merge ``updates`` into ``target`` by ``key``: a later batch replaces, a new key inserts.

    ``batch_order`` ranks the update batches (for instance the load day); the
    target ranks below every batch.  One shuffle on the key picks, per key, the
    row of the latest batch with ``max_by``, a partial aggregate, so merging
    many batches at once equals merging them one after another.
    """
    cols = updates.columns
    ranked = updates.select(batch_order.cast("bigint").alias("_order"), *cols)
    if target is not None:
        ranked = target.select(F.lit(None).cast("bigint").alias("_order"), *cols).unionByName(ranked)
    row = F.struct(*[F.col(f"`{c}`") for c in cols])
    order = F.coalesce(F.col("_order"), F.lit(-(2**62)))
    merged = ranked.groupBy(key).agg(F.max_by(row, order).alias("_row"))
    return merged.select("_row.*")


def merge_into(updates: DataFrame, table: str, key: str, batch_order: Column, part: Column) -> int:
    """Merge ``updates`` into ``table`` by ``key`` and rewrite only the parts that change; returns how many those are.

    ``part`` is a whole number computed from the key, such as a range of ids; it names the row's folder (``key_part``), so
    updates of few ranges read and write few folders.  A missing table is created.  Of several updates of a key the latest
    batch counts.  A part whose updates all equal its rows keeps its files, so merging a batch again writes nothing.  NULL is
    a key like any other.  Each part changes in one step; after a failure between two parts, merging again completes the work.
    """
    spark = updates.sparkSession
    newest = upsert(None, updates, key, batch_order).withColumn(KEY_PART, part.cast("bigint"))
    if not table_exists(spark, table):
        write_table(cluster(newest, [KEY_PART], [key]), table, mode="errorifexists", partition_by=[KEY_PART])
        return spark.table(table).select(KEY_PART).distinct().count()
    table = stored_name(spark, table)
    if folder_columns(spark, table) != [KEY_PART]:
        raise ValueError(f"{table} is not partitioned by {KEY_PART}")
    newest = newest.persist()
    try:
        columns = spark.table(table).columns
        row = F.struct(*[F.col(f"`{c}`") for c in columns])
        current = spark.table(table).where(in_partitions([KEY_PART], newest))
        same_key = F.col(f"n.{KEY_PART}").eqNullSafe(F.col(f"c.{KEY_PART}")) & F.col(f"n.`{key}`").eqNullSafe(F.col(f"c.`{key}`"))
        pairs = newest.select(KEY_PART, key, row.alias("new")).alias("n").join(
            current.select(KEY_PART, key, row.alias("old")).alias("c"), same_key, "left")
        changed = pairs.where(~F.col("new").eqNullSafe(F.col("old"))).select(f"n.{KEY_PART}").distinct().persist()
        parts = [r[0] for r in changed.collect()]  # one value per folder
        if parts:
            chosen = in_partitions([KEY_PART], changed)
            kept = current.where(chosen).alias("c").join(newest.alias("n"), same_key, "left_anti")
            for p in parts:
                spark.sql(f"ALTER TABLE {quote(table)} ADD IF NOT EXISTS PARTITION ({KEY_PART}={'NULL' if p is None else sql_text(str(p))})")
            swap_files(table, cluster(kept.unionByName(newest.where(chosen)), [KEY_PART], [key]), changed)
        changed.unpersist()
        return len(parts)
    finally:
        newest.unpersist()


def restate_touched(table: str, late: DataFrame, keep: callable) -> DataFrame:
    """Replace each partition that ``late`` rows touch by the distinct rows of both loads.

    Untouched partitions keep their files.  ``keep`` materializes the new content
    of the touched partitions (a table cannot be overwritten while it is read).
    Returns the distinct partition ids that were restated, as a DataFrame.
    """
    spark = late.sparkSession
    props = table_properties(spark, table)
    field, grain = props[PROP_FIELD], props.get(PROP_GRAIN, "DAY")
    late_ids = with_partition_id(late, field, grain)
    touched = late_ids.select(PARTITION_COLUMN).distinct()
    current = spark.table(table)
    data_cols = [c for c in current.columns if c != PARTITION_COLUMN]
    same = F.col(f"c.{PARTITION_COLUMN}").eqNullSafe(F.col(f"t.{PARTITION_COLUMN}"))  # rows without a time are a partition too
    existing = current.alias("c").join(touched.alias("t"), same, "left_semi").select(*data_cols)
    content = keep(existing.unionByName(late.select(*data_cols)).distinct())
    restate_partitions(content, table)
    return keep(touched)
