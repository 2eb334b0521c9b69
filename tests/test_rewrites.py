"""Replaceable tables, streams into existing tables, compaction, clustering and counted loads on small rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tablework.sinks import partitioned as parts
from tablework.sinks.evolution import append_with_evolution
from tablework.sinks.tables import (
    NotReplaceableError,
    ReconciliationError,
    SchemaMismatchError,
    reconciled_load,
    replace_table,
    same_rows,
    set_properties,
    table_properties,
    write_table,
)

SCHEMA = "at timestamp, shop int, sold bigint"


def sales(spark, *rows):
    return spark.createDataFrame([(dt.datetime(2031, 5, day, 7, tzinfo=dt.timezone.utc) if day else None, shop, sold) for day, shop, sold in rows], SCHEMA)


def by_day(df, table, **options):
    parts.write_time_partitioned(df, table, "at", mode="errorifexists", cluster_by=["shop"], **options)
    return table


def contents(spark, table):
    return sorted((r.partition_id, r.sold) for r in spark.table(table).collect())


def test_partitioned_table_is_replaced_in_one_step(spark, ws):
    t = by_day(sales(spark, (4, 1, 10), (5, 2, 20)), ws.table("sales"), replaceable=True)
    set_properties(spark, t, {"steward": "shops"})
    held = spark.table(t)
    failing = sales(spark, (6, 1, 30)).withColumn("sold", F.raise_error(F.lit("boom")).cast("bigint"))
    with pytest.raises(Exception, match="boom"):
        replace_table(failing, t, expected_rows=1)
    with pytest.raises(ReconciliationError):
        replace_table(sales(spark, (6, 1, 30)), t, expected_rows=2)
    assert contents(spark, t) == [("20310504", 10), ("20310505", 20)]
    assert replace_table(sales(spark, (5, 1, 30), (6, 1, 40)), t) == 2
    assert contents(spark, t) == [("20310505", 30), ("20310506", 40)] == [(p, s) for p, s in contents(spark, t)]
    assert sorted(r.sold for r in held.collect()) == [10, 20]  # a reader that began before
    # every load goes on as before
    write_table(sales(spark, (6, 2, 50)), t)
    parts.overwrite_partition(sales(spark, (5, 3, 60)), t, "20310505")
    append_with_evolution(sales(spark, (7, 1, 70)).withColumn("note", F.lit("x")), t, allow_field_addition=True)
    assert contents(spark, t) == [("20310505", 60), ("20310506", 40), ("20310506", 50), ("20310507", 70)]
    assert table_properties(spark, t)["steward"] == "shops" and table_properties(spark, t)[parts.PROP_CLUSTER] == "shop"
    assert [r.sold for r in parts.read_partition_range(spark, t, dt.date(2031, 5, 7), dt.date(2031, 5, 8)).collect()] == [70]
    assert parts.expire_partitions(spark, t, now=dt.datetime(2031, 5, 7, tzinfo=dt.timezone.utc), expiration_ms=86_400_000) == ["20310505", "20310506"]
    write_table(sales(spark, (9, 1, 90)).withColumn("note", F.lit("y")), t, "overwrite")
    assert contents(spark, t) == [("20310509", 90)]


def test_other_partitioned_tables_refuse_replacement(spark, ws):
    t = by_day(sales(spark, (4, 1, 10)), ws.table("sales"))
    with pytest.raises(NotReplaceableError):
        replace_table(sales(spark, (5, 2, 20)), t, ws.root + "/swap")
    assert contents(spark, t) == [("20310504", 10)]


def test_append_refuses_unknown_columns(spark, ws):
    for t in (by_day(sales(spark, (4, 1, 10)), ws.table("days")), ws.table("plain")):
        write_table(sales(spark, (4, 1, 11)), t)
        with pytest.raises(SchemaMismatchError, match="note"):
            write_table(sales(spark, (4, 1, 12)).withColumn("note", F.lit("x")), t)
        assert "note" not in spark.table(t).columns and 12 not in [r.sold for r in spark.table(t).collect()]


def test_counted_load_reads_its_source_once(spark, ws):
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for b in batches:
            seen.add(b.num_rows)
            yield b

    rows = spark.range(1000).mapInArrow(count, "id bigint")
    assert reconciled_load(rows, ws.table("counted")) == (1000, 1000) and seen.value == 1000
    assert reconciled_load(rows, ws.table("counted"), mode="append") == (1000, 1000)
