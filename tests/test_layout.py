"""Every kind of load follows the partitioning, clustering and required columns of the table it loads into."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tablework.functions.types import RequiredFieldError
from tablework.sinks import partitioned as parts
from tablework.sinks.evolution import append_with_evolution, set_required
from tablework.sinks.layout import LayoutMismatchError
from tablework.sinks.staged import staged_load
from tablework.sinks.tables import table_properties, write_direct, write_table
from tests.oracle import same_result
from tablework.plans import histories

SCHEMA = "at timestamp, shop int, sold bigint"


def _sales(spark, *rows):
    return spark.createDataFrame([(dt.datetime(2031, 5, day, 7, tzinfo=dt.timezone.utc), shop, sold) for day, shop, sold in rows], SCHEMA)


def _table(spark, ws):
    t = ws.table("sales")
    parts.write_time_partitioned(_sales(spark, (4, 1, 10), (5, 2, 20)), t, "at", mode="errorifexists", cluster_by=["shop"])
    set_required(spark, t, ["shop"])
    return t


LOADS = {
    "append": write_table,
    "overwrite": lambda df, t: write_table(df, t, "overwrite"),
    "direct": write_direct,
    "evolving": append_with_evolution,
}


@pytest.mark.parametrize("kind", [*LOADS, "staged"])
def test_loads_follow_the_table(spark, ws, kind):
    t = _table(spark, ws)
    load = LOADS.get(kind) or (lambda df, table: staged_load(df, table, stage_root=ws.root + "/stage"))
    with pytest.raises(RequiredFieldError):
        load(_sales(spark, (5, None, 1)), t)
    load(_sales(spark, (5, 3, 30), (6, 1, 40)), t)
    ids = {r.sold: r.partition_id for r in spark.table(t).collect()}
    assert ids == ({} if kind == "overwrite" else {10: "20310504", 20: "20310505"}) | {30: "20310505", 40: "20310506"}
    got = parts.read_partition_range(spark, t, dt.date(2031, 5, 5), dt.date(2031, 5, 7))
    assert sorted(r.sold for r in got.collect()) == ([30, 40] if kind == "overwrite" else [20, 30, 40])
    assert table_properties(spark, t)[parts.PROP_CLUSTER] == "shop"


def test_another_grain_and_missing_required_column_are_refused(spark, ws):
    t = _table(spark, ws)
    with pytest.raises(LayoutMismatchError):
        parts.write_time_partitioned(_sales(spark, (6, 1, 1)), t, "at", "MONTH")
    with pytest.raises(RequiredFieldError):
        append_with_evolution(_sales(spark, (6, 1, 1)).drop("shop"), t)
    append_with_evolution(_sales(spark, (6, 1, 1)).drop("shop"), t, allow_field_relaxation=True)
    assert spark.table(t).where("shop IS NULL AND partition_id = '20310506'").count() == 1


@pytest.mark.parametrize("grain,pid", [("HOUR", "2031050407"), ("DAY", "20310504"), ("MONTH", "203105"), ("YEAR", "2031")])
def test_load_time_partitions(spark, ws, grain, pid):
    t = ws.table("by_load")
    parts.write_ingestion_partitioned(_sales(spark, (4, 1, 10)), t, F.col("at"), grain, mode="errorifexists")
    parts.load_partition(_sales(spark, (28, 2, 20)), t, pid)
    assert {(r.sold, r.partition_id) for r in spark.table(t).collect()} == {(10, pid), (20, pid)}
    parts.overwrite_partition(_sales(spark, (28, 3, 30)), t, pid)
    parts.load_named_partitions(_sales(spark, (1, 3, 35)).withColumn("name", F.lit(pid)), t, "name")
    assert {(r.sold, r.partition_id) for r in spark.table(t).collect()} == {(30, pid), (35, pid)}
    parts.load_named_partitions(_sales(spark, (1, 3, 30)).withColumn("name", F.lit(pid)), t, "name", replace=True)
    write_table(_sales(spark, (4, 4, 40)), t)  # loaded now
    assert {r.sold: r.partition_id == pid for r in spark.table(t).collect()} == {30: True, 40: False}
    later = dt.datetime(2032, 1, 1, tzinfo=dt.timezone.utc)
    assert pid in parts.expire_partitions(spark, t, now=later, expiration_ms=1000)


@pytest.mark.parametrize("job,sql", [
    (histories.county_new_cases, histories.COUNTY_NEW_CASES_SQL),
    (histories.trip_duration_profile, histories.TRIP_DURATION_PROFILE_SQL),
    (histories.bike_relocations, histories.BIKE_RELOCATIONS_SQL),
    (histories.load_time_retention, histories.LOAD_TIME_RETENTION_SQL),
    (histories.append_partitioned_evolving, histories.APPEND_PARTITIONED_EVOLVING_SQL),
], ids=lambda x: getattr(x, "__name__", ""))
def test_histories_match_sql(spark, data_root, job, sql):
    ok, msg = same_result(job(spark, f"{data_root}/sf0.001"), f"{data_root}/sf0.001", sql)
    assert ok, msg


def test_partition_stats_cover_the_table(spark, data_root):
    rows = histories.table_stats_partitions(spark, f"{data_root}/sf0.001").collect()
    assert sum(r.rows for r in rows) == spark.read.parquet(f"{data_root}/sf0.001/bike_trips.parquet").count()
    assert all(r.size_bytes > 0 for r in rows)
