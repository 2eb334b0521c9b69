"""Histories: how counts, trips and stored partitions developed over time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from tablework.functions.temporal import partition_id, utc_date
from tablework.sinks import partitioned as parts
from tablework.sinks.evolution import SchemaEvolutionError, append_with_evolution
from tablework.sources.catalog import partition_stats, read_table
from tablework.workspace import new_workspace


def county_new_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New cases per county and day from cumulative counts, with their seven-day average."""
    county = W.partitionBy("state_name", "county")
    days = read_table(spark, tables_dir, "county_cases").groupBy("state_name", "county", "date").agg(F.max("confirmed_cases").alias("total_cases"))
    before = F.lag("total_cases", 1, 0).over(county.orderBy("date"))
    days = days.withColumn("new_cases", F.col("total_cases") - before)
    week = county.orderBy(F.unix_date("date")).rangeBetween(-6, 0)
    return days.withColumn("avg_7_days", F.sum("new_cases").over(week) / F.lit(7.0))


COUNTY_NEW_CASES_SQL = """
WITH days AS (SELECT state_name, county, date, max(confirmed_cases) AS total_cases FROM county_cases GROUP BY ALL),
new AS (SELECT *, total_cases - lag(total_cases, 1, 0) OVER (PARTITION BY state_name, county ORDER BY date) AS new_cases FROM days)
SELECT *, sum(new_cases) OVER (PARTITION BY state_name, county ORDER BY date
  RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) / 7.0::DOUBLE AS avg_7_days FROM new
"""


def trip_duration_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and exact quartiles of their duration per start station and month, copies of trips left out."""
    trips = read_table(spark, tables_dir, "bike_trips").where("duration_sec > 0").select(
        "trip_id", "start_station_id", F.trunc(utc_date("start_date"), "month").alias("month"), "duration_sec").dropDuplicates(["trip_id"])
    quartiles = [F.expr(f"CAST(percentile_disc({p}) WITHIN GROUP (ORDER BY duration_sec) AS BIGINT) AS p{round(100 * p)}") for p in (0.25, 0.5, 0.75)]
    return trips.groupBy("start_station_id", "month").agg(F.count("*").alias("trips"), *quartiles)


TRIP_DURATION_PROFILE_SQL = """
WITH trips AS (SELECT DISTINCT trip_id, start_station_id, duration_sec,
  CAST(date_trunc('month', timezone('UTC', start_date)) AS DATE) AS month FROM bike_trips WHERE duration_sec > 0),
ranked AS (SELECT *, count(*) OVER (PARTITION BY start_station_id, month) AS n,
  count(*) OVER (PARTITION BY start_station_id, month ORDER BY duration_sec) AS upto FROM trips)
SELECT start_station_id, month, count(*) AS trips, min(duration_sec) FILTER (4 * upto >= n) AS p25,
  min(duration_sec) FILTER (2 * upto >= n) AS p50, min(duration_sec) FILTER (4 * upto >= 3 * n) AS p75
FROM ranked GROUP BY ALL
"""


def bike_relocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often bikes were moved between stations between two trips."""
    trips = read_table(spark, tables_dir, "bike_trips").select(
        "trip_id", "bike_number", "start_date", "start_station_id", "end_station_id").dropDuplicates(["trip_id"])
    left_at = F.lag("end_station_id").over(W.partitionBy("bike_number").orderBy("start_date", "trip_id"))
    moved = trips.select(left_at.alias("from_station_id"), F.col("start_station_id").alias("to_station_id"))
    return moved.where("from_station_id <> to_station_id").groupBy("from_station_id", "to_station_id").agg(F.count("*").alias("moves"))


BIKE_RELOCATIONS_SQL = """
WITH trips AS (SELECT DISTINCT trip_id, bike_number, start_date, start_station_id, end_station_id FROM bike_trips),
moved AS (SELECT lag(end_station_id) OVER (PARTITION BY bike_number ORDER BY start_date, trip_id) AS from_station_id,
  start_station_id AS to_station_id FROM trips)
SELECT from_station_id, to_station_id, count(*) AS moves FROM moved WHERE from_station_id <> to_station_id GROUP BY ALL
"""


def table_stats_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and stored bytes of each day of a day-partitioned trip table, for retention planning."""
    table = new_workspace(spark, "table_stats_partitions").table("trips")
    parts.write_time_partitioned(read_table(spark, tables_dir, "bike_trips"), table, "start_date", mode="errorifexists")
    return partition_stats(spark, table)


LOAD_GRAINS = ("HOUR", "DAY", "MONTH", "YEAR")
RETENTION_MS = 450 * 24 * 3600 * 1000
RETENTION_NOW = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def load_time_retention(spark: SparkSession, tables_dir: str, now: dt.datetime = RETENTION_NOW) -> DataFrame:
    """Trips partitioned by load time at each grain: the partitions left after a retention of 450 days."""
    ws = new_workspace(spark, "load_time_retention")
    trips = read_table(spark, tables_dir, "bike_trips")
    out = None
    for grain in LOAD_GRAINS:
        table = ws.table(f"trips_{grain.lower()}")
        parts.write_ingestion_partitioned(trips, table, F.col("loaded_at"), grain, mode="errorifexists", expiration_ms=RETENTION_MS)
        parts.expire_partitions(spark, table, now=now)
        left = spark.table(table).groupBy("partition_id").agg(F.count("*").alias("rows")).select(F.lit(grain).alias("grain"), "partition_id", "rows")
        out = left if out is None else out.unionByName(left)
    return out


LOAD_TIME_RETENTION_SQL = " UNION ALL ".join(
    f"SELECT '{grain}' AS grain, strftime(timezone('UTC', loaded_at), '{form}') AS partition_id, count(*) AS rows FROM bike_trips "
    f"WHERE date_trunc('{grain}', timezone('UTC', loaded_at)) + INTERVAL 450 DAYS > TIMESTAMP '2025-03-01' GROUP BY ALL"
    for grain, form in zip(LOAD_GRAINS, ("%Y%m%d%H", "%Y%m%d", "%Y%m", "%Y"))
)

ZIP_CODES_SINCE = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def append_partitioned_evolving(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Later trips appended with a new column to a day-partitioned, clustered table, which files them by its own layout."""
    table = new_workspace(spark, "append_partitioned_evolving").table("trips")
    trips = read_table(spark, tables_dir, "bike_trips")
    since = F.col("loaded_at") >= F.lit(ZIP_CODES_SINCE)
    parts.write_time_partitioned(trips.where(~since).drop("zip_code"), table, "start_date", mode="errorifexists", cluster_by=["start_station_id"])
    later = trips.where(since)
    try:
        append_with_evolution(later, table)
    except SchemaEvolutionError:
        append_with_evolution(later, table, allow_field_addition=True)
    else:
        raise RuntimeError("an append added a column without permission")
    columns = [c for c in trips.columns if c != "zip_code"]
    return spark.table(table).select(*columns, "zip_code", "partition_id")


APPEND_PARTITIONED_EVOLVING_SQL = """
SELECT * EXCLUDE (zip_code), CASE WHEN loaded_at >= TIMESTAMPTZ '2024-07-01 00:00:00+00' THEN zip_code END AS zip_code,
  strftime(timezone('UTC', start_date), '%Y%m%d') AS partition_id FROM bike_trips
"""


BACKFILL_SINCE = dt.datetime(2024, 12, 1, tzinfo=dt.timezone.utc)
CLEANED_PARTITIONS = ("20241101", "20241130")


def load_time_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips by load day, a backfill that names its partitions, and a month of partitions each replaced by its distinct rows."""
    ws = new_workspace(spark, "load_time_backfill")
    table = ws.table("trips")
    trips = read_table(spark, tables_dir, "bike_trips")
    late = F.col("loaded_at") >= F.lit(BACKFILL_SINCE)
    parts.write_ingestion_partitioned(trips.where(~late), table, F.col("loaded_at"), mode="errorifexists")
    parts.load_named_partitions(trips.where(late).withColumn("named", partition_id("start_date")), table, "named")
    month = F.col("partition_id").between(*CLEANED_PARTITIONS)
    cleaned = ws.checkpoint(spark.table(table).where(month).select(*trips.columns, F.col("partition_id").alias("named")).distinct(), "distinct")
    parts.load_named_partitions(cleaned, table, "named", replace=True)
    return spark.table(table).select(*trips.columns, "partition_time", "partition_date")


LOAD_TIME_BACKFILL_SQL = """
WITH filed AS (SELECT *, CAST(timezone('UTC', CASE WHEN loaded_at < TIMESTAMPTZ '2024-12-01 00:00:00+00' THEN loaded_at ELSE start_date END) AS DATE)
  AS partition_date FROM bike_trips),
kept AS (SELECT * FROM filed WHERE partition_date NOT BETWEEN DATE '2024-11-01' AND DATE '2024-11-30'
  UNION ALL SELECT DISTINCT * FROM filed WHERE partition_date BETWEEN DATE '2024-11-01' AND DATE '2024-11-30')
SELECT * EXCLUDE (partition_date), timezone('UTC', CAST(partition_date AS TIMESTAMP)) AS partition_time, partition_date FROM kept
"""
