"""Load jobs: staged loads, reconciliation, codecs, descriptions, saved results,
merges and time-partitioned layouts."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.functions.temporal import utc_day_number
from tablework.operators.merge import merge_into
from tablework.sinks import partitioned as parts
from tablework.sinks.evolution import descriptions_frame, with_descriptions
from tablework.sinks.staged import staged_load as staged
from tablework.sinks.tables import reconciled_load, same_rows, write_table
from tablework.sources import catalog
from tablework.sources.catalog import read_table
from tablework.sources.materialize import materialize
from tablework.workspace import new_workspace, quote, shared_dir, sql_text

TRIPS = "bike_trips"
#: Trip ids that share a folder of the merged trip table.
IDS_PER_PART = 10_000_000
TRIP_COLUMNS = ["trip_id", "duration_sec", "start_date", "start_station_name", "start_station_id", "end_date",
                "end_station_name", "end_station_id", "bike_number", "zip_code", "subscriber_type", "loaded_at"]


def staged_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips loaded through a Parquet, an ORC and an Avro stage, each read back."""
    ws = new_workspace(spark, "staged_load")
    trips = read_table(spark, tables_dir, TRIPS)
    out = None
    for fmt in ("parquet", "orc", "avro"):
        table = ws.table(f"trips_{fmt}")
        staged(trips, table, stage_root=ws.root + "/stage", fmt=fmt)
        part = spark.table(table).select(F.lit(fmt).alias("format"), *TRIP_COLUMNS)
        out = part if out is None else out.unionByName(part)
    return out


def staged_load_keep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips loaded through a persistent Parquet stage that is kept afterwards."""
    ws = new_workspace(spark, "staged_load_keep")
    table = ws.table("trips")
    staged(read_table(spark, tables_dir, TRIPS), table, persistent_path=ws.root + "/kept_stage")
    return spark.table(table)


def reconcile_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows sent and rows stored by a counted load of the trips table."""
    ws = new_workspace(spark, "reconcile_load")
    sent, stored = reconciled_load(read_table(spark, tables_dir, TRIPS), ws.table("trips"))
    return spark.createDataFrame([(sent, stored)], "rows_sent bigint, rows_stored bigint")


RECONCILE_LOAD_SQL = "SELECT COUNT(*) AS rows_sent, COUNT(*) AS rows_stored FROM bike_trips"

CODECS = {"none": "none", "lz4": "lz4", "zstd": "zstd"}


def write_compressed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips written under no codec, LZ4 and ZSTD; rows read back and whether they match."""
    ws = new_workspace(spark, "write_compressed")
    trips = read_table(spark, tables_dir, TRIPS)
    rows = []
    for name, codec in CODECS.items():
        path = ws.path(f"trips_{name}")
        trips.write.option("compression", codec).parquet(path)
        back = spark.read.parquet(path)
        rows.append((name, back.count(), same_rows(trips, back)))
    return spark.createDataFrame(rows, "codec string, rows bigint, same_rows boolean")


WORD_DESCRIPTIONS = {"word": "Token as split from the text", "corpus": "Work title (old)"}
WORD_COMMENTS = {"word_count": "Occurrences in the work", "corpus": "Work title"}


def column_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Descriptions stored with the word table; a comment wins over a description."""
    ws = new_workspace(spark, "column_descriptions")
    words = with_descriptions(read_table(spark, tables_dir, "word_counts"), WORD_DESCRIPTIONS, WORD_COMMENTS)
    table = ws.table("words")
    write_table(words, table, mode="errorifexists")
    return descriptions_frame(spark, table)


TRIPS_PER_DAY_QUERY = "SELECT CAST(start_date AS DATE) AS trip_day, COUNT(*) AS trips FROM {trips} GROUP BY 1"


def materialize_query(spark: SparkSession, tables_dir: str, expiration_minutes: int = 1440) -> DataFrame:
    """Trips per day saved under a name derived from the SQL text, reused on a second call."""
    db = catalog.register_tables(spark, tables_dir, [TRIPS])
    results = db.replace("src_", "results_")  # shared by all calls on these tables
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(results)} LOCATION {sql_text(f'{shared_dir(spark)}/tablework/{results}_{uuid.uuid4().hex}')}")
    sql = TRIPS_PER_DAY_QUERY.format(trips=f"{db}.{TRIPS}")
    # SQL date casts use the session zone; pin UTC while the plan is analysed.
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    try:
        result, _ = materialize(spark, sql, results, expiration_minutes)
        again, wrote = materialize(spark, sql, results, expiration_minutes)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    if wrote:
        raise RuntimeError("a saved result was rewritten inside its reuse window")
    return again


MATERIALIZE_QUERY_SQL = (
    "SELECT CAST(timezone('UTC', start_date) AS DATE) AS trip_day, COUNT(*) AS trips FROM bike_trips GROUP BY 1"
)


def trip_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily trip exports (by UTC day of loaded_at) merged into a trip table keyed by trip id.

    The backlog is merged at once, its later days winning; the last day's export then goes into the stored table.
    """
    ws = new_workspace(spark, "trip_upsert")
    trips, day = read_table(spark, tables_dir, TRIPS).select(*TRIP_COLUMNS), utc_day_number("loaded_at")
    last = F.lit(trips.agg(F.max(day)).first()[0])
    table = ws.table("trips")
    for exports in (trips.where(~day.eqNullSafe(last)), trips.where(day.eqNullSafe(last))):
        merge_into(exports, table, "trip_id", day, F.floor(F.col("trip_id") / IDS_PER_PART))
    return spark.table(table).select(*TRIP_COLUMNS)


TRIP_UPSERT_SQL = "SELECT DISTINCT * FROM bike_trips"

GRAINS = ("HOUR", "DAY", "MONTH", "YEAR")


def write_time_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per partition after loading trips by start_date at each grain."""
    ws = new_workspace(spark, "write_time_partitioned")
    trips = read_table(spark, tables_dir, TRIPS)
    out = None
    for grain in GRAINS:
        table = ws.table(f"trips_{grain.lower()}")
        parts.write_time_partitioned(trips, table, "start_date", grain, mode="errorifexists")
        counts = spark.table(table).groupBy(parts.PARTITION_COLUMN).agg(F.count(F.lit(1)).alias("rows"))
        counts = counts.select(F.lit(grain).alias("grain"), "partition_id", "rows")
        out = counts if out is None else out.unionByName(counts)
    return out


WRITE_TIME_PARTITIONED_SQL = " UNION ALL ".join(
    f"SELECT '{g}' AS grain, strftime(timezone('UTC', start_date), '{f}') AS partition_id, COUNT(*) AS rows "
    "FROM bike_trips GROUP BY 2"
    for g, f in [("HOUR", "%Y%m%d%H"), ("DAY", "%Y%m%d"), ("MONTH", "%Y%m"), ("YEAR", "%Y")]
)


def write_ingestion_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips loaded in daily runs, partitioned by load time (each run's latest loaded_at)."""
    ws = new_workspace(spark, "write_ingestion_partitioned")
    trips = read_table(spark, tables_dir, TRIPS)
    runs = trips.groupBy(utc_day_number("loaded_at").alias("_run")).agg(F.max("loaded_at").alias("_load_time"))
    stamped = trips.withColumn("_run", utc_day_number("loaded_at")).join(runs, "_run")
    table = ws.table("trips_by_load")
    parts.write_ingestion_partitioned(stamped.select(*TRIP_COLUMNS, "_load_time"), table,
                                      load_time=F.col("_load_time"), mode="errorifexists",
                                      drop_columns=["_load_time"])
    return spark.table(table).select(*TRIP_COLUMNS, "partition_time", "partition_date")


WRITE_INGESTION_PARTITIONED_SQL = """
SELECT b.*, date_trunc('day', timezone('UTC', l.lt)) AT TIME ZONE 'UTC' AS partition_time,
       CAST(timezone('UTC', l.lt) AS DATE) AS partition_date
FROM bike_trips b JOIN (
  SELECT CAST(timezone('UTC', loaded_at) AS DATE) AS d, max(loaded_at) AS lt FROM bike_trips GROUP BY 1) l
ON CAST(timezone('UTC', b.loaded_at) AS DATE) = l.d
"""


def _day_table(spark: SparkSession, tables_dir: str, label: str, **kwargs) -> tuple[str, DataFrame]:
    ws = new_workspace(spark, label)
    trips = read_table(spark, tables_dir, TRIPS)
    table = ws.table("trips_by_day")
    parts.write_time_partitioned(trips, table, "start_date", "DAY", mode="errorifexists", **kwargs)
    return table, trips


def _partition_counts(spark: SparkSession, table: str) -> DataFrame:
    return spark.table(table).groupBy(parts.PARTITION_COLUMN).agg(F.count(F.lit(1)).alias("rows"))


RESTATED_DAY = "20240315"


def overwrite_partition(spark: SparkSession, tables_dir: str, day: str = RESTATED_DAY) -> DataFrame:
    """Restate one day of the day-partitioned trips with its distinct rows."""
    table, trips = _day_table(spark, tables_dir, "overwrite_partition")
    start = dt.datetime.strptime(day, "%Y%m%d").replace(tzinfo=dt.timezone.utc)
    day_rows = trips.where((F.col("start_date") >= F.lit(start)) & (F.col("start_date") < F.lit(start + dt.timedelta(days=1))))
    parts.overwrite_partition(day_rows.select(*TRIP_COLUMNS).distinct(), table, day)
    return _partition_counts(spark, table)


OVERWRITE_PARTITION_SQL = f"""
SELECT strftime(timezone('UTC', start_date), '%Y%m%d') AS partition_id, COUNT(*) AS rows FROM bike_trips
WHERE strftime(timezone('UTC', start_date), '%Y%m%d') <> '{RESTATED_DAY}' GROUP BY 1
UNION ALL SELECT '{RESTATED_DAY}', COUNT(*) FROM (SELECT DISTINCT * FROM bike_trips
WHERE strftime(timezone('UTC', start_date), '%Y%m%d') = '{RESTATED_DAY}') HAVING COUNT(*) > 0
"""

EXPIRATION_MS = 90 * 24 * 3600 * 1000
EXPIRY_NOW = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def expire_partitions(spark: SparkSession, tables_dir: str, now: dt.datetime = EXPIRY_NOW) -> DataFrame:
    """Day partitions left after a 90-day retention at a fixed now."""
    table, _ = _day_table(spark, tables_dir, "expire_partitions", expiration_ms=EXPIRATION_MS)
    parts.expire_partitions(spark, table, now=now)
    return _partition_counts(spark, table)


EXPIRE_PARTITIONS_SQL = """
SELECT strftime(timezone('UTC', start_date), '%Y%m%d') AS partition_id, COUNT(*) AS rows FROM bike_trips
WHERE start_date >= TIMESTAMPTZ '2024-10-04 00:00:00+00' GROUP BY 1
"""

FILTER_RANGE = (dt.date(2024, 6, 1), dt.date(2024, 6, 8))


def require_partition_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A week of trips from a table that refuses reads without a partition range."""
    table, _ = _day_table(spark, tables_dir, "require_partition_filter", require_partition_filter=True)
    try:
        parts.read_partition_range(spark, table)
    except parts.PartitionFilterRequired:
        pass
    else:
        raise RuntimeError("a read without a partition range was not refused")
    return parts.read_partition_range(spark, table, *FILTER_RANGE).select(*TRIP_COLUMNS, "partition_date")


REQUIRE_PARTITION_FILTER_SQL = """
SELECT *, CAST(timezone('UTC', start_date) AS DATE) AS partition_date FROM bike_trips
WHERE start_date >= TIMESTAMPTZ '2024-06-01 00:00:00+00' AND start_date < TIMESTAMPTZ '2024-06-08 00:00:00+00'
"""

CLUSTER_COLUMNS = ["start_station_id", "subscriber_type"]


def write_clustered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips in a day-partitioned table clustered by station then subscriber type."""
    table, _ = _day_table(spark, tables_dir, "write_clustered", cluster_by=CLUSTER_COLUMNS)
    return spark.table(table).select(*TRIP_COLUMNS)


PARTITION_RANGE = (dt.date(2024, 3, 4), dt.date(2024, 3, 11))


def scan_partition_range(spark: SparkSession, tables_dir: str, start: dt.date = PARTITION_RANGE[0],
                         end: dt.date = PARTITION_RANGE[1]) -> DataFrame:
    """Trips of the load-day partitions in [start, end), with partition time and date."""
    ws = new_workspace(spark, "scan_partition_range")
    trips = read_table(spark, tables_dir, TRIPS)
    table = ws.table("trips_by_load")
    parts.write_ingestion_partitioned(trips, table, load_time=F.col("loaded_at"), mode="errorifexists")
    return parts.read_partition_range(spark, table, start, end).select(*TRIP_COLUMNS, "partition_time",
                                                                       "partition_date")


SCAN_PARTITION_RANGE_SQL = """
SELECT *, date_trunc('day', timezone('UTC', loaded_at)) AT TIME ZONE 'UTC' AS partition_time,
       CAST(timezone('UTC', loaded_at) AS DATE) AS partition_date
FROM bike_trips
WHERE loaded_at >= TIMESTAMPTZ '2024-03-04 00:00:00+00' AND loaded_at < TIMESTAMPTZ '2024-03-11 00:00:00+00'
"""
