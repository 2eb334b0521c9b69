"""Loading a feed of uploaded JSON files.

Each input row is one uploaded file (``file_name``, ``body`` and arrival
details).  A body must be a JSON array of objects; each object becomes one
status row with a fixed schema.  Wrong-typed values (a quoted number, say) and
missing fields read NULL; extra fields are ignored.  A body that is not such an
array loads nothing and its file goes to quarantine.  A file name seen before
loads nothing: the names loaded so far are kept in a table of their own, so the
stream holds no state that grows with the feed, and its earliest delivery counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window as W
from pyspark.sql.streaming import StreamingQuery

from tablework.sinks.tables import table_exists
from tablework.streaming.sinks import replacing_loader, start_batches, store_batch, stream_name

STATUS_ELEMENT = T.StructType(
    [
        T.StructField("station_id", T.LongType()),
        T.StructField("bikes_available", T.LongType()),
        T.StructField("docks_available", T.LongType()),
        T.StructField("reported_at", T.StringType()),
    ]
)
STATUS_SCHEMA = T.ArrayType(STATUS_ELEMENT)
REPORTED_AT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?Z\z"


def parse_bodies(files: DataFrame) -> DataFrame:
    """Add ``reports`` (parsed array, NULL when the body is not an array of objects)."""
    # inside an object, the body must be one whole value: text or a second array after it breaks the object
    wrapped = F.concat(F.lit('{"r":'), F.col("body"), F.lit("}"))
    parsed = F.from_json(wrapped, T.StructType().add("r", STATUS_SCHEMA), {"mode": "PERMISSIVE"})["r"]
    is_array = F.regexp_like("body", F.lit(r"^\s*\["))
    valid = is_array & parsed.isNotNull() & F.forall(parsed, lambda x: x.isNotNull())
    return files.withColumn("reports", F.when(valid, parsed))


def status_rows(parsed: DataFrame) -> DataFrame:
    """One row per reported object of the valid files."""
    rows = parsed.where(F.col("reports").isNotNull()).select("file_name", F.explode("reports").alias("r"))
    reported = F.col("r.reported_at")
    with_seconds = F.regexp_replace(reported, r"(T\d{2}:\d{2})Z", "$1:00Z")
    at = F.when(reported.rlike(REPORTED_AT), F.try_to_timestamp(with_seconds))
    return rows.select(
        "file_name",
        F.col("r.station_id").alias("station_id"),
        F.col("r.bikes_available").alias("bikes_available"),
        F.col("r.docks_available").alias("docks_available"),
        at.cast("timestamp").alias("reported_at"),
    )


def quarantined(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reports").isNull()).drop("reports", "body")


def first_deliveries(files: DataFrame, order: tuple[str, ...]) -> DataFrame:
    """The earliest delivery of each file name by ``order``."""
    at = F.row_number().over(W.partitionBy("file_name").orderBy(*order))
    return files.withColumn("_nth", at).where("_nth = 1").drop("_nth")


def load_feed(files: DataFrame, status_table: str, quarantine_table: str, checkpoint: str, available_now: bool = True,
              names_table: str | None = None, order: tuple[str, ...] = ("arrived_at", "drop_id")) -> StreamingQuery:
    """Stream uploaded files into a status table and a quarantine table.

    ``names_table`` (``<status_table>_files`` by default) lists the names loaded, with the stream and batch that brought
    them.  A batch loads the earliest delivery, by ``order``, of the names that no other batch has loaded.  Each table
    stores a batch once, so a batch replayed after a crash completes what is missing; several streams can share the tables.
    """
    names_table = names_table or f"{status_table}_files"
    stream = stream_name(checkpoint)

    def load(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = first_deliveries(batch, order)
        if table_exists(spark, names_table):
            others = spark.table(names_table).where((F.col("stream_id") != stream) | (F.col("batch_id") != batch_id))
            new = new.join(others.select("file_name"), "file_name", "left_anti")
        parsed = parse_bodies(new).persist()
        try:
            store_batch(status_rows(parsed), status_table, stream, batch_id)
            store_batch(quarantined(parsed), quarantine_table, stream, batch_id)
            names = parsed.select("file_name", F.lit(stream).alias("stream_id"), F.lit(batch_id).cast("bigint").alias("batch_id"))
            store_batch(names, names_table, stream, batch_id)
        finally:
            parsed.unpersist()

    return start_batches(files, load, checkpoint, "append", available_now, (status_table, quarantine_table, names_table))


def latest_per_station(reports: DataFrame) -> DataFrame:
    """Latest report per station: greatest reported_at, then bikes, then docks (NULL lowest)."""
    best = F.max(F.struct("reported_at", "bikes_available", "docks_available")).alias("b")
    return (
        reports.where(F.col("station_id").isNotNull() & F.col("reported_at").isNotNull())
        .groupBy("station_id")
        .agg(best)
        .select("station_id", "b.reported_at", "b.bikes_available", "b.docks_available")
    )


def track_latest(files: DataFrame, table: str, checkpoint: str, staging_root: str,
                 available_now: bool = True) -> StreamingQuery:
    """Keep ``table`` equal to the latest status per station of the feed so far.

    The per-station maximum is streaming state (one row per station) kept in the
    checkpoint; after each batch the full result replaces the table atomically,
    so late, older reports never replace newer ones and restarts lose nothing.
    """
    once = files.dropDuplicates(["file_name"])
    latest = latest_per_station(status_rows(parse_bodies(once)))

    return start_batches(latest, replacing_loader(table, staging_root), checkpoint, "complete", available_now, (table,))
