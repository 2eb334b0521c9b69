"""As-of join: for each row, the latest earlier row of another table with the same key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from tablework.functions.temporal import utc_date


def latest_before(rows: DataFrame, events: DataFrame, key: str, row_time: str, event_time: str, values: list[str]) -> DataFrame:
    """``rows`` with ``event_time`` and ``values`` of their key's latest event at or before ``row_time``.

    Of events at the same time that with the greatest ``values`` wins, NULL lowest.  Rows without such an event, or with a
    NULL key or time, get NULLs.  A key is worked on day by day, so one with most of the rows spreads over many tasks: rows look
    among the events of their own day first, and then take the last event of the days before.
    """
    event = F.struct(F.col(event_time), *values)
    events = events.where(F.col(key).isNotNull() & F.col(event_time).isNotNull()).select(
        F.col(key).alias("_key"), utc_date(event_time).alias("_day"), F.col(event_time).alias("_at"), event.alias("_event"))
    asked = rows.select(F.col(key).alias("_key"), utc_date(row_time).alias("_day"), F.col(row_time).alias("_at"), F.struct("*").alias("_row"))

    same_day = W.partitionBy("_key", "_day").orderBy("_at", F.col("_row").isNotNull(), "_event")
    found = asked.unionByName(events, allowMissingColumns=True).withColumn(
        "_event", F.last("_event", ignorenulls=True).over(same_day.rowsBetween(W.unboundedPreceding, W.currentRow))).where("_row IS NOT NULL")

    # one row per key and day from here on
    days = asked.select("_key", "_day").distinct().unionByName(
        events.groupBy("_key", "_day").agg(F.max("_event").alias("_last")), allowMissingColumns=True)
    days = days.groupBy("_key", "_day").agg(F.max("_last").alias("_last"))
    before = W.partitionBy("_key").orderBy("_day").rowsBetween(W.unboundedPreceding, -1)
    days = days.withColumn("_earlier", F.last("_last", ignorenulls=True).over(before)).where("_earlier IS NOT NULL")
    joined = found.join(days.select("_key", "_day", "_earlier"), ["_key", "_day"], "left")
    return joined.select("_row.*", F.coalesce("_event", "_earlier").alias("_event")).select(*rows.columns, "_event.*")
