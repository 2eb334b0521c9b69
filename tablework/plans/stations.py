"""Station analyses: stock at the start of trips, and demand forecasts."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.functions.temporal import utc_date
from tablework.ml import demand
from tablework.operators.asof import latest_before
from tablework.sources.catalog import read_table
from tablework.streaming.feed import parse_bodies, status_rows
from tablework.workspace import new_workspace


def trip_start_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every trip, the bikes and docks that its start station had last reported when it began."""
    trips = read_table(spark, tables_dir, "bike_trips").select("trip_id", F.col("start_station_id").alias("station_id"), "start_date")
    files = read_table(spark, tables_dir, "station_feed").groupBy("file_name").agg(
        F.min_by("body", F.struct("arrived_at", "drop_id")).alias("body"))
    stock = ["bikes_available", "docks_available"]
    found = latest_before(trips.dropDuplicates(["trip_id"]), status_rows(parse_bodies(files)), "station_id", "start_date", "reported_at", stock)
    return found.select("trip_id", "reported_at", *stock)


FORECAST_FROM, FORECAST_DAYS = dt.date(2024, 12, 1), 31


def station_demand_forecast(spark: SparkSession, tables_dir: str, first: dt.date = FORECAST_FROM, days: int = FORECAST_DAYS) -> DataFrame:
    """Trips per station and day of a held-out month, forecast by a model of the days before it.

    The model learns how the last quarter of the earlier days followed from the days before that quarter.
    """
    ws = new_workspace(spark, "station_demand_forecast")
    trips = read_table(spark, tables_dir, "bike_trips").select("trip_id", F.col("start_station_id").alias("station_id"), utc_date("start_date").alias("day"))
    counts = ws.checkpoint(trips.dropDuplicates(["trip_id"]).groupBy("station_id", "day").agg(F.count("*").alias("trips")), "daily_trips")
    begin = counts.where(F.col("day") < F.lit(first)).agg(F.min("day")).first()[0] or first
    learned = max(1, (first - begin).days // 4)
    past = demand.station_days(counts, begin, first - dt.timedelta(days=learned), learned)
    rows = demand.station_days(counts, begin, first, days)
    if past.isEmpty():  # a day or less to learn from: the level itself is the forecast
        out = rows.withColumn("predicted", F.col("level"))
    else:
        path = ws.path("demand_model")
        demand.fit_and_save(past, path)
        out = demand.forecast(PipelineModel.load(path), rows)
    return out.select(F.col("station_id").alias("start_station_id"), "day", "trips", "predicted")
