"""Daily demand per station: a regression on each station's earlier level and the weekend."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def station_days(counts: DataFrame, begin: dt.date, first: dt.date, days: int) -> DataFrame:
    """Each station with trips in ``[begin, first)``, for ``days`` days from ``first``.

    ``counts`` has ``station_id``, ``day`` and ``trips``.  ``level`` is the station's trips per day before ``first``, ``weekend_level`` the
    same on weekends and else 0, and ``trips`` what really started on the day.
    """
    last = first + dt.timedelta(days=days - 1)
    known = counts.where((F.col("day") >= F.lit(begin)) & (F.col("day") < F.lit(first)))
    levels = known.groupBy("station_id").agg((F.sum("trips") / max(1, (first - begin).days)).alias("level"))
    grid = levels.withColumn("day", F.explode(F.sequence(F.lit(first), F.lit(last))))
    weekend = F.dayofweek("day").isin(1, 7)
    return grid.join(counts, ["station_id", "day"], "left").select(
        "station_id", "day", "level", F.when(weekend, F.col("level")).otherwise(0.0).alias("weekend_level"),
        F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"))


def fit_and_save(rows: DataFrame, path: str) -> PipelineModel:
    """Fit trips on the levels and keep the model at ``path``."""
    features = VectorAssembler(inputCols=["level", "weekend_level"], outputCol="features")
    model = Pipeline(stages=[features, LinearRegression(labelCol="trips", predictionCol="predicted")]).fit(rows)
    model.save(path)
    return model


def forecast(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``predicted``, at least 0."""
    return model.transform(rows).withColumn("predicted", F.greatest(F.lit(0.0), F.col("predicted")))
