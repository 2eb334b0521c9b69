"""Stock at the start of trips against a plain version; forecasts against the overall mean."""

import datetime as dt
import json
import os

import pytest

from tablework.operators.asof import latest_before
from tablework.plans import histories, stations
from tests.oracle import same_result


def test_latest_before(spark):
    day = dt.datetime(2024, 1, 1)
    hour = lambda h: day + dt.timedelta(hours=h)
    events = [(1, hour(1), 5), (1, hour(1), None), (1, hour(1), 7), (1, hour(30), 2), (None, hour(1), 9), (2, None, 9), (3, hour(99), 1)]
    asked = [(0, 1, hour(0)), (1, 1, hour(1)), (2, 1, hour(20)), (3, 1, hour(29)), (4, 1, hour(30)), (5, 1, hour(500)), (6, None, hour(9)),
             (7, 2, hour(9)), (8, 3, hour(9)), (9, 1, None), (2, 1, hour(20))]
    out = latest_before(spark.createDataFrame(asked, "id int, k int, t timestamp"), spark.createDataFrame(events, "k int, at timestamp, n int"), "k", "t", "at", ["n"])
    got = sorted((r.id, r.n) for r in out.collect())
    assert got == [(0, None), (1, 7), (2, 7), (2, 7), (3, 7), (4, 2), (5, 2), (6, None), (7, None), (8, None), (9, None)]


def test_trip_start_stock(spark, data_root):
    sf = os.path.join(data_root, "sf0.001")
    first, reports = {}, {}
    for r in spark.read.parquet(f"{sf}/station_feed.parquet").orderBy("arrived_at", "drop_id").collect():
        first.setdefault(r.file_name, r.body)
    number = lambda v: v if type(v) is int else None
    for body in first.values():
        try:
            rows = json.loads(body)
        except ValueError:
            continue
        for x in rows if isinstance(rows, list) else []:
            if number(x.get("station_id")) is not None and isinstance(x.get("reported_at"), str):
                at = dt.datetime.strptime(x["reported_at"], "%Y-%m-%dT%H:%M:%SZ").replace(tzinfo=dt.timezone.utc).timestamp()
                reports.setdefault(x["station_id"], []).append((at, *(-1 if (v := number(x.get(c))) is None else v for c in ("bikes_available", "docks_available"))))
    want = {}
    for t in spark.read.parquet(f"{sf}/bike_trips.parquet").collect():
        want[t.trip_id] = max((r for r in reports.get(t.start_station_id, []) if r[0] <= t.start_date.timestamp()), default=None)
    got = stations.trip_start_stock(spark, sf).collect()
    assert len(got) == len(want) and any(want.values())
    for r in got:
        have = r.reported_at and (r.reported_at.timestamp(), *(-1 if v is None else v for v in (r.bikes_available, r.docks_available)))
        assert have == want[r.trip_id]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_forecast_beats_the_mean(spark, data_root, scale):
    sf = os.path.join(data_root, scale)
    rows = stations.station_demand_forecast(spark, sf).collect()
    trips = spark.read.parquet(f"{sf}/bike_trips.parquet").where("start_date < '2024-12-01'").dropDuplicates(["trip_id"])
    n_stations = trips.select("start_station_id").distinct().count()
    first = trips.agg({"start_date": "min"}).first()[0].date()
    mean = trips.count() / n_stations / (dt.date(2024, 12, 1) - first).days
    assert len(rows) == 31 * n_stations and all(r.predicted >= 0 for r in rows)
    assert sum((r.predicted - r.trips) ** 2 for r in rows) < sum((mean - r.trips) ** 2 for r in rows)


def test_load_time_backfill(spark, data_root):
    sf = os.path.join(data_root, "sf0.001")
    ok, message = same_result(histories.load_time_backfill(spark, sf), sf, histories.LOAD_TIME_BACKFILL_SQL)
    assert ok, message
