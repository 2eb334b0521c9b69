"""Reports, differences, copies, erasures and saved results against plain versions."""

import calendar
import datetime as dt
import threading
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tablework.operators.differences import table_differences
from tablework.plans import reports
from tablework.sinks import partitioned as parts
from tablework.sinks.erasure import erase_rows
from tablework.sources import materialize as saved
from tablework.streaming.feed import load_feed, parse_bodies, status_rows

UTC = dt.timezone.utc


def test_station_empty_time_matches_plain_version(spark, sf001):
    feed = spark.read.parquet(f"{sf001}/station_feed.parquet")
    first = {}
    for r in sorted(feed.collect(), key=lambda r: (r.arrived_at, r.drop_id)):
        first.setdefault(r.file_name, r)
    stock = defaultdict(dict)
    for r in status_rows(parse_bodies(spark.createDataFrame(list(first.values()), feed.schema))).where("station_id IS NOT NULL AND reported_at IS NOT NULL").collect():
        at = calendar.timegm(r.reported_at.timetuple())
        stock[r.station_id][at] = max(stock[r.station_id].get(at, -1), -1 if r.bikes_available is None else r.bikes_available)
    want = defaultdict(lambda: [0, 0])
    for station, reported in stock.items():
        times = sorted(reported)
        for since, until in zip(times, times[1:]):
            while since < until and reported[max(t for t in times if t <= since)] >= 0:
                day = dt.datetime.fromtimestamp(since, UTC).date().replace(day=1)
                end = min(until, calendar.timegm(((day.replace(day=28) + dt.timedelta(days=4)).replace(day=1)).timetuple()))
                want[station, day][0] += end - since
                want[station, day][1] += (end - since) * (reported[max(t for t in times if t <= since)] == 0)
                since = end
    got = {(r.station_id, r.month): [r.known_seconds, r.empty_seconds] for r in reports.station_empty_time(spark, sf001).collect()}
    assert got == dict(want)


def test_differences_at_every_depth(spark):
    schema = "id bigint, x double, s string, l array<struct<a: int>>"
    old = [(1, float("nan"), "a", [(1,)]), (2, 1.0, None, []), (3, None, "", None), (4, 0.0, "z", [(1,), (2,)]), (5, 1.0, "gone", None), (6, 1.0, "A", [None])]
    new = [(1, float("nan"), "a", [(1,)]), (2, 1.0, "", None), (3, None, "", None), (4, None, "z", [(2,), (1,)]), (6, 1.0, "a", [None]), (7, None, None, None)]
    old, new = (spark.createDataFrame(rows, schema) for rows in (old, new))
    got = {r.id: (r.change, r.columns) for r in table_differences(old, new, "id").collect()}
    assert got == {2: ("changed", ["s", "l"]), 4: ("changed", ["x", "l"]), 5: ("removed", None), 6: ("changed", ["s"]), 7: ("added", None)}
    swapped = {r.id: (r.change, r.columns) for r in table_differences(new, old, "id").collect()}
    other = {"added": "removed", "removed": "added", "changed": "changed"}
    assert swapped == {i: (other[c], n) for i, (c, n) in got.items()}


def test_copied_columns(spark, sf001):
    rows = {(r.table_name, r.column_name): r for r in reports.dataset_copy(spark, sf001).collect()}
    for name in reports.COPIED_TABLES:
        source = spark.read.parquet(f"{sf001}/{name}.parquet")
        own = [rows[name, c] for c in source.columns]
        assert [r.position for r in own] == list(range(1, len(own) + 1)) and {r.rows for r in own} == {source.count()}
        assert [r.nulls for r in own] == list(source.agg(*[F.count_if(F.col(c).isNull()) for c in source.columns]).first())
    assert rows["typed_records", "qty_byte"].type == "bigint" and rows["typed_records", "friends"].type == "array<struct<age:bigint,links:array<struct<uri:string>>>>"


def test_erasing_from_rows_without_a_time(spark, ws):
    t = ws.table("posts")
    rows = [(1, None, 0), (2, None, 1), (2, dt.datetime(2031, 1, 3, tzinfo=UTC), 2)]
    parts.write_time_partitioned(spark.createDataFrame(rows, "owner bigint, at timestamp, id int"), t, "at", "MONTH", mode="errorifexists")
    erase_rows(t, "owner", spark.createDataFrame([(1,)], "user bigint"), ws.path("erasure"))
    assert sorted(r.id for r in spark.table(t).collect()) == [1, 2]


def test_callers_at_once_save_a_result_once(spark, ws):
    sql = "SELECT id % 7 AS k, count(*) AS n FROM range(200000) GROUP BY 1"
    sessions, out = [spark.newSession() for _ in range(4)], []
    threads = [threading.Thread(target=lambda s=s: out.append(saved.materialize(s, sql, ws.database))) for s in sessions]
    for t in threads:
        t.start()
    for t in threads:
        t.join()
    assert sorted(wrote for _, wrote in out) == [False, False, False, True] and {df.count() for df, _ in out} == {7}
    assert [t.name for t in spark.catalog.listTables(ws.database)] == [saved.result_name(ws.database, sql).split(".")[1]]


def test_failed_and_stale_claims_are_released(spark, ws, monkeypatch):
    with pytest.raises(Exception, match="boom"):
        saved.materialize(spark, "SELECT raise_error('boom') AS x", ws.database)
    assert not spark.catalog.listTables(ws.database)
    name = saved.result_name(ws.database, "SELECT 1 AS x").replace(".result_", ".claim_")
    assert saved._claim(spark, name) and not saved._claim(spark, name)
    monkeypatch.setattr(saved, "CLAIM_MINUTES", 0)  # its owner was lost
    assert saved.materialize(spark, "SELECT 1 AS x", ws.database)[1]


def test_earliest_delivery_counts_within_and_across_batches(spark, ws):
    # made-up uploads: each body names the delivery that brought it
    at = lambda minute: dt.datetime(2031, 1, 1, 0, minute, tzinfo=UTC)
    body = lambda n: f'[{{"station_id": {n}}}]'
    schema, source = "file_name string, arrived_at timestamp, drop_id bigint, body string", ws.path("feed")
    status, bad = ws.table("status"), ws.table("bad")

    def run(rows, checkpoint="/ckpt"):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)
        load_feed(spark.readStream.schema(schema).parquet(source), status, bad, ws.root + checkpoint).awaitTermination()
        return sorted(r.station_id for r in spark.table(status).collect())

    assert run([("a", at(5), 1, body(15)), ("a", at(3), 9, body(13)), ("b", at(4), 3, body(23)), ("b", at(4), 2, body(22)), ("c", at(1), 4, "oops")]) == [13, 22]
    assert run([("a", at(1), 5, body(11)), ("c", at(9), 6, body(3)), ("d", at(9), 7, "[]"), ("e", at(9), 8, body(51))]) == [13, 22, 51]
    assert run([("d", at(9), 10, body(41))], "/lost") == [13, 22, 51]  # all batches again, under another checkpoint
    assert [r.file_name for r in spark.table(bad).collect()] == ["c"]
