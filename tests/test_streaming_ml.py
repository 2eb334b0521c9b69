"""Stream sinks, feed parsing, hold-out buckets and the text classifier on small inputs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablework.ml import holdout
from tablework.ml.labels import attach_labels, has_label_containing
from tablework.ml.text import fit_and_save, score
from tablework.streaming.feed import latest_per_station, parse_bodies, quarantined, status_rows


def _drops(spark, ws, batches):
    root = ws.path("drops")
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, "id bigint, kind string").coalesce(1).write.parquet(f"{root}/d{i:03d}")
    return root


def _stream(spark, root):
    return spark.readStream.schema("id bigint, kind string").option("maxFilesPerTrigger", 1).option(
        "recursiveFileLookup", "true").parquet(root)


def test_feed_parsing_rules(spark):
    # made-up feed bodies, including broken ones
    bodies = [
        ("ok.json", '[{"station_id": 1, "bikes_available": 3, "docks_available": 4, "reported_at": "2024-03-05T10:11:12Z", "note": "x"}]'),
        ("typed.json", '[{"station_id": 2, "bikes_available": "3", "reported_at": "2024-03-05T10:11:12Z"}]'),
        ("cut.json", '[{"station_id": 3, "bikes_av'),
        ("html.json", "<html><body>502 Bad Gateway</body></html>"),
        ("empty.json", ""),
        ("object.json", '{"station_id": 4}'),
    ]
    df = spark.createDataFrame(bodies, "file_name string, body string")
    parsed = parse_bodies(df)
    rows = {r.file_name: r for r in status_rows(parsed).collect()}
    assert set(rows) == {"ok.json", "typed.json"}
    assert rows["ok.json"].reported_at == dt.datetime(2024, 3, 5, 10, 11, 12)
    assert rows["typed.json"].bikes_available is None and rows["typed.json"].docks_available is None
    assert sorted(r.file_name for r in quarantined(parsed).collect()) == ["cut.json", "empty.json", "html.json", "object.json"]


def test_latest_report_wins(spark):
    t = dt.datetime(2024, 1, 1, 12, 0)
    df = spark.createDataFrame(
        [(1, t, 3, 1), (1, t - dt.timedelta(days=3), 9, 9), (1, t, 5, None), (2, None, 1, 1), (None, t, 1, 1)],
        "station_id bigint, reported_at timestamp, bikes_available bigint, docks_available bigint")
    got = [tuple(r) for r in latest_per_station(df).collect()]
    assert got == [(1, t, 5, None)]


def test_holdout_buckets_are_stable_and_spread(spark):
    df = spark.range(20_000).withColumnRenamed("id", "post_id")
    b = df.select(holdout.bucket("post_id").alias("b"), holdout.is_holdout(holdout.bucket("post_id")).alias("h"))
    stats = b.agg(F.min("b"), F.max("b"), F.avg(F.col("h").cast("double"))).first()
    assert stats[0] == 0 and stats[1] == 100 and 0.085 <= stats[2] <= 0.115
    first = [r.b for r in b.limit(50).collect()]
    assert first == [r.b for r in b.limit(50).collect()]


def test_classifier_learns_separable_text(spark, ws):
    # made-up posts: one vocabulary for high scores, another for low
    rows = [(i, ("great answer works " if i % 2 else "broken question fails ") + f"w{i}", float(i % 2))
            for i in range(200)]
    df = spark.createDataFrame(rows, "post_id bigint, text string, label double")
    model = fit_and_save(df, ws.path("model"))
    scored = {r.post_id: r for r in score(model, df.drop("label"), "post_id").collect()}
    assert all(scored[i].prediction == float(i % 2) for i in range(200))
    assert all(0.0 <= r.probability <= 1.0 for r in scored.values())


def test_labels_sorted_with_placeholder(spark):
    items = spark.createDataFrame([("i1",), ("i2",)], "image_id string")
    notes = spark.createDataFrame(
        [("i1", "Bird", 0.95), ("i1", "Animal", 0.99), ("i1", "Bird", 0.97), ("i1", "Tree", 0.9), ("i1", "X", None),
         ("i2", "Bird", 0.5), ("zz", "Cat", 1.0)], "image_id string, display_name string, confidence double")
    got = {r.image_id: r.labels for r in attach_labels(items, notes, "image_id", "display_name", "confidence").collect()}
    assert got == {"i1": ["Animal", "Bird"], "i2": ["No labels detected"]}
    enriched = attach_labels(items, notes, "image_id", "display_name", "confidence")
    assert [r.image_id for r in enriched.where(has_label_containing("Bird")).collect()] == ["i1"]


def test_label_with_caller_function(spark):
    from tablework.ml.labels import label_with

    def rule(v):
        return [(v.upper(), 0.95), (v + "?", 0.2)] if v != "none" else []

    df = spark.createDataFrame([("a",), ("none",), (None,)], "v string")
    got = [r.labels for r in label_with(df, "v", rule).collect()]
    assert got == [["A"], ["No labels detected"], ["No labels detected"]]


def test_feed_bodies_and_times(spark):
    from tablework.streaming.feed import parse_bodies, status_rows

    one = '{"station_id": 1, "reported_at": "%s"}'
    bodies = {  # made-up uploads, some damaged on purpose
        "newline": "\n\t[" + one % "2024-05-01T10:11:12.250Z" + "]\n", "minute": "[" + one % "2024-05-01T10:11Z" + "]", "empty": "[]",
        "tail": "[" + one % "" + "] junk", "two": "[{}][{}]", "null": "[null]", "object": "{}", "blank": "", "html": "<html>", "cut": '[{"station_id": 1',
    }
    parsed = parse_bodies(spark.createDataFrame(list(bodies.items()), "file_name string, body string"))
    assert {r.file_name for r in parsed.where("reports IS NOT NULL").collect()} == {"newline", "minute", "empty"}
    at = {r.file_name: r.t for r in status_rows(parsed).selectExpr("file_name", "cast(reported_at AS string) AS t").collect()}
    assert at == {"newline": "2024-05-01 10:11:12.25", "minute": "2024-05-01 10:11:00"}
