"""Reports on stations, literary works and image labels, and a checked copy of a database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from tablework.functions.temporal import utc_date
from tablework.sinks.copies import column_report, copy_database
from tablework.sources.catalog import read_table, register_tables
from tablework.streaming.feed import first_deliveries, parse_bodies, status_rows
from tablework.workspace import new_workspace


def station_empty_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and month, for how many seconds its stock of bikes was known, and for how many it was empty."""
    reports = status_rows(parse_bodies(first_deliveries(read_table(spark, tables_dir, "station_feed"), ("arrived_at", "drop_id"))))
    # a report holds until the station's next one; months are cut in UTC
    reports = reports.where("station_id IS NOT NULL AND reported_at IS NOT NULL").groupBy("station_id", F.unix_seconds("reported_at").alias("since")).agg(
        F.max("bikes_available").alias("bikes"))
    held = reports.withColumn("until", F.lead("since").over(W.partitionBy("station_id").orderBy("since"))).where("until IS NOT NULL AND bikes IS NOT NULL")
    first, last = (F.trunc(utc_date(F.timestamp_seconds(x)), "month") for x in ("since", F.col("until") - 1))
    months = held.withColumn("month", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))))
    start, end = (F.unix_date(x).cast("long") * 86400 for x in (F.col("month"), F.add_months("month", 1)))
    seconds = F.least("until", end) - F.greatest("since", start)
    return months.withColumn("seconds", seconds).groupBy("station_id", "month").agg(
        F.sum("seconds").alias("known_seconds"), F.sum(F.when(F.col("bikes") == 0, F.col("seconds")).otherwise(0)).alias("empty_seconds"))


def work_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cosine of the vocabularies of any two works, each word weighed by its count and by how few works have it."""
    words = read_table(spark, tables_dir, "word_counts").where("word_count > 0").groupBy("corpus", F.lower("word").alias("word")).agg(F.sum("word_count").alias("n"))
    works = words.agg(F.count_distinct("corpus").alias("works"))
    spread = words.groupBy("word").agg(F.count("*").alias("in_works"))
    weighed = words.join(spread, "word").crossJoin(F.broadcast(works))  # one row
    weighed = weighed.where("in_works < works").select("corpus", "word", (F.col("n") * F.ln(F.col("works") / F.col("in_works"))).alias("weight"))
    lengths = weighed.groupBy("corpus").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("length"))
    unit = weighed.join(lengths, "corpus").select("corpus", "word", (F.col("weight") / F.col("length")).alias("share"))
    a, b = (unit.select(F.col("corpus").alias(f"work_{x}"), "word", F.col("share").alias(f"share_{x}")) for x in "ab")
    return a.join(b, "word").where("work_a < work_b").groupBy("work_a", "work_b").agg(F.sum(F.col("share_a") * F.col("share_b")).alias("similarity"))


WORK_SIMILARITY_SQL = """
WITH words AS (SELECT corpus, lower(word) AS word, sum(word_count) AS n FROM word_counts WHERE word_count > 0 GROUP BY ALL),
weighed AS (SELECT corpus, word, n * ln((SELECT count(DISTINCT corpus) FROM words) / count(*) OVER (PARTITION BY word)) AS w FROM words),
lengths AS (SELECT corpus, sqrt(sum(w * w)) AS len FROM weighed GROUP BY 1)
SELECT a.corpus AS work_a, b.corpus AS work_b, sum(a.w * b.w) / any_value(x.len * y.len) AS similarity
FROM weighed a JOIN weighed b ON a.word = b.word AND a.corpus < b.corpus AND a.w > 0 AND b.w > 0
JOIN lengths x ON x.corpus = a.corpus JOIN lengths y ON y.corpus = b.corpus GROUP BY ALL
"""

TRUSTED_CONFIDENCE = 0.9


def image_label_trust(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per label, how many of the machine's guesses that people checked were right, above and below the trusted confidence."""
    notes = read_table(spark, tables_dir, "image_annotations").where("confidence IS NOT NULL AND NOT isnan(confidence)")
    checked = F.col("source") == "verification"
    pairs = notes.groupBy("image_id", "label_name").agg(
        F.max(F.when(F.col("source") == "machine", F.col("confidence"))).alias("machine"),
        F.coalesce(F.bool_or(checked & (F.col("confidence") == 1)), F.lit(False)).alias("right"),
        F.coalesce(F.bool_or(checked & (F.col("confidence") == 0)), F.lit(False)).alias("wrong"))
    judged = pairs.where("machine IS NOT NULL AND right <> wrong")
    sums = judged.groupBy("label_name", (F.col("machine") > TRUSTED_CONFIDENCE).alias("high")).agg(F.count("*").alias("checked"), F.count_if("right").alias("confirmed"))
    return sums.withColumn("confirmed_share", F.col("confirmed") / F.col("checked"))


IMAGE_LABEL_TRUST_SQL = f"""
WITH pairs AS (SELECT image_id, label_name, max(confidence) FILTER (source = 'machine') AS machine,
  count(*) FILTER (source = 'verification' AND confidence = 1) > 0 AS confirmed, count(*) FILTER (source = 'verification' AND confidence = 0) > 0 AS refuted
  FROM image_annotations WHERE NOT isnan(confidence) GROUP BY ALL)
SELECT label_name, machine > {TRUSTED_CONFIDENCE} AS high, count(*) AS checked, count(*) FILTER (confirmed) AS confirmed,
  count(*) FILTER (confirmed) / count(*) AS confirmed_share
FROM pairs WHERE machine IS NOT NULL AND confirmed <> refuted GROUP BY ALL
"""

COPIED_TABLES = ["word_counts", "bike_stations", "bike_trips", "forum_posts", "image_catalog", "image_annotations", "county_cases", "typed_records", "station_feed"]


def dataset_copy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All tables copied into a second database with the warehouse's types and checked row counts: what each column holds."""
    copies = new_workspace(spark, "dataset_copy").database
    copy_database(spark, register_tables(spark, tables_dir, COPIED_TABLES), copies, COPIED_TABLES)
    return column_report(spark, copies, COPIED_TABLES)
