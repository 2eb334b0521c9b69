"""Analysis jobs: word counts, tags, summaries, frequencies, joins, labels and models."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.functions.temporal import utc_date
from tablework.ml import holdout
from tablework.ml.labels import attach_labels, has_label_containing, label_with
from tablework.ml.text import fit_and_save, score
from tablework.operators.aggregates import describe_columns, frequency, ratio_of_sums, top_per_group, unnest_counts
from tablework.operators.joins import salted_join
from tablework.operators.ordering import top_k as top_k_rows
from tablework.sinks.export import export_csv
from tablework.sinks.tables import write_table
from tablework.sources.catalog import read_table
from tablework.workspace import new_workspace

# --- word_count_report ----------------------------------------------------------


def word_totals(words: DataFrame) -> DataFrame:
    """Total count per word over positive counts, skipping words with a straight apostrophe."""
    kept = words.where((F.col("word_count") > 0) & ~F.col("word").contains("'"))
    return kept.groupBy("word").agg(F.sum("word_count").cast("bigint").alias("word_count_sum"))


def word_count_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word totals across all works, largest first, also exported as a CSV folder.

    The totals are written once to shared storage; the CSV export and the
    returned rows both read that copy, so the source is aggregated only once.
    """
    ws = new_workspace(spark, "word_count_report")
    totals = ws.checkpoint(word_totals(read_table(spark, tables_dir, "word_counts")), "word_totals")
    export_csv(totals.orderBy(F.desc("word_count_sum")), ws.path("word_totals_csv"))
    return totals.orderBy(F.desc("word_count_sum"))


WORD_COUNT_REPORT_SQL = (
    "SELECT word, SUM(word_count) AS word_count_sum FROM word_counts "
    "WHERE word_count > 0 AND NOT contains(word, '''') GROUP BY word ORDER BY word_count_sum DESC"
)

# --- top_word_per_corpus --------------------------------------------------------


def english_stop_words() -> list[str]:
    """Spark ML's default English stop-word list."""
    return StopWordsRemover.loadDefaultStopWords("english")


def top_word_per_corpus(spark: SparkSession, tables_dir: str, stop_words: list[str] | None = None) -> DataFrame:
    """Each work's most frequent lower-cased non-stop word (ties to the greater word)."""
    stop = stop_words if stop_words is not None else english_stop_words()
    words = read_table(spark, tables_dir, "word_counts").select(
        "corpus", F.lower("word").alias("word"), "word_count")
    candidates = words.where(~F.col("word").isin(stop))
    best = top_per_group(candidates, "corpus", "word_count", "word", item_alias="word", score_alias="count")
    return best.select("corpus", "word", F.col("count").cast("bigint")).orderBy("corpus")


def top_word_per_corpus_sql(stop_words: list[str]) -> str:
    quoted = ", ".join("'" + w.replace("'", "''") + "'" for w in stop_words)
    return f"""
    WITH c AS (SELECT corpus, lower(word) AS word, word_count FROM word_counts WHERE lower(word) NOT IN ({quoted})),
    r AS (SELECT *, row_number() OVER (PARTITION BY corpus ORDER BY word_count DESC, word DESC) AS rn FROM c)
    SELECT corpus, word, word_count AS count FROM r WHERE rn = 1 ORDER BY corpus
    """


# --- unnest_tag_counts ----------------------------------------------------------


def unnest_tag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten commonest tags of posts created since 2014 (UTC)."""
    since = F.lit(dt.datetime(2014, 1, 1, tzinfo=dt.timezone.utc))
    posts = read_table(spark, tables_dir, "forum_posts").where(F.col("creation_date") >= since)
    return unnest_counts(posts, "tags", "|", top=10)


UNNEST_TAG_COUNTS_SQL = """
SELECT tag, COUNT(*) AS c FROM (
  SELECT unnest(string_split(tags, '|')) AS tag FROM forum_posts
  WHERE creation_date >= TIMESTAMPTZ '2014-01-01 00:00:00+00' AND tags IS NOT NULL)
GROUP BY tag ORDER BY c DESC, tag ASC LIMIT 10
"""

# --- describe_table -------------------------------------------------------------


def describe_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, stddev, min, quartiles and max of confirmed cases and deaths."""
    return describe_columns(read_table(spark, tables_dir, "county_cases"), ["confirmed_cases", "deaths"])


# --- group_frequency ------------------------------------------------------------


def group_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per start station, largest first."""
    return frequency(read_table(spark, tables_dir, "bike_trips"), "start_station_id", "trips")


GROUP_FREQUENCY_SQL = (
    "SELECT start_station_id, COUNT(*) AS trips FROM bike_trips GROUP BY start_station_id ORDER BY trips DESC"
)

# --- top_k ----------------------------------------------------------------------


def top_k(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k longest trips, ties by trip id, ranked 1..k."""
    trips = read_table(spark, tables_dir, "bike_trips")
    return top_k_rows(trips, k, [F.desc("duration_sec"), F.asc("trip_id")],
                      ["trip_id", "duration_sec", "start_station_id"])


TOP_K_SQL = """
SELECT CAST(row_number() OVER (ORDER BY duration_sec DESC, trip_id ASC) AS INTEGER) AS rank,
       trip_id, duration_sec, start_station_id
FROM bike_trips ORDER BY duration_sec DESC, trip_id ASC LIMIT 10
"""

# --- station_daily_usage --------------------------------------------------------


def station_daily_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct trips per start station and UTC day, with the station's stored name.

    ``count_distinct`` is planned in two phases: first (station, day, trip_id)
    triples are de-duplicated -- the shuffle key includes the trip id, so a
    station holding a large share of trips spreads over all tasks -- then the
    per-(station, day) counts combine map-side.
    """
    trips = read_table(spark, tables_dir, "bike_trips")
    daily = trips.groupBy("start_station_id", utc_date("start_date").alias("trip_day")).agg(
        F.count_distinct("trip_id").alias("trips"))
    stations = read_table(spark, tables_dir, "bike_stations").select(
        F.col("station_id").alias("start_station_id"), "name")
    return daily.join(stations, "start_station_id", "left").select(
        "start_station_id", "trip_day", "name", "trips")


STATION_DAILY_USAGE_SQL = """
SELECT t.start_station_id, t.trip_day, s.name, t.trips FROM (
  SELECT start_station_id, CAST(timezone('UTC', start_date) AS DATE) AS trip_day, COUNT(DISTINCT trip_id) AS trips
  FROM bike_trips GROUP BY 1, 2) t
LEFT JOIN bike_stations s ON s.station_id = t.start_station_id
"""

# --- county_death_rate ----------------------------------------------------------


def county_death_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state: summed confirmed cases, summed deaths and their ratio."""
    cases = read_table(spark, tables_dir, "county_cases")
    return ratio_of_sums(cases, "state_name", "deaths", "confirmed_cases", "death_rate").select(
        "state_name", "confirmed_cases", "deaths", "death_rate")


COUNTY_DEATH_RATE_SQL = """
SELECT state_name, SUM(confirmed_cases) AS confirmed_cases, COALESCE(SUM(deaths), 0) AS deaths,
       CASE WHEN SUM(confirmed_cases) = 0 THEN NULL
            ELSE CAST(COALESCE(SUM(deaths), 0) AS DOUBLE) / CAST(SUM(confirmed_cases) AS DOUBLE) END AS death_rate
FROM county_cases GROUP BY state_name
"""

# --- station_trip_join ----------------------------------------------------------


def station_trip_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations joined to the trips starting there, saved as a table and read back.

    A station that starts a large share of trips is spread over several tasks.
    """
    ws = new_workspace(spark, "station_trip_join")
    stations = read_table(spark, tables_dir, "bike_stations")
    trips = read_table(spark, tables_dir, "bike_trips")
    keyed = stations.withColumnRenamed("station_id", "start_station_id")
    joined = salted_join(trips, keyed, "start_station_id").withColumn("station_id", F.col("start_station_id"))
    joined = joined.select(*stations.columns, *trips.columns)
    table = ws.table("station_trips")
    write_table(joined, table, mode="errorifexists")
    return spark.table(table)


STATION_TRIP_JOIN_SQL = (
    "SELECT s.*, t.* FROM bike_stations s JOIN bike_trips t ON s.station_id = t.start_station_id"
)

# --- image_label_enrichment -----------------------------------------------------

OPEN_LICENSE = "https://licenses.example.test/by/2.0/"


def enrich_images(spark: SparkSession, tables_dir: str, license_url: str = OPEN_LICENSE) -> tuple[DataFrame, DataFrame]:
    """Label every image under one licence, save the table, and pick those labelled Bird.

    Returns (saved enriched table, bird selection read from it).
    """
    ws = new_workspace(spark, "image_labels")
    images = read_table(spark, tables_dir, "image_catalog").where(F.col("license") == license_url).select(
        "image_id", "original_url", "title")
    notes = read_table(spark, tables_dir, "image_annotations")
    enriched = attach_labels(images, notes, "image_id", "display_name", "confidence", 0.9)
    table = ws.table("images_enriched")
    write_table(enriched.select("image_id", "original_url", "title", "labels"), table, mode="errorifexists")
    saved = spark.table(table)
    return saved, saved.where(has_label_containing("Bird"))


def image_label_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved, enriched image table."""
    return enrich_images(spark, tables_dir)[0]


def image_bird_pick(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved enriched images having a label that contains 'Bird'."""
    return enrich_images(spark, tables_dir)[1]


IMAGE_LABEL_ENRICHMENT_SQL = f"""
WITH imgs AS (SELECT image_id, original_url, title FROM image_catalog WHERE license = '{OPEN_LICENSE}'),
lab AS (SELECT image_id, list_sort(list(DISTINCT display_name)) AS labels FROM image_annotations
        WHERE confidence > 0.9 GROUP BY image_id)
SELECT i.image_id, i.original_url, i.title, COALESCE(l.labels, ['No labels detected']) AS labels
FROM imgs i LEFT JOIN lab l USING (image_id)
"""

# --- holdout_split and post_score_classifier -------------------------------------

SCORE_THRESHOLD = 10


def holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label posts by score > 10 and flag the repeatable ~10% hold-out."""
    posts = read_table(spark, tables_dir, "forum_posts")
    b = holdout.bucket("post_id")
    return posts.select(
        "post_id",
        holdout.threshold_label("score", SCORE_THRESHOLD).alias("label"),
        b.alias("bucket"),
        holdout.is_holdout(b).alias("is_holdout"),
    )


def post_score_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit a text classifier on post bodies, save it, and score the held-out posts."""
    ws = new_workspace(spark, "post_score_classifier")
    posts = read_table(spark, tables_dir, "forum_posts").where(F.col("body").isNotNull())
    b = holdout.bucket("post_id")
    labelled = posts.select(
        "post_id", F.col("body").alias("text"),
        holdout.threshold_label("score", SCORE_THRESHOLD).alias("label"),
        holdout.is_holdout(b).alias("is_holdout"),
    )
    train = labelled.where(~F.col("is_holdout"))
    held = labelled.where(F.col("is_holdout")).drop("label")
    model = fit_and_save(train, ws.path("post_score_model"))
    return score(model, held, "post_id")


# --- query_join ------------------------------------------------------------------


def query_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers joined to their orders, saved as a result table and read back.

    Customers with a large share of the orders are spread over several tasks.
    """
    ws = new_workspace(spark, "query_join")
    customers = read_table(spark, tables_dir, "customer").select(
        F.col("c_custkey").alias("o_custkey"), "c_name", "c_mktsegment")
    orders = read_table(spark, tables_dir, "orders").select("o_orderkey", "o_custkey", "o_totalprice", "o_orderdate")
    joined = salted_join(orders, customers, "o_custkey").select(
        F.col("o_custkey").alias("c_custkey"), "c_name", "c_mktsegment", "o_orderkey", "o_totalprice", "o_orderdate")
    table = ws.table("customer_orders")
    write_table(joined, table, mode="errorifexists")
    return spark.table(table)


QUERY_JOIN_SQL = """
SELECT c_custkey, c_name, c_mktsegment, o_orderkey, o_totalprice, o_orderdate
FROM orders JOIN customer ON o_custkey = c_custkey
"""

# --- grouped_transpose ------------------------------------------------------------------

LINE_MEASURES = ["l_quantity", "l_extendedprice", "l_discount"]
LINE_GROUPS = [(flag, status) for flag in (*"ANR", None) for status in (*"FO", None)]


def grouped_transpose(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line sums by return flag and line status, with groups as columns and measures as rows."""
    from tablework.operators.aggregates import grouped_transpose as transpose

    lines = read_table(spark, tables_dir, "lineitem")
    return transpose(lines, ["l_returnflag", "l_linestatus"], LINE_MEASURES, LINE_GROUPS)


# --- grouped_ratio -------------------------------------------------------------------------


def grouped_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per return flag, the discount share: sum of discounted amounts over sum of amounts."""
    lines = read_table(spark, tables_dir, "lineitem").select(
        "l_returnflag", (F.col("l_extendedprice") * F.col("l_discount")).alias("discount_amount"), "l_extendedprice")
    g = lines.groupBy("l_returnflag").agg(F.sum("discount_amount").alias("discount_amount"),
                                          F.sum("l_extendedprice").alias("extended_price"))
    return g.withColumn("discount_share", F.try_divide("discount_amount", "extended_price"))


GROUPED_RATIO_SQL = """
SELECT l_returnflag, SUM(l_extendedprice * l_discount) AS discount_amount, SUM(l_extendedprice) AS extended_price,
       CASE WHEN SUM(l_extendedprice) = 0 THEN NULL ELSE SUM(l_extendedprice * l_discount) / SUM(l_extendedprice) END
       AS discount_share
FROM lineitem GROUP BY l_returnflag
"""

# --- one_hot_encode ---------------------------------------------------------------------


SEGMENTS = ["AUTOMOBILE", "BUILDING", "FURNITURE", "HOUSEHOLD", "MACHINERY"]


def one_hot_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers with one 0/1 column per market segment."""
    from tablework.operators.aggregates import one_hot

    customers = read_table(spark, tables_dir, "customer").select("c_custkey", "c_mktsegment")
    return one_hot(customers, "c_mktsegment", SEGMENTS, prefix="segment_")


# --- pandas_transform -------------------------------------------------------------------


def pandas_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order totals summed per status with the pandas API on Spark (runs as a Spark aggregate)."""
    orders = read_table(spark, tables_dir, "orders").select("o_orderstatus", "o_totalprice")
    psdf = orders.pandas_api()
    sums = psdf.groupby("o_orderstatus", dropna=False)["o_totalprice"].sum().reset_index()
    return sums.to_spark()


PANDAS_TRANSFORM_SQL = (
    "SELECT o_orderstatus, SUM(o_totalprice) AS o_totalprice FROM orders GROUP BY o_orderstatus"
)


# --- udf_enrich ---------------------------------------------------------------------------


def url_topic_rule():
    """An offline labelling rule for page URLs, as a function of one URL giving (label, score) pairs.

    The host's first label and the first path segment are confident labels; the
    other path segments and a trailing file extension are weak ones.  The rule
    is built inside this factory so that Spark ships it to executors by value.
    """

    def topics(url):
        from urllib.parse import urlparse

        try:
            parts = urlparse(url)
            host = (parts.hostname or "").split(".")
        except ValueError:
            return []
        out = []
        if host and host[0]:
            out.append((f"host:{host[0]}", 0.95))
        segments = [s for s in parts.path.split("/") if s]
        for i, seg in enumerate(segments):
            name, dot, ext = seg.rpartition(".")
            out.append((f"path:{(name if dot else seg).lower()}", 0.92 if i == 0 else 0.5))
            if dot and ext:
                out.append((f"type:{ext.lower()}", 0.6))
        return out

    return topics


def udf_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages labelled by a caller's function of the URL, with a placeholder when none is confident."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return label_with(pages, "url", url_topic_rule(), 0.9)
