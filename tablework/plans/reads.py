"""Read jobs: catalog scans, views, SQL text, projections, predicate reports, counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablework.operators.counting import count_and_sum_tests, count_rows, count_tests, count_where
from tablework.sources import catalog, reads
from tablework.workspace import new_workspace

TRIP_TABLE = "bike_trips"

# --- scan_table ---------------------------------------------------------------


def scan_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the trips table by its catalog name with the stored schema."""
    db = catalog.register_tables(spark, tables_dir, [TRIP_TABLE])
    return catalog.scan_table(spark, f"{db}.{TRIP_TABLE}")


SCAN_TABLE_SQL = "SELECT * FROM bike_trips"

# --- scan_view ----------------------------------------------------------------


def scan_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips of exact subscriber type 'Customer', read through a four-column view
    whose filter column is not returned."""
    db = catalog.register_tables(spark, tables_dir, [TRIP_TABLE])
    ws = new_workspace(spark, "scan_view")
    view = catalog.create_view(spark, ws.table("trip_view"), f"{db}.{TRIP_TABLE}",
                               ["trip_id", "start_station_id", "duration_sec", "subscriber_type"])
    return catalog.scan_view(spark, view, ["trip_id", "duration_sec"], F.col("subscriber_type") == "Customer")


SCAN_VIEW_SQL = "SELECT trip_id, duration_sec FROM bike_trips WHERE subscriber_type = 'Customer'"

# --- scan_query ---------------------------------------------------------------

STATION_DURATION_QUERY = (
    "WITH t AS (SELECT start_station_id, duration_sec FROM {trips} WHERE duration_sec > 0) "
    "SELECT start_station_id, COUNT(*) AS trips, AVG(duration_sec) AS avg_duration FROM t GROUP BY start_station_id"
)


def scan_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per start station: trips with a positive duration and their mean duration, from SQL text."""
    db = catalog.register_tables(spark, tables_dir, [TRIP_TABLE])
    return catalog.scan_query(spark, STATION_DURATION_QUERY.format(trips=f"{db}.{TRIP_TABLE}"))


SCAN_QUERY_SQL = STATION_DURATION_QUERY.format(trips="bike_trips")

# --- project_columns ----------------------------------------------------------


def project_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only trip_id, start_date and duration_sec, in that order (the scan reads only those)."""
    return catalog.read_table(spark, tables_dir, TRIP_TABLE).select("trip_id", "start_date", "duration_sec")


PROJECT_COLUMNS_SQL = "SELECT trip_id, start_date, duration_sec FROM bike_trips"

# --- scan_with_schema ---------------------------------------------------------

CALLER_RECORD_DDL = (
    "rec_id bigint, nums struct<big_pi string, pi decimal(38,9), max decimal(38,9), min decimal(38,9)>, "
    "friends array<struct<links array<struct<uri string>>, age int>>"
)


def scan_with_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed records through a caller schema with nested fields in another order."""
    schema = T.StructType.fromDDL(CALLER_RECORD_DDL)
    return reads.read_with_schema(catalog.read_table(spark, tables_dir, "typed_records"), schema)


# --- scan_balanced ------------------------------------------------------------


def scan_balanced(spark: SparkSession, tables_dir: str, max_partitions: int | None = None) -> DataFrame:
    """Rows per partition when trips are read into at most n even partitions.

    n defaults to one partition per 400 MB of stored data, at least one.
    """
    db = catalog.register_tables(spark, tables_dir, [TRIP_TABLE])
    if max_partitions is None:
        max_partitions = reads.default_parallelism(catalog._stored_bytes(spark, f"{db}.{TRIP_TABLE}"))
    return reads.partition_sizes(reads.read_balanced(spark.table(f"{db}.{TRIP_TABLE}"), max_partitions))


# --- scan_cached --------------------------------------------------------------


def scan_cached(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word rows with count >= 100 ('common') and = 1 ('single'), both served from one kept read."""
    ws = new_workspace(spark, "scan_cached")
    words = catalog.read_table(spark, tables_dir, "word_counts").select("word", "corpus", "word_count")
    return reads.serve_cached(
        words,
        {"common": F.col("word_count") >= 100, "single": F.col("word_count") == 1},
        lambda df: ws.checkpoint(df, "served"),
    )


SCAN_CACHED_SQL = (
    "SELECT 'common' AS filter, word, corpus, word_count FROM word_counts WHERE word_count >= 100 "
    "UNION ALL SELECT 'single', word, corpus, word_count FROM word_counts WHERE word_count = 1"
)

# --- table_stats --------------------------------------------------------------

OWN_TABLES = ["word_counts", "bike_stations", "bike_trips", "forum_posts", "image_catalog",
              "image_annotations", "county_cases", "typed_records", "station_feed"]


def table_stats(spark: SparkSession, tables_dir: str, names: list[str] | None = None) -> DataFrame:
    """Existence, rows, stored bytes and emptiness of the nine tables plus a missing name."""
    db = catalog.register_tables(spark, tables_dir, OWN_TABLES)
    return catalog.table_stats(spark, db, names or OWN_TABLES + ["missing_table"])


# --- scan_arrow_batches -------------------------------------------------------


def scan_arrow_batches(spark: SparkSession, tables_dir: str, fn=None) -> DataFrame:
    """Trips handed to a function as Arrow batches per partition (identity by default)."""
    return reads.read_batches(catalog.read_table(spark, tables_dir, TRIP_TABLE), fn)


# --- head_rows ----------------------------------------------------------------


def head_rows(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first n trip rows, found without reading the whole table."""
    return reads.head_rows(catalog.read_table(spark, tables_dir, TRIP_TABLE), n)


# --- counts -------------------------------------------------------------------


def count_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the trips table, from file metadata."""
    return count_rows(catalog.read_table(spark, tables_dir, TRIP_TABLE))


COUNT_ROWS_SQL = "SELECT COUNT(*) AS row_count FROM bike_trips"


def count_filtered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips by customers or lasting over an hour (an OR across two columns)."""
    trips = catalog.read_table(spark, tables_dir, TRIP_TABLE)
    return count_where(trips, (F.col("subscriber_type") == "Customer") | (F.col("duration_sec") > 3600))


COUNT_FILTERED_SQL = (
    "SELECT COUNT(*) AS row_count FROM bike_trips WHERE subscriber_type = 'Customer' OR duration_sec > 3600"
)

# --- predicate reports ---------------------------------------------------------


def filter_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and word-count totals kept by =, >, >=, <, <= against 100, in one scan."""
    wc = F.col("word_count")
    tests = {"=": wc == 100, ">": wc > 100, ">=": wc >= 100, "<": wc < 100, "<=": wc <= 100}
    return count_and_sum_tests(catalog.read_table(spark, tables_dir, "word_counts"), tests, "word_count")


FILTER_COMPARE_SQL = " UNION ALL ".join(
    f"SELECT '{op}' AS op, COUNT(*) AS matched, COALESCE(SUM(word_count), 0) AS word_count_sum "
    f"FROM word_counts WHERE word_count {op} 100"
    for op in ["=", ">", ">=", "<", "<="]
)


def filter_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    """IN and NOT IN against the five smallest station ids; NULL satisfies neither."""
    smallest = [r[0] for r in catalog.read_table(spark, tables_dir, "bike_stations")
                .select("station_id").where(F.col("station_id").isNotNull())
                .orderBy("station_id").limit(5).collect()]
    trips = catalog.read_table(spark, tables_dir, TRIP_TABLE)
    s, e = F.col("start_station_id"), F.col("end_station_id")
    return count_tests(trips, {
        "start_in": s.isin(smallest), "start_not_in": ~s.isin(smallest),
        "end_in": e.isin(smallest), "end_not_in": ~e.isin(smallest),
    })


FILTER_IN_SQL = """
WITH l AS (SELECT station_id FROM bike_stations ORDER BY station_id LIMIT 5)
SELECT 'start_in' AS test, COUNT(*) AS rows FROM bike_trips WHERE start_station_id IN (SELECT station_id FROM l)
UNION ALL SELECT 'start_not_in', COUNT(*) FROM bike_trips WHERE start_station_id NOT IN (SELECT station_id FROM l)
UNION ALL SELECT 'end_in', COUNT(*) FROM bike_trips WHERE end_station_id IN (SELECT station_id FROM l)
UNION ALL SELECT 'end_not_in', COUNT(*) FROM bike_trips WHERE end_station_id NOT IN (SELECT station_id FROM l)
"""


def filter_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL and non-NULL counts of body, title and owner_user_id in one scan."""
    posts = catalog.read_table(spark, tables_dir, "forum_posts")
    cols = ["body", "title", "owner_user_id"]
    tests = {}
    for c in cols:
        tests[(c, "is_null")] = F.col(c).isNull()
        tests[(c, "is_not_null")] = F.col(c).isNotNull()
    agg = posts.agg(*[F.count_if(cond).alias(f"_t{i}") for i, cond in enumerate(tests.values())])
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(t).alias("test"), F.col(f"_t{i}").cast("bigint").alias("rows"))
        for i, (c, t) in enumerate(tests)
    ])
    return agg.select(F.explode(rows).alias("r")).select("r.*")


FILTER_NULL_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{t}' AS test, COUNT(*) AS rows FROM forum_posts WHERE {c} {op}"
    for c in ["body", "title", "owner_user_id"]
    for t, op in [("is_null", "IS NULL"), ("is_not_null", "IS NOT NULL")]
)


def _boolean_trees():
    d, sub = F.col("duration_sec"), F.col("subscriber_type")
    t1 = ((d > 3600) | (d < 0)) & (sub == "Customer")
    t2 = ((F.col("end_station_id") == F.col("start_station_id")) & (d < 120)) | ~F.col("zip_code").isNotNull()
    t3 = ~t1 & ((F.col("bike_number") < 10100) | (F.col("end_station_id").isNull() & (d > 0)))
    return {"t1": t1, "t2": t2, "t3": t3}


def filter_boolean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows where each of three nested AND/OR/NOT trees is true (three-valued logic)."""
    return count_tests(catalog.read_table(spark, tables_dir, TRIP_TABLE), _boolean_trees())


_T1 = "((duration_sec > 3600 OR duration_sec < 0) AND subscriber_type = 'Customer')"
FILTER_BOOLEAN_SQL = (
    f"SELECT 't1' AS test, COUNT(*) AS rows FROM bike_trips WHERE {_T1} "
    "UNION ALL SELECT 't2', COUNT(*) FROM bike_trips WHERE (end_station_id = start_station_id AND duration_sec < 120)"
    " OR NOT (zip_code IS NOT NULL) "
    f"UNION ALL SELECT 't3', COUNT(*) FROM bike_trips WHERE NOT {_T1} AND (bike_number < 10100 OR "
    "(end_station_id IS NULL AND duration_sec > 0))"
)


def filter_string_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Literal prefix, suffix and substring tests (quotes, % and _ are plain characters)."""
    w = F.col("word")
    tests = {
        "starts_quote": w.startswith("'"),
        "ends_quote_s": w.endswith("'s"),
        "contains_quote": w.contains("'"),
        "contains_percent": w.contains("%"),
        "contains_underscore": w.contains("_"),
        "starts_ka": w.startswith("Ka"),
    }
    return count_tests(catalog.read_table(spark, tables_dir, "word_counts"), tests)


FILTER_STRING_MATCH_SQL = """
SELECT 'starts_quote' AS test, COUNT(*) AS rows FROM word_counts WHERE starts_with(word, '''')
UNION ALL SELECT 'ends_quote_s', COUNT(*) FROM word_counts WHERE suffix(word, '''s')
UNION ALL SELECT 'contains_quote', COUNT(*) FROM word_counts WHERE contains(word, '''')
UNION ALL SELECT 'contains_percent', COUNT(*) FROM word_counts WHERE contains(word, '%')
UNION ALL SELECT 'contains_underscore', COUNT(*) FROM word_counts WHERE contains(word, '_')
UNION ALL SELECT 'starts_ka', COUNT(*) FROM word_counts WHERE starts_with(word, 'Ka')
"""


def filter_temporal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts under typed UTC timestamp and date literals."""
    utc = dt.timezone.utc
    start = F.col("start_date")
    tests = {
        "leap_day": (start >= F.lit(dt.datetime(2024, 2, 29, tzinfo=utc)))
        & (start < F.lit(dt.datetime(2024, 3, 1, tzinfo=utc))),
        "before_2023_07": start < F.lit(dt.datetime(2023, 7, 1, tzinfo=utc)),
        # the UTC date is after 2024-12-31 exactly when the instant is at or after 2025-01-01 00:00 UTC;
        # the timestamp form is pushed into the scan
        "loaded_after_end": F.col("loaded_at") >= F.lit(dt.datetime(2025, 1, 1, tzinfo=utc)),
        "ends_before_start": F.col("end_date") < start,
    }
    return count_tests(catalog.read_table(spark, tables_dir, TRIP_TABLE), tests)


FILTER_TEMPORAL_SQL = """
SELECT 'leap_day' AS test, COUNT(*) AS rows FROM bike_trips
  WHERE start_date >= TIMESTAMPTZ '2024-02-29 00:00:00+00' AND start_date < TIMESTAMPTZ '2024-03-01 00:00:00+00'
UNION ALL SELECT 'before_2023_07', COUNT(*) FROM bike_trips WHERE start_date < TIMESTAMPTZ '2023-07-01 00:00:00+00'
UNION ALL SELECT 'loaded_after_end', COUNT(*) FROM bike_trips WHERE loaded_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
UNION ALL SELECT 'ends_before_start', COUNT(*) FROM bike_trips WHERE end_date < start_date
"""


def filter_null_safe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null-safe equality of end and start stations, against NULL, and plain equality."""
    e, s = F.col("end_station_id"), F.col("start_station_id")
    tests = {"round_trip": e.eqNullSafe(s), "end_missing": e.eqNullSafe(F.lit(None)), "plain_equal": e == s}
    return count_tests(catalog.read_table(spark, tables_dir, TRIP_TABLE), tests)


FILTER_NULL_SAFE_SQL = """
SELECT 'round_trip' AS test, COUNT(*) AS rows FROM bike_trips WHERE end_station_id IS NOT DISTINCT FROM start_station_id
UNION ALL SELECT 'end_missing', COUNT(*) FROM bike_trips WHERE end_station_id IS NOT DISTINCT FROM NULL
UNION ALL SELECT 'plain_equal', COUNT(*) FROM bike_trips WHERE end_station_id = start_station_id
"""


def filter_nested(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicates on struct fields, array elements and arrays of structs."""
    recs = catalog.read_table(spark, tables_dir, "typed_records")
    tests = {
        "pi_positive": F.col("nums.pi") > 0,
        "nums_present": F.col("nums").isNotNull(),
        "old_friend": F.exists("friends", lambda f: f["age"] > 60),
        "arr_has_null": F.exists("int_arr", lambda x: x.isNull()),
        "link_ends_7": F.exists("friends", lambda f: F.exists(f["links"], lambda lk: lk["uri"].endswith("7"))),
        "struct_i_null": F.exists("int_struct_arr", lambda x: x.isNotNull() & x["i"].isNull()),
    }
    return count_tests(recs, tests)


def filter_expression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows passing the SQL text 'length(word) = 1' together with word_count > 10."""
    words = catalog.read_table(spark, tables_dir, "word_counts")
    return words.where(F.col("word_count") > 10).where(F.expr("length(word) = 1")).select(
        "word", "corpus", "word_count")


FILTER_EXPRESSION_SQL = (
    "SELECT word, corpus, word_count FROM word_counts WHERE word_count > 10 AND length(word) = 1"
)


def distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct words among rows with word_count > 500 (exact, case and accents count)."""
    return catalog.read_table(spark, tables_dir, "word_counts").where(F.col("word_count") > 500).select("word").distinct()


DISTINCT_VALUES_SQL = "SELECT DISTINCT word FROM word_counts WHERE word_count > 500"
