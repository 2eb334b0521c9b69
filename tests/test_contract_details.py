"""Behaviour beyond row values: reuse and expiry, marks, descriptions, refused loads."""

import pytest
from pyspark.sql import functions as F

from tablework.functions import tagged
from tablework.functions.types import RequiredFieldError
from tablework.plans import loads, types
from tablework.sources.catalog import read_table
from tablework.sources.materialize import materialize, result_name


def test_saved_result_reuse_and_expiry(spark, ws):
    spark.range(5).createOrReplaceTempView("five")
    sql = "SELECT id FROM five WHERE id > 1"
    t0 = 1_000_000_000_000
    _, wrote = materialize(spark, sql, ws.database, expiration_minutes=30, now_ms=t0)
    assert wrote
    df, wrote = materialize(spark, sql, ws.database, expiration_minutes=30, now_ms=t0 + 10 * 60_000)
    assert not wrote and df.count() == 3
    _, wrote = materialize(spark, sql, ws.database, expiration_minutes=30, now_ms=t0 + 31 * 60_000)
    assert wrote
    assert spark.catalog.tableExists(result_name(ws.database, sql))
    with pytest.raises(ValueError):
        materialize(spark, sql, ws.database, expiration_minutes=0)
    spark.catalog.dropTempView("five")


def test_column_descriptions_job(spark, sf001):
    got = {r.column_name: r.description for r in loads.column_descriptions(spark, sf001).collect()}
    assert got == {"word": "Token as split from the text", "word_count": "Occurrences in the work",
                   "corpus": "Work title", "corpus_date": None}


def test_geography_mark_survives(spark, sf001):
    df = types.geography_text(spark, sf001)
    assert df.schema["location"].metadata.get(tagged.TYPE_KEY) == tagged.GEOGRAPHY


def test_big_decimal_marks_survive(spark, sf001):
    df = types.big_numeric_carry(spark, sf001)
    assert all(df.schema[c].metadata.get(tagged.TYPE_KEY) == tagged.BIGNUMERIC for c in ["big_value", "big_pi"])


def test_required_columns_refuse_load(spark, sf001, ws):
    recs = read_table(spark, sf001, "typed_records")
    counts = {r.column_name: r.null_count for r in types.validate_required(spark, sf001).collect()}
    table = ws.table("required_records")
    if any(counts.values()):
        with pytest.raises(RequiredFieldError):
            types.load_required(recs, table, types.REQUIRED_RECORD_COLUMNS)
        assert not spark.catalog.tableExists(table)
    clean = recs.where(F.col("flag").isNotNull() & F.col("day").isNotNull())
    types.load_required(clean, table, types.REQUIRED_RECORD_COLUMNS)
    assert spark.table(table).count() == clean.count()


def test_csv_export_round_trip(spark, ws):
    from tablework.sinks.export import export_csv, read_csv_export
    from tablework.sinks.tables import same_rows

    # made-up words with separators, quotes, blanks and non-Latin letters
    words = ["a,b", '"q"', "it's", "back\\slash", "ünï", "", " lead", "trail ", "ж", "multi\nline", None]
    df = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, word_count_sum bigint")
    path = ws.path("csv")
    export_csv(df, path)
    back = read_csv_export(spark, path, df.schema)
    assert same_rows(back, df)


def test_missing_table_is_an_error(spark, sf001):
    from pyspark.errors import AnalysisException

    from tablework.sources import catalog

    db = catalog.register_tables(spark, sf001, ["bike_trips"])
    assert catalog.scan_table(spark, f"{db}.bike_trips").columns[0] == "trip_id"
    with pytest.raises(AnalysisException, match="TABLE_OR_VIEW_NOT_FOUND"):
        catalog.scan_table(spark, f"{db}.no_such_table")
