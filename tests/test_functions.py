"""Column functions on small rows built here, including awkward values."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablework.functions import tagged
from tablework.functions.temporal import (
    micros_of_day,
    micros_text,
    parse_local_datetime,
    partition_id,
    utc_date,
    utc_iso_text,
)
from tablework.functions.types import (
    RequiredFieldError,
    UnsupportedTypeError,
    check_required,
    conform_repeated,
    conform_types,
    null_counts,
    numeric_text,
)

UTC = dt.timezone.utc


def test_partition_ids_each_grain(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2020, 1, 1, 5, 30, tzinfo=UTC),), (dt.datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC),), (None,)],
        "ts timestamp")
    got = df.select(*[partition_id("ts", g).alias(g) for g in ["HOUR", "DAY", "MONTH", "YEAR"]]).collect()
    assert tuple(got[0]) == ("2020010105", "20200101", "202001", "2020")
    assert tuple(got[1]) == ("1969123123", "19691231", "196912", "1969")
    assert tuple(got[2]) == (None, None, None, None)
    with pytest.raises(ValueError):
        partition_id("ts", "WEEK")


def test_utc_date_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 1, 23, 30, tzinfo=UTC),)], "ts timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        row = df.select(utc_date("ts").alias("d"), utc_iso_text("ts").alias("t")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row.d == dt.date(2024, 3, 1)
    assert row.t == "2024-03-01T23:30:00.000000"


def test_time_of_day_before_1970(spark):
    df = spark.createDataFrame([(dt.datetime(1960, 5, 1, 1, 2, 3, 4, tzinfo=UTC),)], "ts timestamp")
    m = df.select(micros_of_day("ts").alias("m")).first().m
    assert m == ((1 * 60 + 2) * 60 + 3) * 1_000_000 + 4
    assert df.select(micros_text(F.lit(5025678901)).alias("t")).first().t == "01:23:45.678901"


def test_parse_local_datetime_forms(spark):
    texts = ["1289-12-01T01:12:45.575123", "0889-12-03T01:17:25.975", "1970-01-01T00:00", "2001-12-01T01:01:01",
             "junk", None, "2020-13-01T00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "dt string")
    got = [r.v for r in df.select(parse_local_datetime("dt").alias("v")).collect()]
    assert got[0] == dt.datetime(1289, 12, 1, 1, 12, 45, 575123)
    assert got[1] == dt.datetime(889, 12, 3, 1, 17, 25, 975000)
    assert got[2] == dt.datetime(1970, 1, 1)
    assert got[3] == dt.datetime(2001, 12, 1, 1, 1, 1)
    assert got[4:] == [None, None, None]


def test_conform_types_widens_nested(spark):
    schema = T.StructType.fromDDL(
        "a tinyint, b smallint, c int, f float, d decimal(20,4), s struct<x int, arr array<struct<y smallint>>>")
    df = spark.createDataFrame([(1, 2, 3, 1.5, Decimal("12.5000"), (4, [(5,), None]))], schema)
    out = conform_types(df)
    assert out.schema.simpleString() == (
        "struct<a:bigint,b:bigint,c:bigint,f:double,d:decimal(38,9),s:struct<x:bigint,arr:array<struct<y:bigint>>>>")
    row = out.first()
    assert row.d == Decimal("12.500000000") and row.s.arr[0].y == 5 and row.s.arr[1] is None


@pytest.mark.parametrize("ddl", ["m map<string,int>", "a array<array<int>>", "d decimal(20,10)"])
def test_conform_types_rejects(spark, ddl):
    df = spark.createDataFrame([], ddl)
    with pytest.raises(UnsupportedTypeError):
        conform_types(df)


def test_conform_types_rejects_deep_nesting(spark):
    t = T.LongType()
    for i in range(15):
        t = T.StructType([T.StructField(f"f{i}", t)])
    with pytest.raises(UnsupportedTypeError):
        conform_types(spark.createDataFrame([], T.StructType([T.StructField("deep", t)])))


def test_numeric_text(spark):
    df = spark.createDataFrame([(Decimal("-12.5"),), (Decimal("0"),)], "a decimal(20,4)")
    assert [r.t for r in df.select(numeric_text("a").alias("t")).collect()] == ["-12.500000000", "0.000000000"]


def test_conform_repeated_drops_null_elements(spark):
    df = spark.createDataFrame(
        [([1, None, 2], [None, (None,), (3,)], [(10, [None, ("u",)]), None]), (None, None, None), ([None], [], [])],
        "a array<bigint>, s array<struct<i:bigint>>, f array<struct<age:int, links:array<struct<uri:string>>>>")
    rows = conform_repeated(df).collect()
    assert rows[0].a == [1, 2]
    assert [x.i for x in rows[0].s] == [None, 3]
    assert len(rows[0].f) == 1 and [x.uri for x in rows[0].f[0].links] == ["u"]
    assert rows[1].a is None and rows[1].f is None
    assert rows[2].a == [] and rows[2].f == []


def test_null_counts_and_required(spark):
    df = spark.createDataFrame([(1, None), (None, None), (3, "x")], "a bigint, b string")
    got = {r.column_name: r.null_count for r in null_counts(df, ["a", "b"]).collect()}
    assert got == {"a": 1, "b": 2}
    with pytest.raises(RequiredFieldError):
        check_required(df, ["a"])


def test_big_decimal_text_rules(spark):
    top = str(2**255 - 1)
    texts = {
        "-" + top[:-38] + "." + top[-38:]: True,  # largest magnitude below the bound
        top[:-38] + "." + top[-38:]: True,
        str(2**255)[:-38] + "." + str(2**255)[-38:]: False,  # at the bound
        "0.0000000000000000000000000000000000001": True,
        "1.": True,
        "-0": True,
        "1e5": False,
        "1.123456789012345678901234567890123456789": False,  # 39 decimals
        "": False,
        " 1": False,
    }
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.ok for r in df.select("t", tagged.is_big_decimal_text("t").alias("ok")).collect()}
    assert got == texts


def test_bad_big_decimal_fails_the_load(spark, ws):
    from tablework.sinks.tables import write_table

    df = spark.createDataFrame([(1, "12.5"), (2, "twelve")], "id bigint, v string")
    with pytest.raises(Exception):
        write_table(tagged.require_big_decimals(df, ["v"]), ws.table("bad"), mode="errorifexists")
    assert not spark.catalog.tableExists(ws.table("bad"))
    good = spark.createDataFrame([(1, "-0012.50"), (2, None)], "id bigint, v string")
    write_table(tagged.require_big_decimals(good, ["v"]), ws.table("good"), mode="errorifexists")
    back = spark.table(ws.table("good"))
    assert back.schema["v"].metadata[tagged.TYPE_KEY] == tagged.BIGNUMERIC
    assert sorted(back.collect(), key=lambda r: r.id)[0].v == "-0012.50"


def test_vectors_and_matrices_round_trip(spark, ws):
    from pyspark.ml.linalg import DenseMatrix, SparseVector, Vectors, VectorUDT

    from tablework.functions import mltypes

    df = spark.createDataFrame(
        [(1, Vectors.dense([1.0, 2.0])), (2, SparseVector(4, [1, 3], [5.0, 6.0])), (3, None)],
        T.StructType([T.StructField("id", T.LongType()), T.StructField("v", VectorUDT())]))
    path = ws.path("vec")
    mltypes.to_records(df).write.parquet(path)
    back = {r.id: r.v for r in mltypes.read_restored(spark, path).collect()}
    assert back[1] == Vectors.dense([1.0, 2.0])
    assert back[2].toArray().tolist() == [0.0, 5.0, 0.0, 6.0]
    assert back[3] is None
    arr = spark.createDataFrame([(1, [float(i) for i in range(16)])], "id bigint, a array<double>")
    mpath = ws.path("mat")
    mltypes.mark_record(arr.select("id", mltypes.dense_matrix("a", 4, 4).alias("m")), "m", "matrix").write.parquet(mpath)
    m = mltypes.read_restored(spark, mpath).first().m
    assert isinstance(m, DenseMatrix) and m.numRows == 4 and m.toArray()[1, 0] == 1.0


def test_records_nest_fourteen_deep():
    from pyspark.sql import types as T

    from tablework.functions.types import UnsupportedTypeError, warehouse_type

    kind = T.StringType()
    for _ in range(14):
        kind = T.StructType([T.StructField("inner", kind)])
    assert warehouse_type(kind) == kind
    with pytest.raises(UnsupportedTypeError):
        warehouse_type(T.StructType([T.StructField("inner", kind)]))


def test_local_datetime_text_is_strict(spark):
    from tablework.functions.temporal import parse_local_datetime

    texts = {"0001-02-03T04:05": True, "2031-02-03T04:05:06.7": True, "2031-02-03 04:05": False, "0000-02-03T04:05": False,
             "2031-02-03T04:05\n": False, "2031-02-30T04:05": False}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t: r.ok for r in df.select("t", parse_local_datetime("t").isNotNull().alias("ok")).collect()} == texts
