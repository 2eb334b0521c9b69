"""Jobs without a SQL statement, checked against plain Python over the same rows."""

import datetime as dt
import math
import os
import re

import pytest
from pyspark.sql import functions as F

from tablework.plans import analyses, reads, types
from tablework.sources.catalog import read_table

UTC = dt.timezone.utc


@pytest.fixture(params=["sf0.01", "odd"])
def sf001(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{request.param} is not under TEST_DATA_DIR")
    return path


def _records(spark, sf):
    return {r.rec_id: r for r in read_table(spark, sf, "typed_records").collect()}


def _utc(ts):
    return ts.astimezone(UTC) if ts.tzinfo else ts


def test_datetime_text(spark, sf001):
    recs = _records(spark, sf001)
    pattern = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?$")
    for r in types.datetime_text(spark, sf001).collect():
        src = recs[r.rec_id]
        want = None
        if src.dt is not None and pattern.match(src.dt):
            text = src.dt.replace(" ", "T")
            if "." in text:
                head, frac = text.split(".")
                text = head + "." + (frac + "000000")[:6]
            try:
                want = dt.datetime.fromisoformat(text)
            except ValueError:
                want = None
        assert r.dt_value == want, (src.dt, r.dt_value)
        if want is not None:
            assert r.dt_text == f"{want.year:04d}-{want:%m-%dT%H:%M:%S}.{want.microsecond:06d}"
        ts = _utc(src.ts) if src.ts is not None else None
        assert r.ts_text == (None if ts is None else f"{ts.year:04d}-{ts:%m-%dT%H:%M:%S}.{ts.microsecond:06d}")


def test_scalar_expressions(spark, sf001):
    trips = {r.trip_id: r for r in read_table(spark, sf001, "bike_trips").collect()}
    for r in types.scalar_expressions(spark, sf001).collect():
        t = trips[r.trip_id]
        d = t.duration_sec
        assert r.sub_lower == t.subscriber_type.lower()
        assert r.name_len == len(t.start_station_name)
        assert r.start_year == _utc(t.start_date).year
        tenths = (abs(d) * 10 * 2 + 60) // 120
        assert r.minutes == math.copysign(tenths / 10, d) if d else r.minutes == 0.0
        assert r.is_long == ("long" if d > 3600 else "short" if d >= 0 else "invalid")
        assert r.not_plaza == ("Plaza" not in t.start_station_name)
        assert r.ends == [t.start_station_id, t.end_station_id] and r.end_id == t.end_station_id
        z = t.zip_code.strip() if t.zip_code is not None else None
        assert r.zip5 == (int(z) if z and re.fullmatch(r"[0-9]+", z) and int(z) < 2**63 else None)


def test_filter_nested(spark, sf001):
    recs = list(_records(spark, sf001).values())
    friends = lambda r: [f for f in (r.friends or []) if f is not None]
    want = {
        "pi_positive": sum(1 for r in recs if r.nums is not None and r.nums.pi is not None and r.nums.pi > 0),
        "nums_present": sum(1 for r in recs if r.nums is not None),
        "old_friend": sum(1 for r in recs if any(f.age is not None and f.age > 60 for f in friends(r))),
        "arr_has_null": sum(1 for r in recs if r.int_arr is not None and any(x is None for x in r.int_arr)),
        "link_ends_7": sum(1 for r in recs if any(
            lk is not None and lk.uri is not None and lk.uri.endswith("7") for f in friends(r) for lk in (f.links or []))),
        "struct_i_null": sum(1 for r in recs if r.int_struct_arr is not None and any(
            x is not None and x.i is None for x in r.int_struct_arr)),
    }
    assert {r.test: r.rows for r in reads.filter_nested(spark, sf001).collect()} == want


def test_conform_repeated(spark, sf001):
    recs = _records(spark, sf001)
    for r in types.conform_repeated(spark, sf001).collect():
        src = recs[r.rec_id]
        assert r.int_arr == (None if src.int_arr is None else [x for x in src.int_arr if x is not None])
        assert r.int_struct_arr == (None if src.int_struct_arr is None else [x for x in src.int_struct_arr if x is not None])
        if src.friends is None:
            assert r.friends is None
            continue
        kept = [f for f in src.friends if f is not None]
        assert [f.age for f in r.friends] == [f.age for f in kept]
        for got, f in zip(r.friends, kept):
            assert got.links == (None if f.links is None else [lk for lk in f.links if lk is not None])


def test_conform_types_keeps_values(spark, sf001):
    recs = _records(spark, sf001)
    out = types.conform_types(spark, sf001)
    assert dict(out.dtypes)["qty_byte"] == "bigint" and dict(out.dtypes)["amount"] == "decimal(38,9)"
    for r in out.collect():
        src = recs[r.rec_id]
        assert (r.qty_int, r.qty_short, r.qty_byte, r.amount) == (src.qty_int, src.qty_short, src.qty_byte, src.amount)
        assert (r.ratio == src.ratio) or (math.isnan(r.ratio) and math.isnan(src.ratio))
        assert r.payload == src.payload and r.big_value == src.big_value


def test_ml_round_trips(spark, sf001):
    recs = _records(spark, sf001)
    for r in types.ml_vector_roundtrip(spark, sf001).collect():
        src = recs[r.rec_id].features
        assert (r.features is None) == (src is None)
        if src is not None:
            assert r.features.toArray().tolist() == [float(x) for x in src]
    for r in types.ml_matrix_roundtrip(spark, sf001).collect():
        src = recs[r.rec_id].features
        assert (r.matrix.numRows, r.matrix.numCols) == (4, 4)
        assert r.matrix.toArray().flatten(order="F").tolist() == [float(x) for x in src]


def test_classifier_quality_bound(spark, data_root):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    sf = os.path.join(data_root, "sf0.1")
    scored = analyses.post_score_classifier(spark, sf)
    split = analyses.holdout_split(spark, sf)
    held = scored.join(split.select("post_id", "label"), "post_id")
    if held.count() < 200:
        pytest.skip("fewer than 200 held-out posts")
    bodies = read_table(spark, sf, "forum_posts").where(F.col("body").isNotNull()).select("post_id")
    train_rate = split.where(~F.col("is_holdout")).join(bodies, "post_id").agg(F.avg("label")).first()[0]
    majority = 1.0 if train_rate > 0.5 else 0.0
    acc, base = held.agg(F.avg((F.col("prediction") == F.col("label")).cast("double")),
                         F.avg((F.lit(majority) == F.col("label")).cast("double"))).first()
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label").evaluate(held)
    assert acc >= base and auc >= 0.7
    assert held.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0


def test_udf_enrich_matches_rule(spark, sf001):
    rule = analyses.url_topic_rule()
    pages = {r.page_id: r.url for r in read_table(spark, sf001, "pages").collect()}
    for r in analyses.udf_enrich(spark, sf001).collect():
        url = pages[r.page_id]
        want = [lb for lb, sc in rule(url) if sc > 0.9] if url is not None else []
        assert r.labels == (want or ["No labels detected"])


def test_salted_join_with_hot_customer(spark, sf001):
    import collections

    from tablework.operators.joins import salted_join

    orders = read_table(spark, sf001, "orders").select("o_orderkey", "o_custkey", "o_totalprice")
    # a third of the orders moved to the smallest customer key, so that key is heavy
    first = orders.where(F.col("o_custkey").isNotNull()).agg(F.min("o_custkey")).first()[0]
    hot = orders.withColumn("o_custkey", F.when(F.col("o_orderkey") % 3 == 0, F.lit(first))
                            .otherwise(F.col("o_custkey")).cast(orders.schema["o_custkey"].dataType))
    customers = read_table(spark, sf001, "customer").select(F.col("c_custkey").alias("o_custkey"), "c_name")
    names = collections.defaultdict(list)
    for c in customers.collect():
        if c.o_custkey is not None:
            names[c.o_custkey].append(c.c_name)
    for how in ["inner", "left"]:
        want = collections.Counter()
        for o in hot.collect():
            matches = names.get(o.o_custkey, []) if o.o_custkey is not None else []
            for name in matches or ([None] if how == "left" else []):
                want[(o.o_orderkey, o.o_custkey, o.o_totalprice, name)] += 1
        got = collections.Counter(
            tuple(r) for r in salted_join(hot, customers, "o_custkey", how)
            .select("o_orderkey", "o_custkey", "o_totalprice", "c_name").collect())
        assert got == want
