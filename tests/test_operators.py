"""Counting, aggregation, merge and read helpers on small rows built here."""


import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablework.operators.aggregates import describe_columns, frequency, ratio_of_sums, top_per_group, unnest_counts
from tablework.operators.counting import count_and_sum_tests, count_tests
from tablework.operators.merge import upsert
from tablework.operators.ordering import top_k


def test_three_valued_logic(spark):
    df = spark.createDataFrame([(1, None), (None, None), (5, 5)], "a int, b int")
    got = {r.test: r.rows for r in count_tests(df, {
        "eq": F.col("a") == F.col("b"), "not_eq": ~(F.col("a") == F.col("b")),
        "null_safe": F.col("a").eqNullSafe(F.col("b")), "not_in": ~F.col("a").isin([1]),
    }).collect()}
    assert got == {"eq": 1, "not_eq": 0, "null_safe": 2, "not_in": 1}


def test_count_and_sum_zero_when_none(spark):
    df = spark.createDataFrame([(1,), (100,)], "v bigint")
    got = {r.op: (r.matched, r.v_sum) for r in count_and_sum_tests(df, {">": F.col("v") > 500, "<": F.col("v") < 500}, "v").collect()}
    assert got == {">": (0, 0), "<": (2, 101)}


def test_literal_string_matching(spark):
    # made-up words with quotes and SQL wildcard characters
    words = ["it's", "'tis", "50%", "a_b", "ab", "Kafka", "ka", "it’s"]
    df = spark.createDataFrame([(w,) for w in words], "word string")
    got = {r.test: r.rows for r in count_tests(df, {
        "quote": F.col("word").contains("'"), "starts_quote": F.col("word").startswith("'"),
        "ends_quote_s": F.col("word").endswith("'s"), "percent": F.col("word").contains("%"),
        "underscore": F.col("word").contains("_"), "Ka": F.col("word").startswith("Ka"),
    }).collect()}
    assert got == {"quote": 2, "starts_quote": 1, "ends_quote_s": 1, "percent": 1, "underscore": 1, "Ka": 1}


def test_top_per_group_tie_goes_to_greater(spark):
    df = spark.createDataFrame([("c1", "apple", 5), ("c1", "pear", 5), ("c1", "fig", 1), ("c2", "x", 2)],
                               "g string, w string, n bigint")
    got = {r.g: (r.item, r.score) for r in top_per_group(df, "g", "n", "w").collect()}
    assert got == {"c1": ("pear", 5), "c2": ("x", 2)}


def test_unnest_counts_keeps_empty_and_case(spark):
    df = spark.createDataFrame([("spark|sql|",), ("Spark|sql",), (None,), ("sql",)], "tags string")
    got = [(r.tag, r.c) for r in unnest_counts(df, "tags", "|", top=10).collect()]
    assert got == [("sql", 3), ("", 1), ("Spark", 1), ("spark", 1)]


def test_frequency_and_ratio(spark):
    df = spark.createDataFrame([("a", 1, None), ("a", 3, 2), ("b", 0, None)], "k string, d bigint, n bigint")
    assert [(r.k, r["count"]) for r in frequency(df, "k").collect()] == [("a", 2), ("b", 1)]
    got = {r.k: (r.d, r.n, r.ratio) for r in ratio_of_sums(df, "k", "n", "d").collect()}
    assert got == {"a": (4, 2, 0.5), "b": (0, 0, None)}


def test_describe_quartiles_are_values(spark):
    df = spark.createDataFrame([(i, None if i % 10 == 0 else i * 2) for i in range(1, 1001)], "a bigint, b bigint")
    rows = {r.column_name: r for r in describe_columns(df, ["a", "b"]).collect()}
    a = rows["a"]
    assert (a["count"], a["min"], a["max"]) == (1000, 1, 1000) and abs(a.mean - 500.5) < 1e-9
    assert abs(a.p50 - 500) <= 10 and rows["b"]["count"] == 900
    one = describe_columns(spark.createDataFrame([(7,)], "a bigint"), ["a"]).first()
    assert one.stddev is None


def test_top_k_ranks_with_tie_break(spark):
    df = spark.createDataFrame([(1, 10), (2, 30), (3, 30), (4, 20), (3, 30)], "id bigint, d bigint")
    got = [(r.rank, r.id) for r in top_k(df, 3, [F.desc("d"), F.asc("id")], ["id", "d"]).collect()]
    assert got == [(1, 2), (2, 3), (3, 3)]


def test_upsert_is_idempotent(spark):
    base = spark.createDataFrame([(1, "a", 1), (2, "b", 1)], "id bigint, v string, day bigint")
    batch = spark.createDataFrame([(2, "B", 2), (3, "c", 2), (3, "c", 2)], "id bigint, v string, day bigint")
    once = upsert(base, batch, "id", F.col("day"))
    twice = upsert(once, batch, "id", F.col("day"))
    expect = [(1, "a", 1), (2, "B", 2), (3, "c", 2)]
    assert sorted(tuple(r) for r in once.collect()) == expect
    assert sorted(tuple(r) for r in twice.collect()) == expect


def test_one_hot_of_named_categories(spark):
    from tablework.operators.aggregates import one_hot

    df = spark.createDataFrame([("a",), ("b",), (None,), ("a",)], "k string")
    rows = one_hot(df, "k", ["a", "b"]).collect()
    assert [(r.k, r.k_a, r.k_b) for r in rows] == [("a", 1, 0), ("b", 0, 1), (None, 0, 0), ("a", 1, 0)]
    assert [r.category for r in one_hot(df, "k").collect()] == ["a", "b", None, "a"]
    with pytest.raises(Exception, match="not listed: b"):
        one_hot(df, "k", ["a"]).collect()


def test_summaries_keep_fractions(spark):
    df = spark.createDataFrame([("a", 0.25, 1.0), ("a", 2.25, 0.5), ("b", 0.75, 0.0)], "k string, n double, d double")
    row = describe_columns(df, ["n"]).first()
    assert (row.min, row.max) == (0.25, 2.25)
    assert {r.k: r.ratio for r in ratio_of_sums(df, "k", "n", "d").collect()} == {"a": 2.5 / 1.5, "b": None}


def test_transpose_of_many_and_of_like_named_groups(spark):
    from tablework.operators.aggregates import grouped_transpose

    many = spark.range(303).select((F.col("id") % 101).alias("k"), F.lit(1).alias("v"))
    assert {(r.measure, r.value) for r in grouped_transpose(many, ["k"], ["v"]).collect()} == {("v", 3)}
    assert grouped_transpose(many, ["k"], ["v"]).count() == 101
    pairs = spark.createDataFrame([("a", "b_c", 1), ("a_b", "c", 2), ("a", None, 4)], "x string, y string, v int")
    groups = [("a", "b_c"), ("a_b", "c"), ("a", None)]
    with pytest.raises(ValueError):
        grouped_transpose(pairs, ["x", "y"], ["v"], groups)
    assert tuple(grouped_transpose(pairs, ["x", "y"], ["v"], groups, "|").first())[1:] == (1, 2, 4)
    with pytest.raises(Exception, match="group not listed"):
        grouped_transpose(pairs, ["x", "y"], ["v"], groups[:2], "|").collect()


def test_line_sums_include_missing_flags(spark, tmp_path):
    from tablework.plans.analyses import grouped_transpose

    lines = [("A", "F", 1.0), (None, "F", 2.0), ("R", None, 4.0), (None, None, 8.0)]
    lines = spark.createDataFrame(lines, "l_returnflag string, l_linestatus string, l_quantity double")
    lines.selectExpr("*", "l_quantity AS l_extendedprice", "l_quantity AS l_discount").write.parquet(str(tmp_path / "lineitem.parquet"))
    for row in grouped_transpose(spark, str(tmp_path)).collect():
        assert (row.A_F, row.null_F, row.R_null, row.null_null, row.N_O) == (1, 2, 4, 8, None)


def test_salted_join_equals_plain_join(spark):
    from tablework.operators.joins import heavy_keys, salted_join
    from tablework.sinks.tables import same_rows

    # key 7 holds half of the fact rows; some keys have no dimension row; one fact key is NULL
    fact = spark.range(4000).select(
        F.when(F.col("id") % 2 == 0, F.lit(7)).when(F.col("id") == 1, F.lit(None)).otherwise(F.col("id") % 300)
        .cast("bigint").alias("k"), F.col("id").alias("v"))
    dim = spark.range(250).select(F.col("id").alias("k"), (F.col("id") * 10).alias("w"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert heavy_keys(fact, "k") == {7: max(2, -(-parts * fact.where("k = 7").count() // 3999))}
    spark.conf.set("spark.sql.shuffle.partitions", 100)
    try:
        assert heavy_keys(fact, "k")[7] == 51 and heavy_keys(fact.where("v % 8 <> 0 OR k IS NULL"), "k")[7] == 44
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", parts)
    for how in ["inner", "left"]:
        assert same_rows(salted_join(fact, dim, "k", how).select("k", "v", "w"), fact.join(dim, "k", how).select("k", "v", "w"))
    joined = salted_join(fact, dim, "k")
    spread = joined.where(F.col("k") == 7).select(F.spark_partition_id().alias("p")).distinct().count()
    assert spread > 1
    with pytest.raises(ValueError):
        salted_join(fact, dim, "k", "right")
