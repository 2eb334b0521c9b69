"""Save modes, staged and direct loads, replacement, partitions and evolution on small rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tablework.sinks import partitioned as parts
from tablework.sinks import paths
from tablework.sinks.evolution import (
    SchemaEvolutionError,
    append_with_evolution,
    create_with_required,
    descriptions_frame,
    with_descriptions,
)
from tablework.functions.types import RequiredFieldError
from tablework.sinks.staged import staged_load
from tablework.sinks.tables import (
    ReconciliationError,
    SchemaMismatchError,
    TableMissingError,
    reconciled_load,
    replace_table,
    row_keys,
    same_rows,
    set_properties,
    table_properties,
    write_direct,
    write_table,
)

UTC = dt.timezone.utc
PEOPLE = "name string, friends array<struct<age:int, links:array<struct<uri:string>>>>"


def _people(spark, names):
    return spark.createDataFrame([(n, [(30, [(f"https://{n}.example",)])]) for n in names], PEOPLE)


def _names(spark, table):
    return sorted(r.name for r in spark.table(table).collect())


def test_save_mode_matrix(spark, ws):
    first, second = _people(spark, ["Abc", "Def"]), _people(spark, ["Xyz", "Pqr"])
    t = ws.table("appended")
    write_table(first, t, "append")
    write_table(second, t, "append")
    assert _names(spark, t) == ["Abc", "Def", "Pqr", "Xyz"]
    t = ws.table("overwritten")
    write_table(first, t, "errorifexists")
    set_properties(spark, t, {"retention": "long"})
    write_table(second, t, "overwrite")
    assert _names(spark, t) == ["Pqr", "Xyz"] and table_properties(spark, t)["retention"] == "long"
    t = ws.table("ignored")
    write_table(first, t, "ignore")
    write_table(second, t, "ignore")
    assert _names(spark, t) == ["Abc", "Def"]
    t = ws.table("errors")
    write_table(first.limit(0), t, "errorifexists")
    with pytest.raises(Exception, match="(?i)already exists"):
        write_table(second, t, "errorifexists")
    assert _names(spark, t) == []


def test_create_never_fails_before_staging(spark, ws):
    stage_root = ws.root + "/stage_never"
    with pytest.raises(TableMissingError):
        write_table(_people(spark, ["Abc"]), ws.table("never"), "append", create_disposition="CREATE_NEVER")
    assert not paths.exists(spark, stage_root)


def test_direct_write_checks_schema(spark, ws):
    t = ws.table("direct")
    write_table(_people(spark, ["Abc"]), t, "errorifexists")
    write_direct(_people(spark, ["Def"]), t)
    with pytest.raises(SchemaMismatchError):
        write_direct(_people(spark, ["Xyz"]).select("friends", "name"), t)
    assert _names(spark, t) == ["Abc", "Def"]


def test_replace_table_is_all_or_nothing(spark, ws):
    t = ws.table("replaced")
    write_table(_people(spark, ["Abc", "Def"]), t, "errorifexists")
    failing = _people(spark, ["Xyz"]).withColumn("name", F.raise_error(F.lit("boom")).cast("string"))
    with pytest.raises(Exception):
        replace_table(failing, t, ws.root + "/swap")
    assert _names(spark, t) == ["Abc", "Def"]
    replace_table(_people(spark, ["Xyz", "Pqr"]), t, ws.root + "/swap")
    assert _names(spark, t) == ["Pqr", "Xyz"]


def test_reconciled_load_counts(spark, ws):
    df = spark.range(100).withColumn("v", F.col("id") % 7)
    assert reconciled_load(df, ws.table("counted")) == (100, 100)
    assert ReconciliationError.__mro__[1] is RuntimeError


def test_staged_load_ignores_stray_files_and_cleans_up(spark, ws):
    df = spark.range(50).withColumn("s", F.col("id").cast("string"))
    for fmt in ["parquet", "orc", "avro"]:
        t = ws.table(f"staged_{fmt}")
        stage = staged_load(df, t, stage_root=ws.root + "/stages", fmt=fmt)
        assert not paths.exists(spark, stage)
        assert same_rows(df, spark.table(t))
    with pytest.raises(Exception):
        staged_load(df.withColumn("s", F.raise_error(F.lit("boom")).cast("string")), ws.table("broken"),
                    stage_root=ws.root + "/stages2")
    assert [f for f in paths.list_files(spark, ws.root) if "/stages2/" in f[0]] == []


def test_persistent_stage_kept_and_refused_when_present(spark, ws):
    df = spark.range(10)
    keep = ws.root + "/kept"
    staged_load(df, ws.table("kept"), persistent_path=keep)
    assert spark.read.parquet(keep).count() == 10
    with pytest.raises(FileExistsError):
        staged_load(df, ws.table("kept2"), persistent_path=keep)
    stage = staged_load(df, ws.table("kept3"), stage_root=ws.root + "/tmpstage", persistent_path=ws.root + "/unused")
    assert not paths.exists(spark, stage) and not paths.exists(spark, ws.root + "/unused")


def _timed(spark):
    return spark.createDataFrame(
        [("a", dt.datetime(2020, 1, 1, tzinfo=UTC)), ("b", dt.datetime(2020, 1, 2, tzinfo=UTC)),
         ("c", dt.datetime(2020, 1, 3, tzinfo=UTC))], "str string, ts timestamp")


@pytest.mark.parametrize("grain,ids", [("HOUR", 3), ("DAY", 3), ("MONTH", 1), ("YEAR", 1)])
def test_time_partitioned_grains(spark, ws, grain, ids):
    t = ws.table(f"timed_{grain.lower()}")
    parts.write_time_partitioned(_timed(spark), t, "ts", grain, mode="errorifexists")
    assert spark.table(t).count() == 3
    assert len(parts.list_partitions(spark, t)) == ids


def test_overwrite_one_partition(spark, ws):
    rows = spark.createDataFrame([(dt.date(2020, 7, 1), "foo"), (dt.date(2020, 7, 2), "bar")],
                                 "the_date date, some_text string")
    t = ws.table("one_day")
    parts.write_time_partitioned(rows, t, "the_date", "DAY", mode="errorifexists")
    with pytest.raises(parts.PartitionMismatchError):
        parts.overwrite_partition(spark.createDataFrame([(dt.date(2020, 7, 2), "x")], rows.schema), t, "20200701")
    parts.overwrite_partition(spark.createDataFrame([(dt.date(2020, 7, 1), "baz")], rows.schema), t, "20200701")
    assert sorted(r.some_text for r in spark.table(t).collect()) == ["bar", "baz"]


def test_expire_and_require_filter(spark, ws):
    t = ws.table("retained")
    parts.write_time_partitioned(_timed(spark), t, "ts", "DAY", mode="errorifexists",
                                 expiration_ms=24 * 3600 * 1000, require_partition_filter=True)
    dropped = parts.expire_partitions(spark, t, now=dt.datetime(2020, 1, 3, tzinfo=UTC))
    assert dropped == ["20200101", "20200102"]
    with pytest.raises(parts.PartitionFilterRequired):
        parts.read_partition_range(spark, t)
    got = parts.read_partition_range(spark, t, dt.date(2020, 1, 1), dt.date(2020, 1, 4)).collect()
    assert [(r.str, r.partition_date) for r in got] == [("c", dt.date(2020, 1, 3))]


def test_clustered_files_are_sorted_and_disjoint(spark, ws):
    df = spark.range(2000).select(
        F.lit(dt.datetime(2020, 1, 1, tzinfo=UTC)).alias("ts"), (F.col("id") % 37).alias("k"), F.col("id"))
    t = ws.table("clustered")
    parts.write_time_partitioned(df, t, "ts", "DAY", mode="errorifexists", cluster_by=["k"])
    files = spark.table(t).select(F.input_file_name().alias("f"), "k", F.monotonically_increasing_id().alias("o"))
    ranges = files.groupBy("f").agg(F.min("k").alias("lo"), F.max("k").alias("hi")).orderBy("lo").collect()
    for a, b in zip(ranges, ranges[1:]):
        assert a.hi <= b.lo
    for r in ranges:
        ks = [x.k for x in files.where(F.col("f") == r.f).orderBy("o").collect()]
        assert ks == sorted(ks)


def test_append_evolution(spark, ws):
    t = ws.table("evolving")
    write_table(spark.createDataFrame([(0, True)], "id bigint, flag boolean"), t, "errorifexists")
    wide = spark.createDataFrame([(1, False, 0.5)], "id bigint, flag boolean, ratio double")
    with pytest.raises(SchemaEvolutionError):
        append_with_evolution(wide, t)
    assert spark.table(t).columns == ["id", "flag"]
    append_with_evolution(wide, t, allow_field_addition=True)
    assert {r.id: r.ratio for r in spark.table(t).collect()} == {0: None, 1: 0.5}


def test_append_adds_fields_inside_records(spark, ws):
    for t, options in ((ws.table("nested"), {}), (ws.table("shown"), {"replaceable": True})):
        stored = spark.createDataFrame([(1, (1, "x"), [(1,), None], {"k": (1,)}), (2, None, None, None)],
                                       "id bigint, s struct<a: bigint, b: string>, l array<struct<a: int>>, m map<string, struct<a: int>>")
        write_table(stored, t, "errorifexists", **options)
        rows = spark.createDataFrame([(3, (("u", 7), 5), [([(1, "z")], 2)], {"k": (2, True)}), (4, None, [], {})],
                                     "id int, s struct<c: struct<u: string, v: int>, a: int>, l array<struct<c: array<struct<n: int, z: string>>, a: int>>, m map<string, struct<a: int, w: boolean>>")
        with pytest.raises(SchemaEvolutionError, match="s.c"):
            append_with_evolution(rows, t)
        with pytest.raises(SchemaEvolutionError, match="s.a is bigint"):
            append_with_evolution(rows.selectExpr("id", "named_struct('a', 'x') AS s"), t, allow_field_addition=True)
        assert spark.table(t).schema.simpleString() == stored.schema.simpleString() and spark.table(t).count() == 2
        append_with_evolution(rows, t, allow_field_addition=True)
        plain = lambda v: [plain(x) for x in v] if isinstance(v, (list, tuple)) else {k: plain(x) for k, x in v.items()} if isinstance(v, dict) else v
        assert {r.id: plain(tuple(r)[1:]) for r in spark.table(t).collect()} == {
            1: [[1, "x", None], [[1, None], None], {"k": [1, None]}], 2: [None] * 3,
            3: [[5, None, ["u", 7]], [[2, [[1, "z"]]]], {"k": [2, True]}], 4: [None, [], {}]}
        assert {r.id: r.v for r in spark.table(t).select("id", "s.c.v").collect()} == {1: None, 2: None, 3: 7, 4: None}
        append_with_evolution(stored, t)  # rows without the new fields still fit
        assert spark.table(t).count() == 6


def test_append_relaxation(spark, ws):
    t = ws.table("required")
    create_with_required(spark.createDataFrame([(0, True)], "id bigint, flag boolean"), t, ["flag"])
    late = spark.createDataFrame([(1, None)], "id bigint, flag boolean")
    with pytest.raises(RequiredFieldError):
        append_with_evolution(late, t)
    assert spark.table(t).count() == 1
    append_with_evolution(late, t, allow_field_relaxation=True)
    assert spark.table(t).count() == 2


def test_descriptions(spark, ws):
    df = spark.createDataFrame([(1, 2, 3, 4)], "a int, b int, c int, d int")
    described = with_descriptions(df, {"a": "desc a", "c": "desc c"}, {"b": "comment b", "c": "comment c"})
    t = ws.table("described")
    write_table(described, t, "errorifexists")
    got = {r.column_name: r.description for r in descriptions_frame(spark, t).collect()}
    assert got == {"a": "desc a", "b": "comment b", "c": "comment c", "d": None}


def test_hot_clustering_key_spreads_over_tasks(spark, ws):
    # one key holds half of the rows of the only day
    df = spark.range(4000).select(
        F.lit(dt.datetime(2020, 1, 1, tzinfo=UTC)).alias("ts"),
        F.when(F.col("id") % 2 == 0, F.lit(0)).otherwise(F.col("id") % 50).alias("k"), F.col("id"))
    t = ws.table("hot")
    parts.write_time_partitioned(df, t, "ts", "DAY", mode="errorifexists", cluster_by=["k"])
    files = spark.table(t).where(F.col("k") == 0).select(F.input_file_name()).distinct().count()
    assert files >= 2
    assert spark.table(t).count() == 4000


def test_restate_touches_only_late_days(spark, ws):
    from tablework.operators.merge import restate_touched

    first = spark.createDataFrame(
        [("a", dt.datetime(2020, 1, 1, tzinfo=UTC)), ("a", dt.datetime(2020, 1, 1, tzinfo=UTC)),
         ("b", dt.datetime(2020, 1, 2, tzinfo=UTC)), ("b", dt.datetime(2020, 1, 2, tzinfo=UTC))],
        "str string, ts timestamp")
    t = ws.table("restated")
    parts.write_time_partitioned(first, t, "ts", "DAY", mode="errorifexists")
    late = spark.createDataFrame([("c", dt.datetime(2020, 1, 2, 5, tzinfo=UTC))], "str string, ts timestamp")
    touched = [r[0] for r in restate_touched(t, late, lambda d: ws.checkpoint(d)).collect()]
    assert touched == ["20200102"]
    got = sorted((r.partition_id, r.str) for r in spark.table(t).collect())
    assert got == [("20200101", "a"), ("20200101", "a"), ("20200102", "b"), ("20200102", "c")]
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode").lower() == "static"


def test_rows_are_compared_by_short_keys(spark):
    ddl = "a string, b string, x double, tags array<int>"
    rows = [("p", None, 0.0, [1, None]), ("p", None, 0.0, [1, None]), (None, "q", float("nan"), None)]
    df = spark.createDataFrame(rows, ddl)
    keys = df.select(*row_keys(df, df))
    assert keys.dtypes == [("_hash_0", "bigint"), ("_hash_1", "bigint"), ("tags", "array<int>")] and keys.distinct().count() == 2
    assert same_rows(df, spark.createDataFrame([rows[2], ("p", None, -0.0, [1, None]), rows[0]], ddl))
    assert same_rows(df.select("x", "a"), df.select("a", F.col("x"), "b"))
    assert same_rows(spark.range(3), spark.range(3).select(F.col("id").cast("int")))
    for changed in ([rows[0], rows[2], rows[2]], rows[:2], [(None, "p", 0.0, [1, None])] * 2 + rows[2:], rows[1:] + [("p", None, 0.0, [1])]):
        assert not same_rows(df, spark.createDataFrame(changed, ddl))
