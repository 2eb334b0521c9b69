"""Physical plans: pruning, pushdown, join strategy and JVM-only projections."""

import contextlib
import io

from tablework.plans import analyses, loads, reads, types


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_projection_reads_three_columns(spark, sf001):
    plan = _plan(reads.project_columns(spark, sf001))
    assert "ReadSchema: struct<trip_id:bigint,duration_sec:bigint,start_date:timestamp>" in plan


def test_count_reads_no_columns(spark, sf001):
    assert "ReadSchema: struct<>" in _plan(reads.count_rows_job(spark, sf001))


def test_view_filter_reaches_scan(spark, sf001):
    plan = _plan(reads.scan_view(spark, sf001))
    assert "EqualTo(subscriber_type,Customer)" in plan
    assert "ReadSchema: struct<trip_id:bigint,duration_sec:bigint,subscriber_type:string>" in plan


def test_time_filter_pushed(spark, sf001):
    assert "GreaterThanOrEqual(creation_date," in _plan(analyses.unnest_tag_counts(spark, sf001))


def test_partition_range_prunes(spark, sf001):
    plan = _plan(loads.require_partition_filter(spark, sf001))
    assert "PartitionFilters: [isnotnull(partition_id" in plan and "(partition_id" in plan
    assert "GreaterThanOrEqual(start_date," in plan


def test_dimension_is_broadcast(spark, sf001):
    assert "BroadcastHashJoin" in _plan(analyses.station_daily_usage(spark, sf001))


def test_top_k_without_full_sort(spark, sf001):
    plan = _plan(analyses.top_k(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_projections_stay_in_the_jvm(spark, sf001):
    projections = [types.scalar_expressions(spark, sf001), types.conform_types(spark, sf001),
                   types.datetime_text(spark, sf001), types.conform_repeated(spark, sf001)]
    for df in projections + [reads.filter_nested(spark, sf001), analyses.station_daily_usage(spark, sf001)]:
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    for df in projections:
        assert "codegen id" in _plan(df)
