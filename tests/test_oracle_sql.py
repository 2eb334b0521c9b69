"""Jobs whose result SQL can state, compared with DuckDB over the same tables."""

import pytest

from tablework.plans import analyses, loads, reads, reports, types
from tests.oracle import same_result

CASES = [
    (reads.scan_table, reads.SCAN_TABLE_SQL),
    (reads.scan_view, reads.SCAN_VIEW_SQL),
    (reads.scan_query, reads.SCAN_QUERY_SQL),
    (reads.project_columns, reads.PROJECT_COLUMNS_SQL),
    (reads.scan_cached, reads.SCAN_CACHED_SQL),
    (reads.count_rows_job, reads.COUNT_ROWS_SQL),
    (reads.count_filtered, reads.COUNT_FILTERED_SQL),
    (reads.filter_compare, reads.FILTER_COMPARE_SQL),
    (reads.filter_in, reads.FILTER_IN_SQL),
    (reads.filter_null, reads.FILTER_NULL_SQL),
    (reads.filter_boolean, reads.FILTER_BOOLEAN_SQL),
    (reads.filter_string_match, reads.FILTER_STRING_MATCH_SQL),
    (reads.filter_temporal, reads.FILTER_TEMPORAL_SQL),
    (reads.filter_null_safe, reads.FILTER_NULL_SAFE_SQL),
    (reads.filter_expression, reads.FILTER_EXPRESSION_SQL),
    (reads.distinct_values, reads.DISTINCT_VALUES_SQL),
    (analyses.word_count_report, analyses.WORD_COUNT_REPORT_SQL),
    (analyses.unnest_tag_counts, analyses.UNNEST_TAG_COUNTS_SQL),
    (analyses.group_frequency, analyses.GROUP_FREQUENCY_SQL),
    (analyses.top_k, analyses.TOP_K_SQL),
    (analyses.station_daily_usage, analyses.STATION_DAILY_USAGE_SQL),
    (analyses.county_death_rate, analyses.COUNTY_DEATH_RATE_SQL),
    (analyses.station_trip_join, analyses.STATION_TRIP_JOIN_SQL),
    (analyses.image_label_enrichment, analyses.IMAGE_LABEL_ENRICHMENT_SQL),
    (analyses.query_join, analyses.QUERY_JOIN_SQL),
    (analyses.grouped_ratio, analyses.GROUPED_RATIO_SQL),
    (analyses.pandas_transform, analyses.PANDAS_TRANSFORM_SQL),
    (reports.work_similarity, reports.WORK_SIMILARITY_SQL),
    (reports.image_label_trust, reports.IMAGE_LABEL_TRUST_SQL),
    (loads.reconcile_load, loads.RECONCILE_LOAD_SQL),
    (loads.trip_upsert, loads.TRIP_UPSERT_SQL),
    (loads.materialize_query, loads.MATERIALIZE_QUERY_SQL),
    (loads.write_ingestion_partitioned, loads.WRITE_INGESTION_PARTITIONED_SQL),
    (loads.overwrite_partition, loads.OVERWRITE_PARTITION_SQL),
    (loads.expire_partitions, loads.EXPIRE_PARTITIONS_SQL),
    (loads.require_partition_filter, loads.REQUIRE_PARTITION_FILTER_SQL),
    (loads.scan_partition_range, loads.SCAN_PARTITION_RANGE_SQL),
    (types.conform_numeric, types.CONFORM_NUMERIC_SQL),
    (types.time_micros, types.TIME_MICROS_SQL),
    (types.geography_text, types.GEOGRAPHY_TEXT_SQL),
    (types.big_numeric_carry, types.BIG_NUMERIC_CARRY_SQL),
    (types.validate_required, types.VALIDATE_REQUIRED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    ok, msg = same_result(job(spark, sf001), sf001, sql)
    assert ok, msg


def test_top_word_per_corpus_matches_sql(spark, sf001):
    stop = analyses.english_stop_words()
    assert {"the", "and", "of", "i"} <= set(stop)
    ok, msg = same_result(analyses.top_word_per_corpus(spark, sf001), sf001, analyses.top_word_per_corpus_sql(stop))
    assert ok, msg


def test_hour_partitions_on_small_scale(spark, data_root):
    import os

    sf = os.path.join(data_root, "sf0.001")
    ok, msg = same_result(loads.write_time_partitioned(spark, sf), sf, loads.WRITE_TIME_PARTITIONED_SQL)
    assert ok, msg


def test_grouped_transpose_matches_brute_force(spark, sf001):
    import duckdb
    import os

    got = {r.measure: r.asDict() for r in analyses.grouped_transpose(spark, sf001).collect()}
    path = os.path.join(sf001, "lineitem.parquet")
    for flag, status, q, p, d in duckdb.sql(
        f"SELECT l_returnflag, l_linestatus, SUM(l_quantity), SUM(l_extendedprice), SUM(l_discount) "
        f"FROM '{path}' GROUP BY 1, 2"
    ).fetchall():
        col = f"{flag}_{status}"
        for measure, want in [("l_quantity", q), ("l_extendedprice", p), ("l_discount", d)]:
            assert abs(got[measure][col] - want) <= 1e-6 * max(1.0, abs(want))


def test_one_hot_matches_categories(spark, sf001):
    out = analyses.one_hot_encode(spark, sf001)
    seg_cols = [c for c in out.columns if c.startswith("segment_")]
    for r in out.collect():
        flags = {c[len("segment_"):]: r[c] for c in seg_cols}
        assert sum(flags.values()) == (0 if r.c_mktsegment is None else 1)
        if r.c_mktsegment is not None:
            assert flags[r.c_mktsegment] == 1
