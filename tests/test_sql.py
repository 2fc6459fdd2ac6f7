"""Queries against their check SQL, run by DuckDB over the same tables."""

from datetime import datetime, timezone

import duckdb
import pytest

from record_repair.plans import customers, files, partitions, quality, records

CASES = {
    "quality_counters": (quality.quality_counters, quality.QUALITY_COUNTERS_SQL),
    "quality_counters_by_partition": (quality.quality_counters_by_partition, quality.QUALITY_COUNTERS_BY_PARTITION_SQL),
    "quality_counters_by_hour": (quality.quality_counters_by_hour, quality.QUALITY_COUNTERS_BY_HOUR_SQL),
    "field_width_profile": (quality.field_width_profile, quality.FIELD_WIDTH_PROFILE_SQL),
    "event_type_daily_counts": (quality.event_type_daily_counts, quality.EVENT_TYPE_DAILY_COUNTS_SQL),
    "oversized_records": (quality.oversized_records, quality.OVERSIZED_RECORDS_SQL),
    "record_size_histogram": (quality.record_size_histogram, quality.RECORD_SIZE_HISTOGRAM_SQL),
    "read_records_split_safe": (records.read_records_split_safe, records.READ_RECORDS_SPLIT_SAFE_SQL),
    "parse_records": (records.parse_records, records.PARSE_RECORDS_SQL),
    "classify_events": (records.classify_events, records.CLASSIFY_EVENTS_SQL),
    "missing_partitions": (partitions.missing_partitions, partitions.MISSING_PARTITIONS_SQL),
    "invalid_partition_dirs": (partitions.invalid_partition_dirs, partitions.INVALID_PARTITION_DIRS_SQL),
    "compat_output_hazards": (quality.compat_output_hazards, quality.COMPAT_OUTPUT_HAZARDS_SQL),
    "customer_id_issues_by_type": (quality.customer_id_issues_by_type, quality.CUSTOMER_ID_ISSUES_BY_TYPE_SQL),
    "duplicate_records": (quality.duplicate_records, quality.DUPLICATE_RECORDS_SQL),
    "header_and_junk_lines": (quality.header_and_junk_lines, quality.HEADER_AND_JUNK_LINES_SQL),
    "unparseable_timestamps": (quality.unparseable_timestamps, quality.UNPARSEABLE_TIMESTAMPS_SQL),
    "late_events_by_lag": (quality.late_events_by_lag, quality.LATE_EVENTS_BY_LAG_SQL),
    "top_event_types_per_day": (quality.top_event_types_per_day, quality.TOP_EVENT_TYPES_PER_DAY_SQL),
    "quality_counters_by_feed_day": (quality.quality_counters_by_feed_day, quality.QUALITY_COUNTERS_BY_FEED_DAY_SQL),
    "file_inventory": (files.file_inventory, files.FILE_INVENTORY_SQL),
    "split_boundary_exposure": (files.split_boundary_exposure, files.SPLIT_BOUNDARY_EXPOSURE_SQL),
    "late_file_arrivals": (partitions.late_file_arrivals, partitions.LATE_FILE_ARRIVALS_SQL),
    "late_partitions_to_rerun": (partitions.late_partitions_to_rerun, partitions.LATE_PARTITIONS_TO_RERUN_SQL),
    "partition_completeness_by_day": (partitions.partition_completeness_by_day, partitions.PARTITION_COMPLETENESS_BY_DAY_SQL),
    "stale_output_partitions": (partitions.stale_output_partitions, partitions.STALE_OUTPUT_PARTITIONS_SQL),
    "reject_samples_per_reason": (records.reject_samples_per_reason, records.REJECT_SAMPLES_PER_REASON_SQL),
    "resolve_customer_by_session": (customers.resolve_customer_by_session, customers.RESOLVE_CUSTOMER_BY_SESSION_SQL),
}


def _duck(root):
    con = duckdb.connect()
    for t in ("landing_files", "file_lines", "output_partitions"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(rows):
    return sorted((tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in rows), key=repr)


def _utc(value):
    """Spark gives times in the zone of this process; the SQL gives them in UTC."""
    return value.astimezone(timezone.utc).replace(tzinfo=None) if isinstance(value, datetime) else value


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_sql(spark, data_dir, name, folder):
    fn, sql = CASES[name]
    root = f"{data_dir}/{folder}"
    expected = _duck(root).execute(sql).fetchall()
    df = fn(spark, root)
    got = [tuple(map(_utc, r)) for r in df.collect()]
    assert len(got) == len(expected)
    assert _norm(got) == _norm(expected)


FILE_CASES = {
    "unbalanced_quote_files": (files.unbalanced_quote_files, files.UNBALANCED_QUOTE_FILES_SQL),
    "redelivered_files": (files.redelivered_files, files.REDELIVERED_FILES_SQL),
}


@pytest.mark.parametrize("name", sorted(FILE_CASES))
def test_file_reports_match_sql(spark, data_dir, name):
    # sf0.1 is the smallest scale whose tables hold such files.
    fn, sql = FILE_CASES[name]
    root = f"{data_dir}/sf0.1"
    expected = _duck(root).execute(sql).fetchall()
    got = [tuple(r) for r in fn(spark, root).collect()]
    assert len(expected) > 0
    assert _norm(got) == _norm(expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_estimates_stay_within_their_bounds(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    duck = _duck(root)
    exact = dict(duck.execute(customers.CUSTOMERS_DAILY_SQL).fetchall())
    found = {r.day: r.customers for r in customers.approx_distinct_customers_daily(spark, root).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[d] - n) <= (0.05 * n if n >= 100 else 0) for d, n in exact.items())

    exact = dict(duck.execute(customers.CUSTOMER_EVENTS_SQL).fetchall())
    total = sum(exact.values())
    found = {r.customer_id: r.events for r in customers.approx_heavy_customers(spark, root).collect()}
    assert {c for c, n in exact.items() if n >= 0.01 * total} <= found.keys()
    assert all(exact[c] >= 0.005 * total and abs(n - exact[c]) <= 0.005 * total for c, n in found.items())

    sizes = dict(duck.execute(customers.RECORD_SIZES_SQL).fetchall())
    found = customers.approx_record_size_quantiles(spark, root).collect()
    assert {r.feed for r in found} == sizes.keys()
    for row in found:
        ordered = sizes[row.feed]
        for share, size in ((0.5, row.p50), (0.99, row.p99), (0.999, row.p999)):
            first, last = ordered.index(size), len(ordered) - ordered[::-1].index(size)
            assert first - 1 <= (share + 0.01) * len(ordered) and last >= (share - 0.01) * len(ordered)


def test_a_sample_is_the_same_each_time(spark, data_dir):
    sample = customers.sample_kept_events(spark, f"{data_dir}/sf0.01").collect()
    again = customers.sample_kept_events(spark, f"{data_dir}/sf0.01").collect()
    kept = records.classify_events(spark, f"{data_dir}/sf0.01").where("reject_reason IS NULL").count()
    assert sorted(sample) == sorted(again) and len({(r.file_id, r.record_no) for r in sample}) == len(sample)
    assert abs(len(sample) - 0.01 * kept) <= 4 * (0.01 * 0.99 * kept) ** 0.5
