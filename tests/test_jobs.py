"""Every batch job against the DuckDB statement of its result, on the stored tables.

Runs at scale 0.001 and on the odd tables (nulls, copies, repeated keys).
"""

import os

import pytest

from tests.conftest import at
from tests.helpers import duck_rows, same_multiset, spark_rows
from windrift import schemas
from windrift.plans import hubs, logs, signals, ticks

JOBS = [
    (signals.scan_records, signals.SCAN_RECORDS_SQL),
    (signals.device_signal_rejects, signals.DEVICE_SIGNAL_REJECTS_SQL),
    (signals.timestamp_text, signals.TIMESTAMP_TEXT_SQL),
    (signals.sensor_state_flags, signals.SENSOR_STATE_FLAGS_SQL),
    (signals.window_transition_count, signals.WINDOW_TRANSITION_COUNT_SQL),
    (signals.device_transition_alerts, signals.DEVICE_TRANSITION_ALERTS_SQL),
    (signals.threshold_flag, signals.THRESHOLD_FLAG_SQL),
    (signals.device_transition_report, signals.DEVICE_TRANSITION_REPORT_SQL),
    (signals.sink_alert_report, signals.SINK_ALERT_REPORT_SQL),
    (signals.key_by_selector, signals.KEY_BY_SELECTOR_SQL),
    (signals.pattern_next, signals.PATTERN_NEXT_SQL),
    (signals.pattern_within, signals.PATTERN_WITHIN_SQL),
    (signals.pattern_skip_past_last, signals.PATTERN_SKIP_PAST_LAST_SQL),
    (signals.device_pattern_matches, signals.DEVICE_PATTERN_MATCHES_SQL),
    (signals.device_pattern_alerts, signals.DEVICE_PATTERN_ALERTS_SQL),
    (signals.pattern_every_nth_alert, signals.PATTERN_EVERY_NTH_ALERT_SQL),
    (signals.device_pattern_alerts_global, signals.DEVICE_PATTERN_ALERTS_GLOBAL_SQL),
    (signals.pattern_process, signals.PATTERN_PROCESS_SQL),
    (ticks.window_sum_global, ticks.WINDOW_SUM_GLOBAL_SQL),
    (ticks.window_sum_keyed, ticks.WINDOW_SUM_KEYED_SQL),
    (ticks.window_sum_keyed_by_field, ticks.WINDOW_SUM_KEYED_SQL),
    (ticks.window_sum_carry_first, ticks.WINDOW_SUM_CARRY_FIRST_SQL),
    (ticks.named_field_window_sum, ticks.NAMED_FIELD_WINDOW_SUM_SQL),
    (ticks.count_window_sum, ticks.COUNT_WINDOW_SUM_SQL),
    (ticks.count_window_sum_keyed, ticks.COUNT_WINDOW_SUM_KEYED_SQL),
    (ticks.tick_count_window_report, ticks.COUNT_WINDOW_SUM_SQL),
    (ticks.window_reduce, ticks.WINDOW_REDUCE_SQL),
    (ticks.count_window_reduce, ticks.COUNT_WINDOW_REDUCE_SQL),
    (ticks.window_apply_global, ticks.WINDOW_SUM_GLOBAL_SQL),
    (ticks.window_process_global, ticks.WINDOW_SUM_5S_SQL),
    (ticks.tick_window_sum_report, ticks.WINDOW_SUM_5S_SQL),
    (ticks.tick_window_sum_callback, ticks.WINDOW_SUM_GLOBAL_SQL),
    (ticks.tick_window_sum_incremental, ticks.WINDOW_SUM_GLOBAL_SQL),
    (ticks.sink_callback, ticks.WINDOW_SUM_GLOBAL_SQL),
    (ticks.keyed_tick_window_sum, ticks.WINDOW_SUM_KEYED_SQL),
    (ticks.key_by_position, ticks.KEY_BY_POSITION_SQL),
    (ticks.round_robin_key, ticks.ROUND_ROBIN_KEY_SQL),
    (ticks.window_start_local_time, ticks.WINDOW_START_LOCAL_TIME_SQL),
    (ticks.format_records, ticks.FORMAT_RECORDS_SQL),
    (logs.log_json_ingest, logs.LOG_JSON_INGEST_SQL),
    (logs.log_ingest_rejects, logs.LOG_INGEST_REJECTS_SQL),
    (logs.http_client_error_flag, logs.HTTP_CLIENT_ERROR_FLAG_SQL),
    (logs.window_count_if, logs.WINDOW_COUNT_IF_SQL),
    (logs.filter_window_results, logs.CLIENT_ERRORS_SQL),
    (logs.log_client_errors, logs.CLIENT_ERRORS_SQL),
    (logs.sink_print, logs.SINK_PRINT_SQL),
    (logs.window_apply_keyed, logs.WINDOW_COUNT_IF_SQL),
    (logs.log_broken_links, logs.LOG_BROKEN_LINKS_SQL),
    (logs.log_client_visits, logs.LOG_CLIENT_VISITS_SQL),
    (logs.log_line_ingest, logs.LOG_LINE_INGEST_SQL),
    (logs.log_traffic_report, logs.LOG_TRAFFIC_REPORT_SQL),
    (hubs.hub_reading_runs, hubs.HUB_READING_RUNS_SQL),
    (hubs.hub_outages, hubs.HUB_OUTAGES_SQL),
    (hubs.hubs_offline_together, hubs.HUBS_OFFLINE_TOGETHER_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_sql_small_scale(spark, data_dir, job, sql):
    table_dir = os.path.join(data_dir, "sf0.001")
    got = spark_rows(job(spark, table_dir))
    want = duck_rows(table_dir, sql)
    assert len(got) == len(want)
    assert same_multiset(got, want)


ODD = ["log_json_ingest", "log_ingest_rejects", "window_count_if", "pattern_skip_past_last", "device_pattern_alerts",
       "window_transition_count", "count_window_sum_keyed", "window_sum_carry_first", "scan_records",
       "window_reduce", "round_robin_key", "log_line_ingest", "log_traffic_report", "hubs_offline_together"]


@pytest.mark.parametrize("job,sql", [j for j in JOBS if j[0].__name__ in ODD])
def test_job_matches_sql_on_odd_rows(spark, data_dir, job, sql):
    table_dir = os.path.join(data_dir, "odd")
    assert same_multiset(spark_rows(job(spark, table_dir)), duck_rows(table_dir, sql))


def test_published_lines_parse_back_to_records(spark, data_dir):
    table_dir = os.path.join(data_dir, "sf0.001")
    from windrift.sources.landing import parse_published_lines

    published = logs.log_queue_publish(spark, table_dir)
    records = logs.log_json_ingest(spark, table_dir)
    back = parse_published_lines(published)
    assert same_multiset(spark_rows(back.select(*records.columns)), spark_rows(records))


def test_periods_with_several_hubs_offline(spark, tmp_path):
    """A hub that returns as another drops out changes nothing; buckets of any length give the same periods."""
    events = [(0, "a", 0), (1, "b", 5), (0, "b", 700), (0, "c", 700), (1, "a", 900), (0, "d", 900), (1, "b", 2000), (1, "d", 2000)]
    rows = [(i, at(seconds), hub, "CONNECTED" if up else "DISCONNECTED", 1) for i, (up, hub, seconds) in enumerate(events)]
    spark.createDataFrame(rows, schemas.HUB_EVENTS).write.parquet(str(tmp_path / "hub_events.parquet"))
    for bucket_seconds in (1, 600, 100_000):
        got = sorted(tuple(r) for r in hubs.hubs_offline_together(spark, str(tmp_path), bucket_seconds).collect())
        assert got == [(at(0), at(700), 1), (at(700), at(2000), 3), (at(2000), None, 1)]


def test_hub_status_matches_sql(spark, data_dir):
    table_dir = os.path.join(data_dir, "odd")
    events = spark.read.schema(schemas.HUB_EVENTS).parquet(os.path.join(table_dir, "hub_events.parquet"))
    assert same_multiset(spark_rows(hubs.hub_status(events)), duck_rows(table_dir, hubs.HUB_STATUS_SQL))
