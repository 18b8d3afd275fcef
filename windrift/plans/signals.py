"""Jobs over sensor state events (``device_signals``): scans, transitions and patterns.

Rows sharing ``seq`` are one event.  Event time is the device's ISO local
time text read as UTC; events whose text is unreadable are quarantined and
left out of every time-based job.  Per device the order is ``(ts, seq)``.
``CONNECTED`` and ``DISCONNECTED`` are exact, case-sensitive states; any other
type is neither state but keeps its place in the sequence.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrift.functions.flags import is_connected, is_disconnected
from windrift.functions.text import transition_message
from windrift.functions.time import log_time_text
from windrift.operators import patterns
from windrift.operators.transitions import flag_threshold, transition_alerts
from windrift.operators.transitions import window_transition_count as transition_counts
from windrift.operators.user_functions import pattern_process as process_matches
from windrift.operators.windows import window_count
from windrift.plans.common import device_signals, store_and_print
from windrift.session import run_folder
from windrift.sources.signals import distinct_rows, sensor_events, signal_rejects, timed_events, with_event_time
from windrift.sources.sinks import materialize, write_lines, write_report

# DuckDB statement of the event time rule: ISO local date-time, seconds and a
# fraction of up to nine digits optional, read as UTC.
_EVENTS_SQL = r"""
WITH e AS (
  SELECT DISTINCT seq, device_id, type, "timestamp",
         CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?')
              THEN try_cast(replace("timestamp", 'T', ' ') AS TIMESTAMP) END AS ts
  FROM device_signals),
v AS (SELECT * FROM e WHERE ts IS NOT NULL)
"""


def _events(spark: SparkSession, table_dir: str) -> DataFrame:
    return timed_events(device_signals(spark, table_dir))


def scan_records(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per event with its text as sent and the parsed event time ``ts`` (null when unreadable)."""
    return sensor_events(device_signals(spark, table_dir)).select("seq", "device_id", "type", "timestamp", "ts")


SCAN_RECORDS_SQL = _EVENTS_SQL + "SELECT seq, device_id, type, \"timestamp\", ts FROM e"


def device_signal_rejects(spark: SparkSession, table_dir: str) -> DataFrame:
    """Quarantine of events whose time text is missing or unreadable."""
    return signal_rejects(device_signals(spark, table_dir)).select("seq", "device_id", "type", "timestamp")


DEVICE_SIGNAL_REJECTS_SQL = _EVENTS_SQL + "SELECT seq, device_id, type, \"timestamp\" FROM e WHERE ts IS NULL"


def timestamp_text(spark: SparkSession, table_dir: str) -> DataFrame:
    """Event time text read into instants and written back in access-log time form."""
    out = sensor_events(device_signals(spark, table_dir))
    return out.select("seq", "timestamp", "ts", log_time_text("ts").alias("log_text"))


TIMESTAMP_TEXT_SQL = _EVENTS_SQL + """
SELECT seq, "timestamp", ts, strftime(ts, '%d/%b/%Y:%H:%M:%S') || ' +0000' AS log_text FROM e
"""


def sensor_state_flags(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each event flagged as connected, disconnected or neither."""
    out = distinct_rows(device_signals(spark, table_dir))
    return out.select("seq", "type", is_connected("type").alias("is_connected"),
                      is_disconnected("type").alias("is_disconnected"))


SENSOR_STATE_FLAGS_SQL = """
SELECT DISTINCT seq, type, coalesce(type = 'CONNECTED', false) AS is_connected,
       coalesce(type = 'DISCONNECTED', false) AS is_disconnected
FROM device_signals
"""


def _transitions(spark: SparkSession, table_dir: str, size: str) -> DataFrame:
    return transition_counts(_events(spark, table_dir), size=size)


def window_transition_count(spark: SparkSession, table_dir: str, size: str = "10 seconds") -> DataFrame:
    """CONNECTED-then-DISCONNECTED pairs per device and window, with the window's last event."""
    return _transitions(spark, table_dir, size)


_TRANSITIONS_SQL = _EVENTS_SQL + """
, w AS (SELECT *, epoch_us(ts) // 10000000 * 10000000 AS ws FROM v),
p AS (SELECT *, lag(type) OVER (PARTITION BY device_id, ws ORDER BY ts, seq) AS ptype FROM w),
t AS (SELECT device_id, ws, count(*) FILTER (WHERE ptype = 'CONNECTED' AND type = 'DISCONNECTED') AS transitions,
             arg_max(seq, (ts, seq)) AS last_seq, arg_max({'v': type}, (ts, seq)).v AS last_type
      FROM p GROUP BY device_id, ws)
"""

WINDOW_TRANSITION_COUNT_SQL = _TRANSITIONS_SQL + """
SELECT device_id, make_timestamp(ws) AS window_start, make_timestamp(ws + 10000000) AS window_end,
       CAST(transitions AS BIGINT) AS transitions, last_seq, last_type FROM t
"""


def device_transition_alerts(spark: SparkSession, table_dir: str, threshold: int = 2,
                             size: str = "10 seconds") -> DataFrame:
    """Device windows whose transitions exceed the threshold."""
    out = transition_alerts(_transitions(spark, table_dir, size), threshold=threshold)
    return out.select("device_id", "window_start", "window_end", "transitions")


DEVICE_TRANSITION_ALERTS_SQL = _TRANSITIONS_SQL + """
SELECT device_id, make_timestamp(ws) AS window_start, make_timestamp(ws + 10000000) AS window_end,
       CAST(transitions AS BIGINT) AS transitions FROM t WHERE transitions > 2
"""


def threshold_flag(spark: SparkSession, table_dir: str, threshold: int = 2, size: str = "10 seconds") -> DataFrame:
    """Every device-window count with ``is_alert`` marking counts above the threshold."""
    out = flag_threshold(_transitions(spark, table_dir, size), threshold=threshold)
    return out.select("device_id", "window_start", "window_end", "transitions", "is_alert")


THRESHOLD_FLAG_SQL = _TRANSITIONS_SQL + """
SELECT device_id, make_timestamp(ws) AS window_start, make_timestamp(ws + 10000000) AS window_end,
       CAST(transitions AS BIGINT) AS transitions, transitions > 2 AS is_alert FROM t
"""


def device_transition_report(spark: SparkSession, table_dir: str, threshold: int = 2, size: str = "10 seconds",
                             report_dir: str | None = None, batch: str = "all") -> DataFrame:
    """Transition counts per device window, flagged above the threshold.

    Writes every row to ``report/`` and the alerts to ``alerts/`` under ``report_dir`` (by default a new folder),
    where a rerun of ``batch`` replaces its rows, and prints one line per row.
    """
    out = flag_threshold(_transitions(spark, table_dir, size), threshold=threshold)
    run = run_folder(spark, "device_transition_report")
    folder = report_dir or run
    stored = write_report(out, report_dir=f"{folder}/report", alert_dir=f"{folder}/alerts", alert=F.col("is_alert"),
                          batch=batch)
    write_lines(stored, transition_message("device_id", "transitions"), f"{run}/printed")
    return stored


DEVICE_TRANSITION_REPORT_SQL = _TRANSITIONS_SQL + """
SELECT device_id, make_timestamp(ws) AS window_start, make_timestamp(ws + 10000000) AS window_end,
       CAST(transitions AS BIGINT) AS transitions, last_seq, last_type, transitions > 2 AS is_alert FROM t
"""


def sink_alert_report(spark: SparkSession, table_dir: str, threshold: int = 2, size: str = "10 seconds") -> DataFrame:
    """Writes the transition report and returns the alert output, with its message."""
    report = device_transition_report(spark, table_dir, threshold, size)
    alerts = report.where(F.col("is_alert"))
    return alerts.select("device_id", "window_start", "window_end", "transitions",
                         transition_message("device_id", "transitions").alias("message"))


SINK_ALERT_REPORT_SQL = _TRANSITIONS_SQL + """
SELECT device_id, make_timestamp(ws) AS window_start, make_timestamp(ws + 10000000) AS window_end,
       CAST(transitions AS BIGINT) AS transitions,
       'Device ID = ' || coalesce(device_id, 'null') || ' Total pattern count = ' || transitions AS message
FROM t WHERE transitions > 2
"""


def key_by_selector(spark: SparkSession, table_dir: str, size: str = "10 seconds") -> DataFrame:
    """Events per device and window, the key selected from the event record."""
    return window_count(_events(spark, table_dir), time_col="ts", size=size, keys=["device_id"])


KEY_BY_SELECTOR_SQL = _EVENTS_SQL + """
SELECT device_id, make_timestamp(epoch_us(ts) // 10000000 * 10000000) AS window_start,
       make_timestamp(epoch_us(ts) // 10000000 * 10000000 + 10000000) AS window_end, count(*) AS events
FROM v GROUP BY device_id, epoch_us(ts) // 10000000
"""


# Consecutive events per device with the previous event's fields.
_PAIRS_SQL = _EVENTS_SQL + """
, p AS (SELECT *, lag(type) OVER w AS ptype, lag(seq) OVER w AS pseq, lag(ts) OVER w AS pts,
               row_number() OVER w AS idx
        FROM v WINDOW w AS (PARTITION BY device_id ORDER BY ts, seq))
"""


def _connection_losses(spark: SparkSession, table_dir: str, within_seconds: float | None = None) -> DataFrame:
    """CONNECTED then immediately DISCONNECTED; no event is both, so no two matches can share one."""
    events = with_event_time(device_signals(spark, table_dir))
    return patterns.find_matches(events, within_seconds=within_seconds, skip_past_last=False)


def pattern_next(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each CONNECTED event immediately followed by a DISCONNECTED event of the same device."""
    found = _connection_losses(spark, table_dir)
    return patterns.flat_matches(found)


PATTERN_NEXT_SQL = _PAIRS_SQL + """
SELECT device_id, pseq AS start_seq, pts AS start_time, seq AS end_seq, ts AS end_time
FROM p WHERE ptype = 'CONNECTED' AND type = 'DISCONNECTED'
"""


def pattern_within(spark: SparkSession, table_dir: str, within_seconds: float = 5) -> DataFrame:
    """CONNECTED then immediately DISCONNECTED on one device, less than the limit apart."""
    found = _connection_losses(spark, table_dir, within_seconds)
    return patterns.flat_matches(found)


PATTERN_WITHIN_SQL = _PAIRS_SQL + """
SELECT device_id, pseq AS start_seq, pts AS start_time, seq AS end_seq, ts AS end_time
FROM p WHERE ptype = 'CONNECTED' AND type = 'DISCONNECTED' AND epoch_us(ts) - epoch_us(pts) < 5000000
"""


def pattern_skip_past_last(spark: SparkSession, table_dir: str, within_seconds: float = 5) -> DataFrame:
    """CONNECTED then CONNECTED on one device under the limit; matches never share an event."""
    events = with_event_time(device_signals(spark, table_dir))
    found = patterns.find_matches(events, first=is_connected("type"), second=is_connected("type"),
                                  within_seconds=within_seconds)
    return patterns.flat_matches(found)


PATTERN_SKIP_PAST_LAST_SQL = _PAIRS_SQL + """
, c AS (SELECT *, coalesce(ptype = 'CONNECTED' AND type = 'CONNECTED'
                           AND epoch_us(ts) - epoch_us(pts) < 5000000, false) AS cand FROM p),
r AS (SELECT *, max(CASE WHEN NOT cand THEN idx END) OVER (PARTITION BY device_id ORDER BY ts, seq
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS free FROM c)
SELECT device_id, pseq AS start_seq, pts AS start_time, seq AS end_seq, ts AS end_time
FROM r WHERE cand AND (idx - free - 1) % 2 = 0
"""


def _numbered(spark: SparkSession, table_dir: str, within_seconds: float | None, scope: str) -> DataFrame:
    found = _connection_losses(spark, table_dir, within_seconds)
    if scope == "global":
        # Numbering over all devices first measures the matches' count and time
        # span; storing the matches once keeps that from searching them twice.
        found = materialize(found, os.path.join(run_folder(spark, "pattern_matches"), "matches"))
    return patterns.number_matches(found, scope=scope)


def device_pattern_matches(spark: SparkSession, table_dir: str, within_seconds: float = 5) -> DataFrame:
    """All connect-then-disconnect matches under the limit, numbered per device by end event."""
    return patterns.flat_matches(_numbered(spark, table_dir, within_seconds, "key"), extra=("match_no",)).select(
        "device_id", "start_seq", "start_time", "end_seq", "end_time", "match_no")


_MATCHES_SQL = _PAIRS_SQL + """
, m AS (SELECT device_id, pseq AS start_seq, pts AS start_time, seq AS end_seq, ts AS end_time
        FROM p WHERE ptype = 'CONNECTED' AND type = 'DISCONNECTED' AND epoch_us(ts) - epoch_us(pts) < 5000000),
n AS (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY end_time, end_seq) AS match_no FROM m)
"""

DEVICE_PATTERN_MATCHES_SQL = _MATCHES_SQL + """
SELECT device_id, start_seq, start_time, end_seq, end_time, match_no FROM n
"""


def _alerts(numbered: DataFrame, threshold: int, lead: tuple[str, ...]) -> DataFrame:
    alerts = patterns.with_alert_message(patterns.every_nth(numbered, threshold=threshold))
    return patterns.flat_matches(alerts, extra=("match_no", "message")).select(
        *lead, "start_seq", "start_time", "end_seq", "end_time", "message")


def device_pattern_alerts(spark: SparkSession, table_dir: str, threshold: int = 2,
                          within_seconds: float = 5) -> DataFrame:
    """Every third connect-then-disconnect match under the limit of each device, printed as an alert."""
    out = _alerts(_numbered(spark, table_dir, within_seconds, "key"), threshold, ("device_id", "match_no"))
    return store_and_print(spark, "device_pattern_alerts", out, F.col("message"))


DEVICE_PATTERN_ALERTS_SQL = _MATCHES_SQL + """
SELECT device_id, match_no, start_seq, start_time, end_seq, end_time,
       'Pattern found for ' || coalesce(device_id, 'null') AS message
FROM n WHERE match_no % 3 = 0
"""


def pattern_every_nth_alert(spark: SparkSession, table_dir: str, threshold: int = 2) -> DataFrame:
    """Every ``threshold + 1``-th CONNECTED-then-DISCONNECTED match (no time limit) of each device."""
    return _alerts(_numbered(spark, table_dir, None, "key"), threshold, ("device_id", "match_no"))


PATTERN_EVERY_NTH_ALERT_SQL = _PAIRS_SQL + """
, m AS (SELECT device_id, pseq AS start_seq, pts AS start_time, seq AS end_seq, ts AS end_time
        FROM p WHERE ptype = 'CONNECTED' AND type = 'DISCONNECTED'),
n AS (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY end_time, end_seq) AS match_no FROM m)
SELECT device_id, match_no, start_seq, start_time, end_seq, end_time,
       'Pattern found for ' || coalesce(device_id, 'null') AS message
FROM n WHERE match_no % 3 = 0
"""


def device_pattern_alerts_global(spark: SparkSession, table_dir: str, threshold: int = 2,
                                 within_seconds: float = 5) -> DataFrame:
    """Every third match under the limit, counting the matches of all devices together."""
    return _alerts(_numbered(spark, table_dir, within_seconds, "global"), threshold, ("match_no", "device_id"))


DEVICE_PATTERN_ALERTS_GLOBAL_SQL = _MATCHES_SQL + """
, g AS (SELECT *, row_number() OVER (ORDER BY end_time, end_seq) AS global_no FROM m)
SELECT global_no AS match_no, device_id, start_seq, start_time, end_seq, end_time,
       'Pattern found for ' || coalesce(device_id, 'null') AS message
FROM g WHERE global_no % 3 = 0
"""


def _named_events(key, start, end):
    """The job's match function: the match's two named events, unchanged."""
    return [key.alias("device_id"), start["seq"].alias("start_seq"), start.alias("start"), end.alias("end")]


def pattern_process(spark: SparkSession, table_dir: str, within_seconds: float = 5) -> DataFrame:
    """Each match under the limit handed to a function returning its two named events."""
    found = _connection_losses(spark, table_dir, within_seconds)
    return process_matches(found, _named_events)


PATTERN_PROCESS_SQL = _PAIRS_SQL + """
, q AS (SELECT *, lag("timestamp") OVER (PARTITION BY device_id ORDER BY ts, seq) AS ptext FROM p)
SELECT device_id, pseq AS start_seq,
       {'seq': pseq, 'type': ptype, 'timestamp': ptext, 'ts': pts} AS "start",
       {'seq': seq, 'type': type, 'timestamp': "timestamp", 'ts': ts} AS "end"
FROM q WHERE ptype = 'CONNECTED' AND type = 'DISCONNECTED' AND epoch_us(ts) - epoch_us(pts) < 5000000
"""
