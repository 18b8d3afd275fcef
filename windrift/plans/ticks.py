"""Jobs over counter readings (``ticks``): windowed sums, count windows and user folds.

Readings sharing ``seq`` are one reading; readings without a value are left
out.  Event time is ``emitted_at``, event order ``(emitted_at, seq)``.  Sums are
exact 64-bit integers.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from windrift.functions.flags import round_robin_key as round_robin_key_col
from windrift.functions.text import record_text, tuple_text
from windrift.functions.time import local_time_of_day
from windrift.operators.count_windows import count_window_sum as count_windows
from windrift.operators.user_functions import TimeWindow, WindowContext, window_apply, window_process
from windrift.operators.user_functions import count_window_reduce as fold_count_windows
from windrift.operators.user_functions import window_reduce as fold_windows
from windrift.operators.windows import key_by_position as column_at
from windrift.operators.windows import window_sum
from windrift.operators.windows import window_sum_carry_first as carry_first_sums
from windrift.plans.common import store_and_print, ticks
from windrift.session import run_folder
from windrift.sources.signals import distinct_rows
from windrift.sources.sinks import deliver, delivered
from windrift.sources.tables import readings

TIME = "emitted_at"
ORDER = ("emitted_at", "seq")

# DuckDB common table expressions shared by the SQL below: distinct counted
# readings and their 10-second window start in epoch microseconds.
_READINGS_SQL = """
WITH r AS (SELECT DISTINCT seq, emitted_at, id, value FROM ticks WHERE value IS NOT NULL),
w AS (SELECT *, epoch_us(emitted_at) // 10000000 * 10000000 AS ws FROM r)
"""


def _readings(spark: SparkSession, table_dir: str) -> DataFrame:
    return readings(ticks(spark, table_dir))


def window_sum_global(spark: SparkSession, table_dir: str, size: str = "10 seconds") -> DataFrame:
    """Sum of all values per tumbling window, over every key."""
    return window_sum(_readings(spark, table_dir), time_col=TIME, size=size)


WINDOW_SUM_GLOBAL_SQL = _READINGS_SQL + """
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 10000000) AS window_end,
       CAST(sum(value) AS BIGINT) AS total
FROM w GROUP BY ws
"""


def window_sum_keyed(spark: SparkSession, table_dir: str, size: str = "10 seconds") -> DataFrame:
    """Sum of values per generator id and tumbling window (a null id is a key of its own)."""
    return window_sum(_readings(spark, table_dir), time_col=TIME, size=size, keys=["id"])


WINDOW_SUM_KEYED_SQL = _READINGS_SQL + """
SELECT id, make_timestamp(ws) AS window_start, make_timestamp(ws + 10000000) AS window_end,
       CAST(sum(value) AS BIGINT) AS total
FROM w GROUP BY id, ws
"""


def window_sum_keyed_by_field(spark: SparkSession, table_dir: str, key_field: str = "id",
                              value_field: str = "value", size: str = "10 seconds") -> DataFrame:
    """Sum of a named value field per named key field and window."""
    rows = readings(ticks(spark, table_dir), value_field)
    return window_sum(rows, time_col=TIME, size=size, keys=[key_field], value_col=value_field)


def window_sum_carry_first(spark: SparkSession, table_dir: str, size: str = "10 seconds") -> DataFrame:
    """Sum over all ids per window, with ``id`` and ``first_seq`` of the window's first reading."""
    out = _first_reading_sums(_readings(spark, table_dir), size)
    return out.select("window_start", "window_end", "id", F.col("seq").alias("first_seq"), "total")


def _first_reading_sums(rows: DataFrame, size: str) -> DataFrame:
    return carry_first_sums(rows, time_col=TIME, size=size, carry=("id", "seq"), order=ORDER)


WINDOW_SUM_CARRY_FIRST_SQL = _READINGS_SQL + """
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 10000000) AS window_end,
       arg_min({'v': id}, (emitted_at, seq)).v AS id, arg_min(seq, (emitted_at, seq)) AS first_seq,
       CAST(sum(value) AS BIGINT) AS total
FROM w GROUP BY ws
"""


def named_field_window_sum(spark: SparkSession, table_dir: str, size: str = "10 seconds") -> DataFrame:
    """Per window the sum of ``value`` over all ids, carrying the id of the first reading.

    Prints one ``<id> : <total>`` line per window.
    """
    out = _first_reading_sums(_readings(spark, table_dir), size).select(
        "window_start", "window_end", "id", "total")
    return store_and_print(spark, "named_field_window_sum", out, record_text("id", "total"))


NAMED_FIELD_WINDOW_SUM_SQL = _READINGS_SQL + """
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 10000000) AS window_end,
       arg_min({'v': id}, (emitted_at, seq)).v AS id, CAST(sum(value) AS BIGINT) AS total
FROM w GROUP BY ws
"""


def count_window_sum(spark: SparkSession, table_dir: str, n: int = 4) -> DataFrame:
    """Sum of each run of ``n`` consecutive readings of all ids; an incomplete last run is withheld."""
    return count_windows(_readings(spark, table_dir), n=n, order=ORDER)


COUNT_WINDOW_SUM_SQL = """
WITH r AS (SELECT DISTINCT seq, emitted_at, id, value FROM ticks WHERE value IS NOT NULL),
n AS (SELECT *, row_number() OVER (ORDER BY emitted_at, seq) AS rn FROM r)
SELECT (rn - 1) // 4 + 1 AS window_index, arg_min(seq, rn) AS first_seq, arg_max(seq, rn) AS last_seq,
       CAST(sum(value) AS BIGINT) AS total
FROM n GROUP BY (rn - 1) // 4 + 1 HAVING count(*) = 4
"""


def count_window_sum_keyed(spark: SparkSession, table_dir: str, n: int = 4) -> DataFrame:
    """Per id, sum of each run of ``n`` consecutive readings of that id."""
    return count_windows(_readings(spark, table_dir), n=n, keys=["id"], order=ORDER)


COUNT_WINDOW_SUM_KEYED_SQL = """
WITH r AS (SELECT DISTINCT seq, emitted_at, id, value FROM ticks WHERE value IS NOT NULL),
n AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY emitted_at, seq) AS rn FROM r)
SELECT id, (rn - 1) // 4 + 1 AS window_index, arg_min(seq, rn) AS first_seq, arg_max(seq, rn) AS last_seq,
       CAST(sum(value) AS BIGINT) AS total
FROM n GROUP BY id, (rn - 1) // 4 + 1 HAVING count(*) = 4
"""


def tick_count_window_report(spark: SparkSession, table_dir: str, n: int = 4) -> DataFrame:
    """Count windows of four readings, printing one line per full window."""
    out = count_windows(_readings(spark, table_dir), n=n, order=ORDER)
    return store_and_print(spark, "tick_count_window_report", out, F.col("total").cast("string"))


def window_reduce(spark: SparkSession, table_dir: str, size: str = "10 seconds") -> DataFrame:
    """Left fold of each window's values in event order with subtraction, seeded by the first value."""
    return fold_windows(_readings(spark, table_dir), lambda acc, v: acc - v, time_col=TIME, size=size,
                        order=ORDER)


# v1 - v2 - ... - vk equals 2 * v1 - (v1 + ... + vk).
WINDOW_REDUCE_SQL = _READINGS_SQL + """
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 10000000) AS window_end,
       2 * CAST(arg_min(value, (emitted_at, seq)) AS BIGINT) - CAST(sum(value) AS BIGINT) AS result
FROM w GROUP BY ws
"""


def count_window_reduce(spark: SparkSession, table_dir: str, n: int = 4) -> DataFrame:
    """Left fold of each run of ``n`` consecutive readings of all ids with subtraction, seeded by the first value."""
    return fold_count_windows(_readings(spark, table_dir), lambda acc, v: acc - v, n=n, order=ORDER)


COUNT_WINDOW_REDUCE_SQL = """
WITH r AS (SELECT DISTINCT seq, emitted_at, id, value FROM ticks WHERE value IS NOT NULL),
n AS (SELECT *, row_number() OVER (ORDER BY emitted_at, seq) AS rn FROM r)
SELECT (rn - 1) // 4 + 1 AS window_index, arg_min(seq, rn) AS first_seq, arg_max(seq, rn) AS last_seq,
       2 * CAST(arg_min(value, rn) AS BIGINT) - CAST(sum(value) AS BIGINT) AS result
FROM n GROUP BY (rn - 1) // 4 + 1 HAVING count(*) = 4
"""


def _sum_rows(window: TimeWindow, pieces: Iterator[pd.DataFrame]) -> dict:
    """The job's window function: the exact sum of the window's values."""
    return {"total": [sum(int(rows["value"].to_numpy(dtype="int64").sum()) for rows in pieces)]}


def _sum_rows_in_context(context: WindowContext, pieces: Iterator[pd.DataFrame]) -> dict:
    return _sum_rows(context.window, pieces)


TOTAL_SCHEMA = T.StructType([T.StructField("total", T.LongType())])


def window_apply_global(spark: SparkSession, table_dir: str, size: str = "10 seconds") -> DataFrame:
    """Each whole window of readings, with its bounds, handed to a Python function that sums it."""
    return window_apply(_readings(spark, table_dir), _sum_rows, TOTAL_SCHEMA, time_col=TIME, size=size,
                        columns=["value"], order=ORDER, pieces=True)


def window_process_global(spark: SparkSession, table_dir: str, size: str = "5 seconds") -> DataFrame:
    """Each whole 5-second window handed with a context to a Python function that sums it."""
    return window_process(_readings(spark, table_dir), _sum_rows_in_context, TOTAL_SCHEMA, time_col=TIME,
                          size=size, columns=["value"], order=ORDER, pieces=True)


WINDOW_SUM_5S_SQL = """
WITH r AS (SELECT DISTINCT seq, emitted_at, id, value FROM ticks WHERE value IS NOT NULL),
w AS (SELECT *, epoch_us(emitted_at) // 5000000 * 5000000 AS ws FROM r)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 5000000) AS window_end,
       CAST(sum(value) AS BIGINT) AS total
FROM w GROUP BY ws
"""


def tick_window_sum_report(spark: SparkSession, table_dir: str, size: str = "5 seconds") -> DataFrame:
    """Sum of all values per 5-second window, printing one line per window."""
    out = window_sum(_readings(spark, table_dir), time_col=TIME, size=size)
    return store_and_print(spark, "tick_window_sum_report", out, F.col("total").cast("string"))


def _log_window(row: dict) -> None:
    """Log a window on the worker that holds it; workers have no logging of their own set up."""
    log = logging.getLogger("windrift.callback")
    if not log.handlers:
        log.addHandler(logging.StreamHandler())
        log.setLevel(logging.INFO)
    log.info("window %s total %s", row.get("start_local_time", row["window_start"]), row["total"])


def _hand_over(spark: SparkSession, job: str, totals: DataFrame, callback: Callable[[dict], None],
               ledger_dir: str | None) -> DataFrame:
    """Call ``callback`` for every window and return the windows it has received."""
    ledger = ledger_dir or run_folder(spark, job)
    deliver(totals, callback, key=["window_start"], ledger_dir=ledger)
    return delivered(spark, ledger, totals.schema)


def tick_window_sum_callback(spark: SparkSession, table_dir: str, size: str = "10 seconds", zone: str = "UTC",
                             callback: Callable[[dict], None] = _log_window, ledger_dir: str | None = None) -> DataFrame:
    """Per-window totals handed once each to a user callback, which logs the window's
    start as local time of day.

    A run that names the ``ledger_dir`` of an earlier one goes on where that broke off.
    """
    out = window_sum(_readings(spark, table_dir), time_col=TIME, size=size)
    timed = out.withColumn("start_local_time", local_time_of_day("window_start", zone))
    return _hand_over(spark, "tick_window_sum_callback", timed, callback, ledger_dir).drop("start_local_time")


def tick_window_sum_incremental(spark: SparkSession, table_dir: str, size: str = "10 seconds",
                                callback: Callable[[dict], None] = _log_window, ledger_dir: str | None = None) -> DataFrame:
    """Per-window running totals (an incremental, mergeable aggregate) handed to a user callback."""
    out = window_sum(_readings(spark, table_dir), time_col=TIME, size=size)
    return _hand_over(spark, "tick_window_sum_incremental", out, callback, ledger_dir)


def sink_callback(spark: SparkSession, table_dir: str, size: str = "10 seconds",
                  callback: Callable[[dict], None] = _log_window, ledger_dir: str | None = None) -> DataFrame:
    """Every window total handed to user code; returns the rows the callback received."""
    return tick_window_sum_incremental(spark, table_dir, size, callback, ledger_dir)


def keyed_tick_window_sum(spark: SparkSession, table_dir: str, size: str = "10 seconds") -> DataFrame:
    """Sum per id and window, printing one ``(<id>,<total>)`` line per row."""
    out = window_sum(_readings(spark, table_dir), time_col=TIME, size=size, keys=["id"])
    return store_and_print(spark, "keyed_tick_window_sum", out, tuple_text("id", "total"))


def key_by_position(spark: SparkSession, table_dir: str, position: int = 2, size: str = "10 seconds") -> DataFrame:
    """Sum per window keyed by the reading's column at a 0-based position (2 is ``id``)."""
    rows = _readings(spark, table_dir)
    name = column_at(rows, position)
    out = window_sum(rows, time_col=TIME, size=size, keys=[name])
    return out.withColumnRenamed(name, "key")


KEY_BY_POSITION_SQL = _READINGS_SQL + """
SELECT id AS key, make_timestamp(ws) AS window_start, make_timestamp(ws + 10000000) AS window_end,
       CAST(sum(value) AS BIGINT) AS total
FROM w GROUP BY id, ws
"""


def round_robin_key(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each reading labelled id-1, id-2 or id-3 by its value modulo three."""
    rows = distinct_rows(ticks(spark, table_dir))
    return rows.select("seq", "value", round_robin_key_col("value").alias("key"))


ROUND_ROBIN_KEY_SQL = """
SELECT DISTINCT seq, value,
       CASE WHEN value IS NULL THEN NULL ELSE ['id-1', 'id-2', 'id-3'][((value % 3) + 3) % 3 + 1] END AS key
FROM ticks
"""


def window_start_local_time(spark: SparkSession, table_dir: str, zone: str = "Asia/Kolkata",
                            size: str = "10 seconds") -> DataFrame:
    """Window totals beside the window start as wall-clock time of day in ``zone``."""
    out = window_sum(_readings(spark, table_dir), time_col=TIME, size=size)
    return out.withColumn("start_local_time", local_time_of_day("window_start", zone))


WINDOW_START_LOCAL_TIME_SQL = _READINGS_SQL + """
, g AS (SELECT ws, CAST(sum(value) AS BIGINT) AS total FROM w GROUP BY ws),
l AS (SELECT *, make_timestamp(ws + 19800000000) AS lt FROM g)  -- Asia/Kolkata is UTC+05:30 all year
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 10000000) AS window_end, total,
       CASE WHEN second(lt) = 0 THEN strftime(lt, '%H:%M') ELSE strftime(lt, '%H:%M:%S') END AS start_local_time
FROM l
"""


def format_records(spark: SparkSession, table_dir: str, size: str = "10 seconds") -> DataFrame:
    """Keyed window sums rendered as the tuple and record texts the jobs print."""
    out = window_sum(_readings(spark, table_dir), time_col=TIME, size=size, keys=["id"])
    return out.select("id", "window_start", "window_end", tuple_text("id", "total").alias("tuple_text"),
                      record_text("id", "total").alias("record_text"))


FORMAT_RECORDS_SQL = _READINGS_SQL + """
, g AS (SELECT id, ws, CAST(sum(value) AS BIGINT) AS total FROM w GROUP BY id, ws)
SELECT id, make_timestamp(ws) AS window_start, make_timestamp(ws + 10000000) AS window_end,
       '(' || coalesce(id, 'null') || ',' || CAST(total AS VARCHAR) || ')' AS tuple_text,
       coalesce(id, 'null') || ' : ' || CAST(total AS VARCHAR) AS record_text
FROM g
"""
