"""Live versions of the jobs: each takes a streaming source DataFrame and returns the
streaming result, to be started with a sink of :mod:`windrift.streaming.sinks`.

Sources are the raw tables as they land (``ticks``, ``device_signals``) or the
records read from a landing folder of published log lines.  ``delay`` is the
watermark delay: rows more than that behind the largest event time seen may be
dropped.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from windrift.functions.flags import is_client_error
from windrift.sources.signals import with_event_time
from windrift.streaming.seen import first_arrivals_step
from windrift.streaming.sinks import to_ordered_batches
from windrift.streaming.sources import closed_rows, distinct_log_records, distinct_readings, distinct_sensor_events
from windrift.streaming.stateful import (count_window_step, keyed_count_window_step, keyed_pattern_alert_step,
                                         pattern_alert_step)
from windrift.streaming.windows import (stream_arrival_sum, stream_transition_count, stream_window_apply,
                                        stream_window_reduce, stream_window_sum)

DELAY = "1 day"


def window_sums(ticks: DataFrame, *, size: str = "10 seconds", keys=(), delay: str = DELAY) -> DataFrame:
    """Sum of values per window (and key), each emitted once when the window closes."""
    rows = distinct_readings(ticks, delay=delay)
    return stream_window_sum(rows, time_col="emitted_at", size=size, keys=keys)


def run_count_windows(ticks: DataFrame, *, output_dir: str, checkpoint_dir: str, keys: Sequence[str] = (), n: int = 4,
                      delay: str = DELAY, **trigger) -> StreamingQuery:
    """Store the sum of each run of ``n`` consecutive readings, of each key or of all ids, as runs complete."""
    # Computed anew, the time carries no watermark into the batch queries, which cannot resolve such a column.
    time = F.timestamp_micros(F.unix_micros("emitted_at")).alias("emitted_at")
    closed = closed_rows(ticks, time_col="emitted_at", delay=delay)
    rows = closed.where(F.col("value").isNotNull()).select(time, "seq", "value", *keys)
    step = count_window_step(n)
    if keys:
        step = keyed_count_window_step(rows.select(*keys).schema, os.path.join(output_dir, "work"), n)
    return to_ordered_batches(rows, step, output_dir=output_dir, checkpoint_dir=checkpoint_dir, **trigger)


def arrival_time_sums(ticks: DataFrame, *, size: str = "10 seconds") -> DataFrame:
    """Sum of values per window of arrival (processing) time."""
    return stream_arrival_sum(ticks, size=size)


def window_folds(ticks: DataFrame, *, size: str = "10 seconds", delay: str = DELAY) -> DataFrame:
    """Left fold with subtraction of each closed window's values in event order."""
    rows = distinct_readings(ticks, delay=delay)
    return stream_window_reduce(rows, lambda acc, v: acc - v, time_col="emitted_at", size=size,
                                order=("emitted_at", "seq"))


def _sum_window(window, rows: pd.DataFrame) -> dict:
    return {"total": [int(rows["value"].to_numpy(dtype="int64").sum())]}


def window_apply_sums(ticks: DataFrame, *, size: str = "10 seconds", delay: str = DELAY) -> DataFrame:
    """Each closed window's readings handed to a Python function that sums them."""
    rows = distinct_readings(ticks, delay=delay)
    schema = T.StructType([T.StructField("total", T.LongType())])
    return stream_window_apply(rows, _sum_window, schema, time_col="emitted_at", size=size, columns=["value"],
                               order=("emitted_at", "seq"))


def _sum_window_in_context(context, rows: pd.DataFrame) -> dict:
    return _sum_window(context.window, rows)


def window_process_sums(ticks: DataFrame, *, size: str = "5 seconds", delay: str = DELAY) -> DataFrame:
    """Each closed 5-second window handed with a context to a Python function that sums it."""
    rows = distinct_readings(ticks, delay=delay)
    schema = T.StructType([T.StructField("total", T.LongType())])
    return stream_window_apply(rows, _sum_window_in_context, schema, time_col="emitted_at", size=size,
                               columns=["value"], order=("emitted_at", "seq"), context=True)


def transition_counts(signals: DataFrame, *, size: str = "10 seconds", delay: str = DELAY) -> DataFrame:
    """CONNECTED-to-DISCONNECTED transitions per device and closed window."""
    return stream_transition_count(distinct_sensor_events(signals, delay=delay), size=size)


def transition_report(signals: DataFrame, *, size: str = "10 seconds", threshold: int = 2,
                      delay: str = DELAY) -> DataFrame:
    """Transition counts with ``is_alert`` above the threshold."""
    counts = transition_counts(signals, size=size, delay=delay)
    return counts.withColumn("is_alert", F.col("transitions") > F.lit(threshold))


def run_pattern_alerts(signals: DataFrame, *, output_dir: str, checkpoint_dir: str, within_seconds: float = 5,
                       threshold: int = 2, scope: str = "key", delay: str = DELAY, **trigger) -> StreamingQuery:
    """Store every ``threshold + 1``-th connect-then-disconnect match under the limit as an alert.

    Matches count per device or, with ``scope="global"``, over all devices together.
    """
    steps = {"key": keyed_pattern_alert_step, "global": pattern_alert_step}
    closed = closed_rows(with_event_time(signals), time_col="ts", delay=delay)
    # Computed anew, the time carries no watermark into the batch queries, which cannot resolve such a column.
    events = closed.select("device_id", "seq", "type", F.timestamp_micros(F.unix_micros("ts")).alias("ts"))
    step = steps[scope](os.path.join(output_dir, "work"), within_seconds, threshold)
    return to_ordered_batches(events, step, output_dir=output_dir, checkpoint_dir=checkpoint_dir, **trigger)


def client_error_counts(records: DataFrame, *, size: str = "10 seconds", delay: str = DELAY) -> DataFrame:
    """4xx records per client and closed window, non-zero only.

    The watermark is set before the filter, so records of every status move
    event time forward.
    """
    rows = distinct_log_records(records, delay=delay).where(is_client_error("response"))
    out = stream_window_sum(rows.withColumn("_one", F.lit(1)), time_col="ts", size=size, keys=["clientip"],
                            value_col="_one", out_col="error_count")
    return out


def _count_client_errors(key, window, rows: pd.DataFrame) -> dict:
    status = rows["response"].to_numpy(dtype="float64")
    return {"error_count": [int(((status >= 400) & (status <= 499)).sum())]}


def client_window_apply(records: DataFrame, *, size: str = "10 seconds", delay: str = DELAY) -> DataFrame:
    """Each client's closed window of records handed to a Python function counting 4xx statuses."""
    rows = distinct_log_records(records, delay=delay)
    schema = T.StructType([T.StructField("error_count", T.LongType())])
    return stream_window_apply(rows, _count_client_errors, schema, time_col="ts", size=size,
                               columns=["response"], keys=["clientip"], order=("ts", "message_id"))


def run_unique_records(records: DataFrame, *, output_dir: str, checkpoint_dir: str, **trigger) -> StreamingQuery:
    """Store each record once, however often and however late the queue delivers its message again.

    The ids of all messages are kept as a table under ``output_dir``, so the stream's own state does not grow.
    """
    step = first_arrivals_step(os.path.join(output_dir, "work"), "message_id")
    return to_ordered_batches(records, step, output_dir=output_dir, checkpoint_dir=checkpoint_dir, **trigger)


def unique_records(records: DataFrame, *, redelivery_window: str) -> DataFrame:
    """Records with a message that is delivered again within ``redelivery_window`` kept once.

    For queues that promise no later copy: the stream's state holds only the ids of that processing time.
    """
    arrived = records.withColumn("_arrived", F.current_timestamp()).withWatermark("_arrived", redelivery_window)
    return arrived.dropDuplicatesWithinWatermark(["message_id"]).drop("_arrived")
