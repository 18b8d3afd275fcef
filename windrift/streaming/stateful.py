"""Ordered stream operators: count windows and sequence patterns, over the whole stream or per key.

Each function gives a step for :func:`~windrift.streaming.sinks.to_ordered_batches`.  The stream comes from
:func:`windrift.streaming.sources.closed_rows`: rows wait one by one until the watermark has passed them, so
every row of a micro-batch follows all rows of the batches before.  A step scans its batch with the parallel
operators for tables and goes on from what the batch before has left: a few numbers for the whole stream, or one
small row per key in the table of :mod:`windrift.streaming.carry`.  Nothing that is kept grows with the rate of rows.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from windrift.functions.flags import is_connected
from windrift.operators import patterns
from windrift.operators.count_windows import count_window_sum, numbered_runs
from windrift.sources.sinks import materialize
from windrift.streaming.carry import carried_rows, carry

_L = T.LongType()
_S = T.StringType()

COUNT_WINDOW_SCHEMA = T.StructType([T.StructField(name, _L) for name in (
    "window_index", "first_seq", "last_seq", "total")])


def count_window_step(n: int = 4, time_col: str = "emitted_at", seq_col: str = "seq",
                      value_col: str = "value") -> Callable:
    """A step that sums each run of ``n`` rows over the whole stream.

    Carries the number of full runs and the rows of the open run, fewer than ``n``.
    """
    columns = ["t", "seq", "value"]

    def step(batch: DataFrame, before: dict | None) -> tuple[DataFrame, dict]:
        before = before or {"runs": 0, "open": []}
        if batch.isEmpty():
            return batch.sparkSession.createDataFrame([], COUNT_WINDOW_SCHEMA), before
        rows = batch.select(F.unix_micros(time_col).alias("t"), F.col(seq_col).alias("seq"),
                            F.col(value_col).cast("long").alias("value"))
        if before["open"]:
            rows = rows.union(batch.sparkSession.createDataFrame(before["open"], "t long, seq long, value long"))
        size = rows.count()
        last = rows.orderBy(F.desc("t"), F.desc("seq")).limit(size % n).collect() if size % n else []
        sums = count_window_sum(rows.withColumn("time", F.timestamp_micros("t")), n=n, order=("time", "seq"),
                                distinct=False)
        sums = sums.withColumn("window_index", F.col("window_index") + F.lit(before["runs"]))
        return sums, {"runs": before["runs"] + size // n, "open": [[row[c] for c in columns] for row in last]}

    return step


def keyed_count_window_step(keys: T.StructType, work_dir: str, n: int = 4, time_col: str = "emitted_at",
                            seq_col: str = "seq", value_col: str = "value") -> Callable:
    """A step that sums each run of ``n`` rows of a key: the ``keys`` columns, then those of :func:`count_window_step`.

    Keeps for each key the number of its full runs and the rows of its open run, fewer than ``n``.
    """
    item = "struct<_pos: bigint, _time: timestamp, _seq: bigint, _value: bigint>"
    schema = T.StructType([T.StructField("key", keys), T.StructField("runs", _L),
                           T.StructField("open", T.ArrayType(T.StructType.fromDDL(item[7:-1])))])
    result = T.StructType([*keys.fields, *COUNT_WINDOW_SCHEMA.fields])

    def step(batch: DataFrame, before: dict | None) -> tuple[DataFrame, dict | None]:
        if batch.isEmpty():
            return batch.sparkSession.createDataFrame([], result), before
        rows = batch.select(F.struct(*keys.names).alias("key"), F.col(time_col).alias("_time"),
                            F.col(seq_col).alias("_seq"), F.col(value_col).cast("long").alias("_value"))
        known = carried_rows(rows, before, schema)
        waiting = known.select("key", F.explode("open").alias("o")).select("key", "o._time", "o._seq", "o._value")
        runs = numbered_runs(rows.union(waiting), n=n, keys=["key"], order=("_time", "_seq"), value_col="_value",
                             seq_col="_seq", distinct=False)
        items = F.sort_array(F.collect_list(F.struct("_pos", "_time", "_seq", "_value"))).alias("items")
        folder = os.path.join(work_dir, f"runs-{uuid.uuid4().hex[:12]}")
        runs = materialize(runs.groupBy("key", "window_index").agg(items), folder)
        is_full = F.size("items") == n
        changed = runs.groupBy("key").agg(F.count_if(is_full).alias("more"), F.max(F.when(~is_full, F.col("items"))).alias("left"))
        changed = changed.join(known.select("key", "runs"), "key", "left").select(
            "key", (F.coalesce("runs", F.lit(0)) + F.col("more")).alias("runs"),
            F.coalesce("left", F.array().cast(f"array<{item}>")).alias("open"))
        after = carry(changed, before, work_dir)
        total = F.aggregate("items", F.lit(0).cast("long"), lambda a, x: a + F.coalesce(x["_value"], F.lit(0)))
        sums = runs.where(is_full).join(known.select("key", "runs"), "key", "left").select(
            "key.*", (F.col("window_index") + F.coalesce("runs", F.lit(0))).alias("window_index"),
            F.col("items")[0]["_seq"].alias("first_seq"), F.col("items")[n - 1]["_seq"].alias("last_seq"),
            total.alias("total"))
        return sums, after

    return step


PATTERN_ALERT_SCHEMA = T.StructType([
    T.StructField("match_no", _L), T.StructField("device_id", _S), T.StructField("start_seq", _L),
    T.StructField("start_time", T.TimestampType()), T.StructField("end_seq", _L),
    T.StructField("end_time", T.TimestampType())])


def pattern_alert_step(work_dir: str, within_seconds: float | None = 5, threshold: int = 2) -> Callable:
    """A step that returns every ``threshold + 1``-th match of all devices, counted together.

    A match is a CONNECTED event whose device's next event is DISCONNECTED.
    Carries the number of matches and the folder, under ``work_dir``, of the events that may still start one:
    each device's last event, if it is CONNECTED and within the limit.
    """
    columns = ["device_id", "seq", "type", "ts"]

    def step(batch: DataFrame, before: dict | None) -> tuple[DataFrame, dict]:
        spark = batch.sparkSession
        before = before or {"matches": 0, "open": None}
        if batch.isEmpty():
            return spark.createDataFrame([], PATTERN_ALERT_SCHEMA), before
        events = batch.select(*columns)
        if before["open"]:
            events = events.union(spark.read.schema(events.schema).parquet(before["open"]))
        folder = os.path.join(work_dir, uuid.uuid4().hex)
        last = events.groupBy("device_id").agg(F.max_by(F.struct("seq", "type", "ts"), F.struct("ts", "seq")).alias("e"))
        waiting = last.select("device_id", "e.*").where(is_connected("type"))
        if within_seconds is not None:
            newest = batch.agg(F.max(F.unix_micros("ts"))).first()[0]
            waiting = waiting.where(F.unix_micros("ts") > newest - int(round(within_seconds * 1_000_000)))
        materialize(waiting, os.path.join(folder, "open"))
        found = materialize(patterns.find_matches(events, within_seconds=within_seconds, fields=("seq", "ts"),
                                                  skip_past_last=False, distinct=False),
                            os.path.join(folder, "matches"))
        numbered = patterns.number_matches(found, scope="global").withColumn(
            "match_no", F.col("match_no") + F.lit(before["matches"]))
        alerts = patterns.flat_matches(patterns.every_nth(numbered, threshold=threshold), extra=["match_no"])
        return (alerts.select(*PATTERN_ALERT_SCHEMA.names),
                {"matches": before["matches"] + found.count(), "open": os.path.join(folder, "open")})

    return step


def keyed_pattern_alert_step(work_dir: str, within_seconds: float | None = 5, threshold: int = 2) -> Callable:
    """A step that returns every ``threshold + 1``-th match of each device, with the columns of :func:`pattern_alert_step`.

    Keeps for each device its last event and the number of its matches.
    """
    schema = T.StructType([T.StructField("device", T.StructType([T.StructField("device_id", _S)])),
                           T.StructField("last", T.StructType([T.StructField("seq", _L), T.StructField("type", _S),
                                                               T.StructField("ts", T.TimestampType())])),
                           T.StructField("matches", _L)])

    def step(batch: DataFrame, before: dict | None) -> tuple[DataFrame, dict | None]:
        if batch.isEmpty():
            return batch.sparkSession.createDataFrame([], PATTERN_ALERT_SCHEMA), before
        events = batch.select(F.struct("device_id").alias("device"), "seq", "type", "ts")
        known = carried_rows(events, before, schema)
        matches = patterns.find_matches(events.union(known.select("device", "last.*")), key="device",
                                        within_seconds=within_seconds, fields=("seq", "ts"), skip_past_last=False,
                                        distinct=False)
        found = materialize(matches, os.path.join(work_dir, f"matches-{uuid.uuid4().hex[:12]}"))
        last = events.groupBy("device").agg(F.max_by(F.struct("seq", "type", "ts"), F.struct("ts", "seq")).alias("last"))
        earlier = known.select("device", F.col("matches").alias("earlier"))
        changed = (last.join(earlier, "device", "left")
                   .join(found.groupBy("device").agg(F.count("start").alias("more")), "device", "left")
                   .select("device", "last", (F.coalesce("earlier", F.lit(0)) + F.coalesce("more", F.lit(0))).alias("matches")))
        after = carry(changed, before, work_dir)
        numbered = patterns.number_matches(found).join(earlier, "device", "left").withColumn(
            "match_no", F.col("match_no") + F.coalesce("earlier", F.lit(0))).withColumn("device_id", F.col("device.device_id"))
        alerts = patterns.flat_matches(patterns.every_nth(numbered, threshold=threshold), extra=["match_no"])
        return alerts.select(*PATTERN_ALERT_SCHEMA.names), after

    return step
