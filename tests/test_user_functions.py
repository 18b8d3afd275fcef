"""Whole-window Python functions and pattern match functions."""

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.conftest import at
from tests.helpers import rows
from windrift.operators import patterns
from windrift.operators.user_functions import (count_window_reduce, pattern_process, window_apply, window_process,
                                               window_reduce)
from windrift.sources.signals import timed_events

SCHEMA = T.StructType([T.StructField("first", T.LongType()), T.StructField("n", T.LongType())])


def readings(spark, n=25000):
    data = [(i, at(i * 0.001), "k" if i % 3 else None, i) for i in range(n)]
    return spark.createDataFrame(data, "seq long, emitted_at timestamp, id string, value long")


def first_and_count(window, rows_: pd.DataFrame) -> dict:
    return {"first": [int(rows_["value"].iloc[0])], "n": [len(rows_)]}


def test_every_window_called_once_with_all_rows_in_order(spark):
    # Windows of 10 s over 25 s hold more rows than one Arrow batch.
    out = window_apply(readings(spark), first_and_count, SCHEMA, time_col="emitted_at", size="10 seconds",
                       columns=["value"], order=("emitted_at", "seq"))
    assert rows(out, "window_start", "first", "n") == [(at(0), 0, 10000), (at(10), 10000, 10000),
                                                       (at(20), 20000, 5000)]


def test_a_window_comes_in_pieces(spark):
    """However many Arrow batches a window spans, the function sees its rows in order and may stop reading early."""
    def ends(window, pieces):
        sizes, last = [], None
        for piece in pieces:
            sizes.append(len(piece))
            last = int(piece["value"].iloc[-1])
            if window.start.second == 10 and len(sizes) == 2:
                break
        return {"first": [last], "n": [len(sizes)]}

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1500")
    try:
        found = rows(window_apply(readings(spark), ends, SCHEMA, time_col="emitted_at", size="10 seconds",
                                  columns=["value"], order=("emitted_at", "seq"), pieces=True), "window_start", "first", "n")
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert [r[0] for r in found] == [at(0), at(10), at(20)]
    assert found[0][1] == 9999 and found[0][2] >= 7 and found[2][1] == 24999
    assert found[1][2] == 2 and 10000 < found[1][1] < 13000


def test_a_fold_in_parts_equals_one_fold(spark):
    df = readings(spark, 3000).union(readings(spark, 10))  # ten copies
    chain = dict(time_col="emitted_at", size="2 seconds", value_type="string", keys=["id"])

    def fold(**more):
        return window_reduce(df, lambda text, v: F.concat_ws(" ", text, v), **chain, **more)

    want = rows(fold(), "id", "window_start", "result")
    assert len(want) == 4 and want[0][2].startswith("0 3 6 9 12")
    in_parts = fold(merge=lambda a, b: F.concat_ws(" ", a, b), rows_per_task=100)
    assert rows(in_parts, "id", "window_start", "result") == want
    assert rows(fold(merge=lambda a, b: F.concat_ws(" ", a, b)), "id", "window_start", "result") == want


def test_keyed_windows_and_context(spark):
    seen = []

    def keyed(key, window, rows_):
        return {"first": [int(rows_["value"].iloc[0])], "n": [len(rows_)]}

    out = window_apply(readings(spark, 30), keyed, SCHEMA, time_col="emitted_at", size="10 seconds",
                       columns=["value"], keys=["id"], order=("emitted_at", "seq"))
    assert rows(out, "id", "first", "n") == [(None, 0, 10), ("k", 1, 20)]

    def with_context(context, rows_):
        seen.append(context)
        return {"first": [context.window.start.second], "n": [len(rows_)]}

    out = window_process(readings(spark, 30), with_context, SCHEMA, time_col="emitted_at", size="10 seconds",
                         columns=["value"])
    assert rows(out, "first", "n") == [(0, 30)]


def test_count_window_fold_keeps_order_and_withholds_the_rest(spark):
    data = [(i, at(i), "k", v) for i, v in enumerate([10, 3, 2, 1, 5, 5, 5, 5, 7])]
    df = spark.createDataFrame(data[::-1], "seq long, emitted_at timestamp, id string, value long")
    out = count_window_reduce(df, lambda acc, v: acc - v, n=4)
    assert rows(out, "window_index", "first_seq", "last_seq", "result") == [(1, 0, 3, 4), (2, 4, 7, -10)]


def test_pattern_process_column_and_pandas_paths(spark):
    data = [(0, "d", "CONNECTED", at(0).isoformat()), (1, "d", "DISCONNECTED", at(1).isoformat())]
    events = timed_events(spark.createDataFrame(data, "seq long, device_id string, type string, timestamp string"))
    found = patterns.find_matches(events)
    out = pattern_process(found, lambda key, start, end: [key, start["seq"].alias("s"), end["type"].alias("t")])
    assert rows(out, "device_id", "s", "t") == [("d", 0, "DISCONNECTED")]

    def gaps(pdf):
        return pd.DataFrame({"device_id": pdf["device_id"],
                             "gap": [e["seq"] - s["seq"] for s, e in zip(pdf["start"], pdf["end"])]})

    out = pattern_process(found, gaps, schema="device_id string, gap long")
    assert rows(out, "device_id", "gap") == [("d", 1)]


def test_batched_windows_match_per_window_calls(spark):
    def per_window(window, rows_):
        return {"first": [int(rows_["value"].iloc[0])], "n": [len(rows_)]}

    def vectorised(frame):
        grouped = frame.groupby(["window_start", "window_end"], sort=False)
        return grouped["value"].agg(first="first", n="size").reset_index()

    args = dict(time_col="emitted_at", size="1 second", columns=["value"], order=("emitted_at", "seq"))
    one = window_apply(readings(spark, 12000), per_window, SCHEMA, **args)
    many = window_apply(readings(spark, 12000), vectorised, SCHEMA, batched=True, **args)
    assert rows(one, "window_start", "first", "n") == rows(many, "window_start", "first", "n")
    assert one.count() == 12
