"""Tumbling-window sums, carry-first, count windows and folds on hand-worked rows."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import at
from tests.helpers import rows
from windrift.functions.flags import round_robin_key
from windrift.operators.count_windows import count_window_sum
from windrift.operators.user_functions import window_reduce
from windrift.operators.windows import window_count_if, window_sum, window_sum_carry_first
from windrift.schemas import TICKS


def ticks(spark, values, times=None, ids=None):
    times = times if times is not None else list(range(len(values)))
    ids = ids if ids is not None else ["g"] * len(values)
    data = [(i + 1, at(t), k, v) for i, (t, k, v) in enumerate(zip(times, ids, values))]
    return spark.createDataFrame(data, TICKS)


def test_five_second_windows(spark):
    out = window_sum(ticks(spark, list(range(1, 13))), time_col="emitted_at", size="5 seconds")
    assert rows(out, "window_start", "total") == [(at(0), 15), (at(5), 40), (at(10), 23)]


def test_empty_windows_give_no_row(spark):
    out = window_sum(ticks(spark, [1, 2], times=[0, 25]), time_col="emitted_at", size="10 seconds")
    assert rows(out, "window_start", "window_end", "total") == [(at(0), at(10), 1), (at(20), at(30), 2)]


def test_sum_does_not_wrap_at_32_bits(spark):
    out = window_sum(ticks(spark, [2147483647, 1]), time_col="emitted_at", size="10 seconds")
    assert rows(out, "total") == [(2147483648,)]


def test_copies_count_once(spark):
    df = ticks(spark, [5, 7])
    out = window_sum(df.unionByName(df.where(F.col("seq") == 1)), time_col="emitted_at", size="10 seconds")
    assert rows(out, "total") == [(12,)]


def test_round_robin_keyed_sums(spark):
    df = ticks(spark, list(range(1, 11))).withColumn("id", round_robin_key("value"))
    out = window_sum(df, time_col="emitted_at", size="10 seconds", keys=["id"])
    assert rows(out, "id", "total") == [("id-1", 18), ("id-2", 22), ("id-3", 15)]


def test_round_robin_key_values(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (-1,), (None,)], "value int")
    got = [r[0] for r in df.select(round_robin_key("value")).collect()]
    assert got == ["id-2", "id-3", "id-1", "id-3", None]


def test_named_field_sum_carries_first_id(spark):
    df = ticks(spark, list(range(1, 11))).withColumn("id", round_robin_key("value"))
    out = window_sum_carry_first(df, time_col="emitted_at", size="10 seconds", carry=("id",))
    assert rows(out, "id", "total") == [("id-2", 55)]


def test_first_record_breaks_time_ties_by_seq(spark):
    df = ticks(spark, [1, 2], times=[3, 3], ids=[None, "b"])
    out = window_sum_carry_first(df, time_col="emitted_at", size="10 seconds", carry=("id", "seq"))
    assert rows(out, "id", "seq", "total") == [(None, 1, 3)]


@pytest.mark.parametrize("cut", [{"bucket_seconds": 1}, {"bucket_seconds": 4}, {"bucket_seconds": 3600},
                                 {"rows_per_task": 3}, {}])
def test_count_window_withholds_tail(spark, cut):
    out = count_window_sum(ticks(spark, list(range(1, 11))), n=4, **cut)
    assert rows(out, "window_index", "first_seq", "last_seq", "total") == [(1, 1, 4, 10), (2, 5, 8, 26)]


def test_keyed_count_window(spark):
    df = ticks(spark, [1, 2, 3, 4, 5, 6, 7, 8, 9], ids=["a", None, "a", None, "a", None, "a", None, "a"])
    out = count_window_sum(df, n=2, keys=["id"], rows_per_task=2)
    assert rows(out, "id", "window_index", "total") == [(None, 1, 6), (None, 2, 14), ("a", 1, 4), ("a", 2, 12)]


def test_reduce_is_ordered(spark):
    df = ticks(spark, [2, 10, 3], times=[2, 0, 1])
    out = window_reduce(df, lambda acc, v: acc - v, time_col="emitted_at", size="10 seconds",
                        order=("emitted_at", "seq"))
    assert rows(out, "result") == [(5,)]


def test_reduce_single_value_unchanged(spark):
    out = window_reduce(ticks(spark, [42]), lambda acc, v: acc - v, time_col="emitted_at", size="10 seconds")
    assert rows(out, "result") == [(42,)]


def test_count_if_keeps_zero_and_null_client(spark):
    data = [(i, at(i), c, s) for i, (c, s) in enumerate(
        [("a", 399), ("a", 400), ("a", 404), ("a", 499), ("a", 500), ("a", None), ("b", 200), (None, 418)])]
    df = spark.createDataFrame(data, "seq long, ts timestamp, clientip string, response int")
    pred = F.col("response").between(400, 499)
    kept = window_count_if(df, pred, time_col="ts", size="10 seconds", keys=["clientip"], out_col="n")
    assert rows(kept, "clientip", "n") == [(None, 1), ("a", 3), ("b", 0)]
    nonzero = window_count_if(df, pred, time_col="ts", size="10 seconds", keys=["clientip"], out_col="n",
                              keep_zero=False)
    assert rows(nonzero, "clientip", "n") == [(None, 1), ("a", 3)]
