"""Transitions and two-step patterns: hand-worked cases and a brute-force sequential scan."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tests.conftest import at
from tests.helpers import rows
from windrift.functions.flags import is_connected
from windrift.operators import patterns, sequence
from windrift.operators.transitions import flag_threshold, window_transition_count
from windrift.sources.signals import timed_events

C, D = "CONNECTED", "DISCONNECTED"


def events(spark, spec):
    """``spec``: (type, seconds) or (device, type, seconds) or (device, type, seconds, seq)."""
    data = []
    for i, item in enumerate(spec):
        if len(item) == 2:
            item = ("dev",) + tuple(item)
        if len(item) == 3:
            item = tuple(item) + (i,)
        device, kind, t, seq = item
        data.append((seq, device, kind, at(t).isoformat(timespec="microseconds")))
    df = spark.createDataFrame(data, "seq long, device_id string, type string, timestamp string")
    return timed_events(df)


def alternating(kinds):
    return [(k, i) for i, k in enumerate(kinds)]


def transitions(spark, spec, size="10 seconds"):
    out = flag_threshold(window_transition_count(events(spark, spec), size=size))
    return rows(out, "device_id", "window_start", "transitions", "is_alert")


def test_three_transitions_alert(spark):
    assert transitions(spark, alternating([C, D, C, D, C, D])) == [("dev", at(0), 3, True)]


def test_two_transitions_do_not_alert(spark):
    assert transitions(spark, alternating([C, D, C, D])) == [("dev", at(0), 2, False)]


def test_pairs_never_span_windows(spark):
    assert transitions(spark, [(C, 9), (D, 10)]) == [("dev", at(0), 0, False), ("dev", at(10), 0, False)]
    found = patterns.find_matches(events(spark, [(C, 9), (D, 10)]))
    assert found.count() == 1


def test_other_devices_do_not_pair(spark):
    assert transitions(spark, [("a", C, 0), ("b", D, 1)]) == [("a", at(0), 0, False), ("b", at(0), 0, False)]


def test_last_event_of_window(spark):
    out = window_transition_count(events(spark, [(C, 1), (None, 2), (D, 3)]))
    assert rows(out, "transitions", "last_seq", "last_type") == [(0, 2, D)]


def matches(spark, spec, **kw):
    out = patterns.flat_matches(patterns.find_matches(events(spark, spec), **kw))
    return rows(out, "device_id", "start_time", "end_time")


def test_next_is_strict(spark):
    assert matches(spark, alternating([C, C, D, D])) == [("dev", at(1), at(2))]


def test_other_keys_do_not_break(spark):
    assert matches(spark, [("a", C, 0), ("b", C, 1), ("a", D, 2)]) == [("a", at(0), at(2))]


def test_null_type_breaks(spark):
    assert matches(spark, alternating([C, None, D])) == []


def test_ties_in_time_order_by_seq(spark):
    assert matches(spark, [("d", C, 0, 0), ("d", D, 0, 1)]) == [("d", at(0), at(0))]
    assert matches(spark, [("d", C, 0, 1), ("d", D, 0, 0)]) == []


def test_within_limit_is_strict(spark):
    spec = [(C, 0), (D, 4.999), (C, 10), (D, 15)]
    assert matches(spark, spec, within_seconds=5) == [("dev", at(0), at(4.999))]


def test_skip_past_last_event(spark):
    found = matches(spark, alternating([C] * 5), first=is_connected(), second=is_connected(), bucket_seconds=2)
    assert found == [("dev", at(0), at(1)), ("dev", at(2), at(3))]


def test_every_third_match(spark):
    numbered = patterns.number_matches(patterns.find_matches(events(spark, alternating([C, D] * 7))))
    alerts = patterns.every_nth(numbered, threshold=2)
    assert [r["end"]["ts"] for r in alerts.orderBy("match_no").collect()] == [at(5), at(11)]


def test_match_count_per_key_and_global(spark):
    spec = [("a", C, 0), ("a", D, 1), ("b", C, 2), ("b", D, 3), ("a", C, 4), ("a", D, 5)]
    found = patterns.find_matches(events(spark, spec))
    per_key = patterns.every_nth(patterns.number_matches(found), threshold=2)
    assert per_key.count() == 0
    global_ = patterns.every_nth(patterns.number_matches(found, scope="global"), threshold=2)
    assert rows(global_, "device_id", "match_no") == [("a", 3)]


def _scan(spec, first, second, limit, skip):
    """Brute force: walk each device's events in (time, seq) order."""
    out, by_device = [], {}
    for seq, device, kind, t in sorted(spec, key=lambda e: (e[3], e[0])):
        by_device.setdefault(device, []).append((seq, kind, t))
    for device, evs in by_device.items():
        ended_prev = False
        for (s0, k0, t0), (s1, k1, t1) in zip(evs, evs[1:]):
            hit = k0 == first and k1 == second and (limit is None or t1 - t0 < limit)
            if hit and not (skip and ended_prev):
                out.append((device, s0, s1))
                ended_prev = True
            else:
                ended_prev = False
    return sorted(out, key=lambda r: (r[0] or "", r[1]))


# A bucket width in seconds, or ("rows", n): cut keys busier than n rows by time.
CUTS = [1, 3, 3600, ("rows", 7), ("rows", 60)]


def _cut(cut):
    return {"rows_per_task": cut[1]} if isinstance(cut, tuple) else {"bucket_seconds": cut}


@pytest.mark.parametrize("cut", CUTS, ids=str)
@pytest.mark.parametrize("same_kind", [False, True])
def test_matches_agree_with_sequential_scan(spark, cut, same_kind):
    rng = random.Random(str(cut) + str(same_kind))
    spec = []
    for seq in range(400):
        device = rng.choice(["a", "b", "c", None])
        kind = rng.choice([C, C, D, D, None, "connected"])
        spec.append((seq, device, kind, rng.randrange(0, 120) + rng.choice([0, 0.5])))
    data = [(s, d, k, at(t).isoformat(timespec="microseconds")) for s, d, k, t in spec]
    df = timed_events(spark.createDataFrame(data, "seq long, device_id string, type string, timestamp string"))
    second = C if same_kind else D
    found = patterns.find_matches(df, first=F.col("type").eqNullSafe(C), second=F.col("type").eqNullSafe(second),
                                  within_seconds=5, **_cut(cut))
    got = sorted(((r["device_id"], r["start"]["seq"], r["end"]["seq"]) for r in found.collect()),
                 key=lambda r: (r[0] or "", r[1]))
    assert got == _scan(spec, C, second, 5, skip=True)


@pytest.mark.parametrize("cut", CUTS, ids=str)
def test_match_numbers_agree_with_sequential_scan(spark, cut):
    rng = random.Random(str(cut))
    spec = [(seq, rng.choice(["a", "b", None]), rng.choice([C, D]), rng.randrange(0, 200)) for seq in range(300)]
    data = [(s, d, k, at(t).isoformat(timespec="microseconds")) for s, d, k, t in spec]
    df = timed_events(spark.createDataFrame(data, "seq long, device_id string, type string, timestamp string"))
    found = patterns.find_matches(df, **_cut(cut))
    pairs = _scan(spec, C, D, None, skip=True)
    end_time = {s: t for s, _, _, t in spec}
    per_key, overall = {}, {}
    for i, (device, s0, s1) in enumerate(sorted(pairs, key=lambda p: (end_time[p[2]], p[2]))):
        per_key[device] = per_key.get(device, 0) + 1
        overall[s1] = (per_key[device], i + 1)
    rows_per_task = cut[1] if isinstance(cut, tuple) else 10
    keyed = patterns.number_matches(found, rows_per_task=rows_per_task)
    glob = patterns.number_matches(found, scope="global", rows_per_task=rows_per_task)
    assert {r["end"]["seq"]: r["match_no"] for r in keyed.collect()} == {k: v[0] for k, v in overall.items()}
    assert {r["end"]["seq"]: r["match_no"] for r in glob.collect()} == {k: v[1] for k, v in overall.items()}


def test_busy_keys_are_cut_by_rows_not_by_time(spark):
    """A stray early time stamp and a burst leave no bucket far above the budget, over any span of days."""
    def event(k, second):
        return (k, at(second), "hub")

    stray, burst = [event(0, -54 * 365 * 86400)], [event(1 + k, 86400 * 70 + k // 10) for k in range(2000)]
    spread = [event(3000 + k, 86400 * k // 10) for k in range(600)]
    df = spark.createDataFrame(stray + burst + spread, "seq long, t timestamp, id string")
    for keys in (["id"], []):
        packed = sequence.pack(df, keys=keys, time_col="t", rows_per_task=100)
        sizes = [r["count"] for r in packed.groupBy(sequence.BUCKET).count().collect()]
        assert sum(sizes) == 2601 and max(sizes) <= 110 and len(sizes) >= 24
        numbered = sequence.position(packed, order=("t", "seq"))
        found = [r["s"] for r in numbered.select("pos", F.col("_row.seq").alias("s")).orderBy("pos").collect()]
        assert found == [r["seq"] for r in df.orderBy("t", "seq").collect()]


def test_a_key_beyond_the_default_budget_over_many_days(spark):
    """More than two million rows of one key over 69 days, with the default settings."""
    n = 2_000_100
    df = spark.range(n).select(F.col("id").alias("seq"), F.timestamp_seconds(F.col("id") * 3).alias("t"),
                               F.lit("hub").alias("key"))
    packed = sequence.position(sequence.pack(df, keys=["key"], time_col="t", distinct=False), order=("t", "seq"))
    wrong = packed.where(F.col("pos") != F.col("_row.seq") + 1)
    assert packed.count() == n and wrong.count() == 0


def test_partitions_grow_with_the_table(spark):
    cores = spark.sparkContext.defaultParallelism
    rows = spark.range(cores * 40).selectExpr("id AS seq", "id % 97 AS key", "timestamp_seconds(id * 60) AS t")
    packed = sequence.pack(rows, keys=["key"], time_col="t", rows_per_task=10, distinct=False)
    assert packed.rdd.getNumPartitions() >= cores * 4
    assert packed.count() == cores * 40


def test_no_task_gets_several_times_its_share_of_a_busy_key(spark):
    rows = spark.range(40_000).selectExpr("id AS seq", "'hub' AS key", "timestamp_seconds(id * 60) AS t")
    packed = sequence.pack(rows, keys=["key"], time_col="t", rows_per_task=200, distinct=False)
    sizes = [r["count"] for r in packed.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 40_000 and max(sizes) <= 3 * 200


def test_tasks_write_large_tables_without_sorting_them(spark):
    def parts(n_rows):
        dealt = sequence.spread(spark.range(10), n_rows, "id")
        plan = dealt._jdf.queryExecution().optimizedPlan().toString()
        assert sorted(r["id"] for r in dealt.collect()) == list(range(10))
        return [int(n) for n in re.findall(r"RepartitionByExpression \[id#\d+L?\], (\d+)", plan)]

    assert parts(5_000_000) == [50]
    assert parts(50_000_000) == [500, 200]
    assert parts(300_000_000) == [3000, 200]
