"""Streams equal tables: rows replayed over several micro-batches with a stop and restart.

Each test lands small files in a fresh folder, runs the live job to the end of
the input, lands more and restarts it from its checkpoint.  The last file holds
an end row far in the future (made up for the test) that moves the watermark
past every real window.
"""

import datetime as dt
import os
import random
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.conftest import at
from tests.helpers import rows
from windrift import schemas
from windrift.operators import patterns
from windrift.operators.count_windows import count_window_sum
from windrift.operators.transitions import window_transition_count
from windrift.operators.windows import window_sum
from windrift.plans import streams
from windrift.sources.batches import read_batches
from windrift.sources.signals import timed_events
from windrift.streaming import seen, sinks
from windrift.streaming.carry import carried_rows, carry
from windrift.streaming.sources import read_stream
from windrift.streaming.stateful import COUNT_WINDOW_SCHEMA, PATTERN_ALERT_SCHEMA

C, D = "CONNECTED", "DISCONNECTED"


@pytest.fixture
def folders(tmp_path):
    base = tmp_path / uuid.uuid4().hex[:8]
    return {k: str(base / k) for k in ("landing", "checkpoint", "out", "report", "alerts")}


def land(spark, data, schema, folder):
    spark.createDataFrame(data, schema).coalesce(1).write.mode("append").parquet(folder)


def run_twice(spark, batches, schema, folders, build, sink="files"):
    """Land the first half of ``batches``, run, land the rest, restart from the checkpoint.

    With ``sink="own"``, ``build`` starts the query itself.
    """
    half = len(batches) // 2
    for b in batches[:half]:
        land(spark, b, schema, folders["landing"])
    stream = read_stream(spark, folders["landing"], schema, max_files_per_trigger=1)
    result = None if sink == "own" else build(stream)

    def start():
        if sink == "own":
            build(stream)
            return
        if sink == "report":
            sinks.to_report(result, report_dir=folders["report"], alert_dir=folders["alerts"],
                            alert=F.col("is_alert"), checkpoint_dir=folders["checkpoint"])
        else:
            sinks.to_files(result, output_dir=folders["out"], checkpoint_dir=folders["checkpoint"])

    start()
    for b in batches[half:]:
        land(spark, b, schema, folders["landing"])
    start()
    if sink == "own":
        return None
    if sink == "report":
        return spark.read.schema(result.schema).parquet(folders["report"])
    return spark.read.schema(result.schema).parquet(folders["out"])


def tick_batches(rng, n=300, batches=6):
    data = [(i, at(i * 0.37 + rng.choice([0, 0, 0, -20])), rng.choice(["a", "b", None]),
             rng.choice([rng.randrange(-5, 50), None, 2147483647])) for i in range(n)]
    data += [data[7], data[100]]  # redelivered copies
    size = len(data) // batches + 1
    chunks = [data[i:i + size] for i in range(0, len(data), size)]
    end = [(10_000, at(10 * 24 * 3600), None, None)]
    return data, chunks + [end]


def test_window_sums_stream_equals_table(spark, folders):
    data, chunks = tick_batches(random.Random(1))
    got = run_twice(spark, chunks, schemas.TICKS, folders, lambda s: streams.window_sums(s, keys=["id"]))
    table = spark.createDataFrame(data, schemas.TICKS).where("value is not null")
    want = window_sum(table, time_col="emitted_at", size="10 seconds", keys=["id"])
    assert rows(got, "id", "window_start", "total") == rows(want, "id", "window_start", "total")


@pytest.mark.parametrize("keys", [(), ("id",)])
def test_count_windows_stream_equals_table(spark, folders, keys):
    data, chunks = tick_batches(random.Random(2))
    run_twice(spark, chunks, schemas.TICKS, folders, lambda s: streams.run_count_windows(
        s, keys=keys, output_dir=folders["out"], checkpoint_dir=folders["checkpoint"], delay="20 seconds"), sink="own")
    keyed = T.StructType([schemas.TICKS[k] for k in keys] + COUNT_WINDOW_SCHEMA.fields)
    got = read_batches(spark, folders["out"], keyed)
    table = spark.createDataFrame(data, schemas.TICKS).where("value is not null")
    want = count_window_sum(table, n=4, keys=keys)
    cols = (*keys, "window_index", "first_seq", "last_seq", "total")
    assert rows(got, *cols) == rows(want, *cols)


def test_window_fold_stream_is_ordered(spark, folders):
    data, chunks = tick_batches(random.Random(3))
    got = run_twice(spark, chunks, schemas.TICKS, folders, lambda s: streams.window_folds(s))
    by_window = {}
    for seq, t, _, v in sorted(set(data), key=lambda r: (r[1], r[0])):
        if v is None:
            continue
        start = t.replace(microsecond=0) - dt.timedelta(seconds=t.second % 10)
        acc = by_window.get(start)
        by_window[start] = v if acc is None else acc - v
    assert rows(got, "window_start", "result") == sorted(by_window.items())


def signal_batches(spec, batches):
    data = [(seq, dev, kind, at(t).isoformat(timespec="microseconds")) for seq, dev, kind, t in spec]
    size = len(data) // batches + 1
    chunks = [data[i:i + size] for i in range(0, len(data), size)]
    return data, chunks + [[(99_999, None, None, at(10 * 24 * 3600).isoformat())]]


def keyed_alerts(spark, chunks, folders):
    run_twice(spark, chunks, schemas.DEVICE_SIGNALS, folders, lambda s: streams.run_pattern_alerts(
        s, output_dir=folders["out"], checkpoint_dir=folders["checkpoint"], delay="5 seconds"), sink="own")
    return read_batches(spark, folders["out"], PATTERN_ALERT_SCHEMA)


def test_pattern_alerts_survive_batch_splits_and_disorder(spark, folders):
    rng = random.Random(4)
    spec = []
    for seq in range(240):
        t = seq * 1.5 + rng.choice([0, 0, 0, -3])  # some rows arrive a little out of order
        spec.append((seq, rng.choice(["a", "b", None]), rng.choice([C, D, D, None]), t))
    data, chunks = signal_batches(spec, 7)
    got = keyed_alerts(spark, chunks, folders)
    table = timed_events(spark.createDataFrame(data, schemas.DEVICE_SIGNALS))
    table = table.where(F.col("seq") != 99_999)
    numbered = patterns.number_matches(patterns.find_matches(table, within_seconds=5))
    want = patterns.every_nth(numbered, threshold=2)
    assert rows(got, "device_id", "match_no", "start_seq", "end_seq") == \
        rows(want.select("device_id", "match_no", F.col("start.seq").alias("start_seq"),
                         F.col("end.seq").alias("end_seq")), "device_id", "match_no", "start_seq", "end_seq")


def test_global_pattern_alerts_stream_equals_table_without_shared_state(spark, folders):
    # Three devices turn on and off in step, so every batch ends while some match is open.
    rng = random.Random(6)
    spec = [(seq, ["a", "b", None][seq % 3], C if seq // 3 % 2 == 0 else D, seq * 1.5 + rng.choice([0, 0, 0, -3]))
            for seq in range(200)]
    data, chunks = signal_batches(spec, 5)
    queries = []
    run_twice(spark, chunks, schemas.DEVICE_SIGNALS, folders, lambda s: queries.append(
        streams.run_pattern_alerts(s, scope="global", output_dir=folders["out"], checkpoint_dir=folders["checkpoint"],
                                          delay="5 seconds")), sink="own")
    operators = {o["operatorName"] for q in queries for o in q.lastProgress["stateOperators"]}
    assert operators == {"stateStoreSave"}  # events wait one by one, none in a state shared by devices
    got = read_batches(spark, folders["out"], PATTERN_ALERT_SCHEMA)
    table = timed_events(spark.createDataFrame(data, schemas.DEVICE_SIGNALS))
    numbered = patterns.number_matches(patterns.find_matches(table, within_seconds=5), scope="global")
    want = patterns.flat_matches(patterns.every_nth(numbered, threshold=2), extra=["match_no"])
    assert got.count() > 5 and rows(got, *PATTERN_ALERT_SCHEMA.names) == rows(want, *PATTERN_ALERT_SCHEMA.names)


def test_pair_split_between_batches(spark, folders):
    spec = [(i, "d", C if i % 2 == 0 else D, i) for i in range(6)]
    data = [(s, d, k, at(t).isoformat()) for s, d, k, t in spec]
    chunks = [[r] for r in data] + [[(99, None, None, at(10 * 24 * 3600).isoformat())]]
    got = keyed_alerts(spark, chunks, folders)
    assert rows(got, "device_id", "match_no", "start_seq", "end_seq") == [("d", 3, 4, 5)]


def test_transition_report_stream_equals_table(spark, folders):
    rng = random.Random(5)
    spec = [(seq, rng.choice(["a", "b"]), rng.choice([C, D, "connected"]), seq * 0.9 + rng.choice([0, -2]))
            for seq in range(200)]
    data, chunks = signal_batches(spec, 5)
    got = run_twice(spark, chunks, schemas.DEVICE_SIGNALS, folders, lambda s: streams.transition_report(s),
                    sink="report")
    table = timed_events(spark.createDataFrame(data, schemas.DEVICE_SIGNALS)).where(F.col("seq") != 99_999)
    want = window_transition_count(table).withColumn("is_alert", F.col("transitions") > 2)
    cols = ("device_id", "window_start", "transitions", "last_seq", "last_type", "is_alert")
    assert rows(got, *cols) == rows(want, *cols)
    alerts = spark.read.parquet(folders["alerts"])
    assert alerts.count() == want.where("is_alert").count()


def _append_line(path):
    def callback(row):
        with open(path, "a") as fh:
            fh.write(f"{row['window_start'].isoformat()} {row['total']}\n")
    return callback


def test_callback_sink_calls_once_per_row_across_restart(spark, folders, tmp_path):
    # The callback appends to a local file, which every task can reach in local mode.
    calls = str(tmp_path / "calls.txt")
    data, chunks = tick_batches(random.Random(6))
    half = len(chunks) // 2
    for b in chunks[:half]:
        land(spark, b, schemas.TICKS, folders["landing"])
    result = streams.window_sums(read_stream(spark, folders["landing"], schemas.TICKS, max_files_per_trigger=1))

    def start():
        sinks.to_callback(result, _append_line(calls), key=["window_start"], ledger_dir=folders["report"],
                          checkpoint_dir=folders["checkpoint"])

    start()
    for b in chunks[half:]:
        land(spark, b, schemas.TICKS, folders["landing"])
    start()
    start()
    got = sorted(open(calls).read().split("\n")[:-1])
    table = spark.createDataFrame(data, schemas.TICKS).where("value is not null")
    want = window_sum(table, time_col="emitted_at", size="10 seconds")
    assert got == sorted(f"{r['window_start'].isoformat()} {r['total']}" for r in want.collect())


def test_arrival_time_sums_count_each_reading_once(spark, folders):
    data, chunks = tick_batches(random.Random(7))
    for b in chunks:
        land(spark, b, schemas.TICKS, folders["landing"])
    result = streams.arrival_time_sums(read_stream(spark, folders["landing"], schemas.TICKS, max_files_per_trigger=2))
    sinks.to_current(result, output_dir=folders["out"], checkpoint_dir=folders["checkpoint"])
    latest = sinks.current_rows(spark, folders["out"], result.schema, ["window_start"])
    assert latest.columns == ["window_start", "window_end", "total"]
    assert sum(r["total"] for r in latest.collect()) == sum(v for _, _, _, v in set(data) if v is not None)


def test_landing_stream_keeps_each_message_once(spark, folders):
    import json

    from windrift.sources.landing import publish_log_records, read_log_record_stream
    from windrift.sources.logs import ingest_log_messages

    # Made-up access-log payloads; message m1 is published twice.
    def body(i, status):
        return json.dumps({"ident": "-", "auth": "-", "message": f"GET /{i}", "response": str(status),
                           "timestamp": f"01/Mar/2024:00:00:{i:02d} +0000", "referrer": '"-"',
                           "agent": '"test"', "verb": "GET", "request": f"/{i}", "bytes": "10",
                           "clientip": "192.0.2.1" if i % 2 else None})

    messages = spark.createDataFrame([(f"m{i}", at(i), False, body(i, 400 + i)) for i in range(6)],
                                     schemas.LOG_MESSAGES)
    records = ingest_log_messages(messages).accepted
    publish_log_records(records.where("message_id in ('m0', 'm1', 'm2')"), folders["landing"])
    stream = read_log_record_stream(spark, folders["landing"], max_files_per_trigger=1)

    def start():
        streams.run_unique_records(stream, output_dir=folders["out"], checkpoint_dir=folders["checkpoint"])

    start()
    publish_log_records(records.where("message_id in ('m1', 'm3', 'm4', 'm5')"), folders["landing"])
    start()
    got = read_batches(spark, folders["out"], stream.schema)
    assert rows(got, *records.columns) == rows(records, *records.columns)


def test_very_late_copies_are_recognised_after_layers_were_joined(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(seen, "LAYERS_PER_LEVEL", 2)
    monkeypatch.setattr(seen, "KEYS_PER_SPLIT", 1000)
    step, state, got = seen.first_arrivals_step(str(tmp_path), "id"), None, []
    for ids in (range(3000), range(2900, 3100), [None, None, 7], [], [None, 5000, 5000], range(0, 6000, 3)):
        batch = spark.createDataFrame([(None if i is None else f"m{i}", 1) for i in ids], "id string, layer int")
        new, state = step(batch, state)
        got.append({r["id"] for r in new.collect()})
        assert len(got[-1]) == new.count()
    assert [len(ids) for ids in got] == [3000, 100, 1, 0, 1, 966]
    assert sum(layer["size"] for layer in state["layers"]) == 4068 and len(state["layers"]) < 4


def test_filter_rules_out_nearly_all_new_keys(spark, tmp_path):
    old = spark.range(100_000).select(F.col("id").cast("string").alias("id"))
    layer = seen._add_layer(old, 100_000, 0, str(tmp_path))
    filters = spark.read.parquet(str(tmp_path / "filters" / f"layer={layer['name']}"))
    asked = spark.range(50_000, 150_000).select(F.col("id").cast("string").alias("id"))
    likely = asked.withColumn("place", seen._place("id", layer["bitmaps"])).join(filters, "place")
    for probe in range(3):
        likely = likely.where(seen._is_set("bitmap", seen._bits("id")[probe]))
    assert 50_000 <= likely.count() < 51_000
    assert seen.seen_keys(asked, [layer], str(tmp_path)).count() == 50_000


def test_current_result_stores_changed_rows_only(spark, folders):
    """Batches that each touch other windows write only these, and a window changed twice counts as it is now."""
    for value, seconds in ((1, 0), (2, 10), (5, 0)):
        land(spark, [(value, at(seconds), "a", value)], schemas.TICKS, folders["landing"])
    stream = read_stream(spark, folders["landing"], schemas.TICKS, max_files_per_trigger=1)
    totals = stream.groupBy("emitted_at").agg(F.sum("value").alias("total"))
    sinks.to_current(totals, output_dir=folders["out"], checkpoint_dir=folders["checkpoint"])
    assert rows(sinks.current_rows(spark, folders["out"], totals.schema, ["emitted_at"]), "emitted_at", "total") == [
        (at(0), 6), (at(10), 2)]
    assert read_batches(spark, folders["out"], totals.schema).count() == 3


def test_kept_rows_stay_right_when_layers_are_joined(spark, tmp_path):
    schema = T.StructType([T.StructField("key", T.StructType([T.StructField("id", T.StringType())])),
                           T.StructField("n", T.LongType())])
    kept, want = None, {}
    for n in range(12):
        changed = {None: n, f"k{n % 5}": n}
        want |= changed
        batch = spark.createDataFrame([((k,), v) for k, v in changed.items()], schema)
        kept = carry(batch, kept, str(tmp_path))
        assert len(kept["layers"]) <= 8
    everyone = spark.createDataFrame([((k,), 0) for k in [*want, "unknown"]], schema)
    assert {r["key"]["id"]: r["n"] for r in carried_rows(everyone, kept, schema).collect()} == want


def test_state_has_no_more_partitions_than_the_cores_can_use(spark, folders):
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "100")
    try:
        land(spark, [(1, at(1), "a", 1)], schemas.TICKS, folders["landing"])
        sums = streams.window_sums(read_stream(spark, folders["landing"], schemas.TICKS))
        sinks.to_files(sums, output_dir=folders["out"], checkpoint_dir=folders["checkpoint"])
        assert spark.conf.get(setting) == "100"
    finally:
        spark.conf.set(setting, before)
    partitions = [p for p in os.listdir(os.path.join(folders["checkpoint"], "state", "0")) if p.isdigit()]
    assert len(partitions) == sinks.STATE_PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism
    assert len(partitions) <= spark.sparkContext.defaultParallelism
