"""Plan shape: each table scanned and shuffled once, no Python in built-in operators,
and single-partition exchanges only over small per-bucket summaries."""

import os
import re

import pytest
from pyspark.sql import functions as F

from tests.helpers import plan_text
from windrift.operators import sequence
from windrift.plans import logs, signals, ticks

PYTHON_NODES = re.compile(r"ArrowEvalPython|BatchEvalPython|MapInPandas|FlatMapGroupsInPandas|PythonUDF")


def final_plan(df) -> tuple[str, str]:
    """The final adaptive plan tree after running ``df``, and the node details."""
    df.collect()
    text = plan_text(df)
    tree = text.split("\n\n")[0]
    return tree.split("+- == Initial Plan ==")[0], text[len(tree):]


JVM_ONLY = [ticks.window_sum_global, ticks.window_sum_keyed, ticks.window_sum_carry_first, ticks.count_window_sum,
            ticks.count_window_sum_keyed, ticks.window_reduce, signals.window_transition_count,
            signals.pattern_next, signals.pattern_skip_past_last, signals.device_pattern_matches,
            logs.window_count_if, logs.log_ingest_rejects]


@pytest.mark.parametrize("job", JVM_ONLY, ids=[j.__name__ for j in JVM_ONLY])
def test_no_python_in_built_in_operators(spark, data_dir, job):
    tree, details = final_plan(job(spark, os.path.join(data_dir, "sf0.001")))
    assert not PYTHON_NODES.search(tree + details)


SEQUENCES = [ticks.count_window_sum, ticks.count_window_sum_keyed, signals.pattern_next,
             signals.pattern_skip_past_last, signals.device_pattern_matches]


def exchanges_of_rows(df) -> int:
    """How many exchanges of the plan that ran carry whole packed rows."""
    tree, details = final_plan(df)
    ran = set(re.findall(r"- Exchange \((\d+)\)", tree))
    moved = re.findall(r"\((\d+)\) Exchange\nInput \[\d+\]: \[([^\n]*)\]", details)
    return len({number for number, columns in moved if number in ran and "_row#" in columns})


@pytest.fixture
def no_small_tables(spark):
    """Small tables then join as large ones do: the planner broadcasts none by its own estimate."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.mark.parametrize("job", SEQUENCES, ids=[j.__name__ for j in SEQUENCES])
def test_raw_rows_shuffled_once(spark, data_dir, no_small_tables, job):
    assert exchanges_of_rows(job(spark, os.path.join(data_dir, "sf0.01"))) == 1


@pytest.mark.parametrize("keys", [[], ["id"]], ids=["all", "keyed"])
def test_raw_rows_of_busy_keys_shuffled_once(spark, data_dir, no_small_tables, keys):
    readings = spark.read.parquet(os.path.join(data_dir, "sf0.01", "ticks.parquet"))
    packed = sequence.pack(readings, keys=keys, time_col="emitted_at", rows_per_task=500)
    assert sequence.BUCKET in packed.columns
    scanned = sequence.position_and_previous(packed, order=("emitted_at", "seq"))
    assert exchanges_of_rows(scanned.select("pos", "prev.seq")) == 1


@pytest.mark.parametrize("job", [ticks.count_window_sum, signals.device_pattern_alerts_global],
                         ids=["count_window_sum", "device_pattern_alerts_global"])
def test_single_partition_only_over_summaries(spark, data_dir, job):
    tree, details = final_plan(job(spark, os.path.join(data_dir, "sf0.01")))
    single = set(re.findall(r"\((\d+)\) Exchange\n(?:[^\n]+\n)*?Arguments: SinglePartition", details))
    lines = tree.split("\n")
    checked = 0
    for i, line in enumerate(lines[:-1]):
        stage = re.search(r"ShuffleQueryStage \(\d+\), Statistics\(.*rowCount=([0-9.E+]+)", line)
        exchange = re.search(r"Exchange \((\d+)\)", lines[i + 1])
        if stage and exchange and exchange.group(1) in single:
            checked += 1
            assert float(stage.group(1)) <= 2000, line
    assert checked >= 1


def test_scan_reads_only_needed_columns_and_pushes_filters(spark, data_dir):
    plan = plan_text(ticks.window_sum_global(spark, os.path.join(data_dir, "sf0.001")))
    assert "PushedFilters: [IsNotNull(value), IsNotNull(emitted_at)]" in plan
    assert "ReadSchema: struct<seq:bigint,emitted_at:timestamp,value:int>" in plan


@pytest.mark.parametrize("job", [logs.window_count_if, logs.log_ingest_rejects], ids=["window_count_if", "log_ingest_rejects"])
def test_every_body_is_parsed_once(spark, data_dir, job):
    plan = job(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    whole = plan.count("parseJson") or plan.count("parse_json")
    assert 1 <= whole <= 2, plan  # the body as it is, and once more alone where its end is in doubt


def test_all_fields_of_a_body_are_taken_in_one_pass(spark, data_dir):
    plan = logs.log_ingest_rejects(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"variant_get\(_doc#", plan)) == 1, plan


def test_rows_of_a_busy_key_are_not_joined_in_one_task(spark, no_small_tables):
    events = spark.range(1000).selectExpr("id AS seq", "concat('hub-', id % 2) AS id", "timestamp_seconds(id * 600) AS t")
    key = F.struct("id")
    busy = events.select(key.alias(sequence.KEY)).distinct()
    cuts = sequence.busy_key_cuts(events, key, "t", 100, busy, 1000)
    tree, _ = final_plan(cuts)
    assert "BroadcastHashJoin LeftSemi" in tree and "SortMergeJoin LeftSemi" not in tree
    assert [len(r["_cuts"]) for r in cuts.collect()] == [5, 5]
