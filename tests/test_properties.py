"""Properties: results do not depend on how the input is partitioned, and window sums add up."""

import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import at
from tests.helpers import rows
from windrift import schemas
from windrift.operators import patterns
from windrift.operators.count_windows import count_window_sum
from windrift.operators.transitions import window_transition_count
from windrift.operators.windows import window_sum
from windrift.sources.signals import timed_events

C, D = "CONNECTED", "DISCONNECTED"


def readings(spark, seed, n=400):
    rng = random.Random(seed)
    data = [(i, at(rng.randrange(0, 300) + rng.random()), rng.choice(["a", "b", "hot", "hot", None]),
             rng.choice([rng.randrange(-100, 100), None])) for i in range(n)]
    data += data[:15]  # redelivered copies
    return spark.createDataFrame(data, schemas.TICKS)


def signals(spark, seed, n=400):
    rng = random.Random(seed)
    data = [(i, rng.choice(["gw", "gw", "gw", "s1", None]), rng.choice([C, D, None]),
             at(rng.randrange(0, 200) + rng.choice([0, 0.25])).isoformat()) for i in range(n)]
    data += data[:10]
    return spark.createDataFrame(data, schemas.DEVICE_SIGNALS)


LAYOUTS = [lambda df: df.coalesce(1), lambda df: df.repartition(7), lambda df: df.repartition(3, "seq")]


@pytest.mark.parametrize("seed", [1, 2])
def test_count_windows_do_not_depend_on_partitioning(spark, seed):
    base = readings(spark, seed).where("value is not null")
    results = [rows(count_window_sum(layout(base), n=3, keys=["id"], rows_per_task=20), "id", "window_index",
                    "first_seq", "last_seq", "total") for layout in LAYOUTS]
    assert results[0] == results[1] == results[2]


@pytest.mark.parametrize("seed", [3, 4])
def test_patterns_and_transitions_do_not_depend_on_partitioning(spark, seed):
    base = timed_events(signals(spark, seed))
    found = [rows(patterns.number_matches(patterns.find_matches(layout(base), within_seconds=5, rows_per_task=15),
                                          scope="global", rows_per_task=5).select(
        "device_id", "match_no", F.col("start.seq").alias("s"), F.col("end.seq").alias("e")),
        "device_id", "match_no", "s", "e") for layout in LAYOUTS]
    assert found[0] == found[1] == found[2]
    counts = [rows(window_transition_count(layout(base)), "device_id", "window_start", "transitions", "last_seq")
              for layout in LAYOUTS]
    assert counts[0] == counts[1] == counts[2]


def test_window_sums_add_up_to_the_total(spark):
    base = readings(spark, 5).where("value is not null")
    distinct_total = sum(r["value"] for r in base.dropDuplicates(["seq"]).collect())
    for size in ("1 second", "10 seconds", "5 minutes"):
        sums = window_sum(base, time_col="emitted_at", size=size)
        assert sum(r["total"] for r in sums.collect()) == distinct_total
        keyed = window_sum(base, time_col="emitted_at", size=size, keys=["id"])
        assert sum(r["total"] for r in keyed.collect()) == distinct_total
