"""Batch sinks: stored results, printed lines, callbacks and reports; no file is overwritten."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.helpers import rows
from windrift.functions.text import tuple_text
from windrift.sources.batches import finished_batch, read_batches, store_batch
from windrift.sources.sinks import deliver, delivered, materialize, write_lines, write_report


def sample(spark):
    return spark.createDataFrame([("a", 3), (None, 1), ("b", 0)], "clientip string, error_count long")


def test_materialize_returns_the_stored_rows_and_never_overwrites(spark, tmp_path):
    folder = str(tmp_path / "stored")
    stored = materialize(sample(spark), folder)
    assert rows(stored, "clientip", "error_count") == [(None, 1), ("a", 3), ("b", 0)]
    with pytest.raises(AnalysisException):
        materialize(sample(spark).limit(1), folder)
    assert spark.read.parquet(folder).count() == 3


def test_printed_lines(spark, tmp_path):
    folder = str(tmp_path / "printed")
    write_lines(sample(spark), tuple_text("clientip", "error_count"), folder)
    assert sorted(r[0] for r in spark.read.text(folder).collect()) == ["(a,3)", "(b,0)", "(null,1)"]


def _noting(path, fail_on="nobody"):
    """A callback that appends to a local file, which every task can reach in local mode."""
    def callback(row):
        if row["clientip"] == fail_on:
            raise ValueError("receiver is down")
        with open(path, "a") as fh:
            fh.write(f"{row['clientip']}:{row['error_count']}:{row['call_id']}\n")

    return callback


def test_callback_sees_every_row_once_however_often_the_batch_runs(spark, tmp_path):
    path, ledger = tmp_path / "calls.txt", str(tmp_path / "ledger")
    for _ in range(2):
        deliver(sample(spark).repartition(3), _noting(path), key=["clientip"], ledger_dir=ledger, batch="monday")
    calls = [line.rsplit(":", 1) for line in path.read_text().split()]
    assert sorted(c[0] for c in calls) == ["None:1", "a:3", "b:0"] and len({c[1] for c in calls}) == 3
    assert rows(delivered(spark, ledger, sample(spark).schema), "clientip", "error_count") == [(None, 1), ("a", 3), ("b", 0)]
    deliver(sample(spark).limit(1), _noting(path), key=["clientip"], ledger_dir=ledger, batch="tuesday")
    assert len(path.read_text().split()) == 4


def test_callbacks_go_on_where_a_run_broke_off(spark, tmp_path):
    path, ledger = tmp_path / "calls.txt", str(tmp_path / "ledger")
    many = spark.range(40).select(F.col("id").cast("string").alias("clientip"), F.col("id").alias("error_count"))
    many = many.repartitionByRange(40, "error_count")
    with pytest.raises(Exception, match="receiver is down"):
        deliver(many, _noting(path, fail_on="39"), key=["clientip"], ledger_dir=ledger)
    before = path.read_text().split()
    deliver(many, _noting(path), key=["clientip"], ledger_dir=ledger)
    calls = path.read_text().split()
    assert len(before) >= 30 and len(set(calls)) == 40 and len(calls) <= 44
    assert delivered(spark, ledger, many.schema).count() == 40


def test_report_and_alerts(spark, tmp_path):
    report, alerts = str(tmp_path / "report"), str(tmp_path / "alerts")
    schema = sample(spark).schema

    def write(df, batch):
        write_report(df, report_dir=report, alert_dir=alerts, alert=F.col("error_count") > 2, batch=batch)
        return [rows(read_batches(spark, folder, schema), "clientip", "error_count") for folder in (report, alerts)]

    first = [(None, 1), ("a", 3), ("b", 0)]
    assert write(sample(spark), "monday") == [first, [("a", 3)]]
    assert write(sample(spark), "monday") == [first, [("a", 3)]]
    other = spark.createDataFrame([("c", 9)], schema)
    assert write(other, "tuesday") == [[*first, ("c", 9)], [("a", 3), ("c", 9)]]
    assert write(sample(spark).limit(0), "monday") == [[("c", 9)], [("c", 9)]]


def test_rows_of_a_run_that_broke_off_do_not_count(spark, tmp_path):
    folder = str(tmp_path / "batches")
    store_batch(sample(spark), folder, 1)
    sample(spark).write.parquet(f"{folder}/rows/batch=1/attempt=run-9")  # never marked as finished
    assert read_batches(spark, folder, sample(spark).schema).count() == 3
    assert finished_batch(spark, folder, 2) is None
