"""Stream sinks: stored results, reports with alerts, current results, user callbacks and printed lines.

Every query runs with a checkpoint, so after a stop it restarts from the last
committed micro-batch.  The file sink commits each batch's files atomically in
its own log; the other sinks key their work by batch id, so a
replayed batch replaces its rows or is skipped.  No sink removes files.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from windrift.sources.batches import finished_batch, read_batches, store_batch
from windrift.sources.sinks import deliver

_CHANGED_IN = "_changed_in"
_PARTITIONS = "spark.sql.shuffle.partitions"
STATE_PARTITIONS_PER_CORE = 1


def _writer(stream: DataFrame, checkpoint_dir: str, output_mode: str = "append"):
    return stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint_dir)


def _start(spark: SparkSession, writer) -> StreamingQuery:
    """Start a query whose state has no more partitions than the cluster's cores can make use of.

    Every partition opens and commits its state in every micro-batch, however few rows it gets.  A query keeps the
    number it first started with, in its checkpoint; the session's own setting stays as it is.
    """
    before = spark.conf.get(_PARTITIONS)
    spark.conf.set(_PARTITIONS, str(min(int(before), STATE_PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism)))
    try:
        return writer.start()
    finally:
        spark.conf.set(_PARTITIONS, before)


def _run(stream: DataFrame, writer, available_now: bool, processing_time: str | None) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    query = _start(stream.sparkSession, writer)
    if available_now:
        query.awaitTermination()
    return query


def to_files(stream: DataFrame, *, output_dir: str, checkpoint_dir: str, fmt: str = "parquet",
             available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Append the stream's rows to ``output_dir`` with exactly-once file commits."""
    writer = _writer(stream, checkpoint_dir).format(fmt).option("path", output_dir)
    return _run(stream, writer, available_now, processing_time)


def to_current(stream: DataFrame, *, output_dir: str, checkpoint_dir: str, available_now: bool = True,
               processing_time: str | None = None) -> StreamingQuery:
    """Keep the current result of an aggregate: each micro-batch stores the rows that it has changed, and no others.

    A batch that runs again replaces its own rows.  Read the result with :func:`current_rows`.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        store_batch(batch.withColumn(_CHANGED_IN, F.lit(batch_id).cast("long")), output_dir, batch_id)

    return _run(stream, _writer(stream, checkpoint_dir, "update").foreachBatch(write_batch), available_now, processing_time)


def current_rows(spark: SparkSession, output_dir: str, schema: T.StructType, key: Sequence[str]) -> DataFrame:
    """The newest row of every ``key`` that :func:`to_current` has stored."""
    stored = read_batches(spark, output_dir, T.StructType([*schema.fields, T.StructField(_CHANGED_IN, T.LongType())]))
    newest = stored.groupBy(*key).agg(F.max_by(F.struct(*schema.names), _CHANGED_IN).alias("_row"))
    return newest.select("_row.*")


def to_report(stream: DataFrame, *, report_dir: str, alert_dir: str, alert: Column, checkpoint_dir: str,
              available_now: bool = True, processing_time: str | None = None) -> list[StreamingQuery]:
    """Write every row to ``report_dir`` and rows meeting ``alert`` to ``alert_dir``, exactly once.

    Two chained file-sink queries: the first appends the report, the second
    reads the report folder as a stream and appends its alert rows.  Each
    commits its files in its own log, so a replayed batch neither repeats nor
    removes rows.
    """
    report = to_files(stream, output_dir=report_dir, checkpoint_dir=os.path.join(checkpoint_dir, "report"),
                      available_now=available_now, processing_time=processing_time)
    spark = stream.sparkSession
    reported = spark.readStream.schema(stream.schema).parquet(report_dir)
    alerts = to_files(reported.where(alert), output_dir=alert_dir,
                      checkpoint_dir=os.path.join(checkpoint_dir, "alerts"), available_now=available_now,
                      processing_time=processing_time)
    return [report, alerts]


def to_ordered_batches(stream: DataFrame, step: Callable[[DataFrame, dict | None], tuple[DataFrame, dict]], *,
                       output_dir: str, checkpoint_dir: str, available_now: bool = True,
                       processing_time: str | None = None) -> StreamingQuery:
    """Run ``step(batch, before)`` on the micro-batches one after another and store what it returns.

    ``step`` returns the batch's result rows and a small JSON-ready dict, which it gets back as ``before`` with
    the next batch (None with the first).  Both are stored per batch under ``output_dir``, so a restart goes on
    after the last finished batch.  Read the result with :func:`windrift.sources.batches.read_batches`.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if finished_batch(spark, output_dir, batch_id):
            return
        before = finished_batch(spark, output_dir, batch_id - 1) if batch_id else None
        if batch_id and not before:
            raise RuntimeError(f"{output_dir} does not hold batch {batch_id - 1} of this query")
        batch.persist()
        result, carried = step(batch, json.loads(before["carried"]) if before else None)
        store_batch(result, output_dir, batch_id, json.dumps(carried))
        batch.unpersist()

    return _run(stream, _writer(stream, checkpoint_dir).foreachBatch(write_batch), available_now, processing_time)


def to_callback(stream: DataFrame, callback: Callable[[dict], None], *, key: Sequence[str], ledger_dir: str,
                checkpoint_dir: str, available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Call ``callback(row_as_dict)`` for every row, as :func:`windrift.sources.sinks.deliver` does for each micro-batch.

    A restart loses no call and repeats none of a finished batch.  It may repeat calls of the batch under way at the
    stop, with the same values and the same ``call_id``.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        deliver(batch, callback, key=key, ledger_dir=ledger_dir, batch=batch_id)

    writer = _writer(stream, checkpoint_dir).foreachBatch(write_batch)
    return _run(stream, writer, available_now, processing_time)


def to_console(stream: DataFrame, line: Column, *, checkpoint_dir: str, available_now: bool = True,
               processing_time: str | None = None) -> StreamingQuery:
    """Print one line per row on the console, as each micro-batch commits."""
    writer = _writer(stream.select(line.alias("line")), checkpoint_dir).format("console") \
        .option("truncate", "false").option("numRows", 1 << 30)
    return _run(stream, writer, available_now, processing_time)
