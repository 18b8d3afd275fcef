"""Batch sinks: printed lines, user callbacks, reports and materialised results.

At scale "printing" a result means writing its lines as a text folder, one file
per task; :func:`print_lines` also echoes them on the executors' standard
output.  Each writer runs as a distributed job -- nothing passes through the
Spark driver.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from windrift.sources.batches import finished_batch, mark_batch, store_batch

CALL_ID = "call_id"


def materialize(df: DataFrame, folder: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """Write ``df`` once to the new folder ``folder`` and return the stored table.

    Later steps read the stored rows instead of recomputing the plan, and the
    lineage is cut at a table in shared storage.  An existing folder is an
    error: nothing is overwritten.  ``options`` are those of the format's writer.
    """
    df.write.mode("errorifexists").format(fmt).options(**options).save(folder)
    return df.sparkSession.read.format(fmt).load(folder)


def write_lines(df: DataFrame, line: Column, folder: str) -> None:
    """Write one text line per row to the new folder ``folder``."""
    df.select(line.alias("value")).write.mode("errorifexists").text(folder)


def _print_partition(rows: Iterable[Row]) -> None:
    for row in rows:
        print(row[0], flush=False)


def print_lines(df: DataFrame, line: Column) -> None:
    """Print one line per row on the standard output of the task that holds it."""
    df.select(line.alias("line")).foreachPartition(_print_partition)


def deliver(df: DataFrame, callback: Callable[[dict], None], *, key: Sequence[str], ledger_dir: str,
            batch: int | str = "all") -> None:
    """Call ``callback(row_as_dict)`` for every row on the executors, and keep a ledger of the calls in ``ledger_dir``.

    ``key`` names the columns that tell the batch's rows apart.  From them each call gets a ``call_id``, handed
    over with the row, that stays the same whenever the batch runs again.  A batch that has finished makes no
    further call.  One that broke off goes on with the rows of tasks that had not finished; their calls may
    come twice, and the receiver recognises them by the id.  :func:`delivered` reads the ledger.
    """
    spark = df.sparkSession
    if finished_batch(spark, ledger_dir, batch):
        return
    call_id = F.sha2(F.to_json(F.struct(F.lit(str(batch)).alias("batch"), F.struct(*key).alias("key"))), 256)
    calls = df.withColumn(CALL_ID, call_id)
    folder = os.path.join(ledger_dir, "calls", f"batch={batch}")
    made = _ledger(spark, folder, "call_id string")
    waiting = calls if made is None else calls.join(made, CALL_ID, "left_anti").select(*calls.columns)

    def run(rows: Iterable[Row]) -> Iterable[Row]:
        for row in rows:
            callback(row.asDict())
            yield row

    # With this way to commit, the calls of a task are in the ledger as soon as it ends, whatever becomes of the others.
    (spark.createDataFrame(waiting.rdd.mapPartitions(run), waiting.schema, verifySchema=False).write.mode("append")
     .option("mapreduce.fileoutputcommitter.algorithm.version", "2").parquet(folder))
    mark_batch(spark, ledger_dir, batch)


def _ledger(spark: SparkSession, folder: str, schema: T.StructType | str) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def delivered(spark: SparkSession, ledger_dir: str, schema: T.StructType) -> DataFrame:
    """The rows that callbacks have received, each once, as far as their tasks have ended."""
    made = _ledger(spark, os.path.join(ledger_dir, "calls"), T.StructType([*schema.fields, T.StructField(CALL_ID, T.StringType())]))
    return spark.createDataFrame([], schema) if made is None else made.dropDuplicates([CALL_ID]).select(*schema.names)


def write_report(df: DataFrame, *, report_dir: str, alert_dir: str, alert: Column, batch: str = "all") -> DataFrame:
    """Write every row to ``report_dir`` and the rows meeting ``alert`` to ``alert_dir``; return the stored report.

    The report is computed once; the alerts are read from the stored report.  Running ``batch`` again replaces
    its rows in both and leaves other batches alone.  Read them with
    :func:`windrift.sources.batches.read_batches`.
    """
    stored = store_batch(df, report_dir, batch)
    store_batch(stored.where(alert), alert_dir, batch)
    return stored
