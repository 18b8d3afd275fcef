"""Stored batches that may run again.

Every run of a batch writes to a folder of its own; a mark written after it names the run that counts.  A rerun
therefore replaces the batch's rows for every reader without removing a file, and rows of a run that broke off
are never seen.  Layout: ``rows/batch=<id>/attempt=<run>`` and ``marks/batch=<id>`` under one folder.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MARK = "attempt string, carried string"


def store_batch(df: DataFrame, folder: str, batch: int | str, carried: str = "") -> DataFrame:
    """Store ``df`` as the rows of ``batch``, in place of those of any earlier run, and return them as stored.

    ``carried`` is a short text kept with the mark, for whoever continues after this batch.
    """
    spark = df.sparkSession
    attempt = f"run-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    rows = os.path.join(folder, "rows", f"batch={batch}", f"attempt={attempt}")
    df.write.mode("errorifexists").parquet(rows)
    mark_batch(spark, folder, batch, attempt, carried)
    return spark.read.schema(df.schema).parquet(rows)


def mark_batch(spark: SparkSession, folder: str, batch: int | str, attempt: str = "", carried: str = "") -> None:
    """Mark ``batch`` as finished by the run ``attempt``."""
    mark = spark.createDataFrame([(attempt, carried)], _MARK).coalesce(1)
    mark.write.mode("append").parquet(os.path.join(folder, "marks", f"batch={batch}"))


def finished_batch(spark: SparkSession, folder: str, batch: int | str) -> Row | None:
    """The newest mark of ``batch`` (``attempt``, ``carried``), or None if no run of it has finished."""
    try:
        marks = spark.read.schema(_MARK).parquet(os.path.join(folder, "marks", f"batch={batch}"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return marks.orderBy(F.desc("attempt")).first()


def read_batches(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """The rows of all finished batches, each as its newest run left it."""
    stored = T.StructType([*schema.fields, T.StructField("batch", T.StringType()),
                           T.StructField("attempt", T.StringType())])
    marks = spark.read.schema(f"{_MARK}, batch string").parquet(os.path.join(folder, "marks"))
    newest = marks.groupBy("batch").agg(F.max("attempt").alias("attempt"))
    rows = spark.read.schema(stored).parquet(os.path.join(folder, "rows"))
    return rows.join(newest, ["batch", "attempt"], "left_semi").select(*schema.names)
