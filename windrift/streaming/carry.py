"""What a stream keeps per key between micro-batches, as a table in shared storage.

A micro-batch writes one row for each key it has changed, as a new layer of the table, and reads the newest rows of
just its own keys.  After eight layers the next write joins all of them into one.  Folders are never changed, so a
batch that runs again starts from the same layers.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from windrift.sources.sinks import materialize

MAX_LAYERS = 8
_VERSION = "_version"


def _newest(spark: SparkSession, layers: list[str], schema: T.StructType, touched: DataFrame | None) -> DataFrame:
    """The newest row of every key, or of the keys in ``touched``; the key is the first column."""
    key, *others = schema.names
    rows = spark.read.schema(T.StructType([*schema.fields, T.StructField(_VERSION, T.LongType())])).parquet(*layers)
    if touched is not None:
        rows = rows.join(touched.select(key).distinct(), key, "left_semi")
    newest = rows.groupBy(key).agg(F.max_by(F.struct(*others), _VERSION).alias("_row"))
    return newest.select(key, "_row.*")


def carried_rows(batch: DataFrame, before: dict | None, schema: T.StructType) -> DataFrame:
    """What earlier batches have kept for the keys in ``batch``."""
    if not before or not before["layers"]:
        return batch.sparkSession.createDataFrame([], schema)
    return _newest(batch.sparkSession, before["layers"], schema, batch)


def carry(rows: DataFrame, before: dict | None, work_dir: str) -> dict:
    """Keep ``rows``, one for each changed key, for later batches; returns what :func:`carried_rows` asks for."""
    before = before or {"layers": [], "version": 0}
    version = before["version"] + 1
    folder = os.path.join(work_dir, f"kept-{version}-{uuid.uuid4().hex[:12]}")
    materialize(rows.withColumn(_VERSION, F.lit(version).cast("long")), folder)
    layers = [*before["layers"], folder]
    if len(layers) > MAX_LAYERS:
        all_keys = _newest(rows.sparkSession, layers, rows.schema, None)
        layers = [f"{folder}-joined"]
        materialize(all_keys.withColumn(_VERSION, F.lit(version).cast("long")), layers[0])
    return {"layers": layers, "version": version}
