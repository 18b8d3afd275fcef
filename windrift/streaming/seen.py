"""Which keys a stream has seen, however long ago, in shared storage instead of stream state.

Every micro-batch adds its new keys as a layer: the keys themselves, split by hash, and a filter of two bytes a key.
A later batch first asks the filters, which rule out nearly all new keys, and looks only the others up among the
stored keys.  Eight layers of one level are joined into one of the next, so a key is written again only a few times
however long the stream runs.  Folders are never changed, so a batch that runs again starts from the same layers.
"""

from __future__ import annotations

import functools
import os
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from windrift.sources.sinks import materialize

LAYERS_PER_LEVEL = 8
KEYS_PER_SPLIT = 1_000_000
# One filter row is a bitmap of 32,768 bits that serves about 2,048 keys, each with three bits.
_BITS, _KEYS_PER_BITMAP, _PROBES = 32_768, 2_048, 3


def _bits(key: str) -> Column:
    return F.array(*[F.pmod(F.xxhash64(F.lit(probe), key), F.lit(_BITS)) for probe in range(_PROBES)])


def _is_set(bitmap: str, bit: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bitmap, (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return F.getbit(byte, F.pmod(bit, F.lit(8)).cast("int")) == 1


def _place(key: str, places: Column | int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(places) if isinstance(places, int) else places)


def _add_layer(keys: DataFrame, size: int, level: int, work_dir: str) -> dict:
    """Store the one column of ``keys``, ``size`` different ones, with their filter."""
    key = keys.columns[0]
    layer = {"name": f"layer-{uuid.uuid4().hex[:12]}", "size": size, "level": level,
             "splits": size // KEYS_PER_SPLIT + 1, "bitmaps": size // _KEYS_PER_BITMAP + 1}
    folder = os.path.join(work_dir, "keys", f"layer={layer['name']}")
    split = keys.withColumn("split", _place(key, layer["splits"]).cast("int"))
    split.repartition(layer["splits"], "split").write.mode("errorifexists").partitionBy("split").parquet(folder)
    stored = keys.sparkSession.read.schema(keys.schema).parquet(folder)
    filters = (stored.select(_place(key, layer["bitmaps"]).alias("place"), F.explode(_bits(key)).alias("bit"))
               .groupBy("place").agg(F.bitmap_construct_agg("bit").alias("bitmap")))
    materialize(filters, os.path.join(work_dir, "filters", f"layer={layer['name']}"))
    return layer


def _stored(spark: SparkSession, layers: list[dict], work_dir: str, part: str, schema: T.StructType) -> DataFrame:
    root = os.path.join(work_dir, part)
    return (spark.read.schema(schema).option("basePath", root)
            .parquet(*[os.path.join(root, f"layer={layer['name']}") for layer in layers]))


def seen_keys(keys: DataFrame, layers: list[dict], work_dir: str) -> DataFrame:
    """Those of ``keys``, a table of one column, that the layers hold."""
    key, spark = keys.columns[0], keys.sparkSession
    stored = T.StructType([*keys.schema.fields, T.StructField("layer", T.StringType()), T.StructField("split", T.IntegerType())])
    filters = T.StructType.fromDDL("place long, bitmap binary, layer string")
    every = F.array(*[F.struct(F.lit(layer["name"]).alias("layer"), F.lit(layer["splits"]).alias("splits"),
                               F.lit(layer["bitmaps"]).alias("bitmaps")) for layer in layers])
    asked = keys.select(key, F.explode(every).alias("in")).select(
        key, "in.layer", _place(key, F.col("in.splits")).cast("int").alias("split"), _place(key, F.col("in.bitmaps")).alias("place"))
    all_set = functools.reduce(Column.__and__, [_is_set("bitmap", _bits(key)[probe]) for probe in range(_PROBES)])
    likely = asked.join(_stored(spark, layers, work_dir, "filters", filters), ["layer", "place"]).where(all_set)
    known = _stored(spark, layers, work_dir, "keys", stored).alias("known")
    same = [F.col(f"known.{c}") == F.col(f"likely.{c}") for c in ("layer", "split")]
    found = known.join(likely.alias("likely"), [*same, F.col(f"known.{key}").eqNullSafe(F.col(f"likely.{key}"))])
    return found.select(f"likely.{key}")


def first_arrivals_step(work_dir: str, key_col: str) -> Callable:
    """A step for :func:`~windrift.streaming.sinks.to_ordered_batches` that returns one row for each key never seen before.

    A missing key counts as a key.  Of several rows that bring a new key in one batch, any one is returned.
    """

    def step(batch: DataFrame, before: dict | None) -> tuple[DataFrame, dict]:
        layers = before["layers"] if before else []
        keys = batch.select(key_col).distinct()
        new = batch.dropDuplicates([key_col])
        if layers:
            seen = materialize(seen_keys(keys, layers, work_dir), os.path.join(work_dir, f"seen-{uuid.uuid4().hex[:12]}"))
            seen = seen.select(F.col(key_col).alias("_seen"))
            keys, new = (rows.join(seen, F.col(key_col).eqNullSafe(F.col("_seen")), "left_anti") for rows in (keys, new))
        size = keys.count()
        if size:
            layers = [*layers, _add_layer(keys, size, 0, work_dir)]
        return new, {"layers": _joined(batch.select(key_col), layers, work_dir)}

    return step


def _joined(keys: DataFrame, layers: list[dict], work_dir: str) -> list[dict]:
    """The layers with every full level joined into one layer of the next."""
    level = 0
    while any(layer["level"] >= level for layer in layers):
        full = [layer for layer in layers if layer["level"] == level]
        if len(full) >= LAYERS_PER_LEVEL:
            rows = _stored(keys.sparkSession, full, work_dir, "keys", keys.schema)
            whole = _add_layer(rows.select(*keys.columns), sum(layer["size"] for layer in full), level + 1, work_dir)
            layers = [layer for layer in layers if layer["level"] != level] + [whole]
        level += 1
    return layers
