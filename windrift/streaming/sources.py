"""Stream sources over landing folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from windrift.sources.signals import with_event_time


def read_stream(spark: SparkSession, folder: str, schema: T.StructType, fmt: str = "parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of files as a stream with a declared schema; files are taken in arrival order."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def distinct_readings(stream: DataFrame, *, time_col: str = "emitted_at", delay: str = "1 day",
                      unique_col: str = "seq") -> DataFrame:
    """Counter readings with a watermark on their event time and copies dropped.

    Copies share their event time, so de-duplicating on ``(unique_col, time)``
    lets the watermark evict the state.  Rows without a value still advance the
    watermark; they are left out after it.
    """
    return (stream.withWatermark(time_col, delay)
                  .dropDuplicates([unique_col, time_col])
                  .where(F.col("value").isNotNull()))


def distinct_sensor_events(stream: DataFrame, *, delay: str = "1 day", unique_col: str = "seq") -> DataFrame:
    """Sensor events with a readable event time, watermarked, copies dropped."""
    timed = with_event_time(stream).where(F.col("ts").isNotNull())
    return timed.withWatermark("ts", delay).dropDuplicates([unique_col, "ts"])


def closed_rows(stream: DataFrame, *, time_col: str, delay: str = "1 day", unique_col: str = "seq") -> DataFrame:
    """Each row once, as soon as the watermark has passed its time.

    No later row can precede a row that is out, so micro-batches follow each other in event order.  The rows
    wait in the state store one by one, spread by time and ``unique_col``, and copies fall together there.
    """
    others = [c for c in stream.columns if c not in (time_col, unique_col)]
    waiting = stream.where(F.col(time_col).isNotNull()).withWatermark(time_col, delay)
    return waiting.groupBy(time_col, unique_col).agg(*[F.first(c).alias(c) for c in others])


def distinct_log_records(records: DataFrame, *, delay: str = "1 day") -> DataFrame:
    """Log records with a watermark on ``ts``; a message delivered twice counts once.

    Deliveries of one message carry the same body, hence the same ``ts``.
    """
    timed = records.where(F.col("ts").isNotNull())
    return timed.withWatermark("ts", delay).dropDuplicates(["message_id", "ts"])
