"""Reading stored tables with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from windrift import schemas


def read_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read ``path`` with a declared schema; the format is any Spark file source."""
    return spark.read.schema(schema).format(fmt).load(path)


def read_ticks(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.TICKS)


def read_device_signals(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.DEVICE_SIGNALS)


def read_log_messages(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.LOG_MESSAGES)


def readings(ticks: DataFrame, value_col: str = "value") -> DataFrame:
    """Counter readings that count: a reading without a value is left out.

    Redelivered copies (rows sharing ``seq``) are still present; the operators
    drop them inside the shuffle they already make, so de-duplication costs no
    exchange of its own.
    """
    return ticks.where(F.col(value_col).isNotNull())
