"""Helpers shared by the jobs."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession

from windrift.session import run_folder
from windrift.sources.sinks import materialize, write_lines
from windrift.sources.tables import read_device_signals, read_log_messages, read_ticks


def ticks(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_ticks(spark, os.path.join(table_dir, "ticks.parquet"))


def device_signals(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_device_signals(spark, os.path.join(table_dir, "device_signals.parquet"))


def log_messages(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_log_messages(spark, os.path.join(table_dir, "log_messages.parquet"))


def store_and_print(spark: SparkSession, job: str, result: DataFrame, line: Column | None = None) -> DataFrame:
    """Store a job's result in a new run folder, write its printed lines beside it
    and return the stored result."""
    run = run_folder(spark, job)
    stored = materialize(result, os.path.join(run, "result"))
    if line is not None:
        write_lines(stored, line, os.path.join(run, "printed"))
    return stored
