"""Sensor events: redeliveries dropped and the device's time text parsed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrift.functions.time import parse_iso_local
from windrift.operators.sequence import spread


def with_event_time(signals: DataFrame, text_col: str = "timestamp", out_col: str = "ts") -> DataFrame:
    """Add the event time parsed from the device's ISO local text (UTC); null when unreadable."""
    return signals.withColumn(out_col, parse_iso_local(text_col))


def distinct_rows(table: DataFrame, unique_col: str = "seq") -> DataFrame:
    """One row of ``table`` for each ``unique_col``, compared in partitions that do not grow with the table."""
    return spread(table, table.count(), unique_col).dropDuplicates([unique_col])


def sensor_events(signals: DataFrame, unique_col: str = "seq") -> DataFrame:
    """One row per event (copies sharing ``unique_col`` collapse) with its parsed ``ts``.

    Text columns are kept exactly as the device sent them.  Events whose time is
    unreadable keep a null ``ts``; :func:`signal_rejects` lists them.
    """
    return with_event_time(distinct_rows(signals, unique_col))


def signal_rejects(signals: DataFrame, unique_col: str = "seq") -> DataFrame:
    """Quarantine: events whose time text is missing or unreadable, as they arrived."""
    return (sensor_events(signals, unique_col)
            .where(F.col("ts").isNull())
            .drop("ts"))


def timed_events(signals: DataFrame) -> DataFrame:
    """Events that carry a readable event time (copies not yet collapsed).

    The sequence operators collapse copies inside their own shuffle.
    """
    return with_event_time(signals).where(F.col("ts").isNotNull())
