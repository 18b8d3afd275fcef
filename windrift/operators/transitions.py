"""State transitions per key and tumbling window.

A transition is a pair of consecutive events of one key, both inside the same
window, whose first meets ``first`` and second meets ``second``.  Events of
other keys never break a pair; events of any other state keep their place.
Windows are small groups, so a window function over ``(key, window)`` after one
hash exchange is already parallel for a hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windrift.functions.flags import above_threshold, is_connected, is_disconnected
from windrift.operators.windows import WINDOW_COLS, with_window


def window_transition_count(events: DataFrame, *, key: str = "device_id", time_col: str = "ts",
                            size: str = "10 seconds", order: Sequence[str] = ("ts", "seq"),
                            first: Column | None = None, second: Column | None = None,
                            unique_col: str | None = "seq", last: Sequence[str] = ("seq", "type")) -> DataFrame:
    """``transitions`` per key and window (zeros kept) and the window's last event as ``last_<col>``."""
    first = is_connected("type") if first is None else first
    second = is_disconnected("type") if second is None else second
    group = [key, *WINDOW_COLS]
    rows = with_window(events, time_col, size).repartition(*group)
    if unique_col is not None:
        rows = rows.dropDuplicates([*group, unique_col])
    w = Window.partitionBy(*group).orderBy(*order)
    rows = rows.withColumn("_pair", F.lag(first).over(w) & second)
    last_event = F.max_by(F.struct(*last), F.struct(*order)).alias("_last")
    out = rows.groupBy(*group).agg(F.count_if(F.coalesce("_pair", F.lit(False))).alias("transitions"), last_event)
    return out.select(*group, "transitions", *[F.col(f"_last.{c}").alias(f"last_{c}") for c in last])


def flag_threshold(counts: DataFrame, *, count_col: str = "transitions", threshold: int = 2,
                   out_col: str = "is_alert") -> DataFrame:
    """Mark counts strictly above ``threshold``."""
    return counts.withColumn(out_col, above_threshold(count_col, threshold))


def transition_alerts(counts: DataFrame, *, count_col: str = "transitions", threshold: int = 2) -> DataFrame:
    """The key-windows whose count is strictly above ``threshold``."""
    return counts.where(above_threshold(count_col, threshold))
