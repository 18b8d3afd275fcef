"""Tumbling windows on streams: sums, folds, whole-window functions and transition counts.

All of these are Spark stateful aggregations in append mode: the state of a
window lives in the state store (checkpointed with the query) and the window's
row is emitted once, after the watermark passes its end.  Folds and
whole-window functions collect the window's rows in the aggregation state and
finish them after it closes, so no Python code holds state.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql import types as T

from windrift.functions.flags import CONNECTED, DISCONNECTED
from windrift.operators.user_functions import TimeWindow, WindowContext
from windrift.operators.windows import WINDOW_COLS


def _windowed(stream: DataFrame, time_col: str, size: str, keys: Sequence[str]) -> GroupedData:
    return stream.groupBy(*keys, F.window(time_col, size).alias("_w"))


def _bounds() -> list[Column]:
    return [F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end")]


def stream_window_sum(stream: DataFrame, *, time_col: str, size: str, value_col: str = "value",
                      keys: Sequence[str] = (), out_col: str = "total") -> DataFrame:
    """Exact 64-bit sum per key and window, emitted once when the window closes."""
    grouped = _windowed(stream, time_col, size, keys)
    out = grouped.agg(F.sum(F.col(value_col).cast("long")).alias(out_col))
    return out.select(*keys, *_bounds(), out_col)


def stream_arrival_sum(stream: DataFrame, *, size: str, value_col: str = "value", delay: str = "1 day",
                       unique_col: str | None = "seq", out_col: str = "total") -> DataFrame:
    """Sum per window of the time rows reach the job (processing time) instead of their own time.

    ``current_timestamp`` is fixed for a micro-batch, so all rows of a batch
    share a window; the result depends on when batches run.  A copy arriving
    within ``delay`` of processing time after its first delivery counts once.
    """
    arrived = stream.withColumn("arrived_at", F.current_timestamp()).withWatermark("arrived_at", delay)
    if unique_col is not None:
        arrived = arrived.dropDuplicatesWithinWatermark([unique_col])
    return stream_window_sum(arrived.where(F.col(value_col).isNotNull()), time_col="arrived_at", size=size,
                             value_col=value_col, out_col=out_col)


def _collect(stream: DataFrame, *, time_col: str, size: str, keys: Sequence[str],
             items: Sequence[Column]) -> DataFrame:
    grouped = _windowed(stream, time_col, size, keys)
    out = grouped.agg(F.array_sort(F.collect_list(F.struct(*items))).alias("_items"))
    return out.select(*keys, *_bounds(), "_items")


def stream_window_reduce(stream: DataFrame, fn: Callable[[Column, Column], Column], *, time_col: str,
                         size: str, value_col: str = "value", order: Sequence[str] | None = None,
                         value_type: str = "long", out_col: str = "result") -> DataFrame:
    """Left fold of each window's values in event order, seeded by the first value."""
    order = list(order) if order is not None else [time_col, "seq"]
    items = [*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], F.col(value_col).cast(value_type).alias("_v")]
    out = _collect(stream, time_col=time_col, size=size, keys=(), items=items)
    first = F.col("_items")[0]["_v"]
    rest = F.slice("_items", 2, F.size("_items") - 1)
    folded = F.aggregate(rest, first, lambda acc, x: fn(acc, x["_v"]).cast(value_type))
    return out.select(*WINDOW_COLS, folded.alias(out_col))


def stream_window_apply(stream: DataFrame, fn: Callable, schema: T.StructType, *, time_col: str, size: str,
                        columns: Sequence[str], keys: Sequence[str] = (), order: Sequence[str] | None = None,
                        context: bool = False) -> DataFrame:
    """Call ``fn`` once per closed window with all of its rows (see ``operators.user_functions``).

    The rows wait in the aggregation state until the window closes; the closed
    windows then pass through ``mapInPandas``, one call per window.
    """
    order = list(order) if order is not None else [time_col]
    items = [*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], *[F.col(c) for c in columns]]
    closed = _collect(stream, time_col=time_col, size=size, keys=keys, items=items)
    group = [*keys, *WINDOW_COLS]
    full = T.StructType([closed.schema[c] for c in group] + list(schema.fields))
    names = [f.name for f in full.fields]
    out_names = [f.name for f in schema.fields]
    n_keys = len(keys)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = {name: [] for name in names}
            for row in pdf.itertuples(index=False):
                key = tuple(row[:n_keys])
                window = TimeWindow(row[n_keys], row[n_keys + 1])
                rows = pd.DataFrame([{c: item[c] for c in columns} for item in row[-1]], columns=list(columns))
                if context:
                    args = (WindowContext(window, key),)
                else:
                    args = (key, window) if keys else (window,)
                produced = fn(*args, rows)
                cols = {c: list(produced[c]) for c in out_names}
                n = len(cols[out_names[0]]) if out_names else 0
                for i, name in enumerate(group):
                    out[name].extend([row[i]] * n)
                for c in out_names:
                    out[c].extend(cols[c])
            yield pd.DataFrame(out, columns=names)

    return closed.mapInPandas(run, full)


def stream_transition_count(events: DataFrame, *, key: str = "device_id", size: str = "10 seconds",
                            first: str = CONNECTED, second: str = DISCONNECTED) -> DataFrame:
    """CONNECTED-then-DISCONNECTED pairs per key and closed window, with the window's last event.

    The window's events are folded in ``(ts, seq)`` order in the JVM once the
    window closes, so arrival order inside the watermark delay does not matter.
    """
    items = [F.col("ts").alias("_o0"), F.col("seq").alias("_o1"), F.col("type")]
    out = _collect(events, time_col="ts", size=size, keys=[key], items=items)
    seed = F.struct(F.lit(None).cast("string").alias("prev"), F.lit(0).cast("long").alias("n"))
    fold = F.aggregate("_items", seed, lambda acc, x: F.struct(
        x["type"].alias("prev"),
        (acc["n"] + F.when(acc["prev"].eqNullSafe(first) & x["type"].eqNullSafe(second), 1).otherwise(0))
        .cast("long").alias("n")))
    last = F.element_at("_items", -1)
    return out.select(key, *WINDOW_COLS, fold["n"].alias("transitions"), last["_o1"].alias("last_seq"),
                      last["type"].alias("last_type"))
