"""User functions over whole windows and pattern matches.

* :func:`window_reduce` folds a window's values left to right with a Column
  lambda, seeded by the first value.  It runs in the JVM: the window's values
  are collected, sorted by event order and folded with ``aggregate``.  Given a function
  that joins two partial results, it folds the parts of a huge window in many tasks.
  :func:`count_window_reduce` does the same with each run of n rows.
* :func:`window_apply` and :func:`window_process` hand each whole window (per
  key, if keys are given) to a Python function, as one pandas DataFrame or,
  for windows larger than memory, piece by piece.  Only the named columns cross
  into Python, in Arrow batches.
* :func:`pattern_process` hands each match's named events to a function: a
  Column function stays in the JVM; a pandas function runs with ``mapInPandas``.

A Python function reads a window's rows in order, so one task reads them all; only
the pieces at hand are in memory unless the function asks for the whole window.
"""

from __future__ import annotations

import itertools
import operator
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from windrift.operators import sequence as seq
from windrift.operators.count_windows import numbered_runs
from windrift.operators.windows import WINDOW_COLS, with_window

_ROWS_OUT = 10_000


@dataclass(frozen=True)
class TimeWindow:
    """Bounds of one tumbling window, ``[start, end)``."""

    start: datetime
    end: datetime


@dataclass(frozen=True)
class WindowContext:
    """What a process function may ask about the window it is called for."""

    window: TimeWindow
    key: tuple = ()


def window_reduce(df: DataFrame, fn: Callable[[Column, Column], Column], *, time_col: str, size: str,
                  value_col: str = "value", order: Sequence[str] | None = None, keys: Sequence[str] = (),
                  unique_col: str | None = "seq", value_type: str = "long", out_col: str = "result",
                  merge: Callable[[Column, Column], Column] | None = None,
                  rows_per_task: int = seq.DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """Fold each window's values with ``fn(accumulator, value)`` in event order.

    The seed is the window's first value, so a one-row window returns its value
    unchanged.  ``fn`` need not be commutative or associative; then one task folds a whole window.  If the
    results of two neighbouring parts can be joined, pass ``merge(earlier, later)``: a window of more than
    ``rows_per_task`` rows is then folded in smaller parts, which are spread over the tasks.
    """
    order = list(order) if order is not None else [time_col, "seq"]
    group = [*keys, *WINDOW_COLS]
    rows = with_window(df, time_col, size)
    if merge is not None:
        needed = list(dict.fromkeys([*group, time_col, *order, value_col, *([unique_col] if unique_col else [])]))
        return _fold_in_parts(rows.select(*needed), fn, merge, group, time_col, order, value_col, value_type,
                              unique_col is not None, out_col, rows_per_task)
    if unique_col is not None:
        rows = rows.dropDuplicates([*group, unique_col])
    item = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                    F.col(value_col).cast(value_type).alias("_v"))
    out = rows.groupBy(*group).agg(F.sort_array(F.collect_list(item)).alias("_items"))
    return out.select(*group, _fold_items(fn, value_type).alias(out_col))


def _fold_in_parts(rows: DataFrame, fn: Callable, merge: Callable, group: Sequence[str], time_col: str,
                   order: Sequence[str], value_col: str, value_type: str, distinct: bool, out_col: str,
                   rows_per_task: int) -> DataFrame:
    packed = seq.pack(rows, keys=group, time_col=time_col, rows_per_task=rows_per_task, distinct=distinct)
    item = F.struct(*[seq.field(c).alias(f"_o{i}") for i, c in enumerate(order)],
                    seq.field(value_col).cast(value_type).alias("_v"))
    folded = packed.groupBy(*seq.parts(packed)).agg(F.sort_array(F.collect_list(item)).alias("_items"))
    folded = folded.select(*seq.parts(packed), _fold_items(fn, value_type).alias("_v"))
    if seq.BUCKET in folded.columns:
        parts = F.sort_array(F.collect_list(F.struct(seq.BUCKET, "_v"))).alias("_items")
        folded = folded.groupBy(seq.KEY).agg(parts).select(seq.KEY, _fold_items(merge, value_type).alias("_v"))
    return folded.select(f"{seq.KEY}.*", F.col("_v").alias(out_col))


def _fold_items(fn: Callable[[Column, Column], Column], value_type: str) -> Column:
    """Fold the values ``_v`` of the sorted array ``_items``, seeded by the first."""
    first = F.col("_items")[0]["_v"]
    rest = F.slice("_items", 2, F.size("_items") - 1)
    return F.aggregate(rest, first, lambda acc, x: fn(acc, x["_v"]).cast(value_type))


def count_window_reduce(df: DataFrame, fn: Callable[[Column, Column], Column], *, n: int = 4, keys: Sequence[str] = (),
                        order: Sequence[str] = ("emitted_at", "seq"), value_col: str = "value", seq_col: str = "seq",
                        distinct: bool = True, value_type: str = "long", out_col: str = "result") -> DataFrame:
    """Fold each run of ``n`` consecutive rows with ``fn(accumulator, value)`` in event order.

    One row per full run: ``window_index``, ``first_seq``, ``last_seq`` and the result, seeded by the run's first
    value.  An incomplete last run gives no row.  With ``distinct`` identical rows (redelivered copies) count once.
    """
    rows = numbered_runs(df, n=n, keys=keys, order=order, value_col=value_col, value_type=value_type, seq_col=seq_col,
                         distinct=distinct)
    item = F.struct("_pos", "_seq", F.col("_value").alias("_v"))
    runs = rows.groupBy(*keys, "window_index").agg(F.sort_array(F.collect_list(item)).alias("_items"))
    return runs.where(F.size("_items") == n).select(
        *keys, "window_index", F.col("_items")[0]["_seq"].alias("first_seq"),
        F.col("_items")[n - 1]["_seq"].alias("last_seq"), _fold_items(fn, value_type).alias(out_col))


def _same_key(frame: pd.DataFrame, key: pd.Series) -> pd.Series:
    """Rows of ``frame`` whose key columns equal ``key`` (a null equals a null)."""
    same = pd.Series(True, index=frame.index)
    for name, value in key.items():
        col = frame[name]
        same &= col.isna() if pd.isna(value) else (col == value)
    return same


def _group_starts(frame: pd.DataFrame, group: Sequence[str]) -> np.ndarray:
    """True where a row starts a new group in a frame sorted by ``group``."""
    starts = np.zeros(len(frame), dtype=bool)
    if len(frame):
        starts[0] = True
    for name in group:
        col = frame[name]
        prev = col.shift()
        changed = (col != prev) & ~(col.isna() & prev.isna())
        starts |= changed.to_numpy(dtype=bool)
    return starts


def _whole_groups(batches: Iterator[pd.DataFrame], group: Sequence[str]) -> Iterator[pd.DataFrame]:
    """Re-cut Arrow batches of rows sorted by ``group`` so that no group spans two chunks."""
    held: list[pd.DataFrame] = []
    for pdf in batches:
        if pdf.empty:
            continue
        if held and not _same_key(pdf.iloc[:1], held[-1].iloc[-1][list(group)]).all():
            yield pd.concat(held, ignore_index=True)
            held = []
        last = _same_key(pdf, pdf.iloc[-1][list(group)])
        if not last.all():
            yield pd.concat([*held, pdf[~last]], ignore_index=True)
            held = []
        held.append(pdf[last])
    if held:
        yield pd.concat(held, ignore_index=True)


def _pieces(batches: Iterator[pd.DataFrame], group: Sequence[str], columns: Sequence[str]) -> Iterator[tuple[tuple, pd.DataFrame]]:
    """The rows of batches sorted by ``group``, cut where the group changes, each piece with its group."""
    for pdf in batches:
        starts = np.flatnonzero(_group_starts(pdf, group))
        found = pdf.iloc[starts][list(group)].astype(object)
        keys = found.where(found.notna(), None).itertuples(index=False, name=None)
        data = pdf[list(columns)]
        for a, b, key in zip(starts, np.append(starts[1:], len(pdf)), keys):
            yield key, data.iloc[a:b]


def _joined(pieces: Iterator[pd.DataFrame]) -> pd.DataFrame:
    pieces = list(pieces)
    return pieces[0] if len(pieces) == 1 else pd.concat(pieces, ignore_index=True)


def _grouped_call(df: DataFrame, fn: Callable, schema: T.StructType, *, time_col: str, size: str,
                  keys: Sequence[str], columns: Sequence[str], order: Sequence[str] | None,
                  unique_col: str | None, make_arg: Callable[[tuple, TimeWindow], object],
                  batched: bool = False, pieces: bool = False) -> DataFrame:
    """Call ``fn`` once per (key, window) group with all of the group's rows.

    The rows are hash-partitioned on the group and sorted within partitions by
    group and event order -- one exchange, no per-group scheduling -- and then
    streamed through ``mapInPandas``.  A window's pieces are read on as ``fn`` asks for
    them; rows it leaves unread are skipped.
    """
    group = [*keys, *WINDOW_COLS]
    rows = with_window(df, time_col, size).repartition(*group)
    if unique_col is not None:
        rows = rows.dropDuplicates([*group, unique_col])
    order_cols = list(order or [])
    needed = list(dict.fromkeys([*columns, *order_cols]))
    rows = rows.select(*group, *needed).sortWithinPartitions(*group, *order_cols)
    full = T.StructType([rows.schema[c] for c in group] + list(schema.fields))
    names, out_names, n_keys = full.names, schema.names, len(keys)

    def run_batched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in _whole_groups(batches, group):
            produced = pd.DataFrame(fn(chunk[[*group, *columns]]))
            if len(produced):
                yield produced[names]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out = {name: [] for name in names}
        for key, found in itertools.groupby(_pieces(batches, group, columns), key=operator.itemgetter(0)):
            window = TimeWindow(key[n_keys], key[n_keys + 1])
            own = (piece for _, piece in found)
            produced = fn(make_arg(tuple(key[:n_keys]), window), own if pieces else _joined(own))
            cols = {c: list(produced[c]) for c in out_names}
            n = len(cols[out_names[0]]) if out_names else 0
            for i, name in enumerate(group):
                out[name].extend([key[i]] * n)
            for c in out_names:
                out[c].extend(cols[c])
            if len(out[names[0]]) >= _ROWS_OUT:
                yield pd.DataFrame(out, columns=names)
                out = {name: [] for name in names}
        if out[names[0]]:
            yield pd.DataFrame(out, columns=names)

    return rows.mapInPandas(run_batched if batched else run, full)


def window_apply(df: DataFrame, fn: Callable[[TimeWindow, pd.DataFrame], pd.DataFrame],
                 schema: T.StructType, *, time_col: str, size: str, columns: Sequence[str],
                 keys: Sequence[str] = (), order: Sequence[str] | None = None,
                 unique_col: str | None = "seq", batched: bool = False, pieces: bool = False) -> DataFrame:
    """Call ``fn(window, rows)`` once per window holding rows, with all its rows
    (a pandas DataFrame of ``columns`` in event order).

    With ``pieces`` the rows come as an iterator of DataFrames, in event order, so that a window may be larger
    than a task's memory.

    For keyed windows ``fn(key, window, rows)`` is called instead.  ``fn``
    returns zero or more rows of ``schema``, as a pandas DataFrame or a mapping
    of column name to values; the output leads with the key and window columns.

    With ``batched`` the function is vectorised instead: it is called with a
    pandas DataFrame holding many whole windows (key and window columns first,
    rows in event order) and returns rows with those columns followed by
    ``schema``.  One call then covers thousands of windows.
    """
    if batched:
        return _grouped_call(df, fn, schema, time_col=time_col, size=size, keys=keys, columns=columns,
                             order=order, unique_col=unique_col, make_arg=lambda key, window: None, batched=True)
    if keys:
        return _grouped_call(df, lambda arg, rows: fn(arg[0], arg[1], rows), schema, time_col=time_col,
                             size=size, keys=keys, columns=columns, order=order, unique_col=unique_col,
                             make_arg=lambda key, window: (key, window), pieces=pieces)
    return _grouped_call(df, fn, schema, time_col=time_col, size=size, keys=keys, columns=columns, order=order,
                         unique_col=unique_col, make_arg=lambda key, window: window, pieces=pieces)


def window_process(df: DataFrame, fn: Callable[[WindowContext, pd.DataFrame], pd.DataFrame],
                   schema: T.StructType, *, time_col: str, size: str, columns: Sequence[str],
                   keys: Sequence[str] = (), order: Sequence[str] | None = None,
                   unique_col: str | None = "seq", pieces: bool = False) -> DataFrame:
    """As :func:`window_apply`, but ``fn(context, rows)`` gets a context that names the window and key."""
    return _grouped_call(df, fn, schema, time_col=time_col, size=size, keys=keys, columns=columns, order=order,
                         unique_col=unique_col, make_arg=lambda key, window: WindowContext(window, key), pieces=pieces)


def pattern_process(matches: DataFrame, fn: Callable, *, key: str = "device_id",
                    schema: T.StructType | str | None = None, steps: Sequence[str] = ("start", "end")) -> DataFrame:
    """Hand each match's named events to ``fn``.

    Without ``schema``, ``fn(key, **events)`` receives Columns (one struct per
    step) and returns a list of Columns: it runs in the JVM.  With ``schema``,
    ``fn`` receives a pandas DataFrame of matches per Arrow batch (one column
    per step, holding the events) and returns rows of ``schema``.
    """
    if schema is None:
        produced = fn(F.col(key), **{s: F.col(s) for s in steps})
        return matches.select(*produced)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield fn(pdf)

    return matches.select(key, *steps).mapInPandas(run, schema)
