"""Tumbling time windows: sums, first-record carry and predicate counts.

Windows are epoch-aligned and cover ``[window_start, window_end)``.  Every
aggregate here is a partial aggregate before the shuffle and a final one after
it, so a window over all keys still runs on every executor.  Copies of a row
(rows sharing ``unique_col``) are collapsed by a grouping on
``(group, unique_col)``: copies share their window, so this needs no exchange
beyond the one on the group keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_COLS = ("window_start", "window_end")


def with_window(df: DataFrame, time_col: str, size: str) -> DataFrame:
    """Add ``window_start`` and ``window_end`` of the tumbling window holding ``time_col``."""
    w = F.window(time_col, size)
    return df.withColumn("window_start", w.start).withColumn("window_end", w.end)


def _distinct(df: DataFrame, group: Sequence[str], unique_col: str | None) -> DataFrame:
    return df if unique_col is None else df.dropDuplicates([*group, unique_col])


def window_sum(df: DataFrame, *, time_col: str, size: str, value_col: str = "value",
               keys: Sequence[str] = (), unique_col: str | None = "seq", out_col: str = "total") -> DataFrame:
    """Exact 64-bit sum of ``value_col`` per key and window; empty windows give no row."""
    group = [*keys, *WINDOW_COLS]
    rows = _distinct(with_window(df, time_col, size), group, unique_col)
    return rows.groupBy(*group).agg(F.sum(F.col(value_col).cast("long")).alias(out_col))


def window_sum_carry_first(df: DataFrame, *, time_col: str, size: str, value_col: str = "value",
                           carry: Sequence[str] = ("id",), order: Sequence[str] = ("emitted_at", "seq"),
                           unique_col: str | None = "seq", out_col: str = "total") -> DataFrame:
    """Sum over all keys per window; the ``carry`` columns come from the window's first row.

    The first row is found with ``min_by`` over the ordering columns, an
    ordinary mergeable aggregate, so no sort of the window is needed.
    """
    group = list(WINDOW_COLS)
    rows = _distinct(with_window(df, time_col, size), group, unique_col)
    first = F.min_by(F.struct(*carry), F.struct(*order)).alias("_first")
    out = rows.groupBy(*group).agg(F.sum(F.col(value_col).cast("long")).alias(out_col), first)
    return out.select(*group, *[F.col(f"_first.{c}").alias(c) for c in carry], out_col)


def window_count_if(df: DataFrame, predicate: Column, *, time_col: str, size: str, keys: Sequence[str],
                    unique_col: str | None = None, out_col: str = "count", keep_zero: bool = True) -> DataFrame:
    """Rows meeting ``predicate`` per key and window.

    With ``keep_zero`` every key-window holding any row appears, with 0 when no
    row meets the predicate.  Without it, rows are filtered before the shuffle
    (Catalyst does not rewrite ``count_if(p) > 0`` into a filter by itself), so
    only matching rows travel.
    """
    group = [*keys, *WINDOW_COLS]
    if keep_zero:
        rows = _distinct(with_window(df, time_col, size), group, unique_col)
        return rows.groupBy(*group).agg(F.count_if(F.coalesce(predicate, F.lit(False))).alias(out_col))
    rows = _distinct(with_window(df.where(predicate), time_col, size), group, unique_col)
    return rows.groupBy(*group).agg(F.count(F.lit(1)).alias(out_col))


def window_count(df: DataFrame, *, time_col: str, size: str, keys: Sequence[str],
                 unique_col: str | None = "seq", out_col: str = "events") -> DataFrame:
    """Number of rows per key and window."""
    group = [*keys, *WINDOW_COLS]
    rows = _distinct(with_window(df, time_col, size), group, unique_col)
    return rows.groupBy(*group).agg(F.count(F.lit(1)).alias(out_col))


def key_by_position(df: DataFrame, position: int) -> str:
    """The name of the column at a 0-based position of the record."""
    return df.columns[position]
