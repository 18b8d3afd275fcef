"""Count windows: consecutive runs of n rows, globally or per key.

Rows are numbered 1..N per key (or over everything) in event order without a
single-task sort: the numbering is the two-level scan of
:mod:`windrift.operators.sequence`.  Run k holds rows ``(k-1)n+1 .. kn``; an
incomplete last run gives no row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrift.operators import sequence as seq


def count_window_sum(df: DataFrame, *, n: int = 4, keys: Sequence[str] = (),
                     order: Sequence[str] = ("emitted_at", "seq"), value_col: str = "value",
                     seq_col: str = "seq", distinct: bool = True, bucket_seconds: int | None = None,
                     rows_per_task: int = seq.DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """One row per full run: ``window_index``, ``first_seq``, ``last_seq`` and the 64-bit ``total``.

    With ``distinct`` identical rows (redelivered copies) count once.
    """
    rows = numbered_runs(df, n=n, keys=keys, order=order, value_col=value_col, seq_col=seq_col,
                         distinct=distinct, bucket_seconds=bucket_seconds, rows_per_task=rows_per_task)
    rows = seq.spread(rows, df.count(), *keys, "window_index", rows_per_task=rows_per_task)
    out = (rows.groupBy(*keys, "window_index")
               .agg(F.count(F.lit(1)).alias("_n"),
                    F.min_by("_seq", "_pos").alias("first_seq"),
                    F.max_by("_seq", "_pos").alias("last_seq"),
                    F.sum("_value").alias("total")))
    return out.where(F.col("_n") == n).drop("_n")


def numbered_runs(df: DataFrame, *, n: int, keys: Sequence[str], order: Sequence[str], value_col: str,
                  value_type: str = "long", seq_col: str = "seq", distinct: bool = True,
                  bucket_seconds: int | None = None, rows_per_task: int = seq.DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """Each row's ``keys``, ``_time``, ``_seq``, ``_value``, position ``_pos`` and run ``window_index``."""
    if n < 1:
        raise ValueError("a count window holds at least one row")
    rows = seq.pack(df, keys=keys, time_col=order[0], bucket_seconds=bucket_seconds, rows_per_task=rows_per_task,
                    distinct=distinct)
    rows = seq.position(rows, order=order, pos_col="_pos")
    return rows.select(*[seq.field(k).alias(k) for k in keys], seq.field(order[0]).alias("_time"),
                       seq.field(seq_col).alias("_seq"),
                       seq.field(value_col).cast(value_type).alias("_value"), "_pos",
                       (F.floor((F.col("_pos") - 1) / F.lit(n)).cast("long") + 1).alias("window_index"))
