"""Two-step sequence patterns per key: an event meeting ``first`` whose very next
event of the same key meets ``second``, optionally within a time limit.

* Strict contiguity: any event of the key between the two breaks the pair,
  whatever its state; events of other keys do not.
* Matches never share an event (skip past the last event of a match): in a run
  of overlapping candidate pairs the 1st, 3rd, 5th... are kept.
* Matches are numbered per key, or over all keys, by their end event, and every
  ``threshold + 1``-th raises an alert; the count never resets over time.

All ordered scans are the bucketed two-level scans of
:mod:`windrift.operators.sequence`, so one busy device does not serialise the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrift.functions.flags import is_connected, is_disconnected
from windrift.functions.text import pattern_message
from windrift.operators import sequence as seq

# The fields of an event a match hands on.
EVENT_FIELDS = ("seq", "type", "timestamp", "ts")


def _seconds_to_micros(limit: float | int) -> int:
    return int(round(float(limit) * 1_000_000))


def find_matches(events: DataFrame, *, key: str = "device_id", first: Column | None = None,
                 second: Column | None = None, within_seconds: float | None = None,
                 order: Sequence[str] = ("ts", "seq"), fields: Sequence[str] = EVENT_FIELDS,
                 skip_past_last: bool = True, distinct: bool = True, bucket_seconds: int | None = None,
                 rows_per_task: int = seq.DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """Matches as rows of ``key``, ``start`` and ``end`` (structs of ``fields``).

    ``skip_past_last`` keeps matches from sharing an event.  It costs another scan and is not needed when no
    event can meet both ``first`` and ``second``.
    ``within_seconds`` keeps pairs whose end is strictly less than that many
    seconds after the start; exactly the limit has timed out.  With
    ``distinct`` identical rows (redelivered copies) count once.  The internal
    columns ``_key`` and, with busy keys, ``_bucket`` are kept for :func:`number_matches`.
    """
    first = is_connected("type") if first is None else first
    second = is_disconnected("type") if second is None else second
    rows = events.select(key, *fields, F.coalesce(first, F.lit(False)).alias("_a"),
                         F.coalesce(second, F.lit(False)).alias("_b"))
    rows = seq.pack(rows, keys=[key], time_col=order[0], bucket_seconds=bucket_seconds,
                    rows_per_task=rows_per_task, distinct=distinct)
    rows = seq.position_and_previous(rows, order=order)
    candidate = F.col("prev").isNotNull() & F.col("prev._a") & seq.field("_b")
    if within_seconds is not None:
        gap = F.unix_micros(seq.field(order[0])) - F.unix_micros(F.col(f"prev.{order[0]}"))
        candidate = candidate & (gap < F.lit(_seconds_to_micros(within_seconds)))
    rows = rows.withColumn("_cand", F.coalesce(candidate, F.lit(False)))
    if skip_past_last:
        # The run of overlapping candidates starts right after the last position
        # that is not a candidate; keep every other candidate of the run.
        rows = seq.running_max(rows, F.when(~F.col("_cand"), F.col("pos")), order=order, out_col="_free")
        rows = rows.withColumn("_match", F.col("_cand") & (F.pmod(F.col("pos") - F.col("_free") - 1, F.lit(2)) == 0))
    else:
        rows = rows.withColumn("_match", F.col("_cand"))
    start = F.struct(*[F.col(f"prev.{f}").alias(f) for f in fields]).alias("start")
    end = F.struct(*[seq.field(f).alias(f) for f in fields]).alias("end")
    return rows.where(F.col("_match")).select(seq.field(key).alias(key), *seq.parts(rows), start, end)


def number_matches(matches: DataFrame, *, scope: str = "key", out_col: str = "match_no",
                   rows_per_task: int = seq.DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """Number matches 1, 2, 3... by (end time, end seq), per key or over all keys (``scope="global"``).

    The global numbering first counts the matches to cut them into buckets, so
    pass stored matches to avoid computing them twice.
    """
    if scope == "global":
        timed = matches.withColumn("_end_time", F.col("end.ts"))
        packed = seq.rebucket(timed, time_col="_end_time", rows_per_task=rows_per_task)
    elif scope == "key":
        body = [c for c in matches.columns if c not in (seq.KEY, seq.BUCKET)]
        packed = matches.select(F.struct(*body).alias(seq.ROW), *seq.parts(matches))
    else:
        raise ValueError("scope is 'key' or 'global'")
    numbered = seq.position(packed, order=("end.ts", "end.seq"), pos_col=out_col)
    return numbered.select(f"{seq.ROW}.*", out_col).drop("_end_time")


def every_nth(numbered: DataFrame, *, threshold: int = 2, match_col: str = "match_no") -> DataFrame:
    """Matches whose number is a multiple of ``threshold + 1``: the count passes the
    threshold, alerts and starts again."""
    return numbered.where(F.pmod(F.col(match_col), F.lit(threshold + 1)) == 0)


def flat_matches(matches: DataFrame, *, key: str = "device_id", extra: Sequence[str] = ()) -> DataFrame:
    """Matches as seq and event time of their start and end events."""
    return matches.select(key, *extra,
                          F.col("start.seq").alias("start_seq"), F.col("start.ts").alias("start_time"),
                          F.col("end.seq").alias("end_seq"), F.col("end.ts").alias("end_time"))


def with_alert_message(df: DataFrame, *, key: str = "device_id") -> DataFrame:
    """Add the alert text printed for a match."""
    return df.withColumn("message", pattern_message(key))
