"""Ordered scans per key that stay parallel when one key holds a large share of rows.

A plain ``Window.partitionBy(key).orderBy(time)`` sends every row of a key to
one task.  That is right as long as no key has more rows than a task should sort,
and :func:`pack` counts them first.  If one has (a gateway, a hot generator), its
rows are cut into buckets of consecutive rows, several of which make up the rows of a task:

1. a small table tells for every busy key the seconds at which its buckets begin.
   It is broadcast, and each row finds its bucket there by binary search, so
   the rows are shuffled once, on ``(key, bucket)``, and scanned locally with
   window functions (local row number, local predecessor, local running max);
2. a per-bucket summary -- one row per ``(key, bucket)`` -- carries what a scan
   needs across bucket edges (row count, last row, maximum).  It is a running
   window over the buckets of one key;
3. the summary is joined back on ``(key, bucket)``.  The large side keeps its
   partitioning, so only the summary moves.

The rows travel packed in one struct column ``_row`` and every summary reads
that column whole.  Column pruning therefore leaves the scan and the summary
with the same exchange, which Spark reuses: the raw rows are shuffled once no
matter how many scans are stacked on them (in two steps if the table is large, see :func:`spread`).  Key columns are wrapped in one
struct column ``_key`` so that a null key is an ordinary, non-null join value
and forms its own group.  Without keys there is no ``_key`` and the rows split
by bucket alone; without busy keys there is no ``_bucket``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windrift.functions.time import time_bucket

KEY = "_key"
BUCKET = "_bucket"
ROW = "_row"

# Rows one task should hold, some 100 MB with all that the scans add; busier keys are cut into time buckets.
DEFAULT_ROWS_PER_TASK = 100_000
# Buckets are dealt to tasks by hash.  Whole ones would meet by threes and fours in a large table, which no task should
# have to hold; so many to a task even out.
BUCKETS_PER_TASK = 8
# The broadcast table of cuts holds at most so many, eight bytes each; beyond, the buckets get larger.
MAX_CUTS = 1_000_000
# With more partitions than this (Spark's default), a task that writes a shuffle first sorts all its rows in memory.
UNSORTED_SHUFFLE = ("spark.shuffle.sort.bypassMergeThreshold", "200")
_ONE_BUCKET = 10 ** 10


def field(name: str) -> Column:
    """A column of the packed row."""
    return F.col(f"{ROW}.{name}")


def _keys(df: DataFrame) -> list[str]:
    return [KEY] if KEY in df.columns else []


def parts(df: DataFrame) -> list[str]:
    """The columns that packed rows are partitioned by."""
    return [c for c in (KEY, BUCKET) if c in df.columns]


def spread(df: DataFrame, n_rows: int, *columns: str, rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """Hash-partition the ``n_rows`` rows of ``df`` on ``columns``, about ``rows_per_task`` of them to a partition.

    The number of partitions grows with the table, so the memory of a task does not.  Tables that need no more
    than one partition for each core are left to the session's settings.  Larger tables than tasks can deal out
    without sorting are dealt in two steps: a task that writes the many partitions holds all rows it has read, so
    it reads a small share of the table instead of a whole piece of the input.
    """
    context = df.sparkSession.sparkContext
    n_parts = -(-n_rows // rows_per_task)
    if n_parts <= context.defaultParallelism:
        return df.repartition(*columns)
    unsorted = int(context.getConf().get(*UNSORTED_SHUFFLE))
    if n_parts > unsorted > 0:
        # Spark would leave out the first of two shuffles that follow each other directly.
        df = df.repartition(unsorted, *columns).select(F.explode(F.array(F.struct("*"))).alias("_dealt")).select("_dealt.*")
    return df.repartition(n_parts, *columns)


def busy_key_cuts(df: DataFrame, key: Column, time_col: str, rows_per_bucket: int, busy: DataFrame | None,
                  n_rows: int, rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """Where to cut the sequences of the keys in ``busy``, a small table, or of all keys, so that a bucket has about
    ``rows_per_bucket`` rows; these keys have ``n_rows`` rows in all.

    Returns ``_cut_key`` and ``_cuts``: the seconds, ascending, at which the key's buckets begin.  A new bucket
    starts once ``rows_per_bucket`` rows have passed, wherever in time they lie, so neither a burst nor a
    stray time stamp makes a bucket large; only rows within one second stay together.
    """
    second = F.floor(F.unix_micros(time_col) / 1_000_000)
    # Never null: a filter for that on one branch would keep the branches from sharing their exchange.
    keyed = df.where(F.col(time_col).isNotNull()).select(
        key.alias(KEY), F.coalesce(F.floor(second / 3600), F.lit(0)).alias("_hour"), F.coalesce(second, F.lit(0)).alias("_second"))
    # Any other join would bring all rows of a busy key to one task.
    keyed = keyed if busy is None else keyed.join(F.broadcast(busy), KEY, "left_semi")
    keyed = spread(keyed, n_rows, KEY, "_hour", rows_per_task=rows_per_task)
    seconds = keyed.groupBy(KEY, "_hour", "_second").agg(F.count(F.lit(1)).alias("_n"))
    # No task orders all seconds of a key: its hours are ordered as a whole, seconds only within their hour.
    before = Window.partitionBy(KEY).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = seconds.groupBy(KEY, "_hour").agg(F.sum("_n").alias("_n")).select(
        KEY, "_hour", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_earlier"))
    in_hour = Window.partitionBy(KEY, "_hour").orderBy("_second").rowsBetween(Window.unboundedPreceding, -1)
    seconds = seconds.withColumn("_before", F.coalesce(F.sum("_n").over(in_hour), F.lit(0))).join(hours, [KEY, "_hour"])
    bucket = F.floor((F.col("_earlier") + F.col("_before")) / F.lit(rows_per_bucket))
    return (seconds.withColumn(BUCKET, bucket)
                   .groupBy(KEY, BUCKET).agg(F.min("_second").alias("_second"))
                   .groupBy(F.col(KEY).alias("_cut_key")).agg(F.sort_array(F.collect_list("_second")).alias("_cuts")))


def _with_buckets(rows: DataFrame, cuts: DataFrame, time: Column, most_cuts: int) -> DataFrame:
    """Add to packed rows with a key the bucket that ``cuts`` gives their time: 0 for keys that are not busy."""
    second = F.floor(F.unix_micros(time) / 1_000_000)
    steps = F.array(*[F.lit(1 << b) for b in range(most_cuts.bit_length())[::-1]])

    def ahead(begun: Column, step: Column) -> Column:
        return F.when(F.get("_cuts", begun + step - 1) <= F.col("_second"), begun + step).otherwise(begun)

    bucket = F.coalesce(F.when(F.col("_cuts").isNotNull(), F.aggregate(steps, F.lit(0), ahead)), F.lit(0))
    return (rows.withColumn("_second", second).join(F.broadcast(cuts), F.col(KEY) == F.col("_cut_key"), "left")
                .select(*rows.columns, bucket.cast("long").alias(BUCKET)))


def pack(df: DataFrame, *, keys: Sequence[str], time_col: str, bucket_seconds: int | None = None,
         rows_per_task: int = DEFAULT_ROWS_PER_TASK, distinct: bool = True) -> DataFrame:
    """Pack each row into ``_row``, add ``_key`` and, if a key is busy, ``_bucket``, and hash-partition on them.

    Counts the rows of every key at once.  If any has more than ``rows_per_task``, all keys that fill more than one
    bucket are cut, so that tasks get about equally many rows.  A fixed ``bucket_seconds`` cuts every key alike,
    without counting.  Rows without an event time are left out.  With ``distinct``, identical rows (redelivered
    copies) collapse; copies share key and bucket, so this is a local aggregation after the single exchange.
    """
    key = F.struct(*[F.col(k) for k in keys]) if keys else F.struct(F.lit(0))
    timed = df.where(F.col(time_col).isNotNull())
    out = timed.select(F.struct(*[F.col(c) for c in df.columns]).alias(ROW), key.alias(KEY))
    busy, n_busy, n_rows, busy_rows = None, 0, 0, 0
    rows_per_bucket = -(-rows_per_task // BUCKETS_PER_TASK)
    if bucket_seconds is None and keys:
        counts = df.groupBy(key.alias(KEY)).agg(F.count(F.lit(1)).alias("_n"))
        is_busy = F.col("_n") > F.lit(rows_per_bucket)
        busy = counts.where(is_busy)
        most, n_busy, busy_rows, n_rows = (n or 0 for n in counts.agg(
            F.max("_n"), F.count_if(is_busy), F.sum(F.when(is_busy, F.col("_n"))), F.sum("_n")).first())
        n_busy = n_busy if most > rows_per_task else 0
    elif bucket_seconds is None:
        n_rows = busy_rows = df.count()
        n_busy = int(n_rows > rows_per_task)
        # So few rows need but one bucket.
        bucket_seconds = None if n_busy else _ONE_BUCKET
    if n_busy:
        rows_per_bucket = max(rows_per_bucket, busy_rows // MAX_CUTS)
        if busy is not None:
            busy = df.sparkSession.createDataFrame(busy.select(KEY).toArrow(), busy.select(KEY).schema)
        cuts = busy_key_cuts(df, key, time_col, rows_per_bucket, busy, busy_rows, rows_per_task)
        # Found once, not again for every scan; the few seconds of the cuts are broadcast anyway.
        cuts = df.sparkSession.createDataFrame(cuts.toArrow(), cuts.schema)
        out = _with_buckets(out, cuts, field(time_col), most_cuts=busy_rows // rows_per_bucket + n_busy)
    elif bucket_seconds is not None:
        # Never null: a filter for that on one branch would keep the branches from sharing their exchange.
        out = out.withColumn(BUCKET, F.coalesce(time_bucket(field(time_col), bucket_seconds), F.lit(0)))
    if not keys:
        out = out.drop(KEY)
    part = parts(out)
    out = spread(out, n_rows, *part, rows_per_task=rows_per_task)
    if distinct:
        out = out.dropDuplicates([*part, ROW])
    return out


def rebucket(df: DataFrame, *, time_col: str, rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """Re-pack rows (all current columns) without a key, in time buckets over all keys,
    so a later scan runs over everything in one order."""
    return pack(df.drop(KEY, BUCKET), keys=[], time_col=time_col, rows_per_task=rows_per_task, distinct=False)


def _order(order: Sequence[str]) -> list[Column]:
    return [field(c) for c in order]


def _local(df: DataFrame, order: Sequence[str]) -> Window:
    return Window.partitionBy(*parts(df)).orderBy(*_order(order))


def _across(df: DataFrame) -> Window:
    return Window.partitionBy(*_keys(df)).orderBy(BUCKET)


def _across_before(df: DataFrame) -> Window:
    return _across(df).rowsBetween(Window.unboundedPreceding, -1)


def _pinned(agg: Column) -> Column:
    # Reading the packed row whole keeps the summary on the same exchange as the
    # scan; every group holds at least one row, so the result is ``agg``.
    return F.when(F.count(ROW) > 0, agg)


def position_and_previous(df: DataFrame, *, order: Sequence[str], pos_col: str = "pos",
                          prev_col: str = "prev") -> DataFrame:
    """Add the 1-based position of each row within its key and ``prev``, the packed
    row before it (null for a key's first row).  ``df`` comes from :func:`pack`."""
    part, local = parts(df), _local(df, order)
    if BUCKET not in part:
        return df.withColumn(pos_col, F.row_number().over(local)).withColumn(prev_col, F.lag(ROW).over(local))
    rows = (df.withColumn("_rn", F.row_number().over(local))
              .withColumn("_lprev", F.lag(ROW).over(local)))
    summary = df.groupBy(*part).agg(F.count(ROW).alias("_n"),
                                    F.max_by(ROW, F.struct(*_order(order))).alias("_last"))
    summary = summary.select(
        *part,
        F.coalesce(F.sum("_n").over(_across_before(df)), F.lit(0)).alias("_offset"),
        F.lag("_last").over(_across(df)).alias("_bprev"))
    return (rows.join(summary, part)
                .withColumn(pos_col, F.col("_offset") + F.col("_rn"))
                .withColumn(prev_col, F.coalesce("_lprev", "_bprev"))
                .drop("_rn", "_lprev", "_offset", "_bprev"))


def position(df: DataFrame, *, order: Sequence[str], pos_col: str = "pos") -> DataFrame:
    """Add the 1-based position of each row within its key, in ``order``."""
    part = parts(df)
    if BUCKET not in part:
        return df.withColumn(pos_col, F.row_number().over(_local(df, order)))
    rows = df.withColumn("_rn", F.row_number().over(_local(df, order)))
    summary = (df.groupBy(*part).agg(F.count(ROW).alias("_n"))
                 .select(*part, F.coalesce(F.sum("_n").over(_across_before(df)), F.lit(0)).alias("_offset")))
    return (rows.join(summary, part)
                .withColumn(pos_col, F.col("_offset") + F.col("_rn"))
                .drop("_rn", "_offset"))


def running_max(df: DataFrame, value: Column, *, order: Sequence[str], out_col: str) -> DataFrame:
    """Add the maximum of ``value`` over the key's rows up to and including each row."""
    part = parts(df)
    upto = _local(df, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    if BUCKET not in part:
        return df.withColumn(out_col, F.max(value).over(upto))
    rows = df.withColumn("_v", value).withColumn("_lmax", F.max("_v").over(upto))
    summary = (df.withColumn("_v", value).groupBy(*part).agg(_pinned(F.max("_v")).alias("_bmax"))
                 .select(*part, F.max("_bmax").over(_across_before(df)).alias("_carry")))
    return (rows.join(summary, part)
                .withColumn(out_col, F.greatest("_lmax", "_carry"))
                .drop("_v", "_lmax", "_carry"))
