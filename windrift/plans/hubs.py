"""Jobs over the state events of hubs (``hub_events``), where one hub may hold a third of all events.

Rows sharing ``seq`` are one event.  Per hub the order is ``(occurred_at, seq)``; a missing ``hub_id`` is a
hub of its own.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from windrift import schemas
from windrift.functions.flags import is_connected, is_disconnected
from windrift.functions.time import time_bucket
from windrift.operators import sequence
from windrift.operators.count_windows import count_window_sum
from windrift.session import run_folder
from windrift.sources.sinks import materialize
from windrift.sources.tables import read_table

ORDER = ("occurred_at", "seq")


def _hub_events(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, os.path.join(table_dir, "hub_events.parquet"), schemas.HUB_EVENTS)


def hub_reading_runs(spark: SparkSession, table_dir: str, n: int = 4) -> DataFrame:
    """Per hub, the sum of the readings of each run of ``n`` consecutive events with readings."""
    events = _hub_events(spark, table_dir).where(F.col("readings").isNotNull())
    return count_window_sum(events, n=n, keys=["hub_id"], order=ORDER, value_col="readings")


HUB_READING_RUNS_SQL = """
WITH e AS (SELECT DISTINCT seq, occurred_at, hub_id, readings FROM hub_events WHERE readings IS NOT NULL),
r AS (SELECT *, (row_number() OVER (PARTITION BY hub_id ORDER BY occurred_at, seq) - 1) // 4 + 1 AS window_index FROM e)
SELECT hub_id, window_index, arg_min(seq, (occurred_at, seq)) AS first_seq,
       arg_max(seq, (occurred_at, seq)) AS last_seq, CAST(sum(readings) AS BIGINT) AS total
FROM r GROUP BY hub_id, window_index HAVING count(*) = 4
"""


def hub_outages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every period in which a hub was offline: from its first disconnect to its next connect, if there is one."""
    events = (_hub_events(spark, table_dir).select("seq", "occurred_at", "hub_id", is_connected("type").alias("up"),
                                                   is_disconnected("type").alias("down")).where("up OR down"))
    rows = sequence.pack(events, keys=["hub_id"], time_col="occurred_at")
    rows = sequence.position_and_previous(rows, order=ORDER)
    after_connect = F.col("prev").isNull() | F.col("prev.up")
    rows = sequence.running_max(rows, F.when(sequence.field("down") & after_connect, F.col("pos")), order=ORDER,
                                out_col="outage")
    # The disconnects of an outage, and the connect that follows the last of them.
    members = rows.where(sequence.field("down") | ~after_connect).select(f"{sequence.ROW}.*", "outage")
    members = sequence.spread(members, events.count(), "hub_id", "outage")
    event, end = F.struct("occurred_at", "seq"), F.col("online")
    found = members.groupBy("hub_id", "outage").agg(
        F.min(F.when(F.col("down"), event)).alias("offline"), F.max(F.when(F.col("up"), event)).alias("online"),
        F.count_if("down").alias("disconnects"))
    seconds = (F.unix_micros(end["occurred_at"]) - F.unix_micros("offline.occurred_at")) / 1_000_000
    return found.select("hub_id", F.col("offline.seq").alias("start_seq"),
                        F.col("offline.occurred_at").alias("offline_at"), end["seq"].alias("end_seq"), end["occurred_at"].alias("online_at"), "disconnects",
                        seconds.alias("offline_seconds"))


HUB_OUTAGES_SQL = """
WITH e AS (SELECT DISTINCT seq, occurred_at, hub_id, type FROM hub_events WHERE type IN ('CONNECTED', 'DISCONNECTED')),
p AS (SELECT *, lag(type) OVER w AS before FROM e WINDOW w AS (PARTITION BY hub_id ORDER BY occurred_at, seq)),
o AS (SELECT *, sum(CASE WHEN type = 'DISCONNECTED' AND coalesce(before, 'CONNECTED') = 'CONNECTED' THEN 1 ELSE 0 END)
             OVER (PARTITION BY hub_id ORDER BY occurred_at, seq) AS outage FROM p),
g AS (SELECT hub_id, min((occurred_at, seq)) FILTER (WHERE type = 'DISCONNECTED') AS a,
             min((occurred_at, seq)) FILTER (WHERE type = 'CONNECTED') AS b,
             count(*) FILTER (WHERE type = 'DISCONNECTED') AS disconnects
      FROM o WHERE outage > 0 GROUP BY hub_id, outage)
SELECT hub_id, a[2] AS start_seq, a[1] AS offline_at, b[2] AS end_seq, b[1] AS online_at, disconnects,
       (epoch_us(b[1]) - epoch_us(a[1])) / 1000000 AS offline_seconds FROM g
"""


def hubs_offline_together(spark: SparkSession, table_dir: str, bucket_seconds: int = 600) -> DataFrame:
    """How many hubs were offline at once: one row for each period in which that number stayed the same, from 1 up.

    The number changes by the outages that begin and end at an instant.  These changes are summed within buckets of
    ``bucket_seconds``, side by side; only one small row per bucket is ever ordered as a whole.
    """
    outages = hub_outages(spark, table_dir).select("offline_at", "online_at")
    edges = outages.select(F.explode(F.array(F.struct(F.col("offline_at").alias("at"), F.lit(1).alias("change")),
                                             F.struct(F.col("online_at").alias("at"), F.lit(-1).alias("change")))).alias("e"))
    changes = (edges.select("e.*").where("at IS NOT NULL").groupBy("at").agg(F.sum("change").alias("change"))
               .where("change != 0").withColumn("bucket", time_bucket("at", bucket_seconds)))
    changes = materialize(changes, os.path.join(run_folder(spark, "hubs_offline_together"), "changes"))
    in_order = Window.orderBy("bucket")
    buckets = changes.groupBy("bucket").agg(F.sum("change").alias("change"), F.min("at").alias("first"))
    buckets = buckets.select("bucket", (F.sum("change").over(in_order) - F.col("change")).alias("before"),
                             F.lead("first").over(in_order).alias("next"))
    in_bucket = Window.partitionBy("bucket").orderBy("at")
    periods = changes.join(buckets, "bucket").select(
        F.col("at").alias("period_start"), F.coalesce(F.lead("at").over(in_bucket), "next").alias("period_end"),
        (F.col("before") + F.sum("change").over(in_bucket)).alias("hubs_offline"))
    return periods.where("hubs_offline > 0")


HUBS_OFFLINE_TOGETHER_SQL = HUB_OUTAGES_SQL.replace("SELECT hub_id, a[2]", ", u AS (SELECT hub_id, a[2]") + """),
c AS (SELECT t, sum(change) AS change FROM (SELECT offline_at AS t, 1 AS change FROM u
      UNION ALL SELECT online_at, -1 FROM u WHERE online_at IS NOT NULL) GROUP BY t HAVING sum(change) != 0),
n AS (SELECT t AS period_start, lead(t) OVER (ORDER BY t) AS period_end,
             CAST(sum(change) OVER (ORDER BY t) AS BIGINT) AS hubs_offline FROM c)
SELECT * FROM n WHERE hubs_offline > 0
"""


HUB_STATUS_KEY = ["hub_id"]


def hub_status(events: DataFrame) -> DataFrame:
    """Each hub's newest state and when it last connected and disconnected, for a table or a live stream.

    Only largest values are kept, one small row per hub, so late, repeated or regrouped events change nothing.
    """
    newest = F.max(F.struct("occurred_at", "seq", "type"))
    return (events.where(is_connected("type") | is_disconnected("type")).groupBy("hub_id")
            .agg(newest.alias("newest"), F.max(F.when(is_connected("type"), F.col("occurred_at"))).alias("last_connected_at"),
                 F.max(F.when(is_disconnected("type"), F.col("occurred_at"))).alias("last_disconnected_at"))
            .select("hub_id", F.col("newest.type").alias("state"), F.col("newest.seq").alias("last_seq"),
                    F.col("newest.occurred_at").alias("last_event_at"), "last_connected_at", "last_disconnected_at"))


HUB_STATUS_SQL = """
SELECT hub_id, arg_max(type, (occurred_at, seq)) AS state, arg_max(seq, (occurred_at, seq)) AS last_seq,
       max(occurred_at) AS last_event_at, max(occurred_at) FILTER (WHERE type = 'CONNECTED') AS last_connected_at,
       max(occurred_at) FILTER (WHERE type = 'DISCONNECTED') AS last_disconnected_at
FROM hub_events WHERE type IN ('CONNECTED', 'DISCONNECTED') GROUP BY hub_id
"""
