"""Jobs over queued access-log messages (``log_messages``): ingest, quarantine and 4xx counts.

A message may be delivered more than once; its earliest delivery counts.  A
body becomes a record when it is a JSON object whose ``response`` and ``bytes``
are absent, null, JSON integers or strings of ASCII digits within int range,
and whose ``timestamp`` is access-log time text; otherwise the message is
quarantined with the first failing reason.  Records are timed by ``ts``, the
log time as a UTC instant.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from windrift.functions.flags import is_client_error
from windrift.functions.text import tuple_text
from windrift.functions.time import time_bucket
from windrift.operators import sequence
from windrift.operators.user_functions import TimeWindow, window_apply
from windrift.operators.windows import window_count_if as count_if_windows
from windrift.plans.common import log_messages
from windrift.schemas import LOG_RECORD_FIELDS
from windrift.session import run_folder
from windrift.sources.landing import publish_log_records
from windrift.sources.logs import LogIngest, ingest_log_lines, ingest_log_messages
from windrift.sources.sinks import materialize, write_lines

CLIENT = "clientip"

# DuckDB statement of the ingest rules, shared by the log SQL below.
_INGEST_SQL = r"""
WITH d AS (
  SELECT message_id, enqueued_at, body FROM (
    SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY enqueued_at, body NULLS LAST) AS rn FROM log_messages)
  WHERE rn = 1),
j AS (SELECT *, CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
                     THEN CAST(body AS JSON) END AS doc FROM d),
c AS (SELECT *, json_type(doc, '$.response') AS rt, json_extract_string(doc, '$.response') AS rs,
                json_type(doc, '$.bytes') AS bt, json_extract_string(doc, '$.bytes') AS bs,
                json_type(doc, '$.timestamp') AS tt, json_extract_string(doc, '$.timestamp') AS tx FROM j),
k AS (SELECT *,
        CASE WHEN rt IN ('BIGINT', 'UBIGINT') OR (rt = 'VARCHAR' AND regexp_full_match(rs, '[0-9]+'))
             THEN try_cast(rs AS INTEGER) END AS response_v,
        CASE WHEN bt IN ('BIGINT', 'UBIGINT') OR (bt = 'VARCHAR' AND regexp_full_match(bs, '[0-9]+'))
             THEN try_cast(bs AS INTEGER) END AS bytes_v,
        CASE WHEN tt = 'VARCHAR' AND regexp_full_match(tx, '[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}')
             THEN try_strptime(tx, '%d/%b/%Y:%H:%M:%S %z') END AS tsz
      FROM c),
x AS (SELECT *, CASE WHEN doc IS NULL THEN 'malformed_json'
                     WHEN NOT (rt IS NULL OR rt = 'NULL' OR response_v IS NOT NULL) THEN 'bad_response'
                     WHEN NOT (bt IS NULL OR bt = 'NULL' OR bytes_v IS NOT NULL) THEN 'bad_bytes'
                     WHEN tsz IS NULL THEN 'bad_timestamp' END AS reason
      FROM k),
rec AS (
  SELECT message_id, make_timestamp(epoch_us(tsz)) AS ts,
         json_extract_string(doc, '$.ident') AS ident, json_extract_string(doc, '$.auth') AS auth,
         json_extract_string(doc, '$.message') AS message, response_v AS response, tx AS "timestamp",
         json_extract_string(doc, '$.referrer') AS referrer, json_extract_string(doc, '$.agent') AS agent,
         json_extract_string(doc, '$.verb') AS verb, json_extract_string(doc, '$.request') AS request,
         bytes_v AS bytes, json_extract_string(doc, '$.clientip') AS clientip
  FROM x WHERE reason IS NULL)
"""


def _ingest(spark: SparkSession, table_dir: str) -> LogIngest:
    return ingest_log_messages(log_messages(spark, table_dir))


def _ingest_with_quarantine(spark: SparkSession, table_dir: str, job: str, fields: Sequence[str]) -> tuple[LogIngest, str]:
    """Parse once into a stored table of ``fields``, write the quarantine beside it and return both outputs.

    What only the quarantine needs, such as the body, is stored for rejected messages alone.
    """
    run = run_folder(spark, job)
    refused = F.col("reason").isNotNull()
    for_rejects = [F.when(refused, F.col(c)).alias(c) for c in ("message_id", "enqueued_at", "body") if c not in fields]
    parsed = _ingest(spark, table_dir).parsed.select("reason", "ts", *for_rejects, *fields)
    stored = LogIngest(materialize(parsed, os.path.join(run, "parsed")))
    stored.rejected.write.mode("errorifexists").parquet(os.path.join(run, "quarantine"))
    return stored, run


def log_json_ingest(spark: SparkSession, table_dir: str) -> DataFrame:
    """Typed log records, one per accepted message; rejects are quarantined with a reason."""
    ingest, _ = _ingest_with_quarantine(spark, table_dir, "log_json_ingest", ["message_id", *LOG_RECORD_FIELDS])
    return ingest.accepted


LOG_JSON_INGEST_SQL = _INGEST_SQL + "SELECT * FROM rec"


def log_ingest_rejects(spark: SparkSession, table_dir: str) -> DataFrame:
    """Quarantine of messages that cannot become records: the counted delivery and the reason."""
    return _ingest(spark, table_dir).rejected


LOG_INGEST_REJECTS_SQL = _INGEST_SQL + """
SELECT message_id, enqueued_at, reason, body FROM x WHERE reason IS NOT NULL
"""


def http_client_error_flag(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each record flagged when its status is a client error (400 to 499)."""
    return _ingest(spark, table_dir).accepted.select("message_id", "response",
                                                    is_client_error("response").alias("is_client_error"))


HTTP_CLIENT_ERROR_FLAG_SQL = _INGEST_SQL + """
SELECT message_id, response, coalesce(response BETWEEN 400 AND 499, false) AS is_client_error FROM rec
"""


def _error_counts(records: DataFrame, size: str, keep_zero: bool) -> DataFrame:
    return count_if_windows(records, is_client_error("response"), time_col="ts", size=size, keys=[CLIENT],
                            out_col="error_count", keep_zero=keep_zero)


def window_count_if(spark: SparkSession, table_dir: str, size: str = "10 seconds") -> DataFrame:
    """4xx records per client and window, zero kept for windows with other records."""
    return _error_counts(_ingest(spark, table_dir).accepted, size, keep_zero=True)


_COUNTS_SQL = _INGEST_SQL + """
, g AS (SELECT clientip, epoch_us(ts) // 10000000 * 10000000 AS ws,
               count(*) FILTER (WHERE response BETWEEN 400 AND 499) AS error_count
        FROM rec GROUP BY clientip, epoch_us(ts) // 10000000 * 10000000)
"""

WINDOW_COUNT_IF_SQL = _COUNTS_SQL + """
SELECT clientip, make_timestamp(ws) AS window_start, make_timestamp(ws + 10000000) AS window_end,
       CAST(error_count AS BIGINT) AS error_count FROM g
"""


def filter_window_results(spark: SparkSession, table_dir: str, size: str = "10 seconds") -> DataFrame:
    """Per-client 4xx counts with the zero windows dropped (a filter after the aggregate)."""
    counts = _error_counts(_ingest(spark, table_dir).accepted, size, keep_zero=True)
    return counts.where(F.col("error_count") > 0)


CLIENT_ERRORS_SQL = _COUNTS_SQL + """
SELECT clientip, make_timestamp(ws) AS window_start, make_timestamp(ws + 10000000) AS window_end,
       CAST(error_count AS BIGINT) AS error_count FROM g WHERE error_count > 0
"""


def log_client_errors(spark: SparkSession, table_dir: str, size: str = "10 seconds") -> DataFrame:
    """4xx counts per client and window, non-zero only.

    Quarantines rejected messages, stores the counts and prints one
    ``(<clientip>,<error_count>)`` line per row.  Only 4xx records are shuffled.
    """
    ingest, run = _ingest_with_quarantine(spark, table_dir, "log_client_errors", [CLIENT, "response"])
    counts = _error_counts(ingest.accepted, size, keep_zero=False)
    stored = materialize(counts, os.path.join(run, "result"))
    write_lines(stored, tuple_text(CLIENT, "error_count"), os.path.join(run, "printed"))
    return stored


def sink_print(spark: SparkSession, table_dir: str, size: str = "10 seconds") -> DataFrame:
    """The printed lines of the client error counts, written to a text folder and returned."""
    run = run_folder(spark, "sink_print")
    counts = materialize(_error_counts(_ingest(spark, table_dir).accepted, size, keep_zero=False),
                         os.path.join(run, "result"))
    line = tuple_text(CLIENT, "error_count")
    write_lines(counts, line, os.path.join(run, "printed"))
    return counts.select(line.alias("line"))  # read back as text, a client name with a line break would be two lines


SINK_PRINT_SQL = _COUNTS_SQL + """
SELECT '(' || coalesce(clientip, 'null') || ',' || CAST(error_count AS VARCHAR) || ')' AS line
FROM g WHERE error_count > 0
"""


def _count_client_errors(key: tuple, window: TimeWindow, pieces: Iterator[pd.DataFrame]) -> dict:
    """The job's window function: how many of the window's records are 4xx."""
    statuses = (rows["response"].to_numpy(dtype="float64") for rows in pieces)
    return {"error_count": [sum(int(((s >= 400) & (s <= 499)).sum()) for s in statuses)]}


ERROR_COUNT_SCHEMA = T.StructType([T.StructField("error_count", T.LongType())])


def window_apply_keyed(spark: SparkSession, table_dir: str, size: str = "10 seconds") -> DataFrame:
    """Each client's whole window of records handed to a Python function counting 4xx statuses."""
    records = _ingest(spark, table_dir).accepted
    return window_apply(records, _count_client_errors, ERROR_COUNT_SCHEMA, time_col="ts", size=size,
                        columns=["response"], keys=[CLIENT], unique_col=None, pieces=True)


def log_queue_publish(spark: SparkSession, table_dir: str) -> DataFrame:
    """Accepted records as one-line JSON texts, appended to a landing folder a stream can consume."""
    records = _ingest(spark, table_dir).accepted
    landing = os.path.join(run_folder(spark, "log_queue_publish"), "landing")
    publish_log_records(records, landing)
    lines = spark.read.text(landing)
    return lines.select(F.get_json_object("value", "$.message_id").alias("message_id"), "value")


def log_broken_links(spark: SparkSession, table_dir: str) -> DataFrame:
    """Missing pages (status 404) by the page that links to them: requests, distinct clients, first and last time.

    Rejected messages are quarantined.
    """
    ingest, _ = _ingest_with_quarantine(spark, table_dir, "log_broken_links", ["response", "request", "referrer", CLIENT])
    return (ingest.accepted.where(F.col("response") == 404).groupBy("request", "referrer")
            .agg(F.count("*").alias("hits"), F.countDistinct(CLIENT).alias("clients"),
                 F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen")))


LOG_BROKEN_LINKS_SQL = _INGEST_SQL + """
SELECT request, referrer, count(*) AS hits, count(DISTINCT clientip) AS clients, min(ts) AS first_seen,
       max(ts) AS last_seen
FROM rec WHERE response = 404 GROUP BY request, referrer
"""


def log_client_visits(spark: SparkSession, table_dir: str, idle_seconds: int = 1800) -> DataFrame:
    """Each client's requests in visits, which end once the client was idle for more than ``idle_seconds``.

    Rejected messages are quarantined.
    """
    ingest, _ = _ingest_with_quarantine(spark, table_dir, "log_client_visits", ["message_id", CLIENT, "response", "bytes"])
    records = ingest.accepted.select(CLIENT, "ts", "message_id", "response", "bytes")
    order = ("ts", "message_id")
    rows = sequence.pack(records, keys=[CLIENT], time_col="ts", distinct=False)
    rows = sequence.position_and_previous(rows, order=order)
    idle = F.unix_micros(sequence.field("ts")) - F.unix_micros("prev.ts")
    starts = F.when(F.col("prev").isNull() | (idle > idle_seconds * 1_000_000), F.col("pos"))
    rows = sequence.running_max(rows, starts, order=order, out_col="visit")
    return (rows.select(f"{sequence.ROW}.*", "visit").groupBy(CLIENT, "visit")
            .agg(F.min("ts").alias("visit_start"), F.max("ts").alias("visit_end"), F.count("*").alias("requests"),
                 F.count_if(is_client_error("response")).alias("error_count"),
                 F.coalesce(F.sum(F.col("bytes").cast("long")), F.lit(0)).alias("bytes_sent")).drop("visit"))


LOG_CLIENT_VISITS_SQL = _INGEST_SQL + """
, o AS (SELECT *, lag(ts) OVER w AS before FROM rec WINDOW w AS (PARTITION BY clientip ORDER BY ts, message_id)),
v AS (SELECT *, sum(CASE WHEN before IS NULL OR epoch_us(ts) - epoch_us(before) > 1800000000 THEN 1 ELSE 0 END)
             OVER (PARTITION BY clientip ORDER BY ts, message_id) AS visit FROM o)
SELECT clientip, min(ts) AS visit_start, max(ts) AS visit_end, count(*) AS requests,
       count(*) FILTER (WHERE response BETWEEN 400 AND 499) AS error_count,
       CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes_sent
FROM v GROUP BY clientip, visit
"""


def log_line_ingest(spark: SparkSession, table_dir: str) -> DataFrame:
    """Typed records from the plain lines that the web server writes; messages without a fitting line are quarantined."""
    run = run_folder(spark, "log_line_ingest")
    refused = F.col("reason").isNotNull()
    parsed = ingest_log_lines(log_messages(spark, table_dir)).parsed
    for_rejects = {c: F.when(refused, F.col(c)) for c in ("enqueued_at", "body")}
    stored = LogIngest(materialize(parsed.withColumns(for_rejects), os.path.join(run, "parsed")))
    stored.rejected.write.mode("errorifexists").parquet(os.path.join(run, "quarantine"))
    return stored.accepted.select("message_id", "ts", CLIENT, "ident", "auth", "timestamp", "verb", "request", "response",
                                  "bytes", "referrer", "agent")


LOG_LINE_INGEST_SQL = _INGEST_SQL + r"""
, l AS (SELECT message_id, json_extract_string(doc, '$.message') AS line FROM c WHERE json_type(doc, '$.message') = 'VARCHAR'),
f AS (SELECT message_id, regexp_extract(line,
        '(?s)^([^\x09-\x0D ]+) ([^\x09-\x0D ]+) ([^\x09-\x0D ]+) \[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\] "([^\x09-\x0D ]+) (.*?) HTTP/[^\x09-\x0D ]+" ([0-9]{3}) ([0-9]+|-) (".*?") (".*")$',
        ['clientip', 'ident', 'auth', 'timestamp', 'verb', 'request', 'response', 'bytes', 'referrer', 'agent']) AS r FROM l),
t AS (SELECT *, try_strptime(r.timestamp, '%d/%b/%Y:%H:%M:%S %z') AS tsz FROM f)
SELECT message_id, make_timestamp(epoch_us(tsz)) AS ts, r.clientip, r.ident, r.auth, r.timestamp, r.verb, r.request,
       CAST(r.response AS INTEGER) AS response, try_cast(r.bytes AS INTEGER) AS bytes, r.referrer, r.agent
FROM t WHERE tsz IS NOT NULL AND (r.bytes = '-' OR try_cast(r.bytes AS INTEGER) IS NOT NULL)
"""


def log_traffic_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each UTC day's requests, clients, errors, bytes and most requested page, and the same for all days (null day).

    Everything is counted per day first; the row for all days adds up those counts.  Of equally requested pages the
    smallest text is named.  Rejected messages are quarantined.
    """
    ingest, _ = _ingest_with_quarantine(spark, table_dir, "log_traffic_report", [CLIENT, "request", "response", "bytes"])
    records = ingest.accepted.withColumn("day", F.date_from_unix_date(time_bucket("ts", 86_400).cast("int")))

    def with_total(rows: DataFrame) -> DataFrame:
        return rows.withColumn("day", F.explode(F.array("day", F.lit(None).cast("date"))))

    sums = ["requests", "client_errors", "server_errors", "bytes_sent"]
    traffic = records.groupBy("day").agg(
        F.count("*").alias("requests"), F.count_if(is_client_error("response")).alias("client_errors"),
        F.count_if(F.col("response").between(500, 599)).alias("server_errors"),
        F.coalesce(F.sum(F.col("bytes").cast("long")), F.lit(0)).alias("bytes_sent"))
    traffic = with_total(traffic).groupBy("day").agg(*[F.sum(c).alias(c) for c in sums])
    clients = with_total(records.where(F.col(CLIENT).isNotNull()).select("day", CLIENT).distinct()).distinct()
    clients = clients.groupBy("day").agg(F.count("*").alias("clients"))
    pages = records.where(F.col("request").isNotNull()).groupBy("day", "request").agg(F.count("*").alias("hits"))
    pages = with_total(pages).groupBy("day", "request").agg(F.sum("hits").alias("hits"))
    top = pages.groupBy("day").agg(F.min(F.struct((-F.col("hits")).alias("less"), "request")).alias("top"))
    parts = traffic.unionByName(clients, True).unionByName(
        top.select("day", F.col("top.request").alias("top_request"), (-F.col("top.less")).alias("top_hits")), True)
    counts = [F.coalesce(F.max(c), F.lit(0)).alias(c) for c in ("requests", "clients", *sums[1:])]
    return parts.groupBy("day").agg(*counts, F.max("top_request").alias("top_request"),
                                    F.coalesce(F.max("top_hits"), F.lit(0)).alias("top_hits"))


LOG_TRAFFIC_REPORT_SQL = _INGEST_SQL + """
, r AS (SELECT *, CAST(ts AS DATE) AS day FROM rec UNION ALL SELECT *, NULL FROM rec),
h AS (SELECT day, request, count(*) AS hits FROM r WHERE request IS NOT NULL GROUP BY day, request),
t AS (SELECT * FROM h QUALIFY row_number() OVER (PARTITION BY day ORDER BY hits DESC, request) = 1),
g AS (SELECT day, count(*) AS requests, count(DISTINCT clientip) AS clients,
             count(*) FILTER (WHERE response BETWEEN 400 AND 499) AS client_errors,
             count(*) FILTER (WHERE response BETWEEN 500 AND 599) AS server_errors,
             CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes_sent FROM r GROUP BY day)
SELECT g.*, t.request AS top_request, CAST(coalesce(t.hits, 0) AS BIGINT) AS top_hits
FROM g LEFT JOIN t ON g.day IS NOT DISTINCT FROM t.day
"""
