"""A landing folder of one-line JSON log records: the queue between ingest and streams.

:func:`publish_log_records` appends records as text files; any number of
writers may append.  :func:`read_log_record_stream` consumes the folder as a
Structured Streaming source, which records the files it has processed in the
query's checkpoint, so a restart resumes where it stopped.  The same ``value``
column suits a Kafka sink or source in place of the folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from windrift.functions.time import parse_log_time
from windrift.schemas import LOG_RECORD_FIELDS

# The published line: the message id and the eleven record fields, the two
# numbers as JSON numbers.
PUBLISHED_LINE = T.StructType(
    [T.StructField("message_id", T.StringType())]
    + [T.StructField(name, T.IntegerType() if name in ("response", "bytes") else T.StringType())
       for name in LOG_RECORD_FIELDS])


def render_log_lines(records: DataFrame) -> DataFrame:
    """``message_id`` and ``value``, the record as one line of JSON (explicit nulls kept)."""
    doc = F.struct(F.col("message_id"), *[F.col(name) for name in LOG_RECORD_FIELDS])
    return records.select("message_id", F.to_json(doc, {"ignoreNullFields": "false"}).alias("value"))


def publish_log_records(records: DataFrame, folder: str, fmt: str = "text",
                        options: dict[str, str] | None = None) -> None:
    """Append the records' JSON lines to ``folder``, as text files or in the format and with the options given."""
    lines = render_log_lines(records).select("value")
    lines.write.mode("append").format(fmt).options(**options or {}).save(folder)


def parse_published_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Typed records from published lines; ``ts`` is recomputed from the log time text."""
    doc = F.from_json(F.col(value_col), PUBLISHED_LINE)
    out = lines.select(doc.alias("_r")).select("_r.*")
    return out.select("message_id", parse_log_time("timestamp").alias("ts"), *LOG_RECORD_FIELDS)


def read_log_record_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                           fmt: str = "text", options: dict[str, str] | None = None) -> DataFrame:
    """The landing folder as a stream of typed records, files taken in arrival order."""
    reader = spark.readStream.format(fmt).schema("value string").options(**options or {})
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return parse_published_lines(reader.load(folder))
