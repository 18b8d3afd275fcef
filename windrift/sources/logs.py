"""Access-log ingest: queued JSON bodies become typed records or quarantined rejects.

Each body is parsed once into Spark's semi-structured ``variant`` value, which
keeps the JSON type of every field.  That lets the checks tell a JSON integer
from a quoted number or a decimal without a Python parser in the path.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windrift.functions.time import LOG_TIME_SHAPE, parse_log_time
from windrift.schemas import LOG_RECORD_FIELDS, LOG_TEXT_FIELDS

# Reasons a message is quarantined, in the order the checks run.
MALFORMED_JSON = "malformed_json"
BAD_RESPONSE = "bad_response"
BAD_BYTES = "bad_bytes"
BAD_TIMESTAMP = "bad_timestamp"

NO_LINE = "no_log_line"

# Variant type names of JSON integers that fit a 64-bit value.
_JSON_INTEGER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")


@dataclass(frozen=True)
class LogIngest:
    """Both outputs of one ingest pass over the same parsed messages."""

    parsed: DataFrame

    @property
    def accepted(self) -> DataFrame:
        """Typed records, one per accepted message, with the fields that were kept."""
        kept = [c for c in ("message_id", "ts", *LOG_RECORD_FIELDS) if c in self.parsed.columns]
        return self.parsed.where(F.col("reason").isNull()).select(*kept)

    @property
    def rejected(self) -> DataFrame:
        """Quarantine rows: the counted delivery and why it was refused."""
        return self.parsed.where(F.col("reason").isNotNull()).select("message_id", "enqueued_at", "reason", "body")


def first_deliveries(messages: DataFrame) -> DataFrame:
    """One delivery per ``message_id``: the earliest enqueued, ties to the smallest body
    (a missing body sorts after any text).

    One exchange on the message id and a sort within each partition; deliveries
    of one message rarely share an input partition, so a map-side combine would
    sort everything for nothing.
    """
    order = Window.partitionBy("message_id").orderBy("enqueued_at", F.col("body").asc_nulls_last())
    ranked = messages.select("message_id", "enqueued_at", "body", F.row_number().over(order).alias("_n"))
    return ranked.where(F.col("_n") == 1).drop("_n")


def _field(doc: Column, name: str) -> Column:
    return F.variant_get(doc, f"$['{name}']", "variant")


def _int_value(field: Column) -> tuple[Column, Column]:
    """(value, ok) of an integer field: absent, null, a JSON integer or a string of
    ASCII digits, within int range."""
    kind = F.schema_of_variant(field)
    text = F.try_variant_get(field, "$", "string")
    value = (F.when(kind.isin(*_JSON_INTEGER_KINDS), F.try_variant_get(field, "$", "int"))
             .when((kind == "STRING") & text.rlike(r"\A[0-9]+\z"), text.try_cast("int")))
    ok = field.isNull() | F.is_variant_null(field) | value.isNotNull()
    return value, ok


def _whole_document(body: Column) -> Column:
    """The body as one JSON value, null if it is malformed or anything but white space follows the value.

    The parser stops behind the first value, so the body is parsed inside an object inside an array: what
    follows the value then breaks the outer text, unless it closes or continues it.  Only a body with a
    closing brace before ``,``, ``}`` or ``]`` could do that, and it must also parse as an array's one element.
    """
    nested = F.try_parse_json(F.concat(F.lit('[{"a":'), body, F.lit("}]")))
    alone = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]"))).isNotNull()
    return F.when(~body.rlike(r"\}\s*[,}\]]") | alone, F.try_variant_get(nested, "$[0].a", "variant"))


def parse_log_bodies(deliveries: DataFrame, body_col: str = "body") -> DataFrame:
    """Typed fields and a quarantine ``reason`` (null when accepted) for each delivery."""
    # One pass over the document takes all fields; a look-up by path would search it again for each of them.
    fields = F.try_variant_get("_doc", "$", ", ".join(
        f"{name} {'string' if name in LOG_TEXT_FIELDS and name != 'timestamp' else 'variant'}"
        for name in LOG_RECORD_FIELDS).join(["struct<", ">"]))
    is_object = F.col("_doc").isNotNull() & F.col(body_col).rlike(r"^\s*\{")
    (response, response_ok), (size, size_ok) = (_int_value(F.col(f"_fields.{name}")) for name in ("response", "bytes"))
    ts_text = F.try_variant_get("_fields.timestamp", "$", "string")
    ts = F.when(F.schema_of_variant("_fields.timestamp") == "STRING", parse_log_time(ts_text))
    typed = F.struct(F.coalesce(is_object, F.lit(False)).alias("is_object"), response.alias("response"),
                     response_ok.alias("response_ok"), size.alias("bytes"), size_ok.alias("bytes_ok"),
                     ts_text.alias("timestamp"), ts.alias("ts"))
    reason = (F.when(~F.col("_typed.is_object"), F.lit(MALFORMED_JSON))
              .when(~F.col("_typed.response_ok"), F.lit(BAD_RESPONSE))
              .when(~F.col("_typed.bytes_ok"), F.lit(BAD_BYTES))
              .when(F.col("_typed.ts").isNull(), F.lit(BAD_TIMESTAMP)))
    # A filter on the results is moved below an ordinary column and would parse every body again; it stays above rows
    # that are made from an array.  So does every later use of a value, which is therefore computed once.
    parsed = deliveries
    for name, value in (("_doc", _whole_document(F.col(body_col))), ("_fields", fields), ("_typed", typed)):
        parsed = parsed.withColumn(name, F.explode_outer(F.array(value)))
    texts = [F.col(f"{'_typed' if name == 'timestamp' else '_fields'}.{name}") for name in LOG_TEXT_FIELDS]
    return parsed.select(*deliveries.columns, reason.alias("reason"), F.when(reason.isNull(), F.col("_typed.ts")).alias("ts"),
                         "_typed.response", "_typed.bytes", *texts)


def _digits_up_to(limit: int) -> str:
    """A pattern of digit texts whose value is at most ``limit``."""
    text = str(limit)
    below = [f"{text[:i]}[{int(i == 0)}-{int(d) - 1}][0-9]{{{len(text) - i - 1}}}" for i, d in enumerate(text)
             if int(d) > int(i == 0)]
    return f"0*(?:{'|'.join([f'[0-9]{{1,{len(text) - 1}}}', *below, text])})"


_TOKEN = r"([^\x09-\x0D\x20]+)"
#: The fields of an access-log line, in the line's order.  Free text ends at the first place where the rest still fits.
LINE_FIELDS = ("clientip", "ident", "auth", "timestamp", "verb", "request", "httpversion", "response", "bytes", "referrer",
               "agent")
LINE_PATTERN = (rf"(?s)\A{_TOKEN} {_TOKEN} {_TOKEN} \[({LOG_TIME_SHAPE[1:-1]})\] \"{_TOKEN} (.*?) HTTP/{_TOKEN}\" ([0-9]{{3}}) "
                rf"({_digits_up_to(2**31 - 1)}|-) (\".*?\") (\".*\")\z")


def ingest_log_lines(messages: DataFrame) -> LogIngest:
    """Collapse redeliveries and read the web server's own line, the text field ``message`` of each JSON body.

    Gives the same records as the JSON fields would, without the line itself.  Messages whose line is missing or does
    not fit are rejected.
    """
    doc = _whole_document(F.col("body"))
    is_text = F.schema_of_variant(_field(F.col("_doc"), "message")) == "STRING"
    line = F.when(F.col("body").rlike(r"^\s*\{") & is_text, F.try_variant_get("_doc", "$['message']", "string"))
    fields = {name: F.regexp_extract("_line", LINE_PATTERN, n + 1) for n, name in enumerate(LINE_FIELDS)}
    ts = F.when(F.col("_line").rlike(LINE_PATTERN), parse_log_time(fields["timestamp"]))
    # Rows made from an array keep later steps above them, so no body is parsed again.
    parsed = first_deliveries(messages)
    for name, value in (("_doc", doc), ("_line", line), ("ts", ts)):
        parsed = parsed.withColumn(name, F.explode_outer(F.array(value)))
    numbers = {name: fields[name].try_cast("int") for name in ("response", "bytes")}
    fits = F.col("ts").isNotNull()
    return LogIngest(parsed.select("message_id", "enqueued_at", "body", F.when(~fits, F.lit(NO_LINE)).alias("reason"), "ts",
                                   *[F.when(fits, numbers.get(name, fields[name])).alias(name) for name in LINE_FIELDS
                                     if name != "httpversion"]))


def ingest_log_messages(messages: DataFrame) -> LogIngest:
    """Collapse redeliveries, parse every body once and split records from rejects."""
    return LogIngest(parse_log_bodies(first_deliveries(messages)))


__all__ = ["LogIngest", "first_deliveries", "parse_log_bodies", "ingest_log_lines", "ingest_log_messages"]
