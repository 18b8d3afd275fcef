"""Declared schemas of the inputs and records.  Inputs are never inferred."""

from pyspark.sql import types as T

# Counter readings: one row per integer a generator emitted.
TICKS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("emitted_at", T.TimestampType()),
    T.StructField("id", T.StringType()),
    T.StructField("value", T.IntegerType()),
])

# Sensor state events as devices report them; the time is text.
DEVICE_SIGNALS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("timestamp", T.StringType()),
])

# State events of hubs with the sensor readings each passed on since its previous event.
HUB_EVENTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("occurred_at", T.TimestampType()),
    T.StructField("hub_id", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("readings", T.IntegerType()),
])

# Queue deliveries whose body is one JSON access-log record.
LOG_MESSAGES = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("enqueued_at", T.TimestampType()),
    T.StructField("redelivered", T.BooleanType()),
    T.StructField("body", T.StringType()),
])

# The eleven fields of an access-log record, in record order.
LOG_TEXT_FIELDS = ("ident", "auth", "message", "timestamp", "referrer", "agent", "verb", "request", "clientip")
LOG_INT_FIELDS = ("response", "bytes")
LOG_RECORD_FIELDS = ("ident", "auth", "message", "response", "timestamp", "referrer", "agent", "verb",
                     "request", "bytes", "clientip")

# A typed access-log record keyed by its queue message.
LOG_RECORD = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("ident", T.StringType()),
    T.StructField("auth", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("response", T.IntegerType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("referrer", T.StringType()),
    T.StructField("agent", T.StringType()),
    T.StructField("verb", T.StringType()),
    T.StructField("request", T.StringType()),
    T.StructField("bytes", T.IntegerType()),
    T.StructField("clientip", T.StringType()),
])

# A sensor event with its parsed event time, as pattern matches carry it.
SENSOR_EVENT = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("type", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("ts", T.TimestampType()),
])
