"""The event model: kinds, buttons, defaults and table schemas."""

from __future__ import annotations

from pyspark.sql import types as T

# Event kinds. Both buttons count under the "button" counter.
LOGIN = "login"
LOGOUT = "logout"
BUTTON = "button"
KINDS = (LOGIN, LOGOUT, BUTTON)

# Button elements.
ADD_CREDIT = "AddCredit"
REQUEST_CARD = "RequestCard"
ELEMENTS = (ADD_CREDIT, REQUEST_CARD)

# Topic the producer writes click events to.
DEFAULT_TOPIC = "ClickStream"
# Topic for other consumers: valid events only, damaged ones repaired.
CLEAN_TOPIC = "ClickStreamClean"

# seq = offset * SEQ_PARTITION_BOUND + partition keeps each partition's order;
# the bound is a fixed upper limit on the partition count.
SEQ_PARTITION_BOUND = 1024

# A login followed by a logout sooner than this is a short session.
SHORT_SESSION_MS = 5000

# Default view name for the button table.
BUTTON_VIEW = "button_clicks"

# Alert message formats.
SHORT_SESSION_MESSAGE = "User: %s spent just %d seconds"
CREDIT_INTENT_MESSAGE = "User: %s probably wants a credit"

# Largest BIGINT; used as a sort position after every real sequence number.
MAX_LONG = (1 << 63) - 1

CLICK_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("elem", T.StringType()),
    T.StructField("ts_ms", T.LongType()),
])

TOPIC_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

SERIES_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("value", T.LongType()),
])

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

CLICK_COLUMNS = [f.name for f in CLICK_SCHEMA.fields]
