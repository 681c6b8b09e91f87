"""Kafka-shaped topic records: reading, decoding, quarantine and encoding.

Records have the columns of Spark's Kafka source (key, value, topic,
partition, offset, timestamp, timestampType). Payloads are UTF-8 JSON objects
with user_id, kind, elem and ts_ms. Decoding goes through Spark's VARIANT type,
so a payload is parsed once and every field is checked for its JSON type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from clickweave.functions.checks import is_uuid_text, valid_elem, valid_kind
from clickweave.functions.text import is_one_object, wrapped_json
from clickweave.functions.timefmt import event_time
from clickweave.session import spread_to_cluster
from clickweave.model import BUTTON, DEFAULT_TOPIC, SEQ_PARTITION_BOUND

# What decoding can find wrong, in the order of the checks.
ERRORS = ("null_value", "bad_json", "bad_user_id", "bad_kind", "bad_elem", "bad_ts")
DECODED_COLUMNS = ["seq", "user_id", "kind", "elem", "ts_ms", "error"]


def topic_seq(offset: Column, partition: Column) -> Column:
    """A sequence number that keeps each partition's offset order."""
    return offset * SEQ_PARTITION_BOUND + partition


def select_topic(records: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Records of one topic, compared exactly, with seq added (copies kept)."""
    return (records.where(F.col("topic") == F.lit(topic))
                   .withColumn("seq", topic_seq(F.col("offset"), F.col("partition"))))


def read_clicks(records: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Each record of the topic once, with its seq.

    Rows equal in (topic, partition, offset) are whole copies of one record,
    so a distinct over all columns keeps one; it runs as a hash aggregate
    with a map-side pre-aggregation. The topic filter reaches the scan.
    """
    return select_topic(records, topic).distinct()


def _json_type(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def parse_payloads(records: DataFrame, keep: list[str]) -> DataFrame:
    """The fields of each record's payload as they stand, unchecked.

    Returns ``keep`` plus _null and _obj (whether value is NULL, and whether it is
    UTF-8 text of one JSON object), _user, _kind, _elem, _ts, _ts_text and _ts_type,
    the JSON type of ts_ms. The payload is parsed once into a VARIANT column.
    """
    text = F.col("value").cast("string")
    parsed = records.select(*keep, F.col("value").isNull().alias("_null"),
                            F.coalesce(F.is_valid_utf8("value"), F.lit(False)).alias("_utf8"),
                            text.alias("_text"),
                            # Parsing through a one-element explode makes the parsed value
                            # a generator output: filters on the decoded fields stop above
                            # it instead of being pushed down with the parse inlined.
                            F.explode(F.array(wrapped_json(text))).alias("_v"))
    v = F.col("_v")
    return parsed.select(
        *keep, "_null", (F.col("_utf8") & is_one_object(F.col("_text"), v)).alias("_obj"),
        F.try_variant_get(v, "$[0].user_id", "string").alias("_user"),
        F.try_variant_get(v, "$[0].kind", "string").alias("_kind"),
        F.try_variant_get(v, "$[0].elem", "string").alias("_elem"),
        F.try_variant_get(v, "$[0].ts_ms", "bigint").alias("_ts"),
        F.try_variant_get(v, "$[0].ts_ms", "string").alias("_ts_text"),
        _json_type(v, "$[0].ts_ms").alias("_ts_type"))


def first_error(user: Column, kind: Column, elem: Column, has_time: Column) -> Column:
    """The first failed check of a parsed payload with these fields; NULL if none.

    Non-string JSON values never read as a valid user id, kind or element (numbers,
    objects and arrays come out as their JSON text), so only the time needs its JSON
    type checked: a quoted or fractional number fails.
    """
    return (F.when(F.col("_null"), F.lit("null_value"))
             .when(~F.col("_obj"), F.lit("bad_json"))
             .when(~is_uuid_text(user), F.lit("bad_user_id"))
             .when(~valid_kind(kind), F.lit("bad_kind"))
             .when(~valid_elem(kind, elem), F.lit("bad_elem"))
             .when(~F.coalesce(has_time, F.lit(False)), F.lit("bad_ts")))


def checked_fields(checked: DataFrame, keep: list[str]) -> DataFrame:
    """``keep``, the click fields in canonical form (NULL where there is an error) and error."""
    ok, kind = F.col("error").isNull(), F.col("_kind")
    return checked.select(*keep, F.when(ok, F.lower("_user")).alias("user_id"), F.when(ok, kind).alias("kind"),
                          F.when(ok & (kind == BUTTON), F.col("_elem")).alias("elem"),
                          F.when(ok, F.col("_ts")).alias("ts_ms"), "error")


def decode_payloads(records: DataFrame, keep: list[str]) -> DataFrame:
    """Typed click fields and the first failed check of each record's payload.

    Returns ``keep`` plus user_id, kind, elem, ts_ms and error. Error codes,
    first failed check wins: null_value, bad_json, bad_user_id, bad_kind,
    bad_elem, bad_ts. Case matters for kind and elem, not for user_id.
    """
    fields = parse_payloads(records, keep)
    error = first_error(F.col("_user"), F.col("_kind"), F.col("_elem"), F.col("_ts_type") == "BIGINT")
    return checked_fields(fields.select(*keep, "_user", "_kind", "_elem", "_ts", error.alias("error")), keep)


def decode_clicks(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per record: seq, any ``keep`` columns, then the typed click
    fields (NULL when invalid) and the error code."""
    return decode_payloads(records, ["seq", *[c for c in (keep or []) if c != "seq"]])


def valid_clicks(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("error").isNull()).select("seq", "user_id", "kind", "elem", "ts_ms")


def decoded_records(records: DataFrame, topic: str = DEFAULT_TOPIC, with_raw: bool = False) -> DataFrame:
    """Each record of the topic decoded once: seq, partition, offset, click
    fields and error, plus the payload text of failed records when asked.

    Payloads are decoded where they are read and only the small typed row
    is shuffled to drop repeated records; copies of a record decode alike,
    so a plain distinct removes them with a hash aggregate.
    """
    selected = spread_to_cluster(select_topic(records, topic))
    keep = ["seq", "partition", "offset"] + (["value"] if with_raw else [])
    decoded = decode_payloads(selected, keep)
    if with_raw:
        decoded = decoded.withColumn("raw", F.when(F.col("error").isNotNull(), F.make_valid_utf8("value"))) \
                         .drop("value")
    return decoded.distinct()


def dedupe_click_events(clicks: DataFrame) -> DataFrame:
    """One row per event: producer retries of (user_id, kind, elem, ts_ms) collapse.

    The smallest seq stands for the event. NULL elem equals NULL elem since
    grouping treats NULLs as equal. The aggregation runs map-side first, so a
    burst of retries shrinks before the shuffle.
    """
    return (clicks.groupBy("user_id", "kind", "elem", "ts_ms")
                  .agg(F.min("seq").alias("seq"))
                  .select("seq", "user_id", "kind", "elem", "ts_ms"))


def encode_clicks(clicks: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Click events as topic records: JSON payload, event time as record time.

    elem is written as JSON null when absent; the key is left NULL.
    """
    payload = F.to_json(F.struct("user_id", "kind", "elem", "ts_ms"), {"ignoreNullFields": "false"})
    return clicks.select(
        "seq",
        F.lit(None).cast("binary").alias("key"),
        payload.cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        event_time(F.col("ts_ms")).alias("timestamp"))


def write_records(records: DataFrame, path: str | None = None, kafka_options: dict | None = None,
                  mode: str = "append") -> None:
    """Writes topic records to Kafka (bootstrap servers, topic, ...) or to a
    Parquet folder of Kafka-shaped rows."""
    if kafka_options:
        writer = records.select("key", "value", "topic").write.format("kafka")
        for k, v in kafka_options.items():
            writer = writer.option(k, v)
        writer.save()
    else:
        records.write.mode(mode).parquet(path)
