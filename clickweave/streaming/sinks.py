"""Sinks of encoded topic records, and one for watching a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

TIME_HEADER = "event_time_ms"


def with_time_header(records: DataFrame) -> DataFrame:
    """Records for Kafka. Its Spark sink can't set a record's time, so the event time
    travels in the header TIME_HEADER, as decimal text."""
    time = F.unix_millis("timestamp").cast("string").cast("binary")
    return records.select("key", "value", "topic", F.array(F.struct(F.lit(TIME_HEADER).alias("key"), time.alias("value"))).alias("headers"))


def write_topic_batch(records: DataFrame, kafka_options: dict) -> None:
    """Sends a micro-batch of encoded records to Kafka (bootstrap servers, ...)."""
    with_time_header(records).write.format("kafka").options(**kafka_options).save()


def to_console(rows: DataFrame, output_mode: str = "append", truncate: bool = False):
    """A writeStream that prints each micro-batch; for inspection, not storage."""
    return (rows.writeStream.outputMode(output_mode).format("console")
            .option("truncate", str(truncate).lower()))
