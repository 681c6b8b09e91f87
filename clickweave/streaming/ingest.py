"""Topic records and click files of a stream, decoded once per micro-batch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, functions as F

from clickweave.model import ADD_CREDIT, BUTTON_VIEW, DEFAULT_TOPIC
from clickweave.operators import selection
from clickweave.operators.ordering import out_of_order_events
from clickweave.sources.clicks import canonical_clicks
from clickweave.sources.repair import repair_payloads
from clickweave.sources.topic import decode_payloads, encode_clicks, select_topic
from clickweave.streaming.batches import Sink, shared_batch, snapshot_before, start_shared, sub, write_batch, write_snapshot
from clickweave.streaming.sinks import write_topic_batch

CLEAN, QUARANTINE = "clean", "quarantine"


def decode_stream(records: DataFrame, decode: Callable[[DataFrame, list[str]], DataFrame] = decode_payloads) -> DataFrame:
    """Decoded records with partition, offset and the payload of failed ones."""
    decoded = decode(records, ["seq", "partition", "offset", "value"])
    return (decoded.withColumn("raw", F.when(F.col("error").isNotNull(), F.make_valid_utf8("value")))
                   .drop("value"))


def clean_rows(rows: DataFrame) -> DataFrame:
    """The valid clicks among a batch's landed topic records."""
    return rows.where(F.col("outcome") == CLEAN)


def start_topic_job(records: DataFrame, work: str, sinks: dict[str, Sink], topic: str = DEFAULT_TOPIC,
                    decode: Callable[[DataFrame, list[str]], DataFrame] = decode_payloads):
    """A writeStream that lands the topic below ``work`` and feeds every sink from there.

    Each record is decoded once, however many sinks there are, and lands as a clean
    click or in the quarantine; nothing is dropped for being late. Sinks get the
    landed rows of a batch (see clean_rows).
    """
    def read(batch: DataFrame) -> DataFrame:
        return decode_stream(select_topic(batch, topic), decode).withColumn(
            "outcome", F.when(F.col("error").isNull(), CLEAN).otherwise(QUARANTINE))
    return start_shared(records, work, shared_batch(work, read, sinks, partition_by=["outcome"]))


def start_repair_job(records: DataFrame, work: str, clean_topic: str, topic: str = DEFAULT_TOPIC,
                     kafka_options: dict | None = None):
    """A writeStream that sends every good event of ``topic``, repaired where need be,
    to ``clean_topic``: to Kafka if ``kafka_options`` are given, else to the folder
    "records" below ``work``.

    What was sent and what is beyond repair also lands below ``work``, as for any
    topic job. Files hold each event once. Kafka takes a batch that failed half-way a
    second time, so its consumers may see an event again.
    """
    def send(rows: DataFrame, batch_id: int) -> None:
        encoded = encode_clicks(clean_rows(rows), clean_topic)
        if kafka_options:
            write_topic_batch(encoded, kafka_options)
        else:
            write_batch(encoded, sub(work, "records"), batch_id)
    return start_topic_job(records, work, {"records": send}, topic, repair_payloads)


def start_click_job(rows: DataFrame, work: str, sinks: dict[str, Sink]):
    """The same for click files; sinks get the valid clicks, each seq once."""
    return start_shared(rows, work, shared_batch(
        work, lambda batch: canonical_clicks(batch).withColumn("partition", F.lit(0)), sinks, position="seq"))


def button_sinks(work: str, elem: str = ADD_CREDIT) -> dict[str, Sink]:
    """The button job's two outputs: clicks on one button by expression and by SQL."""
    def by_expression(rows: DataFrame, batch_id: int) -> None:
        view = selection.register_button_view(clean_rows(rows), BUTTON_VIEW)
        write_batch(selection.filter_element(view, elem), sub(work, "branches", "branch=expression"), batch_id)

    def by_sql(rows: DataFrame, batch_id: int) -> None:
        selection.register_button_view(clean_rows(rows), BUTTON_VIEW)
        write_batch(selection.filter_element_sql(rows.sparkSession, BUTTON_VIEW, elem), sub(work, "branches", "branch=sql"), batch_id)
    return {"expression": by_expression, "sql": by_sql}


def out_of_order_sink(work: str) -> Sink:
    """Late records of a batch, judged against the largest time of each partition so
    far (kept as a snapshot per batch)."""
    snapshots = sub(work, "checkpoint", "latest-times")

    def write(landed: DataFrame, batch_id: int) -> None:
        rows = clean_rows(landed).select("seq", "partition", "offset", "ts_ms")
        prior = snapshot_before(landed.sparkSession, snapshots, batch_id, ["partition", "max_ts_ms"])
        if prior is not None:
            # One row per topic partition: a small, fixed-size side.
            marks = F.broadcast(prior.select("partition", F.lit(-1).cast("long").alias("offset"),
                                             F.lit(None).cast("long").alias("seq"),
                                             F.col("max_ts_ms").alias("ts_ms")))
            rows = rows.unionByName(marks)
        late = out_of_order_events(rows).where(F.col("seq").isNotNull())
        write_batch(late, sub(work, "late"), batch_id)
        write_snapshot(rows.groupBy("partition").agg(F.max("ts_ms").alias("max_ts_ms")), snapshots, batch_id)
    return write
