"""Streaming jobs over a folder of Parquet tables.

Each job reads its table as a stream of files (one file, or a folder of part
files), runs until everything present is processed, and returns
what its sinks hold, read back. Checkpoints and outputs go to a new folder
under the session's shared folder; pass ``work`` to reuse one, which resumes
from its checkpoints. ``streaming.live`` runs the topic jobs without an end.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from clickweave.model import CLEAN_TOPIC, CLICK_COLUMNS, DEFAULT_TOPIC
from clickweave.operators.alerts import ALERT_COLUMNS
from clickweave.operators.selection import button_clicks, filter_element
from clickweave.plans.inputs import series_points
from clickweave.session import new_work_path
from clickweave.sources.clicks import canonical_clicks
from clickweave.sources.topic import encode_clicks
from clickweave.streaming import alerts as stream_alerts
from clickweave.streaming import counters as stream_counters
from clickweave.streaming import dashboard as stream_dashboard
from clickweave.streaming import ingest as stream_ingest
from clickweave.streaming.batches import read_batches, run_to_end, sub, write_batch
from clickweave.streaming.sources import click_file_stream, request_file_stream, topic_stream

CLICKS_FILE = "click_events.parquet"
TOPIC_FILE = "click_topic.parquet"
REQUESTS_FILE = "dash_requests.parquet"

BUTTONS = "seq bigint, uuid string, elem string, timestamp bigint"
CLICKS = "seq bigint, user_id string, kind string, elem string, ts_ms bigint"
RECORDS = "seq bigint, key binary, value binary, topic string, timestamp timestamp"
LATE = "seq bigint, partition int, offset bigint, ts_ms bigint, max_before_ms bigint, behind_ms bigint"


def _run_clicks(spark, data_dir, pattern, max_files, work, sinks):
    run_to_end(stream_ingest.start_click_job(click_file_stream(spark, data_dir, pattern, max_files), work, sinks))


def _run_topic(spark, data_dir, pattern, max_files, work, topic, sinks):
    records = topic_stream(spark, data_dir, pattern, max_files_per_trigger=max_files)
    run_to_end(stream_ingest.start_topic_job(records, work, sinks, topic))


def stream_button_clicks(spark: SparkSession, data_dir: str, work: str | None = None,
                         pattern: str = CLICKS_FILE, max_files: int | None = None) -> DataFrame:
    """AddCredit button clicks of a click-file stream, appended to a folder."""
    work = work or new_work_path(spark, "stream-button-clicks")
    out = sub(work, "out")
    _run_clicks(spark, data_dir, pattern, max_files, work,
                {"buttons": lambda clicks, batch_id: write_batch(filter_element(button_clicks(clicks)), out, batch_id)})
    return read_batches(spark, out, BUTTONS)


def stream_encode_clicks(spark: SparkSession, data_dir: str, work: str | None = None,
                         pattern: str = CLICKS_FILE, max_files: int | None = None) -> DataFrame:
    """Valid clicks of a click-file stream written as topic records to a folder."""
    work = work or new_work_path(spark, "stream-encode-clicks")
    out = sub(work, "records")
    _run_clicks(spark, data_dir, pattern, max_files, work,
                {"records": lambda clicks, batch_id: write_batch(encode_clicks(clicks), out, batch_id)})
    return read_batches(spark, out, RECORDS)


def stream_running_counts(spark: SparkSession, data_dir: str, work: str | None = None,
                          pattern: str = CLICKS_FILE, max_files: int | None = None) -> DataFrame:
    """Running-count points of a click-file stream; counts carry across batches."""
    work = work or new_work_path(spark, "stream-running-counts")
    _run_clicks(spark, data_dir, pattern, max_files, work, {"series": stream_counters.counter_sink(work)})
    return stream_counters.read_history(spark, work)


def stream_series_history(spark: SparkSession, data_dir: str, work: str | None = None,
                          pattern: str = CLICKS_FILE, max_files: int | None = None) -> DataFrame:
    """The stored history, laid out by key and compacted, after the stream has run."""
    work = work or new_work_path(spark, "stream-series-history")
    stream_running_counts(spark, data_dir, work, pattern, max_files)
    stream_counters.compact_history(spark, work)
    return stream_counters.read_history(spark, work)


def stream_kind_totals(spark: SparkSession, data_dir: str, work: str | None = None,
                       pattern: str = CLICKS_FILE, max_files: int | None = None) -> DataFrame:
    """Totals per kind kept up to date per micro-batch; the final table."""
    work = work or new_work_path(spark, "stream-kind-totals")
    _run_clicks(spark, data_dir, pattern, max_files, work, {"totals": stream_counters.counter_sink(work, with_points=False)})
    return stream_counters.read_totals(spark, work)


def read_live_state(spark: SparkSession, data_dir: str, work: str | None = None,
                    pattern: str = CLICKS_FILE, max_files: int | None = None) -> DataFrame:
    """Runs the counter stream, then reads its state per kind from the stopped job's
    checkpoint folder alone."""
    work = work or new_work_path(spark, "read-live-state")
    stream_running_counts(spark, data_dir, work, pattern, max_files)
    return stream_counters.read_totals(spark, work)


def upsert_kind_totals(spark: SparkSession, data_dir: str, work: str | None = None,
                       pattern: str = CLICKS_FILE, files_per_batch: int = 64) -> DataFrame:
    """Merges the click files, a few at a time in order of their names, into a stored totals table."""
    work = work or new_work_path(spark, "upsert-kind-totals")
    files = sorted(spark.read.parquet(sub(data_dir, pattern)).inputFiles())
    for start in range(0, len(files), files_per_batch):
        totals = stream_counters.upsert_kind_totals(spark.read.parquet(*files[start:start + files_per_batch]), work)
    return totals


def stream_short_session_alerts(spark: SparkSession, data_dir: str, work: str | None = None, pattern: str = CLICKS_FILE,
                                max_files: int | None = None, delay: str = stream_alerts.DEFAULT_DELAY) -> DataFrame:
    """Short sessions of a click-file stream; waiting logins expire behind the watermark."""
    work = work or new_work_path(spark, "stream-short-sessions")
    # Repeats are kept here and dropped per join side, with state that the watermark evicts.
    clicks = stream_alerts.timed_clicks(canonical_clicks(click_file_stream(spark, data_dir, pattern, max_files)), delay)
    run_to_end(stream_alerts.alert_sink(stream_alerts.short_session_stream(clicks), sub(work, "out"), sub(work, "checkpoint")))
    return spark.read.parquet(sub(work, "out")).select(*ALERT_COLUMNS)


def stream_credit_intent_alerts(spark: SparkSession, data_dir: str, work: str | None = None, pattern: str = CLICKS_FILE,
                                max_files: int | None = None, delay: str = stream_alerts.DEFAULT_DELAY) -> DataFrame:
    """Credit intents of a click-file stream; waiting AddCredit clicks never expire."""
    work = work or new_work_path(spark, "stream-credit-intents")
    name = "credit_intent"
    _run_clicks(spark, data_dir, pattern, max_files, work, {name: stream_alerts.alert_sinks(work, delay)[name]})
    return stream_alerts.read_alerts(spark, work).select(*ALERT_COLUMNS)


def stream_cep_alert_job(spark: SparkSession, data_dir: str, work: str | None = None,
                         pattern: str = TOPIC_FILE, topic: str = DEFAULT_TOPIC, max_files: int | None = None,
                         delay: str = stream_alerts.DEFAULT_DELAY) -> DataFrame:
    """Both alert rules on the topic stream: two sinks fed by one reading of the topic."""
    work = work or new_work_path(spark, "stream-cep-alert-job")
    _run_topic(spark, data_dir, pattern, max_files, work, topic, stream_alerts.alert_sinks(work, delay))
    return stream_alerts.read_alerts(spark, work)


def stream_ingest_click_topic(spark: SparkSession, data_dir: str, work: str | None = None,
                              pattern: str = TOPIC_FILE, topic: str = DEFAULT_TOPIC, max_files: int | None = None) -> DataFrame:
    """Topic stream landed as clean clicks plus quarantine; returns clean rows."""
    work = work or new_work_path(spark, "stream-ingest")
    _run_topic(spark, data_dir, pattern, max_files, work, topic, {})
    return stream_ingest.clean_rows(spark.read.parquet(sub(work, "landed"))).select(*CLICK_COLUMNS)


def repair_click_topic_job(spark: SparkSession, data_dir: str, work: str | None = None, pattern: str = TOPIC_FILE,
                           topic: str = DEFAULT_TOPIC, clean_topic: str = CLEAN_TOPIC, max_files: int | None = None,
                           kafka_options: dict | None = None) -> DataFrame:
    """Good events of the topic stream, damaged ones repaired where possible, written to a
    clean topic for other consumers; returns what was written and which of it was repaired."""
    work = work or new_work_path(spark, "repair-click-topic")
    records = topic_stream(spark, data_dir, pattern, max_files_per_trigger=max_files)
    run_to_end(stream_ingest.start_repair_job(records, work, clean_topic, topic, kafka_options))
    return read_batches(spark, sub(work, "landed", f"outcome={stream_ingest.CLEAN}"), CLICKS + ", repaired boolean")


def stream_sql_button_job(spark: SparkSession, data_dir: str, work: str | None = None,
                          pattern: str = TOPIC_FILE, topic: str = DEFAULT_TOPIC, max_files: int | None = None) -> DataFrame:
    """AddCredit clicks of the topic stream by expression and by SQL: two sinks fed by one reading of the topic."""
    work = work or new_work_path(spark, "stream-sql-button-job")
    _run_topic(spark, data_dir, pattern, max_files, work, topic, stream_ingest.button_sinks(work))
    return read_batches(spark, sub(work, "branches"), "branch string, " + BUTTONS)


def stream_queryable_counter_job(spark: SparkSession, data_dir: str, work: str | None = None,
                                 pattern: str = TOPIC_FILE, topic: str = DEFAULT_TOPIC, max_files: int | None = None) -> DataFrame:
    """Running counts of the topic stream appended to the history by key; the
    state per kind stays readable after it stops."""
    work = work or new_work_path(spark, "stream-counter-job")
    _run_topic(spark, data_dir, pattern, max_files, work, topic, {"series": stream_counters.counter_sink(work)})
    return stream_counters.read_history(spark, work)


def read_state_while_running(spark: SparkSession, data_dir: str, work: str | None = None,
                             pattern: str = TOPIC_FILE, topic: str = DEFAULT_TOPIC, max_files: int | None = None) -> DataFrame:
    """The topic counter's state per kind as soon as its first batch is counted, read from
    outside while the job goes on with the next ones; the job then stops and can be resumed."""
    work = work or new_work_path(spark, "read-state-while-running")
    records = topic_stream(spark, data_dir, pattern, max_files_per_trigger=max_files)
    query = stream_ingest.start_topic_job(records, work, {"series": stream_counters.counter_sink(work)}, topic).start()
    try:
        while (state := stream_counters.read_totals(spark, work)) is None:
            if not query.isActive:
                raise query.exception() or RuntimeError("the counter job ended by itself")
            time.sleep(0.2)
    finally:
        query.stop()
    return state


def stream_out_of_order_events(spark: SparkSession, data_dir: str, work: str | None = None,
                               pattern: str = TOPIC_FILE, topic: str = DEFAULT_TOPIC, max_files: int | None = None) -> DataFrame:
    """Late records of the topic stream; each partition's largest time is kept
    per batch so it survives restarts."""
    work = work or new_work_path(spark, "stream-out-of-order")
    _run_topic(spark, data_dir, pattern, max_files, work, topic, {"late": stream_ingest.out_of_order_sink(work)})
    return read_batches(spark, sub(work, "late"), LATE)


def stream_query_series(spark: SparkSession, data_dir: str, work: str | None = None,
                        pattern: str = REQUESTS_FILE, max_files: int | None = None) -> DataFrame:
    """Requests of a file stream answered once each against the stored series."""
    work = work or new_work_path(spark, "stream-query-series")
    points = series_points(spark, data_dir)
    requests = stream_dashboard.unique_requests(request_file_stream(spark, data_dir, pattern, max_files))
    run_to_end(requests.writeStream.foreachBatch(stream_dashboard.response_writer(points, sub(work, "responses")))
               .option("checkpointLocation", sub(work, "checkpoint")))
    return stream_dashboard.read_responses(spark, sub(work, "responses"))
