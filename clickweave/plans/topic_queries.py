"""Jobs over the raw click topic (click_topic): reading, decoding, ingest and
the three jobs of the event model (button SQL, alerts, counters).

The ingest step is shared: the jobs first land the topic as a clean typed
click table, which cuts the lineage and lets each later output read a
written table instead of decoding the payloads again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from clickweave.model import ADD_CREDIT, BUTTON_VIEW, CLICK_COLUMNS, DEFAULT_TOPIC
from clickweave.operators import alerts, counters, quality, selection, sessions
from clickweave.operators.lateness import watermark_risks, with_behind
from clickweave.operators.ordering import out_of_order_events as find_out_of_order
from clickweave.plans.inputs import decoded_topic, topic_records
from clickweave.session import cut_lineage, new_work_path, read_table, spread_to_cluster
from clickweave.sources import topic as topic_source

QUARANTINE_COLUMNS = ["seq", "partition", "offset", "error", "raw"]
OUTCOME = "outcome"
# Watermark delays to choose between: from a millisecond to a day.
WATERMARK_DELAYS_MS = (1, 1000, 60_000, 3_600_000, 86_400_000)


def read_clicks(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Each record of the topic once, all columns plus seq."""
    return topic_records(spark, data_dir, topic).select(
        "key", "value", "topic", "partition", "offset", "timestamp", "timestampType", "seq")


def decode_clicks(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Each record decoded to a click, or flagged with the first failed check."""
    return decoded_topic(spark, data_dir, topic).select(*topic_source.DECODED_COLUMNS)


def dedupe_click_events(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Valid decoded clicks with producer retries collapsed to the first seq."""
    return topic_source.dedupe_click_events(topic_source.valid_clicks(decoded_topic(spark, data_dir, topic)))


def out_of_order_events(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Valid records whose time falls behind an earlier record of their partition."""
    valid = decoded_topic(spark, data_dir, topic).where(F.col("error").isNull())
    # The running maximum reads its input twice; decode the payloads only once.
    return find_out_of_order(cut_lineage(valid.select("seq", "partition", "offset", "ts_ms"), "decoded-times"))


def ingest(decoded: DataFrame, out_dir: str) -> str:
    """Writes decoded records as clean clicks and the quarantine, in one pass.

    ``decoded`` comes from decoded_records with the raw payload text. Both
    outputs go to one table partitioned by outcome (clean or quarantine). The
    write overwrites, so running it again on the same input leaves the same
    table.
    """
    ok = F.col("error").isNull()
    landed = decoded.select(
        "seq", "user_id", "kind", "elem", "ts_ms",
        F.when(~ok, F.col("partition")).alias("partition"), F.when(~ok, F.col("offset")).alias("offset"),
        "error", "raw", F.when(ok, F.lit("clean")).otherwise(F.lit("quarantine")).alias(OUTCOME))
    landed.write.mode("overwrite").partitionBy(OUTCOME).parquet(out_dir)
    return out_dir


def read_landed(spark: SparkSession, out_dir: str, outcome: str) -> DataFrame:
    """One outcome of an ingest; the filter prunes to that partition folder."""
    columns = CLICK_COLUMNS if outcome == "clean" else QUARANTINE_COLUMNS
    return spark.read.parquet(out_dir).where(F.col(OUTCOME) == outcome).select(*columns)


def ingest_click_topic(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC,
                       out_dir: str | None = None) -> DataFrame:
    """Lands the topic as a clean click table plus a quarantine; returns the clean rows."""
    out_dir = ingest(decoded_topic(spark, data_dir, topic, with_raw=True), out_dir or new_work_path(spark, "ingest"))
    return read_landed(spark, out_dir, "clean")


def quarantine_bad_clicks(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC,
                          out_dir: str | None = None) -> DataFrame:
    """Lands the topic and returns the quarantine: failed records, reason and payload."""
    out_dir = ingest(decoded_topic(spark, data_dir, topic, with_raw=True), out_dir or new_work_path(spark, "ingest"))
    return read_landed(spark, out_dir, "quarantine")


def landed_clicks(spark: SparkSession, data_dir: str, topic: str, work: str) -> DataFrame:
    """The topic's valid clicks, written once below work; failed records are left out."""
    path = os.path.join(work, "clicks")
    topic_source.valid_clicks(decoded_topic(spark, data_dir, topic)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def sql_button_job(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC,
                   out_dir: str | None = None) -> DataFrame:
    """Button clicks as the view button_clicks; AddCredit rows selected by
    expression and by SQL text, each branch written to its own output."""
    work = out_dir or new_work_path(spark, "sql-button-job")
    clicks = landed_clicks(spark, data_dir, topic, work)
    view = selection.register_button_view(clicks, BUTTON_VIEW)
    branches = {
        "expression": selection.filter_element(view, ADD_CREDIT),
        "sql": selection.filter_element_sql(spark, BUTTON_VIEW, ADD_CREDIT),
    }
    outs = []
    for name, df in branches.items():
        path = os.path.join(work, f"branch={name}")
        df.write.mode("overwrite").parquet(path)
        outs.append(spark.read.parquet(path).select(F.lit(name).alias("branch"), *selection.BUTTON_COLUMNS))
    return outs[0].unionByName(outs[1])


def cep_alert_job(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC,
                  out_dir: str | None = None) -> DataFrame:
    """Per-user short-session and credit-intent alerts, each written to its own output."""
    work = out_dir or new_work_path(spark, "cep-alert-job")
    clicks = landed_clicks(spark, data_dir, topic, work)
    outputs = {
        "short_session": alerts.short_session_alerts(clicks),
        "credit_intent": alerts.credit_intent_alerts(clicks),
    }
    parts = []
    for name, df in outputs.items():
        path = os.path.join(work, f"alert={name}")
        df.write.mode("overwrite").parquet(path)
        parts.append(spark.read.parquet(path).select(F.lit(name).alias("alert"), *alerts.ALERT_COLUMNS))
    return parts[0].unionByName(parts[1])


def queryable_counter_job(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC,
                          out_dir: str | None = None) -> DataFrame:
    """Running counts per kind, every point stored in a history laid out by key,
    plus a totals table (count and latest time per key) readable by others."""
    work = out_dir or new_work_path(spark, "counter-job")
    clicks = landed_clicks(spark, data_dir, topic, work)
    history = os.path.join(work, "series_history")
    counters.running_counts(clicks).write.mode("overwrite").partitionBy("key").parquet(history)
    counters.kind_totals(clicks).write.mode("overwrite").parquet(os.path.join(work, "totals"))
    return spark.read.parquet(history).select("seq", "key", "ts_ms", "value")


def user_sessions_job(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Each user's sessions from login to logout, with button clicks and credit intent."""
    return sessions.user_sessions(cut_lineage(dedupe_click_events(spark, data_dir, topic), "session-clicks"))


def credit_funnel_by_day(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Per day: sessions, those with an AddCredit click, and those that go on to RequestCard."""
    return sessions.credit_funnel(user_sessions_job(spark, data_dir, topic))


def click_topic_daily_quality(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Per day and partition, how many records fail decoding, by reason."""
    records = spread_to_cluster(topic_source.select_topic(read_table(spark, data_dir, "click_topic"), topic))
    decoded = topic_source.decode_clicks(records, keep=["partition", "timestamp"])
    return quality.daily_failures(decoded.select("seq", "partition", "timestamp", "error").distinct())


def open_credit_interest_job(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Users who clicked AddCredit after their last RequestCard click, for follow-up."""
    return sessions.open_credit_interest(cut_lineage(dedupe_click_events(spark, data_dir, topic), "interest-clicks"))


def user_retention_by_day(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """How many of the users who first appear on a day come back on each later day."""
    clicks = topic_source.valid_clicks(decoded_topic(spark, data_dir, topic))
    return sessions.user_retention(cut_lineage(clicks.select("user_id", "ts_ms"), "active-users"))


def watermark_delay_report(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC,
                           delays_ms: tuple[int, ...] = WATERMARK_DELAYS_MS) -> DataFrame:
    """For several watermark delays, the late events and the alerts they put at risk."""
    valid = decoded_topic(spark, data_dir, topic).where(F.col("error").isNull())
    clicks = cut_lineage(valid.select(*CLICK_COLUMNS, "partition", "offset"), "delay-clicks")
    return watermark_risks(cut_lineage(with_behind(clicks), "delay-behind"), list(delays_ms))
