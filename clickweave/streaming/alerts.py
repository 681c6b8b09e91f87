"""Pattern alerts on a stream, up to date with every micro-batch.

Event time comes from ts_ms. An event up to ``delay`` behind the largest time
seen is on time (1 ms by default).

``alert_sinks`` has a sink per rule for jobs that share one reading of the stream (see
streaming.batches). New events meet each other and the earlier ones that still wait, by
the joins of the batch rules, so a busy user's events spread over many tasks. What waits is
kept below the job's checkpoint folder:

* A login until the watermark, the largest event time so far less the delay, is 5 s past it.
* An AddCredit click forever, as a RequestCard may follow at any time.
* A second step until the watermark has passed it, as no first step on time can precede it then.

``short_session_stream`` gives short sessions as a streaming DataFrame, for any sink. Login
and logout are joined on (user, 5 s bucket) with the time range ``login <= logout < login +
5 s``. Repeated events are dropped on each join side, keyed on (seq, event_time), so that
Spark evicts both states behind the watermark.

Matches with a late event may be missed; the rest are found exactly once.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from clickweave.functions.ordering import floor_div
from clickweave.functions.text import short_session_message
from clickweave.functions.timefmt import event_time
from clickweave.model import CLICK_COLUMNS, LOGIN, LOGOUT, SHORT_SESSION_MS
from clickweave.operators.alerts import ALERT_COLUMNS, credit_intent_alerts, short_session_alerts
from clickweave.operators.patterns import ADD_CREDIT_STEP, LOGIN_STEP, LOGOUT_STEP, REQUEST_CARD_STEP, Step, step_filter
from clickweave.streaming.batches import (BATCH, Sink, read_batches, read_parquet_or_none, snapshot_before, sub, write_batch,
                                          write_snapshot)
from clickweave.streaming.ingest import clean_rows

DEFAULT_DELAY = "1 millisecond"
ALERTS = "alert string, user_id string, first_seq bigint, second_seq bigint, gap_ms bigint, message string"


def timed_clicks(clicks: DataFrame, delay: str = DEFAULT_DELAY) -> DataFrame:
    """Valid clicks with event_time and a watermark; repeats are dropped per
    join side (see _side). Spark drops events at the watermark itself, so it
    trails by one millisecond more than the delay, the unit of event times."""
    return (clicks.withColumn("event_time", event_time(F.col("ts_ms")))
                  .withWatermark("event_time", f"{delay} 1 millisecond"))


def _side(clicks: DataFrame, kind: str, prefix: str) -> DataFrame:
    """One step's events, repeats dropped by (seq, event_time) so the dedupe
    state holds only this step's events and is evicted behind the watermark."""
    return (clicks.where(F.col("kind") == kind).dropDuplicates(["seq", "event_time"])
                  .select(*[F.col(c).alias(f"{prefix}_{c}") for c in ("seq", "user_id", "ts_ms", "event_time")]))


def _follows() -> F.Column:
    return (F.col("b_ts_ms") > F.col("a_ts_ms")) | \
        ((F.col("b_ts_ms") == F.col("a_ts_ms")) & (F.col("b_seq") > F.col("a_seq")))


def short_session_stream(timed: DataFrame, within_ms: int = SHORT_SESSION_MS) -> DataFrame:
    a = _side(timed, LOGIN, "a").withColumn("a_k", floor_div(F.col("a_ts_ms"), within_ms))
    own = floor_div(F.col("b_ts_ms"), within_ms)
    b = _side(timed, LOGOUT, "b").withColumn("b_k", F.explode(F.array(own, own - 1)))
    cond = ((F.col("a_user_id") == F.col("b_user_id")) & (F.col("a_k") == F.col("b_k"))
            & (F.col("b_event_time") >= F.col("a_event_time"))
            & (F.col("b_event_time") < F.col("a_event_time") + F.expr(f"INTERVAL {within_ms} MILLISECONDS"))
            & _follows())
    gap = F.col("b_ts_ms") - F.col("a_ts_ms")
    return a.join(b, cond, "inner").select(
        F.col("a_user_id").alias("user_id"), F.col("a_seq").alias("first_seq"), F.col("b_seq").alias("second_seq"),
        gap.alias("gap_ms"), short_session_message(F.col("a_user_id"), gap).alias("message"))


class Rule(NamedTuple):
    """An alert rule: its alerts among given clicks, its two steps, and how long a first
    step waits for the second (None: forever)."""
    alerts: Callable[[DataFrame], DataFrame]
    first: Step
    second: Step
    within_ms: int | None


RULES = {"short_session": Rule(short_session_alerts, LOGIN_STEP, LOGOUT_STEP, SHORT_SESSION_MS),
         "credit_intent": Rule(credit_intent_alerts, ADD_CREDIT_STEP, REQUEST_CARD_STEP, None)}


def _not_before(ts: Column, watermark: Column, wait_ms: int = 0) -> Column:
    """Whether the watermark is at most ``wait_ms`` past ts; true where there is no such time."""
    return F.coalesce(ts >= F.try_subtract(watermark, F.lit(wait_ms)), F.lit(True))


def rule_sink(rule: Rule, out: str, state: str, delay: str = DEFAULT_DELAY) -> Sink:
    """Adds the alerts whose later arrival is in a batch to ``out``; keeps what waits in ``state``."""
    firsts, seconds, times = (sub(state, name) for name in ("firsts", "seconds", "times"))
    delay_ms = F.unix_millis(F.timestamp_millis(F.lit(0)) + F.expr(f"INTERVAL '{delay}'"))

    def write(rows: DataFrame, batch_id: int) -> None:
        spark = rows.sparkSession
        clicks = (clean_rows(rows) if "outcome" in rows.columns else rows).select(CLICK_COLUMNS)
        first, second = (clicks.where(step_filter(step)) for step in (rule.first, rule.second))
        if rule.within_ms is None:
            earlier = read_parquet_or_none(spark, firsts) if batch_id else None
            waiting = None if earlier is None else earlier.where(F.col(BATCH) < batch_id).select(CLICK_COLUMNS)
        else:
            waiting = snapshot_before(spark, firsts, batch_id, CLICK_COLUMNS)
        unmatched = snapshot_before(spark, seconds, batch_id, CLICK_COLUMNS)
        found = rule.alerts((first if waiting is None else first.unionAll(waiting)).unionAll(second))
        if unmatched is not None:
            found = found.unionAll(rule.alerts(first.unionAll(unmatched)))
        write_batch(found.select(ALERT_COLUMNS), out, batch_id)

        latest = clicks.agg(F.max("ts_ms").alias("latest"))
        before = snapshot_before(spark, times, batch_id, ["latest"])
        write_snapshot(latest if before is None else latest.unionAll(before).agg(F.max("latest").alias("latest")), times, batch_id)
        reached = snapshot_before(spark, times, batch_id + 1, ["latest"]).first()[0]
        watermark = F.try_subtract(F.lit(reached).cast("long"), delay_ms)
        if rule.within_ms is None:
            write_batch(first, firsts, batch_id)
        else:
            kept = first if waiting is None else first.unionAll(waiting)
            write_snapshot(kept.where(_not_before(F.col("ts_ms"), watermark, rule.within_ms)), firsts, batch_id)
        kept = second if unmatched is None else second.unionAll(unmatched)
        write_snapshot(kept.where(_not_before(F.col("ts_ms"), watermark)), seconds, batch_id)
    return write


def alert_sinks(work: str, delay: str = DEFAULT_DELAY) -> dict[str, Sink]:
    """A sink per alert rule, each with its own output and state below ``work``."""
    return {name: rule_sink(rule, sub(work, "alerts", f"alert={name}"), sub(work, "checkpoint", "waiting", name), delay)
            for name, rule in RULES.items()}


def read_alerts(spark: SparkSession, work: str) -> DataFrame:
    return read_batches(spark, sub(work, "alerts"), ALERTS)


def alert_sink(alerts: DataFrame, out: str, checkpoint: str):
    """Appends alerts to a Parquet folder; the file sink's log makes it exactly-once."""
    return (alerts.select(*ALERT_COLUMNS).writeStream.outputMode("append").format("parquet")
            .option("path", out).option("checkpointLocation", checkpoint))
