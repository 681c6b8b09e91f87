"""Jobs over the typed click files (click_events).

All start from the valid clicks: UUID user ids (lower-cased), known kinds,
buttons with a known element, a time, each seq once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from clickweave.model import ADD_CREDIT, BUTTON_VIEW, LOGIN, LOGOUT, SHORT_SESSION_MS
from clickweave.operators import alerts, counters, patterns, selection
from clickweave.plans.inputs import click_rows, valid_clicks
from clickweave.session import new_work_path
from clickweave.sources import clicks as click_source
from clickweave.sources.topic import encode_clicks as encode


def clean_click_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid clicks in canonical form, each seq once."""
    return valid_clicks(spark, data_dir)


def with_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid clicks plus event_time, the TIMESTAMP of ts_ms."""
    return click_source.with_event_time(valid_clicks(spark, data_dir))


def filter_subtype(spark: SparkSession, data_dir: str, kind: str = LOGIN, elem: str | None = None) -> DataFrame:
    """Valid clicks of one kind (default login), optionally of one element."""
    return selection.filter_subtype(valid_clicks(spark, data_dir), kind, elem)


def button_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Button clicks as (seq, uuid, elem, timestamp)."""
    return selection.button_clicks(valid_clicks(spark, data_dir))


def filter_element(spark: SparkSession, data_dir: str, elem: str = ADD_CREDIT) -> DataFrame:
    """Button clicks of one element, AddCredit by default, by expression."""
    return selection.filter_element(selection.button_clicks(valid_clicks(spark, data_dir)), elem)


def register_button_view(spark: SparkSession, data_dir: str, name: str = BUTTON_VIEW) -> DataFrame:
    """Registers button clicks as a view and returns the view read by name."""
    return selection.register_button_view(valid_clicks(spark, data_dir), name)


def filter_element_sql(spark: SparkSession, data_dir: str, elem: str = ADD_CREDIT) -> DataFrame:
    """AddCredit button clicks by SQL text over the registered button view."""
    selection.register_button_view(valid_clicks(spark, data_dir), BUTTON_VIEW)
    return selection.filter_element_sql(spark, BUTTON_VIEW, elem)


def tag_event_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each click as its counter kind with a count of one."""
    return selection.tag_event_kind(valid_clicks(spark, data_dir))


def kind_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per kind: click count and latest event time."""
    return counters.kind_totals(valid_clicks(spark, data_dir))


def running_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One series point per click: running count and largest time so far per kind."""
    return counters.running_counts(click_rows(spark, data_dir), drop_repeats=True)


def followed_by(spark: SparkSession, data_dir: str, first=patterns.ADD_CREDIT_STEP,
                second=patterns.REQUEST_CARD_STEP, partition_by=("user_id",)) -> DataFrame:
    """Every (first step, later second step) pair per user; no time bound."""
    clicks = valid_clicks(spark, data_dir, reuse=True)
    return patterns.match_columns(patterns.followed_by(clicks, first, second, partition_by))


def followed_by_within(spark: SparkSession, data_dir: str, first=patterns.LOGIN_STEP,
                       second=patterns.LOGOUT_STEP, partition_by=("user_id",),
                       within_ms: int = SHORT_SESSION_MS) -> DataFrame:
    """Pairs per user whose gap is below within_ms (default login, logout, 5 s)."""
    return patterns.match_columns(patterns.followed_by(click_rows(spark, data_dir), first, second,
                                                       partition_by, within_ms=within_ms, drop_repeats=True))


def followed_by_global(spark: SparkSession, data_dir: str, within_ms: int = SHORT_SESSION_MS) -> DataFrame:
    """The bounded login-logout pattern across all users."""
    return followed_by_within(spark, data_dir, partition_by=(), within_ms=within_ms)


def select_matches(spark: SparkSession, data_dir: str, first_name: str = LOGIN,
                   second_name: str = LOGOUT) -> DataFrame:
    """Short-session matches with one struct column per named step."""
    pairs = patterns.followed_by(click_rows(spark, data_dir), patterns.LOGIN_STEP, patterns.LOGOUT_STEP,
                                 ["user_id"], within_ms=SHORT_SESSION_MS, drop_repeats=True)
    return patterns.select_matches(pairs, first_name, second_name)


def short_session_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.short_session_alerts(click_rows(spark, data_dir), drop_repeats=True)


def short_session_counts_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short sessions per UTC hour of their logout."""
    pairs = followed_by_within(spark, data_dir)
    hour = F.floor(F.col("second_ts_ms") / 3_600_000) * 3_600_000
    return pairs.groupBy(hour.cast("bigint").alias("hour_ms")).agg(F.count("*").alias("n_short_sessions"))


def short_session_next(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.short_session_alerts(click_rows(spark, data_dir), selection="next", drop_repeats=True)


def short_session_alerts_global(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.short_session_alerts(click_rows(spark, data_dir), per_user=False, drop_repeats=True)


def credit_intent_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.credit_intent_alerts(valid_clicks(spark, data_dir, reuse=True))


def credit_intent_next(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.credit_intent_alerts(valid_clicks(spark, data_dir, reuse=True), selection="next")


def credit_intent_alerts_global(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.credit_intent_alerts(valid_clicks(spark, data_dir, reuse=True), per_user=False)


def alert_counts_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.alert_counts_by_user(valid_clicks(spark, data_dir, reuse=True))


def encode_clicks(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes valid clicks as topic records to a folder and returns them read back."""
    out_dir = out_dir or new_work_path(spark, "encoded-clicks")
    encode(valid_clicks(spark, data_dir)).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir).select("seq", "key", "value", "topic", "timestamp")
