"""The tables a job starts from, read and cleaned the same way everywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickweave.session import cut_lineage, read_table
from clickweave.sources.clicks import canonical_clicks, clean_click_events
from clickweave.sources.requests import decode_requests
from clickweave.sources.topic import decoded_records, read_clicks


def valid_clicks(spark: SparkSession, data_dir: str, reuse: bool = False) -> DataFrame:
    """Valid clicks of click_events, each seq once.

    With ``reuse`` the clean rows are written once to the shared folder and
    read from there, for plans that read them in several branches.
    """
    clicks = clean_click_events(read_table(spark, data_dir, "click_events"))
    return cut_lineage(clicks, "valid-clicks") if reuse else clicks


def click_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid clicks of click_events in canonical form, repeated rows not yet
    dropped; for operators that drop them on their own shuffle."""
    return canonical_clicks(read_table(spark, data_dir, "click_events"))


def topic_records(spark: SparkSession, data_dir: str, topic: str | None = None) -> DataFrame:
    """Records of the click topic, each once, with seq."""
    records = read_table(spark, data_dir, "click_topic")
    return read_clicks(records) if topic is None else read_clicks(records, topic)


def decoded_topic(spark: SparkSession, data_dir: str, topic: str | None = None,
                  with_raw: bool = False) -> DataFrame:
    """Records of the click topic decoded, each record once."""
    records = read_table(spark, data_dir, "click_topic")
    if topic is None:
        return decoded_records(records, with_raw=with_raw)
    return decoded_records(records, topic, with_raw=with_raw)


def series_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "series_points")


def decoded_requests(spark: SparkSession, data_dir: str, reuse: bool = True) -> DataFrame:
    """Requests decoded; with ``reuse`` written once, for plans that read them in several branches."""
    decoded = decode_requests(read_table(spark, data_dir, "dash_requests"))
    return cut_lineage(decoded, "requests") if reuse else decoded
