"""Typed click files: validation and canonical form.

A click file row is valid when its user id is UUID text, its kind is one of
login, logout or button, a button names a known element, and it has a time.
Rows with equal seq are repeated writes of one event and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from clickweave.functions.checks import valid_click
from clickweave.functions.timefmt import event_time
from clickweave.model import BUTTON, CLICK_COLUMNS


def canonical_clicks(df: DataFrame) -> DataFrame:
    """Valid rows in canonical form (lower-case user id, elem only on buttons).

    Stateless, so it serves batch and streaming input alike; repeated rows are
    left for the caller to collapse.
    """
    return (df.where(valid_click(F.col("user_id"), F.col("kind"), F.col("elem"), F.col("ts_ms")))
              .select("seq", F.lower("user_id").alias("user_id"), "kind",
                      F.when(F.col("kind") == BUTTON, F.col("elem")).alias("elem"), "ts_ms"))


def clean_click_events(df: DataFrame) -> DataFrame:
    """Each valid click once, keyed by seq.

    Filtering comes first so the dedupe shuffle carries only valid rows, and the
    kind and time checks reach the Parquet scan as pushed filters. Copies are
    identical rows, so which copy survives does not matter.
    """
    return canonical_clicks(df).dropDuplicates(["seq"]).select(*CLICK_COLUMNS)


def with_event_time(clicks: DataFrame, column: str = "event_time") -> DataFrame:
    """Adds the event time as a TIMESTAMP taken from ts_ms."""
    return clicks.withColumn(column, event_time(F.col("ts_ms")))
