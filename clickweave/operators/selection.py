"""Stateless selections over clicks; the same code serves batch and streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from clickweave.model import ADD_CREDIT, BUTTON, BUTTON_VIEW, LOGIN

BUTTON_COLUMNS = ["seq", "uuid", "elem", "timestamp"]


def filter_subtype(clicks: DataFrame, kind: str = LOGIN, elem: str | None = None) -> DataFrame:
    """Clicks of one kind, optionally of one element; both compared exactly."""
    cond = F.col("kind") == F.lit(kind)
    if elem is not None:
        cond = cond & (F.col("elem") == F.lit(elem))
    return clicks.where(cond)


def button_clicks(clicks: DataFrame) -> DataFrame:
    """Button clicks flattened to (seq, uuid, elem, timestamp)."""
    return (clicks.where(F.col("kind") == BUTTON)
                  .select("seq", F.col("user_id").alias("uuid"), "elem", F.col("ts_ms").alias("timestamp")))


def filter_element(buttons: DataFrame, elem: str = ADD_CREDIT) -> DataFrame:
    """Button rows of one element, by column expression."""
    return buttons.where(F.col("elem") == F.lit(elem))


def register_button_view(clicks: DataFrame, name: str = BUTTON_VIEW) -> DataFrame:
    """Registers the button rows as a temporary view and reads it back by name."""
    button_clicks(clicks).createOrReplaceTempView(name)
    return clicks.sparkSession.table(name)


def filter_element_sql(spark: SparkSession, view: str = BUTTON_VIEW, elem: str = ADD_CREDIT) -> DataFrame:
    """The same rows as filter_element, from SQL text over the registered view."""
    return spark.sql(f"SELECT * FROM {view} WHERE elem = :elem", args={"elem": elem})


def tag_event_kind(clicks: DataFrame) -> DataFrame:
    """Each click as (seq, kind_key, n = 1, ts_ms); both buttons count as button."""
    return clicks.select("seq", F.col("kind").alias("kind_key"), F.lit(1).cast("long").alias("n"), "ts_ms")
