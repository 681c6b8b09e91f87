"""How good the records of the click topic are."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from clickweave.functions.ordering import floor_div
from clickweave.sources.topic import ERRORS

DAY_MS = 86_400_000


def daily_failures(decoded: DataFrame) -> DataFrame:
    """Per UTC day of the record time and partition, a row for each kind of error.

    ``decoded`` has partition, timestamp and error of each record, once. Errors are
    counted in one pass, before anything is shuffled; share is n_failed / n_records.
    """
    day = (floor_div(F.unix_millis("timestamp"), DAY_MS) * DAY_MS).alias("day_ms")
    counts = decoded.groupBy(day, "partition").agg(
        F.count("*").alias("n_records"), *[F.count_if(F.col("error") == e).alias(e) for e in ERRORS])
    return (counts.unpivot(["day_ms", "partition", "n_records"], list(ERRORS), "error", "n_failed")
                  .select("day_ms", "partition", "error", "n_failed", "n_records", (F.col("n_failed") / F.col("n_records")).alias("share")))
