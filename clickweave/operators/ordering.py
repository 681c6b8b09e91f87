"""Events that break the ascending-time contract of their topic partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from clickweave.operators.blocked import running_count_and_max

# Width of a block of offsets for the per-partition running maximum.
OFFSET_BLOCK = 1 << 16


def out_of_order_events(decoded: DataFrame, offset_block: int = OFFSET_BLOCK) -> DataFrame:
    """Valid records whose ts_ms is below the largest ts_ms of earlier offsets
    in the same partition; equal times are in order.

    A topic has few partitions, so the running maximum is blocked by offset
    instead of running one window per partition.
    """
    scanned = running_count_and_max(
        decoded.select("seq", "partition", "offset", "ts_ms"), ["partition"],
        F.floor(F.col("offset") / offset_block), [F.col("offset")], "ts_ms",
        max_alias="max_before_ms", inclusive=False)
    return (scanned.where(F.col("ts_ms") < F.col("max_before_ms"))
                   .select("seq", "partition", "offset", "ts_ms", "max_before_ms",
                           (F.col("max_before_ms") - F.col("ts_ms")).alias("behind_ms")))
