"""Exactly-once bookkeeping for ``foreachBatch`` sinks, and one source for many sinks.

A micro-batch may run again after a failure, with the same rows and the same
batch id. Outputs are therefore written as partitions ``batch=<id>`` with
dynamic partition overwrite: a retry replaces its own partition and nothing
else. State carried from batch to batch (running totals, largest times, ranges of
seen positions) is kept the same way, as one small snapshot per batch; a batch
reads the snapshot of the batch before it, so a retried batch sees the state it saw
first.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from clickweave.streaming.seen import RANGE_COLUMNS, drop_seen, with_ranges

BATCH = "batch"
# Takes the new rows of a micro-batch and its id; writing twice must change nothing.
Sink = Callable[[DataFrame, int], None]


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Writes one micro-batch's rows; a retry of the batch replaces them."""
    (df.withColumn(BATCH, F.lit(batch_id).cast("long"))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*(partition_by or []), BATCH).parquet(path))


def write_snapshot(df: DataFrame, path: str, batch_id: int) -> None:
    """A batch's state as a single file, which readers see whole or not at all."""
    write_batch(df.coalesce(1), path, batch_id)


def read_parquet_or_none(spark: SparkSession, path: str, base: str | None = None) -> DataFrame | None:
    try:
        return (spark.read.option("basePath", base) if base else spark.read).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Every batch written to path, in the columns of ``schema``; no rows if none has any."""
    df = read_parquet_or_none(spark, path)
    empty = spark.createDataFrame([], schema)
    return empty if df is None else df.select(*empty.columns)


def snapshot_before(spark: SparkSession, path: str, batch_id: int, columns: list[str]) -> DataFrame | None:
    """The snapshot of the batch before batch_id, or None for the first.

    It is opened by its name, so that a stream's many snapshots are not listed.
    """
    df = read_parquet_or_none(spark, sub(path, f"{BATCH}={batch_id - 1}")) if batch_id else None
    return None if df is None else df.select(*columns)


def latest_snapshot(spark: SparkSession, path: str, columns: list[str]) -> DataFrame | None:
    """The newest snapshot under path, also while a stream adds further ones."""
    df = read_parquet_or_none(spark, path)
    latest = None if df is None else df.agg(F.max(BATCH)).first()[0]
    return None if latest is None else df.where(F.col(BATCH) == latest).select(*columns)


def shared_batch(work: str, read: Callable[[DataFrame], DataFrame], sinks: dict[str, Sink], position: str = "offset",
                 landed: str = "landed", partition_by: list[str] | None = None) -> Sink:
    """foreachBatch function that reads a micro-batch once and hands it to every sink.

    ``read`` decodes the batch's records; its rows need ``partition`` and the column
    ``position``. Positions taken up before are dropped by the ranges kept so far, the
    new rows are written below ``work`` once, and each sink gets them from there. A
    sink that finished is noted, so that after a failure between two sinks the batch
    runs again for the others only. The ranges come last and close the batch.
    """
    ranges = sub(work, "checkpoint", "seen")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen = snapshot_before(spark, ranges, batch_id, RANGE_COLUMNS)
        write_batch(drop_seen(read(batch), seen, position), sub(work, landed), batch_id, partition_by)
        folders = sub(work, landed, *["*"] * len(partition_by or []), f"{BATCH}={batch_id}")
        rows = read_parquet_or_none(spark, folders, sub(work, landed))
        if rows is None:  # a batch without new rows still passes on every sink's state
            rows = spark.createDataFrame([], read(batch).schema)
        for name, sink in sinks.items():
            done = sub(work, "checkpoint", "done", name, f"{BATCH}={batch_id}")
            if read_parquet_or_none(spark, done) is None:
                sink(rows, batch_id)
                spark.range(1).write.mode("overwrite").parquet(done)
        write_snapshot(with_ranges(seen, rows, position), ranges, batch_id)
    return write


def start_shared(records: DataFrame, work: str, writer: Sink):
    """A writeStream of ``records`` through a function of shared_batch."""
    return records.writeStream.foreachBatch(writer).option("checkpointLocation", sub(work, "checkpoint"))


def run_to_end(writer) -> None:
    """Starts a writeStream with an available-now trigger and waits for it.

    Everything present in the source when the query starts is processed,
    possibly over several micro-batches, then the query stops.
    """
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def sub(path: str, *names: str) -> str:
    return os.path.join(path, *names)
