"""Counters on a stream: running-count points, and totals per kind.

A batch's counts are a blocked running count (many tasks, not one per kind) on top
of the totals of earlier batches, so they continue across batches and restarts. The
totals are the job's state: a small snapshot per batch in its checkpoint folder, which
others can read at any time, also while the job runs.

Points are appended to a history laid out by key. As every batch adds small files, the
history can be compacted into few sorted ones (see streaming.store).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from clickweave.operators.counters import kind_totals, running_counts
from clickweave.sources.clicks import canonical_clicks
from clickweave.streaming.batches import (BATCH, Sink, latest_snapshot, read_batches, read_parquet_or_none, snapshot_before,
                                          sub, write_batch, write_snapshot)
from clickweave.streaming.ingest import clean_rows
from clickweave.streaming.seen import drop_seen, with_ranges
from clickweave.streaming.store import current, publish, read_current

TOTAL_COLUMNS = ["key", "n", "max_ts_ms"]
POINT_COLUMNS = ["seq", "key", "ts_ms", "value"]
POINTS = "seq bigint, key string, ts_ms bigint, value bigint"


def add_prior_totals(points: DataFrame, prior: DataFrame | None) -> DataFrame:
    """Shifts a batch's running counts by the totals of earlier batches.

    ``prior`` has one row per counter kind, so broadcasting it is bounded by
    the event model, not by the data.
    """
    if prior is None:
        return points.select(*POINT_COLUMNS)
    p = F.broadcast(prior.select("key", F.col("n").alias("_n0"), F.col("max_ts_ms").alias("_m0")))
    return (points.join(p, "key", "left")
                  .select("seq", "key", F.greatest("ts_ms", "_m0").alias("ts_ms"),
                          (F.col("value") + F.coalesce("_n0", F.lit(0))).alias("value")))


def merge_totals(prior: DataFrame | None, delta: DataFrame) -> DataFrame:
    """Totals after adding a batch's per-key counts and largest times."""
    if prior is None:
        return delta.select(*TOTAL_COLUMNS)
    return (prior.alias("p").join(delta.alias("d"), "key", "full_outer")
                 .select("key", (F.coalesce("p.n", F.lit(0)) + F.coalesce("d.n", F.lit(0))).alias("n"),
                         F.greatest("p.max_ts_ms", "d.max_ts_ms").alias("max_ts_ms")))


def _totals(work: str) -> str:
    return sub(work, "checkpoint", "totals")


def counter_sink(work: str, with_points: bool = True) -> Sink:
    """Adds a batch to the totals and, unless only those are wanted, its points to the history."""
    def write(rows: DataFrame, batch_id: int) -> None:
        clicks = clean_rows(rows) if "outcome" in rows.columns else rows
        prior = snapshot_before(rows.sparkSession, _totals(work), batch_id, TOTAL_COLUMNS)
        if with_points:
            write_batch(add_prior_totals(running_counts(clicks), prior), sub(work, "history"), batch_id, partition_by=["key"])
        write_snapshot(merge_totals(prior, kind_totals(clicks)), _totals(work), batch_id)
    return write


def read_totals(spark: SparkSession, work: str) -> DataFrame | None:
    """Count and largest time per kind from the job's checkpoint folder alone, as of the
    last batch that was counted; None before the first one."""
    return latest_snapshot(spark, _totals(work), TOTAL_COLUMNS)


def read_history(spark: SparkSession, work: str) -> DataFrame:
    """Every stored point once: the compacted ones and those of later batches."""
    version = current(spark, sub(work, "compacted"))
    if version is None:
        return read_batches(spark, sub(work, "history"), POINTS)
    compacted = read_parquet_or_none(spark, sub(version.folder, "points")).select(*POINT_COLUMNS)
    return compacted.unionAll(spark.read.parquet(sub(work, "history")).where(F.col(BATCH) > version.upto).select(*POINT_COLUMNS))


def compact_history(spark: SparkSession, work: str) -> None:
    """Rewrites the history into few files per key, sorted by time, while the job may run on.

    Only batches whose totals are stored are taken, as their points are complete.
    Readers change over with one small file and find each point once before and after.
    """
    upto = spark.read.parquet(_totals(work)).agg(F.max(BATCH)).first()[0]
    version = current(spark, sub(work, "compacted"))
    new = spark.read.parquet(sub(work, "history")).where(F.col(BATCH) <= upto)
    if version is not None:
        new = new.where(F.col(BATCH) > version.upto).select(*POINT_COLUMNS).unionAll(
            spark.read.parquet(sub(version.folder, "points")).select(*POINT_COLUMNS))
    ordered = new.select(*POINT_COLUMNS).repartitionByRange("key", "ts_ms", "value").sortWithinPartitions("key", "ts_ms", "value")
    publish({"points": ordered}, sub(work, "compacted"), upto, partition_by=["key"])


def upsert_kind_totals(clicks_batch: DataFrame, store: str) -> DataFrame:
    """Merges one batch of click rows into the stored totals; returns the stored table.

    The store holds the totals and the ranges of seq values merged so far, and both
    change together. A seq merged before is skipped, so merging a batch twice, or
    again after a failure, changes nothing.
    """
    spark = clicks_batch.sparkSession
    seen, totals = (read_current(spark, store, name) for name in ("seen", "totals"))
    batch = drop_seen(canonical_clicks(clicks_batch).withColumn("partition", F.lit(0)), seen, "seq").persist()
    publish({"totals": merge_totals(totals, kind_totals(batch)).coalesce(1), "seen": with_ranges(seen, batch, "seq")}, store)
    batch.unpersist()
    return read_current(spark, store, "totals")
