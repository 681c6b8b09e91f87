"""Stored tables that are replaced as a whole while others read them.

A version is written to a folder of its own; only then does a small file name it the
current one. Readers go by the newest of these files, so they see the old or the new
version, never a mix, and a write that broke off is never seen. Older versions stay
for readers that are still at them; clearing them is left to the storage's own rules.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession

from clickweave.streaming.batches import read_parquet_or_none, sub


def current(spark: SparkSession, store: str) -> Row | None:
    """The newest version: its number, folder and the batch it reaches to."""
    versions = read_parquet_or_none(spark, sub(store, "current"))
    return None if versions is None else versions.orderBy("version", ascending=False).first()


def publish(tables: dict[str, DataFrame], store: str, upto: int = -1, partition_by: list[str] | None = None) -> None:
    """Makes ``tables`` the store's next version, all at once.

    Two writers can't both take a version: the second one fails and changes nothing.
    """
    spark = next(iter(tables.values())).sparkSession
    last = current(spark, store)
    version = 1 if last is None else last.version + 1
    folder = sub(store, "versions", f"{version:08d}-{uuid.uuid4().hex[:12]}")
    for name, table in tables.items():
        table.write.partitionBy(*(partition_by or [])).parquet(sub(folder, name))
    (spark.createDataFrame([(folder, upto)], "folder string, upto bigint").coalesce(1)
          .write.parquet(sub(store, "current", f"version={version}")))


def read_current(spark: SparkSession, store: str, name: str) -> DataFrame | None:
    """One table of the newest version; None before the first."""
    version = current(spark, store)
    return None if version is None else read_parquet_or_none(spark, sub(version.folder, name))
