"""Comparing the rows of a group with each other when groups have any size.

Rows that share a key are to be compared. A key with more rows than a task
should hold is dealt into shards, and every pair of its shards becomes a cell
of its own, so that no cell holds more than about two shards and each pair of
rows meets in some cell.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

# Rows of one key that stay together in a task.
SHARD_ROWS = 8192
# Rows worked on at a time, more only if a cell has more.
CHUNK_ROWS = 65_536


def deal_into_cells(df: DataFrame, key: str, spread: str, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """df with ``cell`` (bigint), ``shard`` (int) and ``within`` (boolean), ordered by cell in each partition.

    ``spread`` names the column whose hash picks a row's shard. ``within`` is
    false in a cell of two different shards, where only pairs across them are new.
    """
    hot = (df.groupBy(key).count().where(F.col("count") > shard_rows)
             .select(key, F.ceil(F.col("count") / shard_rows).cast("int").alias("_shards")))
    dealt = (df.join(hot, key, "left").withColumn("_shards", F.coalesce("_shards", F.lit(1)))
               .withColumn("shard", F.pmod(F.xxhash64(spread), F.col("_shards")).cast("int"))
               .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_shards") - 1))))
    cell = F.when(F.col("_shards") == 1, F.col(key)).otherwise(
        F.xxhash64(key, F.least("shard", "_other"), F.greatest("shard", "_other")))
    return (dealt.withColumn("cell", cell).withColumn("within", F.col("shard") == F.col("_other"))
                 .drop("_shards", "_other", key).repartition("cell").sortWithinPartitions("cell"))


def whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows ordered by cell as tables that hold each of their cells whole."""
    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows < CHUNK_ROWS:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        cells = table["cell"].to_numpy()
        cut = int(np.flatnonzero(cells != cells[-1])[-1]) + 1 if cells[0] != cells[-1] else 0
        if cut:
            yield table.slice(0, cut)
            held, rows = table.slice(cut).to_batches(), table.num_rows - cut
    if rows:
        yield pa.Table.from_batches(held).combine_chunks()
