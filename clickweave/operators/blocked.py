"""Running aggregates over an ordered key without one task per key.

A window partitioned by a key sends the whole key to one task; with three
counter kinds or a handful of topic partitions that caps parallelism and a
hot key becomes one huge task. Here the order is cut into blocks:

1. each (key, block) is scanned by a window of its own,
2. a small per-(key, block) summary gets the totals of all earlier blocks,
3. the two are joined back on (key, block).

Step 1 shuffles on (key, block), so work spreads with the number of blocks.
The summary holds one row per non-empty block, far fewer than the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

BLOCK = "_blk"


def running_count_and_max(df: DataFrame, keys: list[str], block: Column, order: list[Column],
                          max_col: str, count_alias: str = "running_n",
                          max_alias: str = "running_max", inclusive: bool = True) -> DataFrame:
    """Adds the number of rows so far and the largest max_col so far, per key.

    Rows are taken in the order of ``order`` within each key; ``block`` must
    not decrease along that order. With ``inclusive`` the current row counts;
    otherwise only rows before it do (the max is NULL for a key's first row).
    """
    d = df.withColumn(BLOCK, block)
    part = [*keys, BLOCK]
    w = Window.partitionBy(*part).orderBy(*order)
    frame = w.rowsBetween(Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    scanned = (d.withColumn("_n_in", F.row_number().over(w) - (0 if inclusive else 1))
                .withColumn("_m_in", F.max(max_col).over(frame)))
    summary = scanned.groupBy(*part).agg(F.count(F.lit(1)).alias("_n_blk"), F.max(max_col).alias("_m_blk"))
    earlier = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*part,
                             F.coalesce(F.sum("_n_blk").over(earlier), F.lit(0)).alias("_n_before"),
                             F.max("_m_blk").over(earlier).alias("_m_before"))
    out = scanned.join(summary, part, "inner")
    return (out.withColumn(count_alias, (F.col("_n_in") + F.col("_n_before")).cast("long"))
               .withColumn(max_alias, F.greatest(F.col("_m_in"), F.col("_m_before")))
               .drop("_n_in", "_m_in", "_n_before", "_m_before", BLOCK))
