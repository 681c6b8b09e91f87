"""A click table of any size with the event generator's distribution.

Events are drawn in parallel from ``spark.range``: each row's user, kind and
gap come from seeded 64-bit hashes of its position, so a table is the same on
every run and for every partitioning. Times are a running sum of the gaps,
computed as a blocked prefix sum (a window per block plus the totals of
earlier blocks), so no single task orders the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from clickweave.model import ADD_CREDIT, BUTTON, LOGIN, LOGOUT, REQUEST_CARD

# The generator's event mix, as cumulative percentages: login 20%, logout 10%,
# AddCredit 30%, RequestCard 40%.
MIX = ((20, LOGIN, None), (30, LOGOUT, None), (60, BUTTON, ADD_CREDIT), (100, BUTTON, REQUEST_CARD))
# Default number of users and largest gap between two events (exclusive), in ms.
USERS = 10
MAX_INTERVAL_MS = 4000
START_MS = 1_770_000_000_000
BLOCK_ROWS = 1 << 20


def _draw(seed: int, salt: int, n: int) -> Column:
    """A uniform integer in [0, n) for each row, fixed by seed and salt."""
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(salt), F.col("id")), F.lit(n))


def _uuid(text: Column) -> Column:
    """UUID-shaped text from the md5 of ``text``."""
    h = F.md5(text)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def synthetic_clicks(spark: SparkSession, rows: int, users: int = USERS, max_interval_ms: int = MAX_INTERVAL_MS,
                     seed: int = 42, start_ms: int = START_MS, partitions: int | None = None,
                     block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``rows`` valid clicks (seq, user_id, kind, elem, ts_ms) in arrival order."""
    base = spark.range(0, rows, 1, partitions)
    pct = _draw(seed, 1, 100)
    kind = F.when(pct < MIX[0][0], F.lit(MIX[0][1])).when(pct < MIX[1][0], F.lit(MIX[1][1])).otherwise(F.lit(BUTTON))
    elem = F.when(pct >= MIX[1][0], F.when(pct < MIX[2][0], F.lit(ADD_CREDIT)).otherwise(F.lit(REQUEST_CARD)))
    drawn = base.select(
        F.col("id").alias("seq"),
        _uuid(F.concat(F.lit(f"user-{seed}-"), _draw(seed, 2, users).cast("string"))).alias("user_id"),
        kind.alias("kind"), elem.alias("elem"),
        _draw(seed, 3, max_interval_ms).alias("_gap"),
        F.floor(F.col("id") / block_rows).alias("_blk"))
    in_block = Window.partitionBy("_blk").orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    scanned = drawn.withColumn("_run", F.sum("_gap").over(in_block))
    earlier = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (drawn.groupBy("_blk").agg(F.sum("_gap").alias("_s"))
                    .select("_blk", F.coalesce(F.sum("_s").over(earlier), F.lit(0)).alias("_off")))
    return (scanned.join(offsets, "_blk")
                   .select("seq", "user_id", "kind", "elem",
                           (F.lit(start_ms) + F.col("_off") + F.col("_run")).cast("long").alias("ts_ms")))
