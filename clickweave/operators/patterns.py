"""Two-step event patterns: "a first-step event, later a second-step event".

Event b follows event a when b.ts_ms > a.ts_ms, or the times tie and
b.seq > a.seq. Matches share the values of the partition columns (by default
the user); an empty list matches across all users.

Plans, chosen so that no user, however active, lands in a single task:

* Bounded (``within_ms``): an interval join. Time is cut into buckets of
  ``within_ms``; each second-step row is copied to its own bucket and the one
  before, and the join key is (partition columns, bucket). Every qualifying
  pair meets exactly once, and a busy user's rows spread over its buckets.
* Unbounded, every pair: the output is the product of a user's two step
  counts, so the work is bound to the output. Both sides of a key with many
  pairs are cut (``operators.skew.pair_join``), so its pairs spread evenly.
* Unbounded, next match only: a window per (key, time block) finds the next
  second-step event inside the block; a small per-block table carries the
  earliest second-step event of later blocks across block edges.
* Pair counts: counted without listing pairs, by running counts of first-step
  events at probe positions, again blocked by time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from clickweave.functions.ordering import floor_div, follows
from clickweave.model import ADD_CREDIT, BUTTON, CLICK_COLUMNS, LOGIN, LOGOUT, MAX_LONG, REQUEST_CARD
from clickweave.operators.skew import BROADCAST_ROW_LIMIT, SIDE_ROWS, pair_join

Step = tuple  # (kind, elem or None)

LOGIN_STEP: Step = (LOGIN, None)
LOGOUT_STEP: Step = (LOGOUT, None)
ADD_CREDIT_STEP: Step = (BUTTON, ADD_CREDIT)
REQUEST_CARD_STEP: Step = (BUTTON, REQUEST_CARD)

# Width of the time blocks used by the next-match and pair-count plans. Ten
# minutes keeps per-block windows large enough to run efficiently while a
# very busy user still spreads over many blocks.
BLOCK_MS = 600_000

PAIR_COLUMNS = [f"{side}_{c}" for side in ("a", "b") for c in CLICK_COLUMNS]
# A key with more events than this gets blocks narrower than BLOCK_MS, sized
# so that a block holds at most about this many of its events.
ROWS_PER_BLOCK = 1_000_000
# Busy keys are measured in steps of this length.
STEP_MS = 1000


def block_width(events: DataFrame, keys: list[str], ts: str, block_ms: int = BLOCK_MS,
                rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """events with ``_width``: block_ms, or less for a key with many events.

    The width of such a busy key follows from its fullest second, so that no
    block, not even one in a burst, holds more than about rows_per_block of its
    events. Only events of one millisecond cannot be parted.
    """
    busy = (events.groupBy(*keys).agg(F.count("*").alias("_n"))
                  .where(F.col("_n") > rows_per_block).select(*keys, F.lit(True).alias("_busy")))
    n_busy = busy.count()
    if not n_busy:
        return events.withColumn("_width", F.lit(block_ms).cast("long"))

    def small(side: DataFrame) -> DataFrame:
        return F.broadcast(side) if n_busy <= BROADCAST_ROW_LIMIT else side

    candidates = events.join(small(busy), keys, "left_semi") if keys else events
    steps = candidates.groupBy(*keys, floor_div(F.col(ts), STEP_MS).alias("_step")).agg(F.count("*").alias("_n"))
    fullest = F.max("_n")
    widths = steps.groupBy(*keys).agg(
        F.when(fullest > rows_per_block, 1)
         .otherwise(F.least(F.lit(block_ms), STEP_MS * F.floor(rows_per_block / fullest)))
         .cast("long").alias("_busy_width"))
    joined = events.join(small(widths), keys, "left") if keys else events.crossJoin(F.broadcast(widths))
    return joined.withColumn("_width", F.coalesce("_busy_width", F.lit(block_ms).cast("long"))).drop("_busy_width")


def step_filter(step: Step) -> Column:
    kind, elem = step
    cond = F.col("kind") == F.lit(kind)
    if elem is not None:
        cond = cond & (F.col("elem") == F.lit(elem))
    return cond


def _side(clicks: DataFrame, step: Step, prefix: str, partition_by: list[str]) -> DataFrame:
    return clicks.where(step_filter(step)).select(
        *[F.col(k).alias(f"_p{i}") for i, k in enumerate(partition_by)],
        *[F.col(c).alias(f"{prefix}_{c}") for c in CLICK_COLUMNS])


def _follows(a: str = "a", b: str = "b") -> Column:
    return follows(F.col(f"{a}.a_ts_ms"), F.col(f"{a}.a_seq"), F.col(f"{b}.b_ts_ms"), F.col(f"{b}.b_seq"))


def _pair_select(a: str = "a", b: str = "b") -> list[Column]:
    return [F.col(f"{a}.a_{c}").alias(f"a_{c}") for c in CLICK_COLUMNS] + \
           [F.col(f"{b}.b_{c}").alias(f"b_{c}") for c in CLICK_COLUMNS]


def followed_by(clicks: DataFrame, first: Step = ADD_CREDIT_STEP, second: Step = REQUEST_CARD_STEP,
                partition_by: list[str] | tuple = ("user_id",), within_ms: int | None = None,
                selection: str = "all", block_ms: int = BLOCK_MS,
                rows_per_split: int = SIDE_ROWS, drop_repeats: bool = False,
                rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Pairs (a, b) of a first-step event a and a second-step event b after it.

    Returns flat columns a_seq, a_user_id, a_kind, a_elem, a_ts_ms and the same
    with prefix b_. ``selection="all"`` keeps every pair; ``"next"`` keeps, per
    first-step event, only the earliest second-step event after it (and, when
    bounded, only if that event is within the bound).

    With ``drop_repeats`` the input may hold a click more than once (whole
    copies of a row). A bounded pattern then drops the copies on the join's own
    shuffle, instead of a separate dedupe shuffle before it; the other plans
    drop them first.
    """
    partition_by = list(partition_by)
    if within_ms is not None and within_ms <= 0:
        raise ValueError("within_ms must be positive")
    if selection not in ("all", "next"):
        raise ValueError("selection is 'all' or 'next'")
    if drop_repeats and within_ms is None:
        clicks, drop_repeats = clicks.distinct(), False
    a = _side(clicks, first, "a", partition_by)
    b = _side(clicks, second, "b", partition_by)
    pkeys = [f"_p{i}" for i in range(len(partition_by))]
    if within_ms is not None:
        return _bounded(a, b, pkeys, within_ms, selection, drop_repeats, rows_per_split)
    if selection == "next":
        return _next_unbounded(a, b, pkeys, block_ms, rows_per_block)
    return pair_join(a, b, pkeys, _follows(), "a_seq", "b_seq", rows_per_split).select(*_pair_select())


def _bounded(a: DataFrame, b: DataFrame, pkeys: list[str], within_ms: int, selection: str,
             drop_repeats: bool = False, rows_per_split: int = SIDE_ROWS) -> DataFrame:
    a = a.withColumn("_k", floor_div(F.col("a_ts_ms"), within_ms))
    own = floor_div(F.col("b_ts_ms"), within_ms)
    b = b.withColumn("_k", F.explode(F.array(own, own - 1)))
    if drop_repeats and not pkeys:
        a, b = a.distinct(), b.distinct()
    elif drop_repeats:
        # Copies of a click share its join key, so after hashing on the key a
        # distinct needs no shuffle of its own, and the join reuses the layout.
        a = a.repartition(*pkeys, "_k").distinct()
        b = b.repartition(*pkeys, "_k").distinct()
    cond = _follows() & (F.col("b.b_ts_ms") - F.col("a.a_ts_ms") < F.lit(within_ms))
    if pkeys:
        for k in [*pkeys, "_k"]:
            cond = cond & (F.col(f"a.{k}") == F.col(f"b.{k}"))
        pairs = a.alias("a").join(b.alias("b"), cond, "inner")
    else:  # across users a bucket grows with the traffic
        pairs = pair_join(a, b, ["_k"], cond, "a_seq", "b_seq", rows_per_split)
    if selection == "all":
        return pairs.select(*_pair_select())
    # Every candidate of one first-step event sits in its (keys, bucket) group,
    # so grouping by that key and the event needs no further shuffle.
    group = [F.col(f"a.{k}") for k in pkeys] + [F.col("a._k")] + \
            [F.col(f"a.a_{c}").alias(f"a_{c}") for c in CLICK_COLUMNS]
    best = F.min(F.struct(*[F.col(f"b.b_{c}") for c in ("ts_ms", "seq", "user_id", "kind", "elem")]))
    return (pairs.groupBy(*group).agg(best.alias("_b"))
                 .select(*[F.col(f"a_{c}") for c in CLICK_COLUMNS],
                         *[F.col(f"_b.b_{c}").alias(f"b_{c}") for c in CLICK_COLUMNS]))


def _next_unbounded(a: DataFrame, b: DataFrame, pkeys: list[str], block_ms: int,
                    rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    a_struct = F.struct(*[F.col(f"a_{c}") for c in CLICK_COLUMNS])
    b_struct = F.struct(*[F.col(f"b_{c}") for c in CLICK_COLUMNS])
    ev = (a.select(*pkeys, F.col("a_ts_ms").alias("_ts"), F.col("a_seq").alias("_seq"),
                   a_struct.alias("_a"), F.lit(None).cast(_struct_type(b, "b")).alias("_b"))
           .unionByName(b.select(*pkeys, F.col("b_ts_ms").alias("_ts"), F.col("b_seq").alias("_seq"),
                                 F.lit(None).cast(_struct_type(a, "a")).alias("_a"), b_struct.alias("_b"))))
    ev = block_width(ev, pkeys, "_ts", block_ms, rows_per_block)
    ev = ev.withColumn("_blk", floor_div(F.col("_ts"), F.col("_width"))).drop("_width")
    # The next second-step event inside the block, scanning backwards in time.
    later = (Window.partitionBy(*pkeys, "_blk").orderBy(F.col("_ts").desc(), F.col("_seq").desc())
             .rowsBetween(Window.unboundedPreceding, -1))
    scanned = ev.withColumn("_nb", F.last("_b", ignorenulls=True).over(later)).where(F.col("_a").isNotNull())
    # Per block holding first-step events: the earliest second-step event of
    # any later block, from one row per non-empty block.
    block_first = (ev.where(F.col("_b").isNotNull()).groupBy(*pkeys, "_blk")
                     .agg(F.min(F.struct(F.col("_ts").alias("t"), F.col("_seq").alias("s"),
                                         F.col("_b").alias("e"))).alias("_fb"))
                     .select(*pkeys, "_blk", F.col("_fb.e").alias("_fb"), F.lit(0).alias("_ask")))
    asks = (ev.where(F.col("_a").isNotNull()).select(*pkeys, "_blk").distinct()
              .select(*pkeys, "_blk", F.lit(None).cast(_struct_type(b, "b")).alias("_fb"), F.lit(1).alias("_ask")))
    after_block = (Window.partitionBy(*pkeys).orderBy(F.col("_blk").desc(), F.col("_ask").desc())
                   .rowsBetween(Window.unboundedPreceding, -1))
    answers = (block_first.unionByName(asks)
               .withColumn("_later", F.last("_fb", ignorenulls=True).over(after_block))
               .where(F.col("_ask") == 1)
               .select(*pkeys, "_blk", "_later"))
    nb = F.coalesce(F.col("_nb"), F.col("_later"))
    return (scanned.join(answers, [*pkeys, "_blk"], "left")
                   .where(nb.isNotNull())
                   .select(*[F.col(f"_a.a_{c}").alias(f"a_{c}") for c in CLICK_COLUMNS],
                           *[nb.getField(f"b_{c}").alias(f"b_{c}") for c in CLICK_COLUMNS]))


def _struct_type(side: DataFrame, prefix: str) -> T.StructType:
    fields = {f.name: f.dataType for f in side.schema.fields}
    return T.StructType([T.StructField(f"{prefix}_{c}", fields[f"{prefix}_{c}"]) for c in CLICK_COLUMNS])


def count_followed_pairs(clicks: DataFrame, first: Step, second: Step,
                         partition_by: list[str] | tuple = ("user_id",), within_ms: int | None = None,
                         block_ms: int = BLOCK_MS, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Per partition key, the number of pairs followed_by would list.

    For each second-step event b, the first-step events before it are a
    running count at b's position; with a bound, those at or before
    b.ts_ms - within_ms are subtracted by a second probe. Running counts are
    blocked by time: a window per (key, block) plus the counts of earlier
    blocks from a per-block summary. Linear in the input, whatever the
    number of pairs.
    """
    partition_by = list(partition_by)
    pk = [F.col(k) for k in partition_by]
    a = clicks.where(step_filter(first)).select(*pk, "ts_ms", "seq", F.lit(1).alias("_a"), F.lit(0).alias("_sign"))
    b = clicks.where(step_filter(second))
    probes = b.select(*pk, "ts_ms", "seq", F.lit(0).alias("_a"), F.lit(1).alias("_sign"))
    if within_ms is not None:
        probes = probes.unionByName(b.select(*pk, (F.col("ts_ms") - F.lit(within_ms)).alias("ts_ms"),
                                             F.lit(MAX_LONG).alias("seq"), F.lit(0).alias("_a"),
                                             F.lit(-1).alias("_sign")))
    ev = block_width(a.unionByName(probes), partition_by, "ts_ms", block_ms, rows_per_block)
    ev = ev.withColumn("_blk", floor_div(F.col("ts_ms"), F.col("_width"))).drop("_width")
    w = (Window.partitionBy(*partition_by, "_blk").orderBy("ts_ms", "seq", F.col("_a").desc())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    per_block = (ev.withColumn("_c", F.sum("_a").over(w))
                   .groupBy(*partition_by, "_blk")
                   .agg(F.sum(F.col("_c") * F.col("_sign")).alias("_s1"),
                        F.sum("_sign").alias("_s2"), F.sum("_a").alias("_na")))
    earlier = Window.partitionBy(*partition_by).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    return (per_block.withColumn("_off", F.coalesce(F.sum("_na").over(earlier), F.lit(0)))
                     .groupBy(*partition_by)
                     .agg(F.sum(F.col("_s1") + F.col("_s2") * F.col("_off")).cast("long").alias("n_pairs")))


def match_columns(pairs: DataFrame) -> DataFrame:
    """followed_by's pairs as first/second user, seq and time columns."""
    return pairs.select(F.col("a_user_id").alias("first_user_id"), F.col("b_user_id").alias("second_user_id"),
                        F.col("a_seq").alias("first_seq"), F.col("b_seq").alias("second_seq"),
                        F.col("a_ts_ms").alias("first_ts_ms"), F.col("b_ts_ms").alias("second_ts_ms"))


def select_matches(pairs: DataFrame, first_name: str = LOGIN, second_name: str = LOGOUT) -> DataFrame:
    """One row per match: a struct column per named step, plus the gap."""
    return pairs.select(F.struct(*[F.col(f"a_{c}").alias(c) for c in CLICK_COLUMNS]).alias(first_name),
                        F.struct(*[F.col(f"b_{c}").alias(c) for c in CLICK_COLUMNS]).alias(second_name),
                        (F.col("b_ts_ms") - F.col("a_ts_ms")).alias("gap_ms"))
