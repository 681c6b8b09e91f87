"""How many events and alerts a watermark delay would put at risk.

A stream drops events that lie further behind than its watermark's delay. An
alert is at risk if at least one of its two events is dropped. Alerts are
counted, never listed: those at risk are all alerts less those whose events are
both on time. Only users with a late event can have any, so only their clicks
are counted, once as a whole and once per delay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from clickweave.model import SHORT_SESSION_MS
from clickweave.operators.blocked import running_count_and_max
from clickweave.operators.ordering import OFFSET_BLOCK
from clickweave.operators.patterns import (ADD_CREDIT_STEP, LOGIN_STEP, LOGOUT_STEP, REQUEST_CARD_STEP,
                                           count_followed_pairs)
from clickweave.operators.skew import salted_join
from clickweave.session import cut_lineage

ALL_EVENTS = -1


def with_behind(decoded: DataFrame, offset_block: int = OFFSET_BLOCK) -> DataFrame:
    """decoded with behind_ms: how far an event's time lies below the largest
    time at earlier offsets of its partition, 0 for one in order."""
    scanned = running_count_and_max(decoded, ["partition"], F.floor(F.col("offset") / offset_block), [F.col("offset")],
                                    "ts_ms", count_alias="_n", max_alias="_most", inclusive=False)
    behind = F.when(F.col("ts_ms") < F.col("_most"), F.col("_most") - F.col("ts_ms")).otherwise(F.lit(0))
    return scanned.withColumn("behind_ms", behind.cast("long")).drop("_n", "_most")


def watermark_risks(clicks: DataFrame, delays_ms: list[int], within_ms: int = SHORT_SESSION_MS) -> DataFrame:
    """Per delay: late events, and the short-session and credit-intent alerts with a late event.

    ``clicks`` holds each event once, with behind_ms. An event is late if it lies
    behind by more than the delay. Repeated delays count once; one without late
    events gives zeros.
    """
    delays = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(d).cast("long").alias("ms"))
                       for i, d in enumerate(sorted(set(delays_ms)))])

    def exceeded(behind: str):
        """Numbers of the delays that are shorter than a column."""
        return F.transform(F.filter(delays, lambda d: d.ms < F.col(behind)), lambda d: d.i)

    late = clicks.select(F.explode(exceeded("behind_ms")).alias("i")).groupBy("i").agg(F.count("*").alias("n_late"))
    worst = cut_lineage(clicks.groupBy("user_id").agg(F.max("behind_ms").alias("worst_ms"))
                              .where(F.col("worst_ms") > min(delays_ms)), "late-users")
    met = salted_join(clicks, worst, ["user_id"], split_hash=["seq"], how="inner").select(
        "a.user_id", "a.kind", "a.elem", "a.ts_ms", "a.seq", "a.behind_ms", "b.worst_ms")
    on_time = F.array_except(exceeded("worst_ms"), exceeded("behind_ms"))
    counted = cut_lineage(met.select("user_id", "kind", "elem", "ts_ms", "seq",
                                     F.explode(F.concat(F.array(F.lit(ALL_EVENTS)), on_time)).alias("i")), "timely-clicks")

    def at_risk(first, second, name: str, bound: int | None = None) -> DataFrame:
        pairs = count_followed_pairs(counted, first, second, ["user_id", "i"], within_ms=bound)
        everything = (pairs.where(F.col("i") == ALL_EVENTS).join(worst, "user_id")
                           .select(F.explode(exceeded("worst_ms")).alias("i"), "n_pairs"))
        kept = pairs.where(F.col("i") != ALL_EVENTS).select("i", (-F.col("n_pairs")).alias("n_pairs"))
        return everything.unionAll(kept).groupBy("i").agg(F.sum("n_pairs").alias(name))

    rows = clicks.sparkSession.range(1).select(F.inline(delays))
    for part in (late, at_risk(LOGIN_STEP, LOGOUT_STEP, "n_short_session", within_ms),
                 at_risk(ADD_CREDIT_STEP, REQUEST_CARD_STEP, "n_credit_intent")):
        rows = rows.join(part, "i", "left")
    return rows.select(F.col("ms").alias("delay_ms"), *[F.coalesce(n, F.lit(0)).cast("long").alias(n)
                                                       for n in ("n_late", "n_short_session", "n_credit_intent")])
