"""User sessions: from a login to the next logout, or to just before the next login.

A session is found from each event's latest login or logout before it. That
scan is cut into time blocks per user, and a small table carries the latest
login or logout over block edges, so a very busy user spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from clickweave.functions.ordering import floor_div
from clickweave.model import ADD_CREDIT, LOGIN, LOGOUT, REQUEST_CARD
from clickweave.operators.patterns import BLOCK_MS, ROWS_PER_BLOCK, block_width
from clickweave.operators.skew import salted_join

DAY_MS = 86_400_000


def user_sessions(clicks: DataFrame, block_ms: int = BLOCK_MS, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """One row per login: its session's length, end, button clicks and credit intent.

    ended_by is logout, login (the next login cut the session off) or open.
    credit_intent says whether a RequestCard click comes after an AddCredit
    click. Events outside sessions are left out; ``clicks`` holds each seq once.
    """
    mark = F.when(F.col("kind").isin(LOGIN, LOGOUT), F.struct("ts_ms", "seq", "kind"))
    events = (block_width(clicks, ["user_id"], "ts_ms", block_ms, rows_per_block)
              .withColumn("_blk", floor_div(F.col("ts_ms"), F.col("_width"))).withColumn("_mark", mark))
    before = (Window.partitionBy("user_id", "_blk").orderBy("ts_ms", "seq")
              .rowsBetween(Window.unboundedPreceding, -1))
    earlier = Window.partitionBy("user_id").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carried = (events.groupBy("user_id", "_blk").agg(F.max("_mark").alias("_last"))
                     .select("user_id", "_blk", F.last("_last", ignorenulls=True).over(earlier).alias("_carried")))
    placed = (events.withColumn("_in_block", F.last("_mark", ignorenulls=True).over(before))
                    .join(carried, ["user_id", "_blk"])
                    .withColumn("_before", F.coalesce("_in_block", "_carried")))
    # A login opens its own session and may also cut off the one before it.
    own = F.when(F.col("kind") == LOGIN, F.struct(F.col("seq").alias("login_seq"), F.col("ts_ms").alias("start_ms"),
                                                  F.lit("opens").alias("role")))
    running = F.when(F.col("_before.kind") == LOGIN,
                     F.struct(F.col("_before.seq").alias("login_seq"), F.col("_before.ts_ms").alias("start_ms"),
                              F.coalesce("elem", "kind").alias("role")))
    parts = placed.select("user_id", "ts_ms", "seq", F.inline(F.array_compact(F.array(own, running))))
    role, at = F.col("role"), F.struct("ts_ms", "seq")
    return (parts.groupBy("login_seq", "user_id", "start_ms")
                 .agg(F.max(F.when(role != LOGIN, F.col("ts_ms"))).alias("end_ms"),
                      F.max(role == LOGOUT).alias("_closed"), F.max(role == LOGIN).alias("_cut"),
                      F.count_if(role == ADD_CREDIT).alias("n_add_credit"),
                      F.count_if(role == REQUEST_CARD).alias("n_request_card"),
                      F.min(F.when(role == ADD_CREDIT, at)).alias("_first_add"),
                      F.max(F.when(role == REQUEST_CARD, at)).alias("_last_card"))
                 .select("login_seq", "user_id", "start_ms", "end_ms",
                         (F.col("end_ms") - F.col("start_ms")).alias("duration_ms"),
                         F.when(F.col("_closed"), LOGOUT).when(F.col("_cut"), LOGIN).otherwise("open").alias("ended_by"),
                         "n_add_credit", "n_request_card",
                         F.coalesce(F.col("_first_add") < F.col("_last_card"), F.lit(False)).alias("credit_intent")))


def credit_funnel(sessions: DataFrame) -> DataFrame:
    """Per UTC day of the login: sessions, their users, and how many sessions
    reach AddCredit and then RequestCard.

    Sessions are first added up per day and user, which makes the users
    countable without a set of them in one task.
    """
    day = (floor_div(F.col("start_ms"), DAY_MS) * DAY_MS).cast("long").alias("day_ms")
    per_user = (sessions.groupBy(day, "user_id")
                        .agg(F.count("*").alias("n"), F.count_if(F.col("n_add_credit") > 0).alias("add"),
                             F.count_if("credit_intent").alias("intent")))
    return per_user.groupBy("day_ms").agg(F.sum("n").alias("n_sessions"), F.count("*").alias("n_users"),
                                          F.sum("add").alias("n_add_credit"), F.sum("intent").alias("n_credit_intent"))


def open_credit_interest(clicks: DataFrame) -> DataFrame:
    """Users with an AddCredit click after their last RequestCard click, or without any such.

    since_ms and last_ms are the times of the first and last of these open clicks,
    n_add_credit their number. Clicks are in order of time, then seq. Each user's last
    RequestCard click is one row; the AddCredit clicks of very busy users are spread
    over several tasks to meet it.
    """
    at = F.struct("ts_ms", "seq")
    last_card = clicks.where(F.col("elem") == REQUEST_CARD).groupBy("user_id").agg(F.max(at).alias("_card"))
    adds = clicks.where(F.col("elem") == ADD_CREDIT).select("user_id", "ts_ms", "seq")
    met = salted_join(adds, last_card, ["user_id"], split_hash=["seq"], how="left").select("a.user_id", "a.ts_ms", "a.seq", "b._card")
    return (met.where(F.col("_card").isNull() | (at > F.col("_card"))).groupBy("user_id")
               .agg(F.min("ts_ms").alias("since_ms"), F.max("ts_ms").alias("last_ms"), F.count("*").alias("n_add_credit"),
                    F.max(F.col("_card").isNotNull()).alias("requested_before")))


def user_retention(clicks: DataFrame) -> DataFrame:
    """Per first day and each later day up to the last active one: how many of the
    users who first appeared on that first day are active then.

    Days are UTC days of ts_ms. Clicks are reduced to one row per user and day
    first, so repeated events don't matter and no user holds more rows than days.
    """
    day = floor_div(F.col("ts_ms"), DAY_MS).cast("long").alias("day")
    days = clicks.select("user_id", day).distinct()
    first = F.min("day").over(Window.partitionBy("user_id"))
    last = days.agg(F.max("day")).scalar()
    active = days.select(first.alias("first"), "day").groupBy("first", "day").agg(F.count("*").alias("n_active"))
    cohorts = (active.where(F.col("first") == F.col("day")).select("first", F.col("n_active").alias("n_users"))
                     .select("first", "n_users", F.explode(F.sequence("first", last)).alias("day")))
    return cohorts.join(active, ["first", "day"], "left").select(
        (F.col("first") * DAY_MS).alias("first_day_ms"), (F.col("day") - F.col("first")).cast("int").alias("days_later"),
        "n_users", F.coalesce("n_active", F.lit(0)).cast("long").alias("n_active"))
