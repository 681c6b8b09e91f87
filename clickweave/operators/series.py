"""Operations on stored series points (key, ts_ms, value)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from clickweave.functions.ordering import floor_div

# Time span of one pre-sorted chunk when a series is gathered into a list.
CHUNK_MS = 3_600_000


def series_with_value(points: DataFrame, value: int | None) -> DataFrame:
    """Every point with its value replaced; key and time kept."""
    return points.select("key", "ts_ms", F.lit(value).cast("long").alias("value"))


def series_with_key(points: DataFrame, key: str, value: int | None = None, set_value: bool = False) -> DataFrame:
    """Every point moved to another key, and its value replaced when asked."""
    v = F.lit(value).cast("long") if (set_value or value is not None) else F.col("value")
    return points.select(F.lit(key).cast("string").alias("key"), "ts_ms", v.alias("value"))


def series_to_text(points: DataFrame, keyed: bool = True) -> DataFrame:
    """Points as text lines: 'ts,key,value', or 'DataPoint(timestamp=.., value=..)'.

    NULLs are written as null, numbers in plain decimal.
    """
    if keyed:
        line = F.format_string("%s,%s,%s", F.col("ts_ms"), F.col("key"), F.col("value"))
    else:
        line = F.format_string("DataPoint(timestamp=%s, value=%s)", F.col("ts_ms"), F.col("value"))
    return points.select(line.alias("line"))


def collect_series(points: DataFrame, chunk_ms: int = CHUNK_MS) -> DataFrame:
    """One ordered list of (ts_ms, value) per key; identical rows once.

    Lists are sorted in time chunks first, in parallel, and a key's chunks
    are then joined end to end, so no task sorts a whole busy series.
    """
    distinct = points.where(F.col("key").isNotNull()).select("key", "ts_ms", "value").distinct()
    chunks = (distinct.groupBy("key", F.floor(F.col("ts_ms") / chunk_ms).alias("_chunk"))
                      .agg(F.sort_array(F.collect_list(F.struct("ts_ms", "value"))).alias("_pts")))
    return (chunks.groupBy("key")
                  .agg(F.sort_array(F.collect_list(F.struct("_chunk", "_pts"))).alias("_chunks"))
                  .select("key", F.flatten(F.transform("_chunks", lambda c: c["_pts"])).alias("points"))
                  .withColumn("n_points", F.size("points").cast("long")))


def lookup_series(points: DataFrame, key: str) -> DataFrame:
    """One series' whole history by exact key; identical rows once."""
    return points.where(F.col("key") == F.lit(key)).select("key", "ts_ms", "value").distinct()


def list_series(points: DataFrame) -> DataFrame:
    """Names of the stored series, exactly as stored."""
    return points.where(F.col("key").isNotNull()).select("key").distinct()


def series_latest_value(points: DataFrame) -> DataFrame:
    """Per key, the latest point; ties on time go to the larger value."""
    return (points.where(F.col("key").isNotNull() & F.col("value").isNotNull())
                  .groupBy("key").agg(F.max(F.struct("ts_ms", "value")).alias("_p"))
                  .select("key", F.col("_p.ts_ms").alias("ts_ms"), F.col("_p.value").alias("value")))


HOUR_MS = 3_600_000


def increase_by_hour(points: DataFrame) -> DataFrame:
    """key, hour_ms and increase: events per series and UTC hour, from running counts.

    The level at a time is the largest value stored for it. A level below the one
    before means that the counter began again from 0. Levels are compared within
    each hour first and then between a series' hours, so that no task needs a
    busy series' whole history.
    """
    levels = (points.where("key is not null and value is not null").groupBy("key", "ts_ms")
                    .agg(F.max("value").alias("level"))
                    .withColumn("hour_ms", floor_div(F.col("ts_ms"), HOUR_MS) * HOUR_MS))

    def rise(level, before):
        return F.when(before.isNull() | (level < before), level).otherwise(level - before)

    before = F.lag("level").over(Window.partitionBy("key", "hour_ms").orderBy("ts_ms"))
    hours = (levels.withColumn("before", before).groupBy("key", "hour_ms")
                   .agg(F.sum(F.when(F.col("before").isNotNull(), rise(F.col("level"), F.col("before"))).otherwise(0)).alias("inner"),
                        F.min_by("level", "ts_ms").alias("first"), F.max_by("level", "ts_ms").alias("last")))
    last = F.lag("last").over(Window.partitionBy("key").orderBy("hour_ms"))
    return hours.withColumn("before", last).select("key", "hour_ms", (F.col("inner") + rise(F.col("first"), F.col("before"))).alias("increase"))


DAY_MS = 24 * HOUR_MS


def thin_out(points: DataFrame, keep_days: int = 7) -> DataFrame:
    """Points of the last days as they are, and of older ones only those that matter.

    A day is old if it lies keep_days or more before the day of the latest point. Of an
    old series, the level at a time is its largest value; it stays if it is the last of its
    hour, or on either side of a counter that began again, so that increase_by_hour gives
    the same for what is left. Levels are compared within each hour first and then
    between a series' hours, so that no task needs a busy series' whole history.
    """
    points = points.where("key is not null and value is not null").select("key", "ts_ms", "value").distinct()
    latest = points.agg(F.max("ts_ms")).first()[0]
    if latest is None:
        return points
    border = (latest // DAY_MS - keep_days + 1) * DAY_MS
    # The first recent level decides about the last old one, but an hour lies on one side of the border.
    levels = (points.where(F.col("ts_ms") < border).groupBy("key", "ts_ms").agg(F.max("value").alias("value"))
                    .withColumn("hour_ms", floor_div(F.col("ts_ms"), HOUR_MS) * HOUR_MS))
    inside = Window.partitionBy("key", "hour_ms").orderBy("ts_ms")
    ends = levels.groupBy("key", "hour_ms").agg(F.max_by("value", "ts_ms").alias("_last"))
    ends = ends.select("key", "hour_ms", F.lag("_last").over(Window.partitionBy("key").orderBy("hour_ms")).alias("_hour_before"))
    after = F.lead("value").over(inside)
    old = (levels.withColumn("_before", F.lag("value").over(inside)).withColumn("_after", after).join(ends, ["key", "hour_ms"])
                 .where(F.col("_after").isNull() | (F.col("_after") < F.col("value"))
                        | (F.coalesce("_before", "_hour_before") > F.col("value"))))
    return points.where(F.col("ts_ms") >= border).unionAll(old.select("key", "ts_ms", "value"))
