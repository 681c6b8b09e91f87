"""Which positions of a stream were taken up before, kept as ranges.

A topic delivers a partition's offsets nearly without gaps, so the offsets taken up
so far are a few ranges per partition, however many records there were. A record
is new if no range holds its position. The ranges grow with the gaps alone; the
work of a micro-batch grows with the batch and the ranges near it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from clickweave.functions.ordering import floor_div

RANGE_COLUMNS = ["partition", "first", "last"]
# Positions that are compared with ranges, or made into ranges, as one group.
SPAN = 4096


def _span(position: Column) -> Column:
    return floor_div(position, SPAN).alias("_span")


def drop_seen(rows: DataFrame, seen: DataFrame | None, position: str = "offset") -> DataFrame:
    """Rows whose (partition, position) lies in no range of ``seen``, each position once.

    Only ranges between the smallest and the largest position of these rows are
    looked at, cut at every SPAN positions, so that a row meets just those near it.
    """
    rows = rows.dropDuplicates(["partition", position])
    if seen is None:
        return rows
    here = rows.groupBy("partition").agg(F.min(position).alias("_low"), F.max(position).alias("_high"))
    near = (seen.join(here, "partition").where("first <= _high and last >= _low")
                .select("partition", F.greatest("first", "_low").alias("first"), F.least("last", "_high").alias("last"))
                .withColumn("_span", F.explode(F.sequence(_span(F.col("first")), _span(F.col("last"))))))
    r, s = rows.withColumn("_span", _span(F.col(position))).alias("r"), near.alias("s")
    known = ((F.col("r.partition") == F.col("s.partition")) & (F.col("r._span") == F.col("s._span"))
             & F.col(f"r.{position}").between(F.col("s.first"), F.col("s.last")))
    return r.join(s, known, "left_anti").drop("_span")


def with_ranges(seen: DataFrame | None, rows: DataFrame, position: str = "offset") -> DataFrame:
    """``seen`` with the positions of ``rows`` added; ranges that touch become one.

    Neighbouring positions are joined up within each span first, so that the last
    step sorts ranges, not rows.
    """
    at = rows.select("partition", F.col(position).alias("at")).distinct().withColumn("_span", _span(F.col("at")))
    place = F.row_number().over(Window.partitionBy("partition", "_span").orderBy("at"))
    ranges = (at.withColumn("_run", F.col("at") - place).groupBy("partition", "_span", "_run")
                .agg(F.min("at").alias("first"), F.max("at").alias("last")).select(RANGE_COLUMNS))
    if seen is not None:
        ranges = ranges.unionAll(seen.select(RANGE_COLUMNS))
    order = Window.partitionBy("partition").orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("first") > reached + 1, F.lit(True)).cast("int")
    return (ranges.withColumn("_opens", opens)
                  .withColumn("_run", F.sum("_opens").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
                  .groupBy("partition", "_run").agg(F.min("first").alias("first"), F.max("last").alias("last"))
                  .select(RANGE_COLUMNS))
