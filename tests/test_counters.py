"""Running counts and totals: fixed cases and independence from block size."""

import pytest
from pyspark.sql import functions as F
from clickweave.operators.ordering import out_of_order_events
from fixtures import LATE


def series(df, key):
    return [[r.value, r.ts_ms] for r in df.where(F.col("key") == key).orderBy("seq").collect()]


@pytest.mark.parametrize("block", [1, 2, 1 << 16])
def test_out_of_order(spark, block):
    rows = spark.createDataFrame([(s, 0, s, ts) for s, _, _, _, ts in LATE] + [(10, 1, 0, 5)],
                                 "seq long, partition int, offset long, ts_ms long")
    late = out_of_order_events(rows, offset_block=block).collect()
    assert [(r.seq, r.max_before_ms, r.behind_ms) for r in late] == [(2, 3000, 1000)]


def test_equal_times_are_in_order(spark):
    rows = spark.createDataFrame([(0, 0, 0, 5), (1, 0, 1, 5), (2, 0, 2, 4)],
                                 "seq long, partition int, offset long, ts_ms long")
    assert [r.seq for r in out_of_order_events(rows).collect()] == [2]
