"""The synthetic click table: its mix, repeatability and valid rows."""

from pyspark.sql import functions as F

from clickweave.sources.clicks import clean_click_events
from clickweave.sources.synthetic import synthetic_clicks


def test_mix_and_validity(spark):
    df = synthetic_clicks(spark, 20000, block_rows=777)
    assert clean_click_events(df).count() == 20000
    share = {(r.kind, r.elem): r["count"] / 20000 for r in df.groupBy("kind", "elem").count().collect()}
    for key, p in {("login", None): .2, ("logout", None): .1, ("button", "AddCredit"): .3,
                   ("button", "RequestCard"): .4}.items():
        assert abs(share[key] - p) < 0.02
    assert df.select("user_id").distinct().count() == 10


def test_times_are_a_running_sum_of_gaps(spark):
    a = synthetic_clicks(spark, 3000, block_rows=100).orderBy("seq").collect()
    b = synthetic_clicks(spark, 3000, block_rows=1 << 20, partitions=3).orderBy("seq").collect()
    assert a == b
    gaps = [y.ts_ms - x.ts_ms for x, y in zip(a, a[1:])]
    assert min(gaps) >= 0 and max(gaps) < 4000
    assert 1800 < sum(gaps) / len(gaps) < 2200
