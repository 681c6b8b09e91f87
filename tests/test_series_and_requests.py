"""Series operations and dashboard requests on small inputs built here."""

import json
import random

import pytest
from pyspark.sql import functions as F

from clickweave.model import SERIES_SCHEMA
from clickweave.operators import  series
from clickweave.plans import series_queries

SAMPLE = {"panelId": 1.0, "format": "json", "interval": "3s", "maxDataPoints": 1.9,
          "range": {"from": "1970-01-01T00:00:03.000Z", "to": "1970-01-01T00:00:06.000Z"},
          "rangeRaw": {"from": "now-1h", "to": "now"},
          "targets": [{"refId": "A", "target": "logout"}]}


def requests(spark, bodies):
    return spark.createDataFrame([(i, None, b if isinstance(b, str) else json.dumps(b)) for i, b in enumerate(bodies)],
                                 "request_id long, received_at timestamp, body string")


def answer(df):
    return [[r.value, r.ts_ms] for r in df.orderBy("pos", "ts_ms", "value").collect()]


def test_series_operations(spark):
    pts = spark.createDataFrame([("a", 2, 5), ("a", 1, None), ("a", 1, None), ("b,c", 3, 1), (None, 4, 2)],
                                SERIES_SCHEMA)
    collected = {r.key: [(p.ts_ms, p.value) for p in r.points] for r in series.collect_series(pts, chunk_ms=1).collect()}
    assert collected == {"a": [(1, None), (2, 5)], "b,c": [(3, 1)]}
    assert sorted(r.key for r in series.list_series(pts).collect()) == ["a", "b,c"]
    assert series.lookup_series(pts, "a").count() == 2 and series.lookup_series(pts, "A").count() == 0
    assert {r.key: (r.ts_ms, r.value) for r in series.series_latest_value(pts).collect()} == \
        {"a": (2, 5), "b,c": (3, 1)}
    lines = sorted(r.line for r in series.series_to_text(pts).collect())
    assert lines == ["1,a,null", "1,a,null", "2,a,5", "3,b,c,1", "4,null,2"]
    assert series.series_to_text(pts, keyed=False).where(F.col("line").startswith("DataPoint(timestamp=2,")) \
        .first().line == "DataPoint(timestamp=2, value=5)"
    assert {r.value for r in series.series_with_value(pts, None).collect()} == {None}
    moved = series.series_with_key(pts, "k", 7).collect()
    assert {(r.key, r.value) for r in moved} == {("k", 7)} and len(moved) == 5


def test_text_export_keeps_one_row_per_point(spark, tmp_path):
    points = spark.createDataFrame([("a\nb", 5, 1), ("a\nb", 5, 1), (None, 6, None)], SERIES_SCHEMA)
    points.write.parquet(str(tmp_path / "series_points.parquet"))
    lines = series_queries.series_to_text(spark, str(tmp_path), out_dir=str(tmp_path / "text"))
    assert sorted(r.line for r in lines.collect()) == ["5,a\nb,1", "5,a\nb,1", "6,null,null"]
    assert spark.read.text(str(tmp_path / "text")).count() == 5


def test_thinned_series_keep_their_increases(spark):
    rng, day = random.Random(6), 86_400_000
    rows, value = [], {"a": 0, "b": 0}
    for t in range(0, 12 * day, 400_000):
        key = rng.choice("ab")
        value[key] = 1 if rng.random() < 0.02 else value[key] + 1
        rows += [(key, t, value[key])] * rng.choice((1, 1, 2)) + ([(key, t, value[key] - 1)] if rng.random() < 0.1 else [])
    points = spark.createDataFrame(rows + [(None, 5, 5), ("a", 7, None)], SERIES_SCHEMA)
    thinned = spark.createDataFrame(series.thin_out(points, keep_days=3).collect(), SERIES_SCHEMA)
    kept = sorted(map(tuple, thinned.collect()))
    assert len(kept) < len(set(rows)) / 2
    assert [r for r in kept if r[1] >= 9 * day] == sorted(r for r in set(rows) if r[1] >= 9 * day)
    assert sorted(map(tuple, series.thin_out(thinned, keep_days=3).collect())) == kept
    before, after = (sorted(map(tuple, series.increase_by_hour(p).collect())) for p in (points, thinned))
    assert before == after
    assert series.thin_out(points.limit(0)).collect() == []
