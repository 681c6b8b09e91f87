"""The physical plans have the shape the jobs are designed for."""

import os

import pytest

from clickweave.model import CLICK_SCHEMA
from clickweave.operators import patterns
from clickweave.plans import click_queries, topic_queries
from fixtures import GOLDEN


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_bounded_patterns_are_equi_joins(spark):
    df = spark.createDataFrame(GOLDEN, CLICK_SCHEMA)
    for part in (["user_id"], []):
        text = plan(patterns.followed_by(df, ("login", None), ("logout", None), part, within_ms=5000))
        assert "NestedLoopJoin" not in text and "CartesianProduct" not in text


def test_filters_reach_the_scan(spark, small_dir):
    text = plan(click_queries.filter_element(spark, small_dir))
    assert "PushedFilters: [IsNotNull(ts_ms), In(kind" in text or "IsNotNull(ts_ms)" in text
    scan = plan(topic_queries.decode_clicks(spark, small_dir))
    assert "EqualTo(topic,ClickStream)" in scan
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint>" in scan


def test_history_lookup_prunes_partitions(spark, small_dir, tmp_path):
    out = str(tmp_path / "counter")
    topic_queries.queryable_counter_job(spark, small_dir, out_dir=out)
    history = spark.read.parquet(os.path.join(out, "series_history")).where("key = 'login'")
    text = plan(history)
    assert "PartitionFilters: [isnotnull(key" in text and "(key" in text and "= login" in text


def test_alert_text_is_not_formatted_per_pair(spark, small_dir):
    assert "format_string" not in plan(click_queries.credit_intent_alerts_global(spark, small_dir))
