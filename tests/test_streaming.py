"""Streaming jobs over files that arrive in several steps, with restarts."""

import os
import random
import threading
import time
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from clickweave.model import CLICK_SCHEMA, TOPIC_SCHEMA
from clickweave.plans import stream_queries as sq, topic_queries
from clickweave.sources.clicks import clean_click_events
from clickweave.sources.topic import encode_clicks
from clickweave.streaming.batches import run_to_end, write_batch
from clickweave.streaming.ingest import start_topic_job
from clickweave.streaming.live import LiveJobs
from clickweave.streaming.seen import drop_seen, with_ranges
from clickweave.streaming.sinks import with_time_header
from clickweave.streaming.sources import topic_stream
from fixtures import GOLDEN

# Stable made-up user ids for the golden stream's u1, u2 and u3.
USERS = {u: str(uuid.UUID(int=i + 1)) for i, u in enumerate(["u1", "u2", "u3"])}
ROWS = [(s, USERS[u], k, e, t) for s, u, k, e, t in GOLDEN]
ARROW_CLICKS = pa.schema([("seq", pa.int64()), ("user_id", pa.string()), ("kind", pa.string()),
                          ("elem", pa.string()), ("ts_ms", pa.int64())])


def write_clicks(folder, name, rows):
    cols = list(zip(*rows)) if rows else [[] for _ in range(5)]
    table = pa.table({f.name: list(c) for f, c in zip(ARROW_CLICKS, cols)}, schema=ARROW_CLICKS)
    pq.write_table(table, os.path.join(folder, f"click_events-{name}.parquet"))


def rows_of(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.fixture()
def folders(tmp_path):
    src, work = tmp_path / "src", tmp_path / "work"
    src.mkdir()
    return str(src), str(work)


def test_credit_intent_keeps_waiting_clicks(spark, folders):
    src, work = folders
    write_clicks(src, "0", ROWS[:8])
    sq.stream_credit_intent_alerts(spark, src, work, pattern="click_events-*.parquet")
    write_clicks(src, "1", ROWS[8:])
    got = sq.stream_credit_intent_alerts(spark, src, work, pattern="click_events-*.parquet")
    assert rows_of(got, ["first_seq", "second_seq"]) == [(1, 7), (1, 12)]


def test_button_and_encode_streams_keep_each_seq_once(spark, folders):
    src, work = folders
    write_clicks(src, "0", ROWS[:4])
    write_clicks(src, "1", ROWS[1:])
    got = sq.stream_button_clicks(spark, src, work + "-b", pattern="click_events-*.parquet", max_files=1)
    assert rows_of(got, ["seq"]) == [(1,), (8,)]
    enc = sq.stream_encode_clicks(spark, src, work + "-e", pattern="click_events-*.parquet", max_files=1)
    assert rows_of(enc, ["seq"]) == [(r[0],) for r in ROWS]


def write_topic(folder, name, rows):
    schema = pa.schema([("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()),
                        ("partition", pa.int32()), ("offset", pa.int64()),
                        ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32())])
    cols = list(zip(*rows))
    pq.write_table(pa.table({f.name: list(c) for f, c in zip(schema, cols)}, schema=schema),
                   os.path.join(folder, f"click_topic-{name}.parquet"))


def topic_rows(offsets_ts):
    out = []
    for part, off, ts in offsets_ts:
        payload = ('{"user_id":"%s","kind":"login","ts_ms":%d}' % (USERS["u1"], ts)).encode()
        out.append((None, payload, "ClickStream", part, off, None, 0))
    return out


def test_topic_streams_across_restart(spark, folders):
    src, work = folders
    write_topic(src, "0", topic_rows([(0, 0, 100), (0, 1, 300), (1, 0, 50)]) + [
        (None, b"not json", "ClickStream", 1, 1, None, 0), (None, b"{}", "ClickStreamTest", 0, 9, None, 0)])
    sq.stream_ingest_click_topic(spark, src, work + "-i", pattern="click_topic-*.parquet")
    sq.stream_out_of_order_events(spark, src, work + "-o", pattern="click_topic-*.parquet")
    # The second file repeats offset 1 of partition 0 and brings a late record.
    write_topic(src, "1", topic_rows([(0, 1, 300), (0, 2, 200), (1, 2, 60)]))
    clean = sq.stream_ingest_click_topic(spark, src, work + "-i", pattern="click_topic-*.parquet")
    assert rows_of(clean, ["seq", "ts_ms"]) == [(0, 100), (1, 50), (1024, 300), (2048, 200), (2049, 60)]
    late = sq.stream_out_of_order_events(spark, src, work + "-o", pattern="click_topic-*.parquet")
    assert rows_of(late, ["seq", "max_before_ms", "behind_ms"]) == [(2048, 300, 100)]


def test_short_session_state_shrinks_behind_the_watermark(spark, folders):
    from clickweave.streaming import alerts as stream_alerts
    from clickweave.streaming.sources import click_file_stream
    from clickweave.sources.clicks import canonical_clicks
    from clickweave.streaming.sinks import to_console
    src, work = folders
    logins = [(i, USERS["u1"], "login", None, 1000 + i) for i in range(20)]
    write_clicks(src, "0", logins)
    # A much later click moves event time, and so the watermark, far ahead.
    write_clicks(src, "1", [(100, USERS["u2"], "logout", None, 10_000_000)])
    write_clicks(src, "2", [(101, USERS["u2"], "login", None, 10_000_001)])
    timed = stream_alerts.timed_clicks(canonical_clicks(click_file_stream(spark, src, "click_events-*.parquet", 1)))
    query = to_console(stream_alerts.short_session_stream(timed)) \
        .option("checkpointLocation", os.path.join(work, "ck")).trigger(availableNow=True).start()
    query.awaitTermination()
    join_rows = [o["numRowsTotal"] for p in query.recentProgress for o in p["stateOperators"]
                 if o["operatorName"] == "symmetricHashJoin"]
    assert max(join_rows) >= 20 and join_rows[-1] < 5
    dedupe_rows = [o["numRowsTotal"] for o in query.recentProgress[-1]["stateOperators"]
                   if o["operatorName"] == "dedupe"]
    assert dedupe_rows and max(dedupe_rows) < 5


def test_responses_share_the_text_of_a_series(spark, tmp_path):
    source, work = str(tmp_path / "source"), str(tmp_path / "work")
    point = "array(named_struct('key', 'a', 'ts_ms', id, 'value', id), named_struct('key', 'b', 'ts_ms', id, 'value', id))"
    spark.range(2000).selectExpr(f"inline({point})").write.parquet(os.path.join(source, "series_points.parquet"))
    body = '{"range":{"from":"1970-01-01T00:00:00Z"},"interval":"0s","maxDataPoints":0,"targets":[%s]}'
    bodies = [body % ",".join('{"target":"%s"}' % t for t in targets) for targets in ("aba", "b", "x", "")] + ["no request"]
    for part in range(3):
        rows = [(part * 1000 + i, bodies[i % 5]) for i in range(200)]
        requests = spark.createDataFrame(rows, "request_id long, body string").withColumn("received_at", F.current_timestamp())
        requests.coalesce(1).write.parquet(os.path.join(source, f"dash_requests-{part}.parquet"))
        found = sq.stream_query_series(spark, source, work, pattern="dash_requests-*.parquet")
    texts = {t: ",".join(f"[{i},{i}]" for i in range(2000)) for t in "ab"} | {"x": ""}
    whole = ["[" + ",".join('{"target":"%s","datapoints":[%s]}' % (t, texts[t]) for t in targets) + "]" for targets in ("aba", "b", "x", "")]
    expected = [(part * 1000 + i, (whole + [None])[i % 5], "bad_json" if i % 5 == 4 else None) for part in range(3) for i in range(200)]
    assert rows_of(found, ["request_id", "response", "error"]) == expected
    stored = spark.read.parquet(os.path.join(work, "responses", "texts"))
    assert stored.count() == 2
    kept = sum(os.path.getsize(os.path.join(folder, f)) for folder, _, files in os.walk(os.path.join(work, "responses")) for f in files)
    assert kept < sum(len(r or "") for _, r, _ in expected) / 50


def test_event_at_the_allowed_delay_is_on_time(spark, folders):
    src, work = folders
    user = USERS["u1"]
    write_clicks(src, "0", [(1, user, "login", None, 1000), (2, user, "button", "AddCredit", 1000)])
    write_clicks(src, "1", [(3, USERS["u2"], "login", None, 2000), (4, USERS["u2"], "logout", None, 2000),
                            (5, USERS["u2"], "button", "AddCredit", 2000), (6, USERS["u2"], "button", "RequestCard", 2000)])
    write_clicks(src, "2", [(7, user, "logout", None, 1999), (8, user, "button", "RequestCard", 1999)])
    pattern = "click_events-*.parquet"
    short = sq.stream_short_session_alerts(spark, src, work + "-s", pattern=pattern, max_files=1)
    assert (1, 7) in rows_of(short, ["first_seq", "second_seq"])
    credit = sq.stream_credit_intent_alerts(spark, src, work + "-c", pattern=pattern, max_files=1)
    assert (2, 8) in rows_of(credit, ["first_seq", "second_seq"])


def test_button_alert_and_counter_streams_resume(spark, folders):
    src, work = folders
    pattern = "click_topic-*.parquet"

    def click(offset, kind, elem, ts):
        return (None, ('{"user_id":"%s","kind":"%s","elem":%s,"ts_ms":%d}' % (USERS["u1"], kind, elem, ts)).encode(),
                "ClickStream", 0, offset, None, 0)

    runs = {"b": sq.stream_sql_button_job, "a": sq.stream_cep_alert_job, "c": sq.stream_queryable_counter_job,
            "r": sq.read_state_while_running}
    write_topic(src, "0", [click(0, "login", "null", 100), click(1, "button", '"AddCredit"', 200)])
    for name, run in runs.items():
        run(spark, src, f"{work}-{name}", pattern=pattern)
    write_topic(src, "1", [click(2, "logout", "null", 300), click(3, "button", '"RequestCard"', 400), click(4, "button", '"AddCredit"', 500)])
    found = {name: run(spark, src, f"{work}-{name}", pattern=pattern) for name, run in runs.items()}
    assert rows_of(found["b"], ["branch", "seq"]) == [(b, s) for b in ("expression", "sql") for s in (1024, 4096)]
    assert rows_of(found["a"], ["alert", "first_seq", "second_seq"]) == [("credit_intent", 1024, 3072), ("short_session", 0, 2048)]
    assert rows_of(found["c"], ["seq", "key", "value"]) == [(0, "login", 1), (1024, "button", 1), (2048, "logout", 1),
                                                            (3072, "button", 2), (4096, "button", 3)]
    # The second run reads what its first run had counted, as soon as it can be read.
    assert rows_of(found["r"], ["key", "n"]) in ([("button", 1), ("login", 1)], [("button", 3), ("login", 1), ("logout", 1)])


def test_seen_positions_are_kept_as_ranges(spark):
    rng = random.Random(4)
    taken, seen = set(), None
    for step in range(4):
        # Positions in order with some gaps, repeats of earlier ones and late fillers of gaps.
        batch = [(p, o) for p in (0, 1) for o in range(step * 9000, step * 9000 + 9500) if rng.random() > 0.002]
        batch += rng.sample(sorted(taken), min(len(taken), 300)) + batch[:50]
        rows = spark.createDataFrame(batch, "partition int, offset bigint")
        assert sorted(map(tuple, drop_seen(rows, seen).collect())) == sorted(set(batch) - taken)
        taken |= set(batch)
        seen = spark.createDataFrame(with_ranges(seen, rows).collect(), "partition int, first bigint, last bigint")
        ranges = sorted(map(tuple, seen.collect()))
        starts = sorted((p, o) for p, o in taken if (p, o - 1) not in taken)
        assert [r[:2] for r in ranges] == starts and sum(b - a + 1 for _, a, b in ranges) == len(taken)


def test_a_failure_between_two_sinks_neither_loses_nor_repeats_rows(spark, folders):
    src, work = folders
    write_topic(src, "0", topic_rows([(0, 0, 100), (0, 1, 300)]))
    calls = []

    def first(rows, batch_id):
        calls.append("first")
        write_batch(rows, os.path.join(work, "first"), batch_id)

    def second(rows, batch_id):
        calls.append("second")
        if calls.count("second") == 1:
            raise RuntimeError("made-up failure between two sinks")
        write_batch(rows, os.path.join(work, "second"), batch_id)

    def run():
        run_to_end(start_topic_job(topic_stream(spark, src, "click_topic-*.parquet"), work, {"first": first, "second": second}))

    with pytest.raises(StreamingQueryException):
        run()
    run()
    write_topic(src, "1", topic_rows([(0, 1, 300), (0, 2, 200)]))
    run()
    assert calls == ["first", "second", "second", "first", "second"]
    for name in ("first", "second"):
        assert rows_of(spark.read.parquet(os.path.join(work, name)), ["offset", "ts_ms"]) == [(0, 100), (1, 300), (2, 200)]


def test_alerts_across_batches_keep_only_what_can_still_match(spark, folders):
    src, work = folders
    rng, kinds = random.Random(7), [("login", "null"), ("logout", "null"), ("button", '"AddCredit"'), ("button", '"RequestCard"')]
    ts = 0
    for file in range(4):  # made-up clicks in order of time, some at equal times
        rows = []
        for offset in range(file * 60, file * 60 + 60):
            ts += rng.choice([0, 1, 900])
            payload = '{"user_id":"%s","kind":"%s","elem":%s,"ts_ms":%d}' % (rng.choice(sorted(USERS.values())), *rng.choice(kinds), ts)
            rows.append((None, payload.encode(), "ClickStream", 0, offset, None, 0))
        write_topic(src, str(file), rows)
    got = sq.stream_cep_alert_job(spark, src, work, pattern="click_topic-*.parquet", max_files=1)
    write_topic(str(src), "all", [tuple(r) for r in spark.read.parquet(src).select(TOPIC_SCHEMA.fieldNames()).collect()])
    os.rename(os.path.join(src, "click_topic-all.parquet"), os.path.join(src, "click_topic.parquet"))
    columns = ["alert", "user_id", "first_seq", "second_seq", "gap_ms", "message"]
    assert rows_of(got, columns) == rows_of(topic_queries.cep_alert_job(spark, src), columns)
    clicks = spark.read.parquet(os.path.join(work, "landed", "outcome=clean"))
    waiting = spark.read.parquet(os.path.join(work, "checkpoint", "waiting", "short_session", "firsts", "batch=3"))
    assert rows_of(waiting, ["seq"]) == rows_of(clicks.where((clicks.kind == "login") & (clicks.ts_ms >= ts - 1 - 5000)), ["seq"])


def test_live_jobs_wait_stop_and_resume(spark, folders):
    src, work = folders

    def click(offset, kind, elem, ts):
        return (None, ('{"user_id":"%s","kind":"%s","elem":%s,"ts_ms":%d}' % (USERS["u1"], kind, elem, ts)).encode(),
                "ClickStream", 0, offset, None, 0)

    def jobs():
        return LiveJobs(lambda: topic_stream(spark, src, "click_topic-*.parquet", max_files_per_trigger=1), work,
                        {"processingTime": "100 milliseconds"})

    def state():
        return rows_of(sq.stream_counters.read_totals(spark, work), ["key", "n"])

    write_topic(src, "0", [click(0, "login", "null", 100), click(1, "button", '"AddCredit"', 200)])
    running = jobs().start()
    running.catch_up()
    assert len(running.queries) == 1  # all jobs share one reading of the topic
    assert state() == [("button", 1), ("login", 1)]
    write_topic(src, "1", [click(1, "button", '"AddCredit"', 200), click(2, "logout", "null", 300)])
    running.catch_up()
    assert state() == [("button", 1), ("login", 1), ("logout", 1)] and all(q.isActive for q in running.queries.values())
    running.stop()
    write_topic(src, "2", [click(3, "button", '"RequestCard"', 400), click(4, "button", '"AddCredit"', 500)])
    running = jobs().start()
    running.catch_up()
    running.stop()
    branches = spark.read.parquet(os.path.join(work, "branches"))
    assert rows_of(branches, ["branch", "seq"]) == [(b, s) for b in ("expression", "sql") for s in (1024, 4096)]
    assert rows_of(sq.stream_counters.read_history(spark, work), ["seq", "key", "value"]) == [
        (0, "login", 1), (1024, "button", 1), (2048, "logout", 1), (3072, "button", 2), (4096, "button", 3)]
    assert rows_of(spark.read.parquet(os.path.join(work, "alerts")), ["alert", "first_seq", "second_seq"]) == [
        ("credit_intent", 1024, 3072), ("short_session", 0, 2048)]


def test_live_jobs_end_when_told(spark, folders):
    src, work = folders
    write_topic(src, "0", topic_rows([(0, 0, 100)]))
    told = threading.Event()
    jobs = LiveJobs(lambda: topic_stream(spark, src, "click_topic-*.parquet"), work, {"processingTime": "100 milliseconds"})
    runner = threading.Thread(target=jobs.run_until, args=(told, 0.1))
    runner.start()
    while sq.stream_counters.read_totals(spark, work) is None:
        assert runner.is_alive()
        time.sleep(0.2)
    told.set()
    runner.join(60)
    assert not runner.is_alive() and not any(q.isActive for q in jobs.queries.values())


def test_kafka_records_carry_their_event_time(spark):
    clicks = spark.createDataFrame([(5, USERS["u1"], "login", None, 1770000000123)], CLICK_SCHEMA)
    row = with_time_header(encode_clicks(clicks)).first()
    assert row.topic == "ClickStream" and row.headers == [("event_time_ms", bytearray(b"1770000000123"))]
