"""Repair of damaged click records, by record and as a stream that stops and goes on."""

import datetime
import json

from clickweave.model import TOPIC_SCHEMA
from clickweave.plans import stream_queries, topic_queries
from clickweave.sources.repair import repair_payloads
from clickweave.sources.topic import decode_clicks, select_topic

U = "00000000-0000-0000-0000-00000000000a"
KEY = "00000000-0000-0000-0000-00000000000b"
SENT = datetime.datetime(2026, 2, 3, tzinfo=datetime.timezone.utc)
SENT_MS = int(SENT.timestamp() * 1000)


def payload(**fields):
    return json.dumps({"user_id": U, "kind": "login", "ts_ms": 5} | fields).encode()


# value, key, timestampType; then the expected event and whether it was repaired, or what
# remains wrong. The damage is made up for this test.
CASES = [
    (payload(), KEY, 0, (U, "login", None, 5), False),
    (payload(user_id=U.upper(), kind="logout", elem=" junk"), KEY, 0, (U, "logout", None, 5), False),
    (payload(user_id=f" {U.upper()} \n", kind=" LogIn\t"), KEY, 0, (U, "login", None, 5), True),
    (payload(kind="BUTTON", elem="addcredit "), KEY, 0, (U, "button", "AddCredit", 5), True),
    (payload(user_id="user-1"), KEY.upper(), 0, (KEY, "login", None, 5), True),
    (payload(user_id=None), f" {KEY}", 0, "bad_user_id", False),
    (payload(user_id=U[:9] + " " + U[9:]), None, 0, "bad_user_id", False),
    (payload(kind="log in"), KEY, 0, "bad_kind", False),
    (payload(kind="button", elem=""), KEY, 0, "bad_elem", False),
    (payload(kind=" ", ts_ms="7"), KEY, 0, "bad_kind", False),
    (payload(ts_ms="0012"), KEY, 1, (U, "login", None, 12), True),
    (payload(ts_ms=1.5), KEY, 0, (U, "login", None, SENT_MS), True),
    (payload(ts_ms="9" * 30), KEY, 0, (U, "login", None, SENT_MS), True),
    (payload(ts_ms="-3"), KEY, 1, "bad_ts", False),
    (payload(ts_ms=None), KEY, 1, "bad_ts", False),
    (payload(ts_ms=2 ** 62), KEY, 1, (U, "login", None, 2 ** 62), False),
    (payload() + b" junk", KEY, 0, "bad_json", False),
    (b"[]", KEY, 0, "bad_json", False),
    (None, KEY, 0, "null_value", False),
]


def records(spark, cases=CASES, first=0):
    rows = [(key and key.encode(), value, "ClickStream", 0, first + i, SENT, kind)
            for i, (value, key, kind, *_) in enumerate(cases)]
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def test_damage_is_repaired_only_where_the_meaning_is_plain(spark):
    rows = repair_payloads(select_topic(records(spark)), ["offset"]).orderBy("offset").collect()
    found = [(r.error or (r.user_id, r.kind, r.elem, r.ts_ms), r.repaired) for r in rows]
    assert found == [tuple(case[3:]) for case in CASES]


def test_long_runs_of_white_space_cost_little(spark):
    value = payload(user_id=" " * 300_000 + "x" + " " * 300_000, kind="l" + " " * 300_000 + "n")
    row = repair_payloads(select_topic(records(spark, [(value, KEY, 0)])), []).first()
    assert row.error == "bad_kind"


def test_clean_topic_across_a_restart(spark, tmp_path):
    source, work = tmp_path / "topic", str(tmp_path / "work")
    records(spark, CASES[:9]).write.parquet(str(source / "click_topic-0.parquet"))
    run = lambda: stream_queries.repair_click_topic_job(spark, str(source), work, "click_topic-*.parquet", clean_topic="Clean")
    run()
    # The last two records arrive again with the new ones.
    records(spark, CASES[7:], first=7).write.parquet(str(source / "click_topic-1.parquet"))
    written = {r.seq // 1024: ((r.user_id, r.kind, r.elem, r.ts_ms), r.repaired) for r in run().collect()}
    assert written == {i: tuple(case[3:]) for i, case in enumerate(CASES) if isinstance(case[3], tuple)}

    sent = spark.read.parquet(f"{work}/records")
    assert {r.topic for r in sent.select("topic").collect()} == {"Clean"}
    back = [(r.seq // 1024, (r.user_id, r.kind, r.elem, r.ts_ms)) for r in decode_clicks(sent).collect()]
    assert sorted(back) == sorted((i, event) for i, (event, _) in written.items())
    times = {r.seq // 1024: r.ms for r in sent.selectExpr("seq", "unix_millis(timestamp) ms").collect()}
    assert times == {i: None if event[3] == 2 ** 62 else event[3] for i, (event, _) in written.items()}

    beyond = spark.read.parquet(f"{work}/landed").where("outcome = 'quarantine'").select("offset", "error").collect()
    assert sorted(beyond) == [(i, case[3]) for i, case in enumerate(CASES) if isinstance(case[3], str)]


def test_unrepaired_events_are_those_of_the_ingest(spark, small_dir):
    repaired = stream_queries.repair_click_topic_job(spark, small_dir)
    as_rows = lambda df: sorted((tuple(r) for r in df.collect()), key=str)
    assert as_rows(repaired.where("not repaired").drop("repaired")) == as_rows(topic_queries.ingest_click_topic(spark, small_dir))
    assert repaired.where("repaired").count() > 0
