"""Topic records: decoding against a plain-Python decoder, and encode round trips."""

import json
import os
import re

import pytest

from clickweave.model import CLICK_SCHEMA, TOPIC_SCHEMA
from clickweave.plans import topic_queries
from clickweave.sources.topic import decode_clicks, encode_clicks, read_clicks

UUID = re.compile(r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}")
U = "82b60c73-f43b-4fd5-8d36-e19858c9a193"


def py_decode(value):
    """The event model's payload rules, written directly in Python."""
    if value is None:
        return None, "null_value"
    try:
        obj = json.loads(value.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None, "bad_json"
    if not isinstance(obj, dict):
        return None, "bad_json"
    user, kind, elem, ts = obj.get("user_id"), obj.get("kind"), obj.get("elem"), obj.get("ts_ms")
    if not (isinstance(user, str) and UUID.fullmatch(user)):
        return None, "bad_user_id"
    if not (isinstance(kind, str) and kind in ("login", "logout", "button")):
        return None, "bad_kind"
    if kind == "button" and not (isinstance(elem, str) and elem in ("AddCredit", "RequestCard")):
        return None, "bad_elem"
    if type(ts) is not int or not -(1 << 63) <= ts < (1 << 63):
        return None, "bad_ts"
    return (user.lower(), kind, elem if kind == "button" else None, ts), None


# Payloads made up for this test, including deliberately broken ones.
PAYLOADS = [
    None, b"", b"\xff\xfe\x00junk", b'{"user_id":"' + U.encode() + b'","ki',
    json.dumps({"user_id": U, "kind": "login", "ts_ms": 1}).encode(),
    json.dumps({"user_id": U.upper(), "kind": "logout", "elem": "AddCredit", "ts_ms": 2}).encode(),
    json.dumps({"user_id": " " + U, "kind": "login", "ts_ms": 1}).encode(),
    json.dumps({"user_id": U + "\n", "kind": "login", "ts_ms": 1}).encode(),
    json.dumps({"user_id": "user-1", "kind": "login", "ts_ms": 1}).encode(),
    json.dumps({"kind": "login", "ts_ms": 1}).encode(),
    json.dumps({"user_id": U, "kind": "Login", "ts_ms": 1}).encode(),
    json.dumps({"user_id": U, "kind": "scroll", "ts_ms": 1}).encode(),
    json.dumps({"user_id": U, "kind": "button", "elem": "AddCredit ", "ts_ms": 1}).encode(),
    json.dumps({"user_id": U, "kind": "button", "elem": "AddCredit ", "ts_ms": 1}).encode(),
    json.dumps({"user_id": U, "kind": "button", "elem": None, "ts_ms": 1}).encode(),
    json.dumps({"user_id": U, "kind": "button", "ts_ms": 1}).encode(),
    json.dumps({"user_id": U, "kind": "button", "elem": "RequestCard", "ts_ms": "1770000000000"}).encode(),
    json.dumps({"user_id": U, "kind": "button", "elem": "RequestCard", "ts_ms": 1.5}).encode(),
    json.dumps({"user_id": U, "kind": "button", "elem": "RequestCard"}).encode(),
    json.dumps({"ts_ms": 5, "elem": "RequestCard", "kind": "button", "user_id": U,
                "ctx": {"screen": "Karte – Übersicht"}, "trace": "x" * 5000}).encode(),
    json.dumps([{"user_id": U}]).encode(), b"null", b'"text"',
]


def records(spark, values):
    rows = [(None, v, "ClickStream", 0, i, None, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def spark_decode(spark, values):
    out = {}
    for r in decode_clicks(read_clicks(records(spark, values))).collect():
        fields = None if r.error else (r.user_id, r.kind, r.elem, r.ts_ms)
        out[r.seq // 1024] = (fields, r.error)
    return [out[i] for i in range(len(values))]


def test_decode_matches_python_rules(spark):
    assert spark_decode(spark, PAYLOADS) == [py_decode(v) for v in PAYLOADS]


def test_decode_topic_table_matches_python_rules(spark, data_root):
    path = os.path.join(data_root, "odd", "click_topic.parquet")
    if not os.path.exists(path):
        pytest.skip("no odd tables")
    rows = spark.read.parquet(path).where("topic = 'ClickStream'").select("value").distinct().collect()
    values = [r.value for r in rows]
    assert spark_decode(spark, values) == [py_decode(None if v is None else bytes(v)) for v in values]


def test_encode_then_decode_is_identity(spark):
    clicks = spark.createDataFrame([(5, U, "button", "AddCredit", 1770000000000), (6, U, "login", None, 7)],
                                   CLICK_SCHEMA)
    enc = encode_clicks(clicks)
    recs = enc.selectExpr("key", "value", "topic", "cast(0 as int) as partition", "seq as offset", "timestamp",
                          "cast(0 as int) as timestampType")
    back = {(r.seq // 1024, r.user_id, r.kind, r.elem, r.ts_ms, r.error) for r in decode_clicks(read_clicks(recs)).collect()}
    assert back == {(5, U, "button", "AddCredit", 1770000000000, None), (6, U, "login", None, 7, None)}
    row = enc.where("seq = 6").first()
    assert row.key is None and row.topic == "ClickStream" and json.loads(row.value)["elem"] is None
    assert row.timestamp.timestamp() * 1000 == 7


def test_exactly_one_json_object_is_a_click(spark):
    good = '{"user_id":"00000000-0000-0000-0000-000000000001","kind":"login","ts_ms":5}'
    texts = [good, f"  {good}\n", f"{good} junk", good + good, f"{good},{good}", f"{good},0", f"{good}],[0", f"[{good}]",
             f"{good},0] junk", f"{good}] junk"]
    rows = spark.createDataFrame([(i, t.encode()) for i, t in enumerate(texts)], "seq bigint, value binary")
    found = {r.seq: r.error for r in decode_clicks(rows).collect()}
    assert [found[i] for i in range(len(texts))] == [None, None] + ["bad_json"] * 8


def test_quarantine_holds_every_failed_record_with_its_reason(spark, tmp_path):
    records(spark, PAYLOADS + PAYLOADS[:3]).write.parquet(str(tmp_path / "click_topic.parquet"))
    found = {r.offset: (r.error, r.raw) for r in topic_queries.quarantine_bad_clicks(spark, str(tmp_path)).collect()}
    values = PAYLOADS + PAYLOADS[:3]
    expected = {i: py_decode(v)[1] for i, v in enumerate(values) if py_decode(v)[1]}
    assert {i: error for i, (error, _) in found.items()} == expected
    assert all(raw == (None if values[i] is None else values[i].decode("utf-8", "replace")) for i, (_, raw) in found.items())
