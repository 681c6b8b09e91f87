"""Order-free comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import duckdb

TABLES = ("click_events", "click_topic", "series_points", "dash_requests")


def normalize(v):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return tuple(normalize(x) for x in v)
    if isinstance(v, dict):
        return tuple(normalize(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and v.is_integer():
        return int(v)
    return v


def duck_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return [normalize(r) for r in con.execute(sql).fetchall()]


def spark_rows(df) -> list[tuple]:
    return [normalize(r) for r in df.collect()]


def same_rows(got: list[tuple], expected: list[tuple]) -> tuple[bool, str]:
    cg, ce = Counter(got), Counter(expected)
    if cg == ce:
        return True, f"{len(got)} rows"
    missing = list((ce - cg).elements())[:3]
    extra = list((cg - ce).elements())[:3]
    return False, f"got {len(got)} expected {len(expected)}; missing {missing}; extra {extra}"
