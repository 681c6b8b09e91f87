"""DuckDB statements that state what a job returns, for testing.

Each statement reads the tables as views named after them (click_events,
click_topic, series_points, dash_requests) and returns the job's rows in
the job's columns, in no particular order. ``{{name}}`` in a statement stands for
the statement of that name.
"""

from __future__ import annotations

import os
import re

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


# Streaming jobs whose final stored rows equal a batch job's rows.
SAME_ROWS_AS = {
    "stream_button_clicks": "filter_element",
    "stream_running_counts": "running_counts",
    "stream_series_history": "running_counts",
    "stream_kind_totals": "kind_totals",
    "read_live_state": "kind_totals",
    "upsert_kind_totals": "kind_totals",
    "stream_ingest_click_topic": "ingest_click_topic",
    "stream_sql_button_job": "sql_button_job",
    "stream_queryable_counter_job": "queryable_counter_job",
    "stream_out_of_order_events": "out_of_order_events",
}


def expected_sql(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{SAME_ROWS_AS.get(name, name)}.sql")) as fh:
        return re.sub(r"\{\{(\w+)\}\}", lambda other: expected_sql(other[1]), fh.read())


def batch_expected_names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))


def expected_names() -> list[str]:
    return sorted(batch_expected_names() + list(SAME_ROWS_AS))
