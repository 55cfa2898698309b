"""Cases that plain data rarely holds: odd text in CSV tables, file names like numbers, null fields."""

from __future__ import annotations

import datetime as dt

from tests.conftest import frame
from tidemark.operators import timers, transforms
from tidemark.sinks.files import read_csv_table, write_csv_table
from tidemark.sources.text import text_scan, write_lines_by_file


def test_csv_table_keeps_text_unchanged(spark, tmp_path):
    texts = [" a ", "\ta", "a\nb", "a\rb", "\\N", "\\n", "\\\\n", "\\", 'say "x", y', "", None, "a\\", '"']
    schema = "id bigint, text string"
    rows = list(enumerate(texts))
    write_csv_table(frame(spark, rows, schema), f"{tmp_path}/t", schema)
    assert sorted(map(tuple, read_csv_table(spark, f"{tmp_path}/t", schema).collect())) == rows


def test_text_scan_keeps_numeric_file_names(spark, tmp_path):
    write_lines_by_file(frame(spark, [("x", "007")], "line string, file_name string"), f"{tmp_path}/l")
    assert [tuple(r) for r in text_scan(spark, f"{tmp_path}/l").collect()] == [("x", "007")]


def test_null_fields_are_written_as_null(spark):
    clicks = frame(spark, [(1, None)], "seq bigint, url string")
    actions = frame(spark, [(2, None), (3, "pay")], "seq bigint, action string")
    got = {r["seq"]: r["value"] for r in transforms.co_map(clicks, actions).collect()}
    assert got == {1: "click: null", 2: "action: null", 3: "action: pay"}


def test_expiry_counts_from_the_latest_row_of_any_user(spark):
    start = dt.datetime(2024, 5, 6, 8, tzinfo=dt.timezone.utc)
    rows = [("ann", 1, "./a", 0, start), (None, 2, "./b", 0, start + dt.timedelta(hours=2))]
    clicks = frame(spark, rows, "user_name string, seq bigint, url string, ts_ms bigint, arrived_at timestamp")
    assert timers.expiring_last_event(clicks).collect() == []
