"""Delivery jobs: CSV tables, rolling text files, key-value store, search
index and batched delivery to an external target."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.transforms import filter_user
from tidemark.session import run_dir
from tidemark.sinks import files, stores
from tidemark.sources.tables import click_events
from tidemark.streaming.sources import run_until_done, stream_table

CLICK_EXPORT_SCHEMA = "url string, user_name string"


def csv_table_export(spark: SparkSession, data_dir: str, user: str = "kiosk-lobby-3") -> DataFrame:
    """One user's clicks written to a declared CSV table and read back."""
    rows = filter_user(click_events(spark, data_dir), user).select("url", "user_name")
    out = run_dir(spark, "csv_table_export")
    files.write_csv_table(rows, out, CLICK_EXPORT_SCHEMA)
    return files.read_csv_table(spark, out, CLICK_EXPORT_SCHEMA)


CSV_TABLE_EXPORT_SQL = "SELECT url, user_name FROM click_events WHERE user_name = 'kiosk-lobby-3'"


def rolling_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The click feed streamed into rolling UTF-8 text part files, read back."""
    out = run_dir(spark, "rolling_text_export")
    stream = stream_table(spark, data_dir, "click_events")
    query = files.stream_text_parts(files.rendered_clicks(stream), f"{out}/text",
                                    f"{out}/checkpoint", available_now=True)
    run_until_done(query)
    return files.read_text_parts(spark, f"{out}/text")


ROLLING_TEXT_EXPORT_SQL = """
SELECT ('Event{user=''' || COALESCE(user_name, 'null') || ''', url=''' || COALESCE(url, 'null')
 || ''', timestamp=' || strftime(make_timestamp(ts_ms * 1000), '%Y-%m-%d %H:%M:%S') || '.'
 || COALESCE(NULLIF(rtrim(lpad(CAST(((ts_ms % 1000) + 1000) % 1000 AS VARCHAR), 3, '0'), '0'), ''), '0')
 || '}') AS line
FROM click_events
"""


def latest_url_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, the URL of the last-arrived click: the final content of the store hash.

    :func:`tidemark.sinks.stores.write_hash` writes these rows to a store.
    """
    return stores.latest_url_per_user(click_events(spark, data_dir))


LATEST_URL_EXPORT_SQL = """
SELECT user_name, url FROM (
  SELECT user_name, url, ROW_NUMBER() OVER (PARTITION BY user_name ORDER BY seq DESC) AS rk
  FROM click_events WHERE user_name IS NOT NULL)
WHERE rk = 1
"""


def search_index_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """One search document per named click, keyed by seq.

    :func:`tidemark.sinks.stores.index_documents` sends them in bulk requests.
    """
    return stores.click_documents(click_events(spark, data_dir))


SEARCH_INDEX_EXPORT_SQL = """
SELECT CAST(seq AS VARCHAR) AS doc_id, CAST(json_object(user_name, url) AS VARCHAR) AS body
FROM click_events WHERE user_name IS NOT NULL
"""

BATCH_SCHEMA = "seq bigint, user_name string, url string, ts_ms bigint"


def batched_export(spark: SparkSession, data_dir: str, threshold: int = 10) -> DataFrame:
    """The click feed delivered in groups of at most ``threshold`` rows; the rows received."""
    out = run_dir(spark, "batched_export")
    stream = stream_table(spark, data_dir, "click_events").select(
        "seq", "user_name", "url", "ts_ms")
    target = stores.FolderTarget(f"{out}/target")
    query = stores.stream_in_groups(stream, lambda: target, f"{out}/checkpoint",
                                    threshold, available_now=True)
    run_until_done(query)
    return stores.read_folder_target(spark, f"{out}/target", BATCH_SCHEMA)


BATCHED_EXPORT_SQL = "SELECT seq, user_name, url, ts_ms FROM click_events"


