"""Windowed metrics and rankings over the click feed (event time = ts_ms)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import ranking, windows
from tidemark.sources.tables import click_events


def url_view_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views per URL per 10-second tumbling window."""
    return windows.url_view_count(click_events(spark, data_dir), 10_000)


URL_VIEW_COUNT_SQL = """
SELECT url, ts_ms - (((ts_ms % 10000) + 10000) % 10000) AS window_start_ms,
       ts_ms - (((ts_ms % 10000) + 10000) % 10000) + 10000 AS window_end_ms, COUNT(*) AS cnt
FROM click_events GROUP BY ALL
"""


def tumbling_user_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per user per 10-second tumbling window."""
    return windows.tumbling_user_count(click_events(spark, data_dir), 10_000)


TUMBLING_USER_COUNT_SQL = """
SELECT user_name, ts_ms - (((ts_ms % 10000) + 10000) % 10000) AS window_start_ms,
       ts_ms - (((ts_ms % 10000) + 10000) % 10000) + 10000 AS window_end_ms, COUNT(*) AS cnt
FROM click_events GROUP BY ALL
"""


def sliding_user_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per user in 10-second windows advancing every 5 seconds."""
    return windows.sliding_user_count(click_events(spark, data_dir), 10_000, 5_000)


SLIDING_USER_COUNT_SQL = """
WITH w AS (
  SELECT user_name, ts_ms,
    unnest(generate_series(ts_ms - (((ts_ms % 5000) + 5000) % 5000) - 5000,
                           ts_ms - (((ts_ms % 5000) + 5000) % 5000), 5000)) AS s
  FROM click_events)
SELECT user_name, s AS window_start_ms, s + 10000 AS window_end_ms, COUNT(*) AS cnt
FROM w WHERE s <= ts_ms AND ts_ms < s + 10000 GROUP BY ALL
"""


def cumulating_user_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, clicks from each 10-second period start up to every 5-second step."""
    return windows.cumulating_user_count(click_events(spark, data_dir), 10_000, 5_000)


CUMULATING_USER_COUNT_SQL = """
WITH p AS (SELECT user_name, ts_ms, ts_ms - (((ts_ms % 10000) + 10000) % 10000) AS ps FROM click_events),
e AS (SELECT user_name, ps, unnest([ps + 5000, ps + 10000]) AS pe, ts_ms FROM p)
SELECT user_name, ps AS window_start_ms, pe AS window_end_ms, COUNT(*) AS cnt
FROM e WHERE ts_ms < pe GROUP BY ALL
"""


def window_avg_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact integer mean ts_ms per user per 10-second window."""
    return windows.window_avg_timestamp(click_events(spark, data_dir), 10_000)


WINDOW_AVG_TIMESTAMP_SQL = """
SELECT user_name, ts_ms - (((ts_ms % 10000) + 10000) % 10000) AS window_start_ms,
       ts_ms - (((ts_ms % 10000) + 10000) % 10000) + 10000 AS window_end_ms,
       CAST(SUM(ts_ms) // COUNT(*) AS BIGINT) AS avg_ts_ms, COUNT(*) AS cnt
FROM click_events GROUP BY ALL
"""


def window_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct visitors per 10-second window."""
    return windows.window_uv(click_events(spark, data_dir), 10_000)


WINDOW_UV_SQL = """
SELECT ts_ms - (((ts_ms % 10000) + 10000) % 10000) AS window_start_ms,
       ts_ms - (((ts_ms % 10000) + 10000) % 10000) + 10000 AS window_end_ms,
       COUNT(DISTINCT user_name) AS uv
FROM click_events GROUP BY ALL
"""


def sliding_pv_per_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views per distinct visitor in 10-second windows sliding every 2 seconds."""
    return windows.sliding_pv_per_uv(click_events(spark, data_dir), 10_000, 2_000)


SLIDING_PV_PER_UV_SQL = """
WITH w AS (
  SELECT user_name, ts_ms,
    unnest(generate_series(ts_ms - (((ts_ms % 2000) + 2000) % 2000) - 8000,
                           ts_ms - (((ts_ms % 2000) + 2000) % 2000), 2000)) AS s
  FROM click_events),
a AS (SELECT s, COUNT(*) AS pv, COUNT(DISTINCT user_name) AS uv FROM w
      WHERE s <= ts_ms AND ts_ms < s + 10000 GROUP BY s)
SELECT s AS window_start_ms, s + 10000 AS window_end_ms, pv, uv,
       CASE WHEN uv = 0 THEN NULL ELSE pv::DOUBLE / uv END AS pv_per_uv
FROM a
"""


def session_user_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per user session with a 2-second gap."""
    return windows.session_user_count(click_events(spark, data_dir), 2_000)


SESSION_USER_COUNT_SQL = """
WITH s AS (
  SELECT user_name, ts_ms,
    CASE WHEN ts_ms - LAG(ts_ms) OVER (PARTITION BY user_name ORDER BY ts_ms) <= 2000
         THEN 0 ELSE 1 END AS new_session
  FROM click_events),
g AS (SELECT *, SUM(new_session) OVER (PARTITION BY user_name ORDER BY ts_ms
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
      FROM s)
SELECT user_name, MIN(ts_ms) AS session_start_ms, MAX(ts_ms) + 2000 AS session_end_ms,
       COUNT(*) AS cnt
FROM g GROUP BY user_name, sid
"""


def count_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """At every second click of a user, the count of its last ten clicks."""
    return windows.count_window(click_events(spark, data_dir), 10, 2)


COUNT_WINDOW_SQL = """
SELECT user_name, seq AS end_seq, rn AS row_num, CAST(LEAST(rn, 10) AS BIGINT) AS cnt
FROM (SELECT user_name, seq, ROW_NUMBER() OVER (PARTITION BY user_name ORDER BY seq) AS rn
      FROM click_events)
WHERE rn % 2 = 0
"""


def window_apply(spark: SparkSession, data_dir: str, fn=None) -> DataFrame:
    """A function over all rows of each (URL, 10-second window); default: distinct visitors.

    With a caller's ``fn`` the groups go through ``applyInPandas``; the
    default runs as native aggregates.
    """
    clicks = click_events(spark, data_dir)
    if fn is None:
        return windows.window_distinct_visitors(clicks, "url", 10_000)
    return windows.window_apply(clicks, "url", 10_000, fn, windows.WINDOW_APPLY_SCHEMA)


WINDOW_APPLY_SQL = """
SELECT url, ts_ms - (((ts_ms % 10000) + 10000) % 10000) AS window_start_ms,
       ts_ms - (((ts_ms % 10000) + 10000) % 10000) + 10000 AS window_end_ms,
       COUNT(DISTINCT user_name) AS uv, COUNT(*) AS cnt
FROM click_events GROUP BY ALL
"""


def window_traffic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 10-second window: page views, distinct visitors and the most viewed URL."""
    return windows.window_traffic_summary(click_events(spark, data_dir), 10_000)


WINDOW_TRAFFIC_SUMMARY_SQL = """
WITH w AS (SELECT *, ts_ms - (((ts_ms % 10000) + 10000) % 10000) AS ws FROM click_events),
t AS (SELECT ws, COUNT(*) AS pv, COUNT(DISTINCT user_name) AS uv FROM w GROUP BY ws),
u AS (SELECT ws, url, COUNT(*) AS n FROM w WHERE url IS NOT NULL GROUP BY ws, url),
r AS (SELECT ws, url, n, ROW_NUMBER() OVER (PARTITION BY ws ORDER BY n DESC, url) AS rk FROM u)
SELECT t.ws AS window_start_ms, t.ws + 10000 AS window_end_ms, t.pv, t.uv,
       r.url AS top_url, COALESCE(r.n, 0) AS top_url_cnt
FROM t LEFT JOIN r ON t.ws = r.ws AND r.rk = 1
"""


def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two users with most non-null URLs, numbered 1 and 2."""
    return ranking.top_users(click_events(spark, data_dir), 2)


TOP_USERS_SQL = """
SELECT user_name, cnt, row_num FROM (
  SELECT user_name, COUNT(url) AS cnt,
         ROW_NUMBER() OVER (ORDER BY COUNT(url) DESC, user_name ASC NULLS LAST) AS row_num
  FROM click_events GROUP BY user_name)
WHERE row_num <= 2
"""


def window_top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two most active users per 10-second window."""
    return ranking.window_top_users(click_events(spark, data_dir), 10_000, 2)


WINDOW_TOP_USERS_SQL = """
WITH c AS (
  SELECT ts_ms - (((ts_ms % 10000) + 10000) % 10000) + 10000 AS window_end_ms, user_name,
         COUNT(url) AS cnt
  FROM click_events GROUP BY ALL),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY window_end_ms
                                   ORDER BY cnt DESC, user_name ASC NULLS LAST) AS row_num FROM c)
SELECT window_end_ms, row_num, user_name, cnt FROM r WHERE row_num <= 2
"""


def window_top2_values(spark: SparkSession, data_dir: str, table_agg=None) -> DataFrame:
    """The two largest per-user counts of each 10-second window, ranked."""
    return ranking.window_top2_values(click_events(spark, data_dir), 10_000, table_agg)


WINDOW_TOP2_VALUES_SQL = """
WITH c AS (
  SELECT ts_ms - (((ts_ms % 10000) + 10000) % 10000) + 10000 AS window_end_ms, user_name,
         COUNT(url) AS cnt
  FROM click_events GROUP BY ALL),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY window_end_ms ORDER BY cnt DESC) AS rk FROM c)
SELECT window_end_ms, CAST(rk AS INTEGER) AS rank, cnt AS value FROM r WHERE rk <= 2
"""


def sliding_top_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top two URLs per 10-second window sliding every 5 seconds."""
    return ranking.sliding_top_urls(click_events(spark, data_dir), 10_000, 5_000, 2)


SLIDING_TOP_URLS_SQL = """
WITH w AS (
  SELECT url, ts_ms,
    unnest(generate_series(ts_ms - (((ts_ms % 5000) + 5000) % 5000) - 5000,
                           ts_ms - (((ts_ms % 5000) + 5000) % 5000), 5000)) AS s
  FROM click_events WHERE url IS NOT NULL),
c AS (SELECT s, url, COUNT(*) AS cnt FROM w WHERE s <= ts_ms AND ts_ms < s + 10000 GROUP BY s, url),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY s ORDER BY cnt DESC, url) AS rk FROM c)
SELECT s AS window_start_ms, s + 10000 AS window_end_ms, CAST(rk AS INTEGER) AS rank, url, cnt
FROM r WHERE rk <= 2
"""
