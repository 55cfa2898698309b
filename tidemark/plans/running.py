"""Running per-user aggregates over the click feed, in arrival (seq) order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import running
from tidemark.sources.tables import click_events


def running_user_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per click, the user's click count so far."""
    return running.running_user_count(click_events(spark, data_dir))


RUNNING_USER_COUNT_SQL = """
SELECT seq, user_name,
  COUNT(*) OVER (PARTITION BY user_name ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
    AS cnt
FROM click_events
"""


def running_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per click, the largest ts_ms so far with the URL of the user's first click."""
    return running.running_max(click_events(spark, data_dir))


RUNNING_MAX_SQL = """
SELECT seq, user_name,
  FIRST_VALUE(url) OVER (PARTITION BY user_name ORDER BY seq
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS url,
  MAX(ts_ms) OVER (PARTITION BY user_name ORDER BY seq
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_ts_ms
FROM click_events
"""


def running_max_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per click, the user's click so far with the greatest ts_ms (earliest on ties)."""
    return running.running_max_by(click_events(spark, data_dir))


RUNNING_MAX_BY_SQL = """
WITH b AS (
  SELECT seq, user_name,
    MAX({'t': ts_ms, 's': -seq}) OVER (PARTITION BY user_name ORDER BY seq
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best
  FROM click_events)
SELECT b.seq, b.user_name, c.seq AS best_seq, c.url, c.ts_ms
FROM b JOIN click_events c ON c.seq = -b.best.s
"""


def running_user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per click: clicks so far, first URL and the latest-arrived timestamp."""
    return running.running_user_profile(click_events(spark, data_dir))


RUNNING_USER_PROFILE_SQL = """
SELECT seq, user_name,
  COUNT(*) OVER w AS cnt, FIRST_VALUE(url) OVER w AS first_url, ts_ms AS last_ts_ms
FROM click_events
WINDOW w AS (PARTITION BY user_name ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def count_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change feed (+I, -U, +U) of the per-user non-null URL count."""
    return running.count_changelog(click_events(spark, data_dir))


COUNT_CHANGELOG_SQL = """
WITH r AS (
  SELECT seq, user_name, url, COUNT(*) OVER w AS n_rows, COUNT(url) OVER w AS cnt
  FROM click_events WHERE user_name IS NOT NULL
  WINDOW w AS (PARTITION BY user_name ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT seq, '+I' AS op, user_name, cnt FROM r WHERE n_rows = 1
UNION ALL SELECT seq, '-U', user_name, cnt - 1 FROM r WHERE n_rows > 1 AND url IS NOT NULL
UNION ALL SELECT seq, '+U', user_name, cnt FROM r WHERE n_rows > 1 AND url IS NOT NULL
"""


def most_active_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """After each named click, the user with most clicks so far (latest update wins ties)."""
    return running.most_active_user(click_events(spark, data_dir))


MOST_ACTIVE_USER_SQL = """
WITH c AS (
  SELECT seq, user_name,
    COUNT(*) OVER (PARTITION BY user_name ORDER BY seq
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cnt
  FROM click_events WHERE user_name IS NOT NULL),
m AS (SELECT seq, MAX({'c': cnt, 's': seq}) OVER (ORDER BY seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best FROM c)
SELECT m.seq, c.user_name AS leader, c.cnt AS leader_cnt FROM m JOIN c ON c.seq = m.best.s
"""


def moving_avg_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user in event-time order, the integer mean ts_ms of this and the three previous clicks."""
    return running.moving_avg_rows(click_events(spark, data_dir), 3)


MOVING_AVG_ROWS_SQL = """
SELECT seq, user_name, ts_ms,
  CAST(SUM(ts_ms) OVER w // COUNT(*) OVER w AS BIGINT) AS avg_ts_ms
FROM click_events
WINDOW w AS (PARTITION BY user_name ORDER BY ts_ms, seq ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
"""


def every_nth_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """At every fifth click of a user, the integer mean ts_ms of all its clicks so far."""
    return running.every_nth_average(click_events(spark, data_dir), 5)


EVERY_NTH_AVERAGE_SQL = """
WITH r AS (
  SELECT seq, user_name, COUNT(*) OVER w AS n, SUM(ts_ms) OVER w AS s FROM click_events
  WINDOW w AS (PARTITION BY user_name ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT seq, user_name, n AS n_clicks, CAST(s // n AS BIGINT) AS avg_ts_ms FROM r WHERE n % 5 = 0
"""


def block_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, the integer mean ts_ms of each separate block of five clicks."""
    return running.block_average(click_events(spark, data_dir), 5)


BLOCK_AVERAGE_SQL = """
WITH r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_name ORDER BY seq) AS n FROM click_events)
SELECT MAX(seq) AS seq, user_name, (n - 1) // 5 + 1 AS block, CAST(SUM(ts_ms) // 5 AS BIGINT) AS avg_ts_ms
FROM r GROUP BY user_name, (n - 1) // 5 + 1 HAVING COUNT(*) = 5
"""
