"""Watermark audits, late-data counts and timer-emitted window counts.

Arrival order is ``seq``; the watermark in force at a row is the greatest
earlier ts_ms minus the tolerated delay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import lateness
from tidemark.sources.tables import click_events, user_actions


def watermark_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each click audited against a watermark with 2 seconds of tolerated disorder."""
    return lateness.watermark_audit(click_events(spark, data_dir), 2_000)


WATERMARK_BOUNDED_SQL = """
SELECT seq, ts_ms, wm AS watermark_ms, COALESCE(ts_ms <= wm, false) AS is_late FROM (
  SELECT seq, ts_ms, MAX(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                     - 2000 - 1 AS wm
  FROM click_events)
"""


def watermark_monotonic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user action audited against a watermark that expects ordered input."""
    return lateness.watermark_audit(user_actions(spark, data_dir), 0)


WATERMARK_MONOTONIC_SQL = """
SELECT seq, ts_ms, wm AS watermark_ms, COALESCE(ts_ms <= wm, false) AS is_late FROM (
  SELECT seq, ts_ms, MAX(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                     - 1 AS wm
  FROM user_actions)
"""

# Shared tagging for the 10 s windows with 2 s delay and 60 s lateness.
_TAGGED = """
WITH t AS (
  SELECT seq, user_name, url, ts_ms,
    ts_ms - (((ts_ms % 10000) + 10000) % 10000) AS ws,
    ts_ms - (((ts_ms % 10000) + 10000) % 10000) + 10000 AS we,
    MAX(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2000 AS w
  FROM click_events),
g AS (SELECT *, CASE WHEN w IS NULL OR w < we THEN 'on_time'
                     WHEN w < we + 60000 THEN 'late' ELSE 'too_late' END AS tag FROM t)
"""


def late_data_url_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """URL counts per 10-second window including rows up to one minute late."""
    return lateness.late_data_url_count(lateness.tag_lateness(
        click_events(spark, data_dir), 10_000, 2_000, 60_000))


LATE_DATA_URL_COUNT_SQL = _TAGGED + """
SELECT url, ws AS window_start_ms, we AS window_end_ms, COUNT(*) AS cnt
FROM g WHERE tag <> 'too_late' GROUP BY ALL
"""


def late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The side output: clicks too late for their window even with one minute of lateness."""
    return lateness.late_rows(lateness.tag_lateness(
        click_events(spark, data_dir), 10_000, 2_000, 60_000))


LATE_ROWS_SQL = _TAGGED + """
SELECT seq, user_name, url, ts_ms, we AS window_end_ms, w AS watermark_ms FROM g WHERE tag = 'too_late'
"""


def timer_window_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """URL counts per 10-second window as emitted by keyed state and timers."""
    return lateness.timer_window_count(click_events(spark, data_dir), 10_000, 0)


TIMER_WINDOW_COUNT_SQL = """
WITH t AS (
  SELECT seq, url, ts_ms - (((ts_ms % 10000) + 10000) % 10000) AS ws,
    MAX(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM click_events),
g AS (SELECT *, (m IS NOT NULL AND m >= ws + 10000) AS is_late FROM t)
SELECT url, ws AS window_start_ms, ws + 10000 AS window_end_ms, 0::BIGINT AS fragment,
       COUNT(*) AS cnt
FROM g WHERE NOT is_late GROUP BY url, ws
UNION ALL
SELECT url, ws, ws + 10000, seq, 1::BIGINT FROM g WHERE is_late
"""


def url_count_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every URL count a 10-second window publishes: at its close and per late click."""
    return lateness.url_count_updates(lateness.tag_lateness(
        click_events(spark, data_dir), 10_000, 2_000, 60_000))


URL_COUNT_UPDATES_SQL = _TAGGED + """,
k AS (SELECT *, COUNT(*) OVER (PARTITION BY url, ws ORDER BY seq) AS n FROM g WHERE tag <> 'too_late')
SELECT url, ws AS window_start_ms, we AS window_end_ms, NULL::BIGINT AS late_seq, COUNT(*) AS cnt
FROM k WHERE tag = 'on_time' GROUP BY url, ws, we
UNION ALL SELECT url, ws, we, seq, n FROM k WHERE tag = 'late'
"""
