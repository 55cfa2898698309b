"""Timer-driven reports: follow-ups, periodic page views, expiring entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import timers
from tidemark.sources.tables import click_events


def event_time_followup(spark: SparkSession, data_dir: str) -> DataFrame:
    """An arrival row per click and a follow-up 10 s of event time later."""
    return timers.event_time_followup(click_events(spark, data_dir), 10_000)


EVENT_TIME_FOLLOWUP_SQL = """
SELECT 'arrival' AS kind, user_name, ts_ms AS at_ms, seq FROM click_events
UNION ALL
SELECT DISTINCT 'followup', user_name, ts_ms + 10000, NULL::BIGINT FROM click_events
"""


def processing_time_followup(spark: SparkSession, data_dir: str) -> DataFrame:
    """An arrival row per click and a follow-up 10 s of wall-clock time after it arrived."""
    return timers.processing_time_followup(click_events(spark, data_dir), 10_000)


PROCESSING_TIME_FOLLOWUP_SQL = """
SELECT 'arrival' AS kind, user_name, epoch_us(arrived_at) // 1000 AS at_ms, seq FROM click_events
UNION ALL
SELECT DISTINCT 'followup', user_name, epoch_us(arrived_at) // 1000 + 10000, NULL::BIGINT
FROM click_events
"""


def periodic_pv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, cumulative page views every 10 s from its first click."""
    return timers.periodic_pv(click_events(spark, data_dir), 10_000)


PERIODIC_PV_SQL = """
WITH f AS (SELECT user_name, arg_min(ts_ms, seq) AS f FROM click_events GROUP BY user_name),
h AS (SELECT MAX(ts_ms) AS h FROM click_events),
t AS (SELECT f.user_name, f.f + 10000 * unnest(range(1, (h.h - f.f) // 10000 + 1)) AS tick_ms
      FROM f, h WHERE h.h - f.f >= 10000),
c AS (SELECT user_name, ts_ms, COUNT(*) AS n FROM click_events GROUP BY user_name, ts_ms)
SELECT t.user_name, t.tick_ms, COALESCE(SUM(c.n), 0)::BIGINT AS pv
FROM t LEFT JOIN c ON c.user_name IS NOT DISTINCT FROM t.user_name AND c.ts_ms <= t.tick_ms
GROUP BY t.user_name, t.tick_ms
"""


def expiring_last_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users active within the last hour of the feed, with their last event."""
    return timers.expiring_last_event(click_events(spark, data_dir))


EXPIRING_LAST_EVENT_SQL = """
WITH m AS (SELECT MAX(arrived_at) AS as_of FROM click_events),
r AS (SELECT c.*, ROW_NUMBER() OVER (PARTITION BY user_name ORDER BY seq DESC) AS rk
      FROM click_events c, m WHERE c.user_name IS NOT NULL AND c.arrived_at <= m.as_of)
SELECT user_name, seq, url, ts_ms, make_timestamp(epoch_us(arrived_at)) AS arrived_at FROM r, m
WHERE rk = 1 AND arrived_at > m.as_of - INTERVAL 1 HOUR
"""
