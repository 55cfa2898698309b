"""Visitor journeys: the last page before an order and the moves between pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import journeys
from tidemark.sources.tables import app_payments, click_events


def order_last_click(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each app payment with the last page its user clicked before paying."""
    return journeys.order_last_click(app_payments(spark, data_dir), click_events(spark, data_dir))


ORDER_LAST_CLICK_SQL = """
WITH c AS (SELECT user_name, ts_ms, MIN(seq) AS seq, arg_min({'u': url}, seq).u AS url
           FROM click_events WHERE user_name IS NOT NULL GROUP BY user_name, ts_ms)
SELECT p.order_id, p.user_name, p.ts_ms AS pay_ts_ms, c.seq AS click_seq,
       c.ts_ms AS click_ts_ms, c.url
FROM app_payments p ASOF LEFT JOIN c ON p.user_name = c.user_name AND p.ts_ms >= c.ts_ms
"""


def page_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often visitors go from one page directly to the next."""
    return journeys.page_flow(click_events(spark, data_dir))


PAGE_FLOW_SQL = """
WITH k AS (SELECT user_name, url, ts_ms, MIN(seq) AS seq FROM click_events
           WHERE user_name IS NOT NULL AND url IS NOT NULL GROUP BY user_name, url, ts_ms),
m AS (SELECT LAG(url) OVER (PARTITION BY user_name ORDER BY ts_ms, seq) AS from_url, url AS to_url FROM k)
SELECT from_url, to_url, COUNT(*) AS moves FROM m WHERE from_url IS NOT NULL GROUP BY from_url, to_url
"""
