"""Joins of clicks, payments and actions: window, interval, co-group,
history, reconciliation and behaviour patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import joins
from tidemark.sources.tables import (
    action_rules, app_payments, click_events, provider_payments, user_actions,
)


def window_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each app payment with every click of the same user in the same 5-second window."""
    return joins.window_join(app_payments(spark, data_dir), click_events(spark, data_dir), 5_000)


WINDOW_JOIN_SQL = """
WITH a AS (SELECT *, ts_ms - (((ts_ms % 5000) + 5000) % 5000) AS ws FROM app_payments
           WHERE user_name IS NOT NULL),
c AS (SELECT *, ts_ms - (((ts_ms % 5000) + 5000) % 5000) AS ws FROM click_events
      WHERE user_name IS NOT NULL)
SELECT a.user_name, a.ws AS window_start_ms, a.order_id, a.ts_ms AS pay_ts_ms,
       c.seq AS click_seq, c.ts_ms AS click_ts_ms
FROM a JOIN c ON a.user_name = c.user_name AND a.ws = c.ws
"""


def interval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order with the same user's clicks from 5 s before to 10 s after it."""
    return joins.interval_join(app_payments(spark, data_dir), click_events(spark, data_dir),
                               -5_000, 10_000)


INTERVAL_JOIN_SQL = """
SELECT o.order_id, o.user_name, o.ts_ms AS order_ts_ms, c.seq AS click_seq,
       c.ts_ms AS click_ts_ms, c.url
FROM app_payments o JOIN click_events c
  ON o.user_name = c.user_name AND c.ts_ms BETWEEN o.ts_ms - 5000 AND o.ts_ms + 10000
"""


def window_cogroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and 5-second window, the sorted order ids and click seqs."""
    return joins.window_cogroup(app_payments(spark, data_dir), click_events(spark, data_dir), 5_000)


WINDOW_COGROUP_SQL = """
WITH u AS (
  SELECT user_name, ts_ms - (((ts_ms % 5000) + 5000) % 5000) AS ws, order_id AS oid,
         NULL::BIGINT AS sq FROM app_payments WHERE user_name IS NOT NULL
  UNION ALL
  SELECT user_name, ts_ms - (((ts_ms % 5000) + 5000) % 5000), NULL::VARCHAR, seq
  FROM click_events WHERE user_name IS NOT NULL)
SELECT user_name, ws AS window_start_ms,
  COALESCE(list_sort(list(oid) FILTER (WHERE oid IS NOT NULL)), []::VARCHAR[]) AS order_ids,
  COALESCE(list_sort(list(sq) FILTER (WHERE sq IS NOT NULL)), []::BIGINT[]) AS click_seqs
FROM u GROUP BY user_name, ws
"""


def history_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every app record with every provider record of the same order."""
    return joins.history_join(app_payments(spark, data_dir), provider_payments(spark, data_dir))


HISTORY_JOIN_SQL = """
SELECT a.order_id, a.ts_ms AS app_ts_ms, p.status AS provider_status, p.ts_ms AS provider_ts_ms
FROM app_payments a JOIN provider_payments p ON a.order_id = p.order_id
"""


def reconcile_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched orders and orders missing on either side."""
    return joins.reconcile_payments(app_payments(spark, data_dir),
                                    provider_payments(spark, data_dir), 5_000, 0)


RECONCILE_PAYMENTS_SQL = """
WITH a AS (SELECT order_id, MIN(ts_ms) AS t FROM app_payments GROUP BY order_id),
p AS (SELECT order_id, MIN(ts_ms) AS t FROM provider_payments GROUP BY order_id),
j AS (SELECT COALESCE(a.order_id, p.order_id) AS order_id, a.t AS a_t, p.t AS p_t,
             (a.t IS NOT NULL AND p.t IS NOT NULL AND p.t BETWEEN a.t - 0 AND a.t + 5000) AS ok
      FROM a FULL OUTER JOIN p ON a.order_id = p.order_id)
SELECT order_id, 'matched' AS outcome, a_t AS app_ts_ms, p_t AS provider_ts_ms FROM j WHERE ok
UNION ALL SELECT order_id, 'provider_missing', a_t, NULL FROM j WHERE NOT ok AND a_t IS NOT NULL
UNION ALL SELECT order_id, 'app_missing', NULL, p_t FROM j WHERE NOT ok AND p_t IS NOT NULL
"""


def behavior_pattern_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose two consecutive actions equal the rule in force."""
    return joins.behavior_pattern_match(user_actions(spark, data_dir), action_rules(spark, data_dir))


BEHAVIOR_PATTERN_MATCH_SQL = """
WITH a AS (
  SELECT seq, user_id, action, ts_ms, LAG(seq) OVER w AS prev_seq, LAG(action) OVER w AS prev_action
  FROM user_actions WHERE user_id IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY seq)),
r AS (SELECT *, LEAD(valid_from_ms) OVER (ORDER BY valid_from_ms) AS valid_to FROM action_rules)
SELECT a.seq, a.prev_seq, a.user_id, r.rule_id, r.action1, r.action2
FROM a JOIN r ON a.ts_ms >= r.valid_from_ms AND (r.valid_to IS NULL OR a.ts_ms < r.valid_to)
WHERE a.prev_seq IS NOT NULL AND a.prev_action = r.action1 AND a.action = r.action2
"""


def reconcile_payments_stateful(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments replayed through the per-order reconciliation state machine."""
    from tidemark.operators.reconcile import reconcile_payments_stateful as run
    return run(app_payments(spark, data_dir), provider_payments(spark, data_dir), 5_000, 0)
