"""Joins of two click-shaped inputs: window, interval, co-group, history,
payment reconciliation and behaviour patterns.

Every join has an equality key that spreads work over tasks. Time-bounded
joins add a time bucket to the key (range join by binning), so a hot user
is split by time instead of comparing all of its rows pairwise in one task. A
user who is busy within one bucket is spread further
(:mod:`tidemark.operators.skew`).
"""

from __future__ import annotations


from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.prefix import max_of, prefix_scan
from tidemark.operators.skew import spread_heavy_keys
from tidemark.operators.windows import tumble_start


def window_join(left: DataFrame, right: DataFrame, size_ms: int = 5_000) -> DataFrame:
    """Every (payment, click) pair of one user in the same tumbling window.

    ``left`` has ``user_name, order_id, ts_ms``; ``right`` has
    ``user_name, seq, ts_ms``. The window start is part of the join key.
    """
    a = left.where(F.col("user_name").isNotNull()).select(
        "user_name", tumble_start("ts_ms", size_ms).alias("window_start_ms"),
        "order_id", F.col("ts_ms").alias("pay_ts_ms"))
    b = right.where(F.col("user_name").isNotNull()).select(
        "user_name", tumble_start("ts_ms", size_ms).alias("window_start_ms"),
        F.col("seq").alias("click_seq"), F.col("ts_ms").alias("click_ts_ms"))
    a, b, keys = spread_heavy_keys(a, b, ["user_name", "window_start_ms"], "order_id", "click_seq")
    return a.join(b, keys, "inner").select(
        "user_name", "window_start_ms", "order_id", "pay_ts_ms", "click_seq", "click_ts_ms")


def interval_join(orders: DataFrame, clicks: DataFrame, lower_ms: int = -5_000,
                  upper_ms: int = 10_000) -> DataFrame:
    """Each order with the same user's clicks in ``[o.ts + lower, o.ts + upper]``.

    Orders are put in time buckets of width ``upper - lower``; each click is
    copied to the (at most two) buckets whose orders it can match, and the
    join runs on (user, bucket) with the exact bounds as a residual filter.
    Every pair is found once, because each order lives in one bucket.
    """
    width = max(1, upper_ms - lower_ms)
    o = orders.where(F.col("user_name").isNotNull()).select(
        "order_id", "user_name", F.col("ts_ms").alias("order_ts_ms"),
        F.floor(F.col("ts_ms") / width).cast("bigint").alias("_b"))
    first_b = F.floor((F.col("ts_ms") - F.lit(upper_ms)) / width).cast("bigint")
    last_b = F.floor((F.col("ts_ms") - F.lit(lower_ms)) / width).cast("bigint")
    c = clicks.where(F.col("user_name").isNotNull()).select(
        "user_name", F.col("seq").alias("click_seq"), F.col("ts_ms").alias("click_ts_ms"), "url",
        F.explode(F.sequence(first_b, last_b)).alias("_b"))
    o, c, keys = spread_heavy_keys(o, c, ["user_name", "_b"], "order_id", "click_seq")
    return (o.join(c, keys, "inner")
            .where((F.col("click_ts_ms") >= F.col("order_ts_ms") + lower_ms)
                   & (F.col("click_ts_ms") <= F.col("order_ts_ms") + upper_ms))
            .select("order_id", "user_name", "order_ts_ms", "click_seq", "click_ts_ms", "url"))


def window_cogroup(left: DataFrame, right: DataFrame, size_ms: int = 5_000) -> DataFrame:
    """Per (user, window): sorted order ids of ``left`` and click seqs of ``right``.

    Both sides are tagged and unioned, then grouped once; either list may be
    empty. Lists are bounded by one user's rows in one window.
    """
    a = left.where(F.col("user_name").isNotNull()).select(
        "user_name", tumble_start("ts_ms", size_ms).alias("window_start_ms"),
        F.col("order_id").alias("_oid"), F.lit(None).cast("bigint").alias("_seq"))
    b = right.where(F.col("user_name").isNotNull()).select(
        "user_name", tumble_start("ts_ms", size_ms).alias("window_start_ms"),
        F.lit(None).cast("string").alias("_oid"), F.col("seq").alias("_seq"))
    return (a.unionByName(b).groupBy("user_name", "window_start_ms")
            .agg(F.sort_array(F.collect_list("_oid")).alias("order_ids"),
                 F.sort_array(F.collect_list("_seq")).alias("click_seqs")))


def history_join(app: DataFrame, provider: DataFrame) -> DataFrame:
    """Every app record with every provider record of the same order id."""
    a = app.select("order_id", F.col("ts_ms").alias("app_ts_ms"))
    p = provider.select("order_id", F.col("status").alias("provider_status"),
                        F.col("ts_ms").alias("provider_ts_ms"))
    return a.join(p, "order_id", "inner").select(
        "order_id", "app_ts_ms", "provider_status", "provider_ts_ms")


def reconcile_payments(app: DataFrame, provider: DataFrame, app_wait_ms: int = 5_000,
                       provider_wait_ms: int = 0) -> DataFrame:
    """Match app and provider payments by order id.

    Each side's record of an order is its earliest row. A provider time in
    ``[app - provider_wait, app + app_wait]`` is ``matched``; otherwise the app
    record is ``provider_missing`` and the provider record ``app_missing``
    (both rows when both exist but do not match).
    """
    a = app.groupBy("order_id").agg(F.min("ts_ms").alias("app_ts_ms"))
    p = provider.groupBy("order_id").agg(F.min("ts_ms").alias("provider_ts_ms"))
    j = a.join(p, "order_id", "full_outer")
    ok = (F.col("app_ts_ms").isNotNull() & F.col("provider_ts_ms").isNotNull()
          & (F.col("provider_ts_ms") >= F.col("app_ts_ms") - F.lit(provider_wait_ms))
          & (F.col("provider_ts_ms") <= F.col("app_ts_ms") + F.lit(app_wait_ms)))
    outcomes = (F.when(ok, F.array(F.struct(
                    F.lit("matched").alias("outcome"), F.col("app_ts_ms").alias("a"),
                    F.col("provider_ts_ms").alias("p"))))
                .otherwise(F.filter(F.array(
                    F.struct(F.lit("provider_missing").alias("outcome"),
                             F.col("app_ts_ms").alias("a"), F.lit(None).cast("bigint").alias("p")),
                    F.struct(F.lit("app_missing").alias("outcome"),
                             F.lit(None).cast("bigint").alias("a"), F.col("provider_ts_ms").alias("p"))),
                    lambda s: F.coalesce(s["a"], s["p"]).isNotNull())))
    return (j.select("order_id", F.explode(outcomes).alias("o"))
            .select("order_id", F.col("o.outcome").alias("outcome"),
                    F.col("o.a").alias("app_ts_ms"), F.col("o.p").alias("provider_ts_ms")))


def rule_intervals(rules: DataFrame) -> DataFrame:
    """Rules with the end of their validity: the next rule's ``valid_from_ms``."""
    # The rule table is a small control table; one ordered window over it is fine.
    w = Window.orderBy("valid_from_ms")
    return rules.select("rule_id", "action1", "action2", "valid_from_ms",
                        F.lead("valid_from_ms").over(w).alias("valid_to_ms"))


def behavior_pattern_match(actions: DataFrame, rules: DataFrame) -> DataFrame:
    """Users whose previous and current action (by seq) equal the rule in force.

    The previous action comes from a skew-safe exclusive prefix maximum of
    ``(seq, action)`` per user. The rule in force at the current action's
    time is found by joining on the action pair plus the rule's validity
    interval; Spark broadcasts the rule table while its size allows.
    """
    named = actions.where(F.col("user_id").isNotNull()).select("seq", "user_id", "action", "ts_ms")
    with_prev = prefix_scan(named, ["user_id"], ["seq"],
                            {"_prev": max_of(F.struct("seq", "action"))}, inclusive=False)
    pairs = with_prev.where(F.col("_prev").isNotNull()).select(
        "seq", F.col("_prev.seq").alias("prev_seq"), "user_id",
        F.col("_prev.action").alias("_a"), F.col("action").alias("_b"), "ts_ms")
    r = rule_intervals(rules)
    cond = ((pairs["_a"] == r["action1"]) & (pairs["_b"] == r["action2"])
            & (pairs["ts_ms"] >= r["valid_from_ms"])
            & (r["valid_to_ms"].isNull() | (pairs["ts_ms"] < r["valid_to_ms"])))
    return pairs.join(r, cond, "inner").select(
        "seq", "prev_seq", "user_id", "rule_id", "action1", "action2")


