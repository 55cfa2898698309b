"""How visitors move through the site: the page before an order, page to page.

Both jobs look back along one user's clicks in event time, however long ago
they were. The look-back is a prefix maximum, so a busy account is split over
tasks and no pair of clicks and orders is compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.prefix import equal_ranges, max_of, prefix_scan


def order_last_click(payments: DataFrame, clicks: DataFrame) -> DataFrame:
    """Each payment with its user's last click at or before the payment.

    Among clicks of the same time the one with the smallest seq counts. The
    click columns are null where there is none, and for payments without user.
    """
    none = F.lit(None)
    orders = payments.select(
        "user_name", "ts_ms", F.lit(1).alias("_side"), "order_id",
        none.cast("bigint").alias("_neg_seq"), none.cast("string").alias("url"))
    # Clicks sort before payments of the same time.
    seen = clicks.where(F.col("user_name").isNotNull()).select(
        "user_name", "ts_ms", F.lit(0).alias("_side"), none.cast("string").alias("order_id"),
        (-F.col("seq")).alias("_neg_seq"), "url")
    click = F.when(F.col("_side") == 0, F.struct("ts_ms", "_neg_seq", "url"))
    out = prefix_scan(orders.unionByName(seen), ["user_name"], ["ts_ms", "_side"],
                      {"_click": max_of(click)})
    return out.where(F.col("_side") == 1).select(
        "order_id", "user_name", F.col("ts_ms").alias("pay_ts_ms"),
        (-F.col("_click._neg_seq")).alias("click_seq"),
        F.col("_click.ts_ms").alias("click_ts_ms"), F.col("_click.url").alias("url"))


def page_flow(clicks: DataFrame) -> DataFrame:
    """Number of direct moves from one URL to the next, over all users.

    Redelivered clicks (same user, URL and time) count once. Reloading a page
    is a move from that page to itself.
    """
    named = clicks.where(F.col("user_name").isNotNull() & F.col("url").isNotNull())
    once = named.groupBy("user_name", "url", "ts_ms").agg(F.min("seq").alias("seq"))
    moves = prefix_scan(once, ["user_name"], ["ts_ms", "seq"],
                        {"_before": max_of(F.struct("ts_ms", "seq", "url"))},
                        inclusive=False, bounds=equal_ranges(named, "ts_ms"), counted=named)
    return (moves.where(F.col("_before").isNotNull())
            .groupBy(F.col("_before.url").alias("from_url"), F.col("url").alias("to_url"))
            .agg(F.count(F.lit(1)).alias("moves")))
