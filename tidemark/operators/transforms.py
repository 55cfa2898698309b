"""Row-level projections, filters, fan-outs, routing and unions of clicks.

All are narrow transformations (no shuffle) built from native expressions;
one-to-many outputs use ``posexplode`` / ``explode`` of arrays built per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.render import render_event


def project_user(clicks: DataFrame) -> DataFrame:
    """Each click mapped to its user name."""
    return clicks.select("seq", "user_name")


def filter_user(clicks: DataFrame, user: str = "kiosk-lobby-3") -> DataFrame:
    """Clicks whose user name equals ``user`` exactly (null never matches)."""
    return clicks.where(F.col("user_name") == F.lit(user)).select("seq", "user_name", "url", "ts_ms")


def flatten_fields(clicks: DataFrame) -> DataFrame:
    """Three text rows per click: user (pos 0), URL (pos 1), ts_ms (pos 2)."""
    fields = F.array(F.col("user_name"), F.col("url"), F.col("ts_ms").cast("string"))
    return clicks.select("seq", F.posexplode(fields).alias("pos", "value"))


def conditional_flatten(clicks: DataFrame, user_a: str = "kiosk-lobby-3",
                        user_b: str = "demo_account") -> DataFrame:
    """``user_a`` gives its URL, ``user_b`` all three fields, others nothing."""
    values = (F.when(F.col("user_name") == F.lit(user_a), F.array(F.col("url")))
              .when(F.col("user_name") == F.lit(user_b),
                    F.array(F.col("user_name"), F.col("url"), F.col("ts_ms").cast("string")))
              .otherwise(F.array().cast("array<string>")))
    return clicks.select("seq", F.posexplode(values).alias("pos", "value"))


def process_fan_out(clicks: DataFrame, user_a: str = "kiosk-lobby-3",
                    user_b: str = "demo_account") -> DataFrame:
    """Every click rendered as text, after extra rows for two users.

    ``user_a`` first gets a sentence ``'<user> clicks <url>'``; ``user_b`` gets
    its name twice; every click ends with its rendered event.
    """
    rendered = render_event("user_name", "url", "ts_ms")
    extra = (F.when(F.col("user_name") == F.lit(user_a),
                    F.array(F.concat_ws(" ", F.col("user_name"), F.lit("clicks"),
                                        F.coalesce(F.col("url"), F.lit("null")))))
             .when(F.col("user_name") == F.lit(user_b),
                   F.array(F.col("user_name"), F.col("user_name")))
             .otherwise(F.array().cast("array<string>")))
    return clicks.select("seq", F.posexplode(F.concat(extra, F.array(rendered)))
                         .alias("pos", "value"))


def split_routes(clicks: DataFrame, user_a: str = "kiosk-lobby-3",
                 user_b: str = "demo_account") -> DataFrame:
    """Each click with ``route`` 'a', 'b' or 'rest' by first matching user."""
    route = (F.when(F.col("user_name") == F.lit(user_a), F.lit("a"))
             .when(F.col("user_name") == F.lit(user_b), F.lit("b"))
             .otherwise(F.lit("rest")))
    return clicks.select("seq", "user_name", "url", "ts_ms", route.alias("route"))


def write_routes(routed: DataFrame, path: str) -> None:
    """Deliver each route as its own folder (``route=a``, ``route=b``, ``route=rest``)
    in one pass over the data."""
    routed.write.mode("errorifexists").partitionBy("route").parquet(path)


def table_select_where(clicks: DataFrame, user: str = "demo_account",
                       filter_first: bool = True) -> DataFrame:
    """Projection to (user_name, url) and equality filter, in either order."""
    if filter_first:
        return clicks.where(F.col("user_name") == F.lit(user)).select("user_name", "url")
    return clicks.select("user_name", "url").where(F.col("user_name") == F.lit(user))


def sql_over_view(spark: SparkSession, clicks: DataFrame, view: str = "clicks") -> DataFrame:
    """Register ``clicks`` as a temporary view and project it with SQL text.

    Works the same on a batch and a streaming DataFrame.
    """
    clicks.createOrReplaceTempView(view)
    return spark.sql(f"SELECT user_name, url, ts_ms FROM {view}")


def co_map(clicks: DataFrame, actions: DataFrame) -> DataFrame:
    """Two differently typed inputs as one text stream, one mapping per side.

    A null field is written as ``null``.
    """
    a = clicks.select(F.lit("click").alias("source"), "seq",
                      F.concat(F.lit("click: "), F.coalesce("url", F.lit("null"))).alias("value"))
    b = actions.select(F.lit("action").alias("source"), "seq",
                       F.concat(F.lit("action: "), F.coalesce("action", F.lit("null"))).alias("value"))
    return a.unionByName(b)


def union_clicks(log_clicks: DataFrame, feed_clicks: DataFrame) -> DataFrame:
    """Union of parsed log clicks and feed clicks, keeping duplicates, tagged by source."""
    a = log_clicks.select("user_name", "url", "ts_ms", F.lit("log").alias("source"))
    b = feed_clicks.select("user_name", "url", "ts_ms", F.lit("events").alias("source"))
    return a.unionByName(b)


def merge_click_copies(log_clicks: DataFrame, feed_clicks: DataFrame) -> DataFrame:
    """One row per distinct click of log and feed, with its number of copies in each.

    Copies are counted before the shuffle, so a click delivered very often
    reaches its task as one row per input partition.
    """
    copies = union_clicks(log_clicks, feed_clicks)
    return copies.groupBy("user_name", "url", "ts_ms").agg(
        F.count_if(F.col("source") == "log").alias("log_copies"),
        F.count_if(F.col("source") == "events").alias("feed_copies"))


def merged_watermark(log_clicks: DataFrame, feed_clicks: DataFrame, log_delay_ms: int = 2_000,
                     feed_delay_ms: int = 5_000) -> DataFrame:
    """The watermark of the union: the smaller of each side's (max ts - delay - 1).

    This is what a stream's default ``min`` multiple-watermark policy reports
    once both sides have been read. A side without clicks holds the union back:
    its watermark and the merged one are null.
    """
    both = union_clicks(log_clicks, feed_clicks)
    log_max = F.max(F.when(F.col("source") == "log", F.col("ts_ms")))
    feed_max = F.max(F.when(F.col("source") == "events", F.col("ts_ms")))
    return both.agg((log_max - F.lit(log_delay_ms + 1)).alias("log_wm"),
                    (feed_max - F.lit(feed_delay_ms + 1)).alias("events_wm")).select(
        "log_wm", "events_wm",
        F.when(F.col("log_wm").isNotNull() & F.col("events_wm").isNotNull(),
               F.least("log_wm", "events_wm")).alias("watermark_ms"))
