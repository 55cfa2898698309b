"""Watermark audits and late-data handling for batch replays of a feed.

A stream's watermark at the arrival of a row is the greatest event time
seen before it minus the tolerated delay. In batch the same value is an
exclusive prefix maximum of ``ts_ms`` in arrival (``seq``) order, computed
by :func:`tidemark.operators.prefix.prefix_scan` over seq ranges so the
whole-table prefix never runs in one task.

Each row of a windowed count is tagged once:

* ``on_time``  -- the first row, or the watermark is before the window end;
* ``late``     -- the window has closed but is still within the lateness;
* ``too_late`` -- later still; such rows go to a side output.

Every later result (corrected counts, late rows, timer fragments) is derived
from the tags, so each input row is counted or reported exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.prefix import count_of, max_of, prefix_scan
from tidemark.operators.windows import tumble_start
from tidemark.session import shared_dir


def with_prior_max(df: DataFrame, ts_col: str = "ts_ms", order_col: str = "seq") -> DataFrame:
    """Add ``_prior_max``: the greatest ``ts_col`` among rows of smaller ``order_col``."""
    return prefix_scan(df, [], [order_col], {"_prior_max": max_of(ts_col)}, inclusive=False)


def watermark_audit(df: DataFrame, delay_ms: int, ts_col: str = "ts_ms",
                    order_col: str = "seq") -> DataFrame:
    """Per row: the watermark in force at its arrival and whether it is late.

    ``watermark_ms`` = greatest earlier ``ts_ms`` - delay - 1 (null for the
    first row); ``is_late`` when ``ts_ms <= watermark_ms``.
    """
    base = with_prior_max(df.select(order_col, ts_col), ts_col, order_col)
    wm = F.col("_prior_max") - F.lit(delay_ms) - F.lit(1)
    return base.select(order_col, ts_col, wm.alias("watermark_ms"),
                       F.coalesce(F.col(ts_col) <= wm, F.lit(False)).alias("is_late"))


def tag_lateness(clicks: DataFrame, size_ms: int = 10_000, delay_ms: int = 2_000,
                 lateness_ms: int = 60_000) -> DataFrame:
    """Tag each click ``on_time``, ``late`` or ``too_late`` for its tumbling window.

    Adds ``window_start_ms``, ``window_end_ms``, ``watermark_ms`` (greatest
    earlier ts_ms minus delay; null for the first row) and ``tag``.
    """
    base = with_prior_max(clicks)
    start = tumble_start("ts_ms", size_ms)
    w = F.col("_prior_max") - F.lit(delay_ms)
    end = F.col("window_end_ms")
    tag = (F.when(w.isNull() | (w < end), F.lit("on_time"))
           .when(w < end + F.lit(lateness_ms), F.lit("late"))
           .otherwise(F.lit("too_late")))
    return (base.withColumn("window_start_ms", start)
            .withColumn("window_end_ms", F.col("window_start_ms") + F.lit(size_ms))
            .withColumn("watermark_ms", w)
            .withColumn("tag", tag)
            .drop("_prior_max"))


def late_data_url_count(tagged: DataFrame) -> DataFrame:
    """Final URL count per window over on-time and late rows (too-late rows excluded)."""
    return (tagged.where(F.col("tag") != "too_late")
            .groupBy("url", "window_start_ms", "window_end_ms")
            .agg(F.count(F.lit(1)).alias("cnt")))


def late_corrections(counts: DataFrame, late: DataFrame) -> DataFrame:
    """One corrected count per late row: the rows counted in its window so far.

    ``counts`` holds ``url, window_start_ms, window_end_ms, cnt`` as they were
    before the first of these clicks; ``late`` holds the late clicks. Only these are
    ordered, in a running count per (URL, window) that splits very busy ones
    over tasks; the earlier count of the window is then added.
    """
    window = ["url", "window_start_ms", "window_end_ms"]
    running = prefix_scan(late.select(*window, F.col("seq").alias("late_seq")), ["url", "window_start_ms"],
                          ["late_seq"], {"_late": count_of()}).alias("late")
    same = F.expr("late.url <=> counted.url AND late.window_start_ms = counted.window_start_ms")
    return (running.join(counts.select(*window, "cnt").alias("counted"), same, "left")
            .select(*[f"late.{c}" for c in window], "late_seq",
                    (F.col("_late") + F.coalesce("cnt", F.lit(0))).alias("cnt")))


def url_count_updates(tagged: DataFrame) -> DataFrame:
    """Every count a window publishes: the first when it closes, then one per late click.

    ``late_seq`` is null for the first count. A window closes once and for
    all, so each late click comes after all of its timely ones. The tags are
    stored once, since the first counts and the corrections both need them.
    """
    shared_dir(tagged.sparkSession)
    tagged = (tagged.where(F.col("tag") != "too_late")
              .select("seq", "url", "window_start_ms", "window_end_ms", "tag").checkpoint())
    first = (tagged.where(F.col("tag") == "on_time")
             .groupBy("url", "window_start_ms", "window_end_ms")
             .agg(F.count(F.lit(1)).alias("cnt")))
    published = first.select("url", "window_start_ms", "window_end_ms",
                             F.lit(None).cast("bigint").alias("late_seq"), "cnt")
    return published.unionByName(late_corrections(first, tagged.where(F.col("tag") == "late")))


def late_rows(tagged: DataFrame) -> DataFrame:
    """The side output: rows too late for their window even with the lateness."""
    return tagged.where(F.col("tag") == "too_late").select(
        "seq", "user_name", "url", "ts_ms", "window_end_ms", "watermark_ms")


def timer_window_count(clicks: DataFrame, size_ms: int = 10_000, delay_ms: int = 0) -> DataFrame:
    """URL counts per window as a keyed timer would emit them.

    Timely rows of a (url, window) are emitted together as fragment 0 when
    the window's timer fires; a row arriving after its window closed reopens
    the window from zero and is emitted alone, as fragment ``seq``.
    """
    tagged = tag_lateness(clicks, size_ms, delay_ms, lateness_ms=0)
    timely = (tagged.where(F.col("tag") == "on_time")
              .groupBy("url", "window_start_ms", "window_end_ms")
              .agg(F.count(F.lit(1)).alias("cnt"))
              .select("url", "window_start_ms", "window_end_ms",
                      F.lit(0).cast("bigint").alias("fragment"), "cnt"))
    late = tagged.where(F.col("tag") != "on_time").select(
        "url", "window_start_ms", "window_end_ms", F.col("seq").alias("fragment"),
        F.lit(1).cast("bigint").alias("cnt"))
    return timely.unionByName(late)
