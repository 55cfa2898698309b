"""Windowed counts and rankings on streams.

Counts are kept in state until the watermark passes a window's end and are
then emitted once (append mode), so every emitted window is complete; the
ranking of a closed window runs in ``foreachBatch`` on the emitted counts,
which never holds more than the windows closing in that micro-batch.

``delay`` says how far a row may arrive behind the newest one. Spark leaves
rows beyond it out of these counts, so every caller states it. Where each
row must be accounted for, counted or reported as late, use
:mod:`tidemark.streaming.lateness`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.ranking import rank_closed_windows
from tidemark.streaming.sources import with_event_time


def _bounds(col: str = "window") -> list:
    return [F.unix_millis(F.col(f"{col}.start")).alias("window_start_ms"),
            F.unix_millis(F.col(f"{col}.end")).alias("window_end_ms")]


def windowed_url_counts(clicks: DataFrame, size_ms: int = 10_000, slide_ms: int | None = None,
                        *, delay: str, skip_null_url: bool = False) -> DataFrame:
    """Views per (URL, window) as a stream of closed windows (append mode)."""
    timed = with_event_time(clicks, delay)
    if skip_null_url:
        timed = timed.where(F.col("url").isNotNull())
    slide = f"{slide_ms} milliseconds" if slide_ms else None
    win = (F.window("et", f"{size_ms} milliseconds", slide) if slide
           else F.window("et", f"{size_ms} milliseconds"))
    counts = timed.groupBy(win.alias("window"), "url").agg(F.count(F.lit(1)).alias("cnt"))
    return counts.select("url", *_bounds(), "cnt")


def start_url_view_count(clicks: DataFrame, path: str, checkpoint: str, size_ms: int = 10_000,
                         *, delay: str, available_now: bool = False):
    """Write closed-window URL counts to Parquet under ``path``."""
    writer = (windowed_url_counts(clicks, size_ms, delay=delay).writeStream
              .outputMode("append").format("parquet")
              .option("path", path).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_sliding_top_urls(clicks: DataFrame, path: str, checkpoint: str, size_ms: int = 10_000,
                           slide_ms: int = 5_000, n: int = 2, *, delay: str,
                           available_now: bool = False):
    """Rank each closed sliding window's URLs and append the top ``n`` to ``path``.

    A replayed micro-batch overwrites its own folder (``batch=<id>``), so
    the output stays exact across restarts.
    """
    counts = windowed_url_counts(clicks, size_ms, slide_ms, delay=delay, skip_null_url=True)

    def rank_batch(batch: DataFrame, batch_id: int) -> None:
        ranked = rank_closed_windows(batch, n)
        ranked.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    writer = (counts.writeStream.outputMode("append")
              .option("checkpointLocation", checkpoint).foreachBatch(rank_batch))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def windowed_counts(clicks: DataFrame, keys: list[str], size_ms: int = 10_000,
                    slide_ms: int | None = None, *, delay: str,
                    count_col: str | None = None) -> DataFrame:
    """Rows (or non-null ``count_col`` values) per (keys, tumbling or sliding window),
    emitted once per closed window."""
    timed = with_event_time(clicks, delay)
    win = (F.window("et", f"{size_ms} milliseconds", f"{slide_ms} milliseconds") if slide_ms
           else F.window("et", f"{size_ms} milliseconds"))
    cnt = F.count(F.lit(1)) if count_col is None else F.count(count_col)
    counts = timed.groupBy(win.alias("window"), *keys).agg(cnt.alias("cnt"))
    return counts.select(*keys, *_bounds(), "cnt")


def window_avg_timestamp(clicks: DataFrame, size_ms: int = 10_000,
                         *, delay: str) -> DataFrame:
    """Exact integer mean ts_ms and count per (user, tumbling window) on a stream."""
    from tidemark.functions.numeric import exact_int_mean, exact_sum
    timed = with_event_time(clicks, delay)
    agg = timed.groupBy(F.window("et", f"{size_ms} milliseconds").alias("window"), "user_name").agg(
        exact_sum("ts_ms").alias("_s"), F.count(F.lit(1)).alias("cnt"))
    return agg.select("user_name", *_bounds(), exact_int_mean(F.col("_s"), F.col("cnt"))
                      .alias("avg_ts_ms"), "cnt")


def session_counts(clicks: DataFrame, gap_ms: int = 2_000, *, delay: str) -> DataFrame:
    """Clicks per user session (``gap_ms`` of inactivity ends one), per closed session.

    Spark's session window ends at the last click plus the gap, as the batch
    form does; clicks exactly one gap apart share a session.
    """
    timed = with_event_time(clicks, delay)
    # Spark merges sessions whose gap is strictly less than the gap; one extra
    # millisecond makes clicks exactly one gap apart join, as in batch.
    sessions = timed.groupBy(F.session_window("et", f"{gap_ms + 1} milliseconds").alias("s"),
                             "user_name").agg(F.count(F.lit(1)).alias("cnt"),
                                              F.min("ts_ms").alias("session_start_ms"),
                                              F.max("ts_ms").alias("_last"))
    return sessions.select("user_name", "session_start_ms",
                           (F.col("_last") + F.lit(gap_ms)).alias("session_end_ms"), "cnt")


def window_uv(clicks: DataFrame, size_ms: int = 10_000, slide_ms: int | None = None,
              *, delay: str) -> DataFrame:
    """Page views and exact distinct users per closed window, in two chained aggregates.

    Distinct aggregates are not supported on streams; counting per (window,
    user) first and then per window is, and keeps the result exact.
    """
    timed = with_event_time(clicks, delay)
    win = (F.window("et", f"{size_ms} milliseconds", f"{slide_ms} milliseconds") if slide_ms
           else F.window("et", f"{size_ms} milliseconds"))
    per_user = timed.groupBy(win.alias("window"), "user_name").agg(F.count(F.lit(1)).alias("_n"))
    # The first level's window column carries the event time into the second level.
    per_window = per_user.groupBy("window").agg(F.sum("_n").alias("pv"),
                                                F.count("user_name").alias("uv"))
    return per_window.select(*_bounds(), "pv", "uv",
                             F.try_divide(F.col("pv").cast("double"),
                                          F.nullif(F.col("uv"), F.lit(0)).cast("double"))
                             .alias("pv_per_uv"))


def start_window_top_users(clicks: DataFrame, path: str, checkpoint: str, size_ms: int = 10_000,
                           n: int = 2, *, delay: str, available_now: bool = False):
    """Rank each closed window's users by non-null URL count; write the top ``n`` per batch."""
    from tidemark.operators.ranking import rank_within
    counts = windowed_counts(clicks, ["user_name"], size_ms, delay=delay, count_col="url")

    def rank_batch(batch: DataFrame, batch_id: int) -> None:
        ranked = rank_within(batch, ["window_end_ms"],
                             [F.desc("cnt"), F.asc_nulls_last("user_name")], n, "row_num")
        (ranked.select("window_end_ms", F.col("row_num").cast("bigint"), "user_name", "cnt")
         .write.mode("overwrite").parquet(f"{path}/batch={batch_id}"))

    writer = (counts.writeStream.outputMode("append")
              .option("checkpointLocation", checkpoint).foreachBatch(rank_batch))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def cumulating_counts(clicks: DataFrame, period_ms: int = 10_000, step_ms: int = 5_000,
                      *, delay: str) -> DataFrame:
    """Per user, clicks from each period start up to every step end, on a stream.

    One aggregate per (user, period window) keeps a conditional count per step
    end; when the watermark closes the period, its step rows are emitted
    (steps with no clicks so far give no row, as in the batch job).
    """
    timed = with_event_time(clicks, delay)
    steps = list(range(step_ms, period_ms + 1, step_ms))
    if steps[-1] != period_ms:
        steps.append(period_ms)
    win = F.window("et", f"{period_ms} milliseconds").alias("window")
    # Position of a click inside its period, from ts_ms alone.
    in_period = F.pmod(F.col("ts_ms"), F.lit(period_ms))
    grouped = timed.groupBy(win, "user_name").agg(*[
        F.count(F.when(in_period < F.lit(e), F.lit(1))).alias(f"_c{i}")
        for i, e in enumerate(steps)])
    per_step = grouped.select("user_name", F.unix_millis(F.col("window.start")).alias("window_start_ms"),
                              F.explode(F.array(*[F.struct(F.lit(e).cast("bigint").alias("end"),
                                                           F.col(f"_c{i}").alias("cnt"))
                                                  for i, e in enumerate(steps)])).alias("s"))
    return (per_step.where(F.col("s.cnt") > 0)
            .select("user_name", "window_start_ms",
                    (F.col("window_start_ms") + F.col("s.end")).alias("window_end_ms"),
                    F.col("s.cnt").alias("cnt")))


def start_window_traffic_summary(clicks: DataFrame, path: str, checkpoint: str,
                                 size_ms: int = 10_000, *, delay: str,
                                 available_now: bool = False):
    """One dashboard row per closed window: page views, distinct visitors, top URL.

    State holds a count per (window, URL, user); a window's pairs are emitted
    together when the watermark closes it, so each micro-batch summarizes
    complete windows (exact distinct visitors, top URL with ties to the
    smallest URL) and writes them to ``batch=<id>``.
    """
    timed = with_event_time(clicks, delay)
    pairs = (timed.groupBy(F.window("et", f"{size_ms} milliseconds").alias("window"),
                           "url", "user_name")
             .agg(F.count(F.lit(1)).alias("_n"))
             .select(*_bounds(), "url", "user_name", "_n"))
    keys = ["window_start_ms", "window_end_ms"]

    def summarize(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_summary(batch, batch_id)
        finally:
            batch.unpersist()

    def write_summary(batch: DataFrame, batch_id: int) -> None:
        traffic = batch.groupBy(*keys).agg(F.sum("_n").alias("pv"),
                                           F.countDistinct("user_name").alias("uv"))
        per_url = (batch.where(F.col("url").isNotNull()).groupBy(*keys, "url")
                   .agg(F.sum("_n").alias("_n")))
        top = per_url.groupBy(*keys).agg(
            F.min_by("url", F.struct((-F.col("_n")).alias("neg"), F.col("url").alias("u")))
            .alias("top_url"), F.max("_n").alias("top_url_cnt"))
        (traffic.join(top, keys, "left")
         .select(*keys, "pv", "uv", "top_url",
                 F.coalesce(F.col("top_url_cnt"), F.lit(0)).cast("bigint").alias("top_url_cnt"))
         .write.mode("overwrite").parquet(f"{path}/batch={batch_id}"))

    writer = (pairs.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
              .foreachBatch(summarize))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
