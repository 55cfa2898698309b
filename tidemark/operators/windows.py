"""Event-time window aggregates over epoch-millisecond timestamps.

Windows are aligned to epoch 0 and half-open, ``[start, start + size)``.
Batch forms assign windows by integer arithmetic on ``ts_ms`` (exact, no
timestamp conversion); every aggregate is a hash aggregate with a map-side
partial step, so a hot user or URL is combined before the shuffle.
Distinct counts are computed in two levels (window and value first, then
window), which also keeps the plan valid on streams.
"""

from __future__ import annotations

from typing import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.numeric import exact_int_mean, exact_sum
from tidemark.operators.prefix import (assign_chunks, count_of, equal_ranges, max_of, prefix_scan,
                                       sum_of)


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def tumble_start(ts_ms: Column | str, size_ms: int) -> Column:
    """Start of the tumbling window holding ``ts_ms``: ``ts - (ts mod size)``."""
    ts = _c(ts_ms)
    return ts - F.pmod(ts, F.lit(size_ms))


def with_tumbling(df: DataFrame, size_ms: int, ts_col: str = "ts_ms") -> DataFrame:
    """Add ``window_start_ms`` and ``window_end_ms`` of the tumbling window."""
    start = tumble_start(ts_col, size_ms)
    return df.withColumn("window_start_ms", start).withColumn(
        "window_end_ms", F.col("window_start_ms") + F.lit(size_ms))


def with_sliding(df: DataFrame, size_ms: int, slide_ms: int,
                 ts_col: str = "ts_ms") -> DataFrame:
    """One row per (input row, sliding window containing it).

    Window starts are multiples of ``slide_ms``; a row lies in every window
    with ``start <= ts < start + size``.
    """
    ts = F.col(ts_col)
    last = ts - F.pmod(ts, F.lit(slide_ms))
    first = last - F.lit(((size_ms - 1) // slide_ms) * slide_ms)
    starts = F.filter(F.sequence(first, last, F.lit(slide_ms).cast("bigint")),
                      lambda s: s + F.lit(size_ms) > ts)
    return (df.withColumn("window_start_ms", F.explode(starts))
            .withColumn("window_end_ms", F.col("window_start_ms") + F.lit(size_ms)))


def windowed_count(df: DataFrame, keys: list[str], size_ms: int,
                   slide_ms: int | None = None, ts_col: str = "ts_ms",
                   count_col: Column | None = None) -> DataFrame:
    """Rows per (keys, window); tumbling unless ``slide_ms`` is given."""
    w = (with_tumbling(df, size_ms, ts_col) if slide_ms is None
         else with_sliding(df, size_ms, slide_ms, ts_col))
    cnt = F.count(F.lit(1)) if count_col is None else F.count(count_col)
    return w.groupBy(*keys, "window_start_ms", "window_end_ms").agg(cnt.alias("cnt"))


def url_view_count(clicks: DataFrame, size_ms: int = 10_000) -> DataFrame:
    """Page views per URL per tumbling window (null URL is its own group)."""
    return windowed_count(clicks, ["url"], size_ms).select(
        "url", "window_start_ms", "window_end_ms", "cnt")


def tumbling_user_count(clicks: DataFrame, size_ms: int = 10_000) -> DataFrame:
    """Clicks per user per tumbling window."""
    return windowed_count(clicks, ["user_name"], size_ms).select(
        "user_name", "window_start_ms", "window_end_ms", "cnt")


def sliding_user_count(clicks: DataFrame, size_ms: int = 10_000,
                       slide_ms: int = 5_000) -> DataFrame:
    """Clicks per user per sliding window."""
    return windowed_count(clicks, ["user_name"], size_ms, slide_ms).select(
        "user_name", "window_start_ms", "window_end_ms", "cnt")


def cumulating_user_count(clicks: DataFrame, period_ms: int = 10_000,
                          step_ms: int = 5_000) -> DataFrame:
    """Clicks per user from each period start up to every step end.

    Rows are first counted per (user, period, own step end), a partial
    aggregate that bounds the work per hot user, and then expanded to the
    later step ends of the period and summed.
    """
    ts = F.col("ts_ms")
    p = ts - F.pmod(ts, F.lit(period_ms))
    own_end = ts - F.pmod(ts - p, F.lit(step_ms)) + F.lit(step_ms)
    per_step = (clicks.select("user_name", p.alias("window_start_ms"), own_end.alias("own_end"))
                .groupBy("user_name", "window_start_ms", "own_end").agg(F.count(F.lit(1)).alias("n")))
    expanded = per_step.withColumn("window_end_ms", F.explode(F.sequence(
        F.col("own_end"), F.col("window_start_ms") + F.lit(period_ms), F.lit(step_ms).cast("bigint"))))
    return (expanded.groupBy("user_name", "window_start_ms", "window_end_ms")
            .agg(F.sum("n").alias("cnt")))


def window_avg_timestamp(clicks: DataFrame, size_ms: int = 10_000) -> DataFrame:
    """Exact integer mean ``ts_ms`` and click count per user per window."""
    return (with_tumbling(clicks, size_ms)
            .groupBy("user_name", "window_start_ms", "window_end_ms")
            .agg(exact_sum("ts_ms").alias("_s"), F.count(F.lit(1)).alias("cnt"))
            .select("user_name", "window_start_ms", "window_end_ms",
                    exact_int_mean(F.col("_s"), F.col("cnt")).alias("avg_ts_ms"), "cnt"))


def _distinct_users(w: DataFrame, keys: list[str]) -> DataFrame:
    """pv and exact uv per keys, via a (keys, user) level first."""
    per_user = w.groupBy(*keys, "user_name").agg(F.count(F.lit(1)).alias("_n"))
    return per_user.groupBy(*keys).agg(
        F.sum("_n").alias("pv"), F.count("user_name").alias("uv"))


def window_uv(clicks: DataFrame, size_ms: int = 10_000) -> DataFrame:
    """Exact distinct non-null users per tumbling window."""
    w = with_tumbling(clicks.select("user_name", "ts_ms"), size_ms)
    return _distinct_users(w, ["window_start_ms", "window_end_ms"]).select(
        "window_start_ms", "window_end_ms", "uv")


def sliding_pv_per_uv(clicks: DataFrame, size_ms: int = 10_000,
                      slide_ms: int = 2_000) -> DataFrame:
    """Page views, distinct visitors and their ratio per sliding window.

    Clicks are first counted per (user, slide step). A window's values are
    prefix sums of changes: a step's clicks enter with the first window that
    holds the step and leave after the last one. A user's windows are merged
    into intervals, one step at a time: a step adds the windows that don't
    hold the user's step before it, so every visitor counts once per window.
    No row is copied per window; only the table of steps is, which has one row
    per ``slide_ms`` of time. ``size_ms`` must be a multiple of ``slide_ms``.
    """
    if size_ms % slide_ms:
        raise ValueError("size_ms must be a multiple of slide_ms")
    bounds = equal_ranges(clicks, "ts_ms")
    steps = (clicks.select("user_name", tumble_start("ts_ms", slide_ms).alias("_step"))
             .groupBy("user_name", "_step").agg(F.count(F.lit(1)).alias("_n")))
    views = steps.groupBy("_step").agg(F.sum("_n").alias("_n"))
    visits = prefix_scan(steps.where(F.col("user_name").isNotNull()).select("user_name", "_step"),
                         ["user_name"], ["_step"], {"_before": max_of("_step")}, inclusive=False, bounds=bounds)
    first, after = F.col("_step") - (size_ms - slide_ms), F.col("_step") + slide_ms

    def change(at: Column, pv: Column, uv: Column) -> Column:
        return F.struct(at.alias("window_start_ms"), pv.cast("bigint").alias("_pv"), uv.cast("bigint").alias("_uv"))

    zero, one = F.lit(0), F.lit(1)
    held = F.transform(F.sequence(first, F.col("_step"), F.lit(slide_ms).cast("bigint")), lambda w: change(w, zero, zero))
    changes = (views.select(F.inline(F.concat(held, F.array(change(first, F.col("_n"), zero),
                                                            change(after, -F.col("_n"), zero)))))
               .unionByName(visits.select(F.inline(F.array(
                   change(F.greatest(first, F.col("_before") + slide_ms), zero, one), change(after, zero, -one)))))
               .groupBy("window_start_ms").agg(F.sum("_pv").alias("_pv"), F.sum("_uv").alias("_uv")))
    sums = prefix_scan(changes, [], ["window_start_ms"], {"pv": sum_of("_pv"), "uv": sum_of("_uv")}, bounds=bounds)
    return (sums.where(F.col("pv") > 0)
            .select("window_start_ms", (F.col("window_start_ms") + size_ms).alias("window_end_ms"), "pv", "uv",
                    F.try_divide(F.col("pv").cast("double"), F.nullif(F.col("uv"), F.lit(0)).cast("double"))
                    .alias("pv_per_uv")))


def window_traffic_summary(clicks: DataFrame, size_ms: int = 10_000) -> DataFrame:
    """Per window: page views, distinct visitors and the most viewed URL.

    The top URL is the non-null URL with most rows, ties to the smallest URL;
    it comes from a max over (count, reversed URL order) of per-URL counts, so
    no window ever collects its rows.
    """
    w = with_tumbling(clicks.select("user_name", "url", "ts_ms"), size_ms)
    keys = ["window_start_ms", "window_end_ms"]
    traffic = _distinct_users(w, keys)
    per_url = (w.where(F.col("url").isNotNull()).groupBy(*keys, "url")
               .agg(F.count(F.lit(1)).alias("_n")))
    # min_by over (-count, url): the greatest count, then the smallest url.
    top = per_url.groupBy(*keys).agg(
        F.min_by("url", F.struct((-F.col("_n")).alias("neg"), F.col("url").alias("u"))).alias("top_url"),
        F.max("_n").alias("top_url_cnt"))
    return (traffic.join(top.select(*keys, "top_url", "top_url_cnt"), keys, "left")
            .select(*keys, "pv", "uv", "top_url",
                    F.coalesce(F.col("top_url_cnt"), F.lit(0)).cast("bigint").alias("top_url_cnt")))


def session_user_count(clicks: DataFrame, gap_ms: int = 2_000,
                       rows_per_chunk: int | None = None) -> DataFrame:
    """Clicks per user session; a gap larger than ``gap_ms`` ends a session.

    Clicks of hot users are cut into ranges of time (see
    :func:`tidemark.operators.prefix.assign_chunks`), and each range is reduced
    to fragments of sessions: first and last click, and their number. Only a
    range's first and last fragment can go on in another range, so only these
    are merged, at most two per range. All others are whole sessions and stay
    spread over the tasks. ``session_end_ms`` is the last click plus the gap.

    A task sorts all its clicks, so the number of tasks grows with the table:
    large ones are dealt to four tasks per range.
    """
    base, keys, ranges = assign_chunks(clicks.select("user_name", "ts_ms"), ["user_name"], "ts_ms",
                                       rows_per_chunk=rows_per_chunk)

    def dealt(df: DataFrame, part: list[str]) -> DataFrame:
        return df.repartition(4 * ranges, *part) if ranges > 1 else df

    def numbered(df: DataFrame, part: list[str], start: str, latest: Column) -> DataFrame:
        """Number the sessions within ``part``; one begins where ``start`` is over the gap past ``latest``."""
        order = Window.partitionBy(*part).orderBy(start)
        begins = F.coalesce((F.col(start) - latest.over(order.rowsBetween(Window.unboundedPreceding, -1))
                             > gap_ms).cast("int"), F.lit(1))
        return df.withColumn("_new", begins).withColumn("_session", F.sum("_new").over(
            order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))

    inside = [*keys, "_chunk"]
    clicks_in = numbered(dealt(base, inside), inside, "ts_ms", F.max("ts_ms")).withColumn(
        "_last", F.lead("ts_ms").over(Window.partitionBy(*inside).orderBy("ts_ms")).isNull())
    fragments = clicks_in.groupBy(*inside, "_hot", F.col("_session").alias("_fragment")).agg(
        F.first("user_name").alias("user_name"), F.min("ts_ms").alias("_lo"), F.max("ts_ms").alias("_hi"),
        F.count(F.lit(1)).alias("_n"), F.max("_last").alias("_last"))
    open_ended = F.col("_hot") & ((F.col("_fragment") == 1) | F.col("_last"))
    outside = [*keys, "_part"]
    merged = numbered(dealt(fragments.withColumn("_part", F.when(open_ended, -1).otherwise(F.col("_chunk"))), outside),
                      outside, "_lo", F.max("_hi"))
    return (merged.groupBy(*outside, "_session")
            .agg(F.first("user_name").alias("user_name"), F.min("_lo").alias("session_start_ms"),
                 (F.max("_hi") + F.lit(gap_ms)).alias("session_end_ms"), F.sum("_n").alias("cnt"))
            .select("user_name", "session_start_ms", "session_end_ms", "cnt"))


def window_apply(clicks: DataFrame, key: str, size_ms: int,
                 fn: Callable[[tuple, pd.DataFrame], pd.DataFrame],
                 schema: str) -> DataFrame:
    """Run ``fn`` over all rows of one key and one tumbling window at once.

    ``fn(key_tuple, rows)`` receives the group's rows as a pandas frame,
    including ``window_start_ms`` and ``window_end_ms``, and returns rows of
    ``schema``. This is the hook for logic that needs the whole group; the
    group is held in one task, so prefer :func:`window_distinct_visitors` and
    other native aggregates where they suffice.
    """
    w = with_tumbling(clicks, size_ms)
    return w.groupBy(key, "window_start_ms", "window_end_ms").applyInPandas(fn, schema)


def distinct_visitors_fn(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """Default window function: distinct non-null users and row count."""
    return pd.DataFrame({
        "url": [key[0]], "window_start_ms": [int(key[1])], "window_end_ms": [int(key[2])],
        "uv": [int(rows["user_name"].dropna().nunique())], "cnt": [len(rows)]})


WINDOW_APPLY_SCHEMA = "url string, window_start_ms bigint, window_end_ms bigint, uv bigint, cnt bigint"


def window_distinct_visitors(clicks: DataFrame, key: str = "url",
                             size_ms: int = 10_000) -> DataFrame:
    """Native form of the default window function: uv and rows per key and window."""
    w = with_tumbling(clicks.select(key, "user_name", "ts_ms"), size_ms)
    agg = _distinct_users(w, [key, "window_start_ms", "window_end_ms"])
    return agg.select(key, "window_start_ms", "window_end_ms", "uv",
                      F.col("pv").alias("cnt"))


def count_window(clicks: DataFrame, size: int = 10, slide: int = 2) -> DataFrame:
    """At every ``slide``-th click of a user (by seq), its last ``size`` clicks.

    The row number per user comes from the skew-safe prefix count; the count
    over the last ``size`` clicks is then ``min(size, row_num)``.
    """
    numbered = prefix_scan(clicks.select("user_name", "seq"), ["user_name"], ["seq"],
                           {"row_num": count_of("*")})
    return (numbered.where(F.col("row_num") % slide == 0)
            .select("user_name", F.col("seq").alias("end_seq"), "row_num",
                    F.least(F.col("row_num"), F.lit(size)).cast("bigint").alias("cnt")))
