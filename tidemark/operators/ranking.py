"""Top-N rankings: overall, per tumbling window and per sliding window.

Counting comes first (hash aggregate with map-side combine), ranking second.
Per-window ranks use ``row_number`` with a ``<= n`` filter, which Catalyst
turns into a window group limit that trims each partition before the
shuffle; the overall ranking uses ``orderBy().limit(n)``, a per-partition
top-n merged on one task, so only ``n`` rows per partition ever move.
"""

from __future__ import annotations

from typing import Callable

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.windows import with_sliding, with_tumbling


def top_users(clicks: DataFrame, n: int = 2) -> DataFrame:
    """The ``n`` users with the most non-null URLs, numbered 1..n.

    Ties go to the smaller user name by code points; the null user sorts last.
    """
    counts = clicks.groupBy("user_name").agg(F.count("url").alias("cnt"))
    return rank_user_counts(counts, n)


def rank_user_counts(counts: DataFrame, n: int = 2) -> DataFrame:
    """The first ``n`` rows of a (user_name, cnt) table by count, numbered 1..n."""
    top = counts.orderBy(F.desc("cnt"), F.asc_nulls_last("user_name")).limit(n)
    # At most n rows remain, so one ordered window over them is cheap.
    w = Window.orderBy(F.desc("cnt"), F.asc_nulls_last("user_name"))
    return top.select("user_name", "cnt", F.row_number().over(w).cast("bigint").alias("row_num"))


def rank_within(df: DataFrame, part: list[str], order: list, n: int,
                rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each ``part`` group in ``order``, numbered."""
    w = Window.partitionBy(*part).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def window_top_users(clicks: DataFrame, size_ms: int = 10_000, n: int = 2) -> DataFrame:
    """The ``n`` users with most non-null URLs in each tumbling window."""
    counts = (with_tumbling(clicks.select("user_name", "url", "ts_ms"), size_ms)
              .groupBy("window_end_ms", "user_name").agg(F.count("url").alias("cnt")))
    ranked = rank_within(counts, ["window_end_ms"],
                         [F.desc("cnt"), F.asc_nulls_last("user_name")], n, "row_num")
    return ranked.select("window_end_ms", F.col("row_num").cast("bigint"), "user_name", "cnt")


def sliding_top_urls(clicks: DataFrame, size_ms: int = 10_000, slide_ms: int = 5_000,
                     n: int = 2) -> DataFrame:
    """Top ``n`` non-null URLs by views in each sliding window.

    Ties go to the smaller URL by code points; windows with fewer URLs give
    fewer rows.
    """
    base = clicks.select("url", "ts_ms").where(F.col("url").isNotNull())
    counts = (with_sliding(base, size_ms, slide_ms)
              .groupBy("window_start_ms", "window_end_ms", "url")
              .agg(F.count(F.lit(1)).alias("cnt")))
    ranked = rank_within(counts, ["window_start_ms"], [F.desc("cnt"), F.asc("url")], n)
    return ranked.select("window_start_ms", "window_end_ms", F.col("rank").cast("int"),
                         "url", "cnt")


def rank_closed_windows(counts: DataFrame, n: int = 2) -> DataFrame:
    """Rank per-window URL counts (``window_start_ms, window_end_ms, url, cnt``)."""
    ranked = rank_within(counts, ["window_start_ms"], [F.desc("cnt"), F.asc("url")], n)
    return ranked.select("window_start_ms", "window_end_ms", F.col("rank").cast("int"),
                         "url", "cnt")


def user_counts_per_window(clicks: DataFrame, size_ms: int = 10_000) -> DataFrame:
    """Non-null URL count per (window end, user)."""
    return (with_tumbling(clicks.select("user_name", "url", "ts_ms"), size_ms)
            .groupBy("window_end_ms", "user_name").agg(F.count("url").alias("cnt")))


def window_top2_values(clicks: DataFrame, size_ms: int = 10_000,
                       table_agg: Callable[[tuple, pd.DataFrame], pd.DataFrame] | None = None,
                       schema: str = "window_end_ms bigint, rank int, value bigint") -> DataFrame:
    """The two largest per-user counts of each window as ``(value, rank)`` rows.

    ``table_agg`` is a caller's table aggregate: it receives the window key
    and all per-user counts of the window (one row per user, so a group is
    bounded by the number of users active in the window) and returns any
    number of rows of ``schema``. Without it the native plan keeps the two
    largest counts with a window group limit.
    """
    counts = user_counts_per_window(clicks, size_ms)
    if table_agg is not None:
        return counts.groupBy("window_end_ms").applyInPandas(table_agg, schema)
    ranked = rank_within(counts, ["window_end_ms"], [F.desc("cnt")], 2)
    return ranked.select("window_end_ms", F.col("rank").cast("int"),
                         F.col("cnt").alias("value"))


def top2_table_aggregate(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """Example table aggregate: the two largest ``cnt`` values, ranked."""
    values = sorted(rows["cnt"].tolist(), reverse=True)[:2]
    return pd.DataFrame({"window_end_ms": [int(key[0])] * len(values),
                         "rank": list(range(1, len(values) + 1)),
                         "value": values})
