"""Union of the log and feed click streams with separate disorder bounds.

Each input declares its own watermark delay (log lines 2 s, typed feed 5 s);
after the union, Spark's default multiple-watermark policy keeps the
smaller of the two, which is the merged watermark reported in the query
progress.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources.click_log import parse_click_lines, split_parsed


def union_streams(log_lines: DataFrame, feed: DataFrame, log_delay: str = "2 seconds",
                  feed_delay: str = "5 seconds") -> DataFrame:
    """Parsed log clicks and feed clicks as one stream, duplicates kept, with watermarks."""
    log_clicks, _ = split_parsed(parse_click_lines(log_lines), [])
    a = (log_clicks.select("user_name", "url", "ts_ms", F.lit("log").alias("source"),
                           F.timestamp_millis("ts_ms").alias("et"))
         .withWatermark("et", log_delay))
    b = (feed.select("user_name", "url", "ts_ms", F.lit("events").alias("source"),
                     F.timestamp_millis("ts_ms").alias("et"))
         .withWatermark("et", feed_delay))
    return a.unionByName(b)


def reported_watermark_ms(query) -> int | None:
    """The merged watermark of a running or finished query, in epoch milliseconds."""
    progress = query.lastProgress
    text = (progress or {}).get("eventTime", {}).get("watermark")
    if not text:
        return None
    stamp = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    return int(stamp.timestamp() * 1000)
