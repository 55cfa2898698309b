"""Event-time columns and watermarks on click tables and streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def event_time_seconds(ts_ms_col: str = "ts_ms"):
    """Event time truncated toward zero to whole seconds."""
    secs = F.col(ts_ms_col) / 1000
    whole = F.when(secs >= 0, F.floor(secs)).otherwise(F.ceil(secs))
    return F.timestamp_seconds(whole)


def with_event_time_seconds(clicks: DataFrame, delay: str = "1 second") -> DataFrame:
    """``seq, user_name, url, et`` with ``et`` declared as event time behind a watermark.

    On a stream, ``withWatermark`` makes ``et`` usable by windowed
    aggregates and joins; on a batch frame the watermark is a no-op.
    """
    return (clicks.select("seq", "user_name", "url", event_time_seconds().alias("et"))
            .withWatermark("et", delay))
