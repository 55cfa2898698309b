"""A table of recently active users on a stream, with expiring entries.

Each user's entry holds its last event. Every event renews the entry; a
timer on the arrival clock (``arrived_at``, with a watermark) fires ``ttl``
after the last arrival, emits a delete and drops the state, so expired
users are never returned and their state does not linger. The stream emits
changes (``upsert`` / ``delete``); :func:`current_entries` folds them into
the table.
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

CHANGE_SCHEMA = ("op string, user_name string, seq long, url string, ts_ms long, "
                 "arrived_ms long, change_ms long")
STATE_SCHEMA = "seq long, url string, ts_ms long, arrived_ms long"


def _renew(ttl_ms: int):
    def track(key: tuple, batches: Iterator[pd.DataFrame],
              state: GroupState) -> Iterator[pd.DataFrame]:
        user = key[0]
        if state.hasTimedOut:
            seq, url, ts_ms, arrived_ms = state.get
            state.remove()
            yield pd.DataFrame({"op": ["delete"], "user_name": [user], "seq": [seq], "url": [url],
                                "ts_ms": [ts_ms], "arrived_ms": [arrived_ms],
                                "change_ms": [arrived_ms + ttl_ms]})
            return
        rows = pd.concat(list(batches), ignore_index=True).sort_values("seq", kind="stable")
        last = rows.iloc[-1]
        if state.exists and state.get[0] > int(last["seq"]):
            return
        entry = (int(last["seq"]), None if pd.isna(last["url"]) else last["url"],
                 int(last["ts_ms"]), int(last["arrived_ms"]))
        state.update(entry)
        state.setTimeoutTimestamp(entry[3] + ttl_ms)
        yield pd.DataFrame({"op": ["upsert"], "user_name": [user], "seq": [entry[0]],
                            "url": [entry[1]], "ts_ms": [entry[2]], "arrived_ms": [entry[3]],
                            "change_ms": [entry[3]]})
    return track


def last_event_changes(clicks: DataFrame, ttl_ms: int = 3_600_000,
                       *, arrival_delay: str) -> DataFrame:
    """Upserts on every event and deletes when a user has been idle for ``ttl_ms``."""
    timed = (clicks.where(F.col("user_name").isNotNull())
             .select("seq", "user_name", "url", "ts_ms",
                     F.unix_millis("arrived_at").alias("arrived_ms"), "arrived_at")
             .withWatermark("arrived_at", arrival_delay))
    return timed.groupBy("user_name").applyInPandasWithState(
        _renew(ttl_ms), CHANGE_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout)


def current_entries(changes: DataFrame) -> DataFrame:
    """The table after applying all changes: the latest change per user, unless a delete."""
    latest = changes.groupBy("user_name").agg(
        F.max_by(F.struct("op", "seq", "url", "ts_ms", "arrived_ms"),
                 F.struct("change_ms", F.when(F.col("op") == "delete", 1).otherwise(0))).alias("c"))
    return (latest.where(F.col("c.op") == "upsert")
            .select("user_name", "c.seq", "c.url", "c.ts_ms",
                    F.timestamp_millis("c.arrived_ms").alias("arrived_at")))
