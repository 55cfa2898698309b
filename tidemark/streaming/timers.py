"""Event-time timers on streams: follow-up rows after each click.

Every click is passed through as an ``arrival`` row. A timer keyed by
(user, click time + delay) fires when the watermark passes that time and
emits one ``followup`` row; repeated clicks at the same time share the
timer. Timer state is removed when it fires.
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

FOLLOWUP_SCHEMA = "kind string, user_name string, at_ms long, seq long"


def _fire(key: tuple, batches: Iterator[pd.DataFrame],
          state: GroupState) -> Iterator[pd.DataFrame]:
    user, at_ms = key
    if state.hasTimedOut:
        state.remove()
        yield pd.DataFrame({"kind": ["followup"], "user_name": [user], "at_ms": [at_ms],
                            "seq": pd.array([None], dtype="Int64")})
        return
    for _ in batches:
        pass
    if not state.exists:
        state.update((True,))
        # Spark fires when the watermark reaches the timestamp; the follow-up is
        # due once event time has passed it.
        state.setTimeoutTimestamp(int(at_ms) + 1)


def event_time_followup(clicks: DataFrame, delay_ms: int = 10_000,
                        *, watermark_delay: str) -> DataFrame:
    """Arrival rows plus follow-up rows fired by event-time timers."""
    timed = (clicks.select("seq", "user_name", "ts_ms")
             .withColumn("et", F.timestamp_millis("ts_ms"))
             .withWatermark("et", watermark_delay))
    arrivals = timed.select(F.lit("arrival").alias("kind"), "user_name",
                            F.col("ts_ms").alias("at_ms"), "seq")
    due = timed.withColumn("at_ms", F.col("ts_ms") + F.lit(delay_ms))
    follow = due.groupBy("user_name", "at_ms").applyInPandasWithState(
        _fire, FOLLOWUP_SCHEMA, "pending boolean", "append", GroupStateTimeout.EventTimeTimeout)
    return arrivals.unionByName(follow)


PERIODIC_SCHEMA = "user_name string, tick_ms long, pv long"
PERIODIC_STATE = "first_ms long, next_k long, base long, pending string"


def _periodic(period_ms: int):
    def report(key: tuple, batches: Iterator[pd.DataFrame],
               state: GroupState) -> Iterator[pd.DataFrame]:
        import json
        if state.exists:
            first_ms, next_k, base, pending = state.get
            pending = {int(k): v for k, v in json.loads(pending).items()}
        else:
            first_ms = None
        if not state.hasTimedOut:
            rows = pd.concat(list(batches), ignore_index=True).sort_values("seq", kind="stable")
            if first_ms is None:
                first_ms, next_k, base, pending = int(rows["ts_ms"].iloc[0]), 1, 0, {}
            for ts in rows["ts_ms"]:
                # The first tick that includes this click.
                k = max(1, -((first_ms - int(ts)) // period_ms))
                if k < next_k:
                    base += 1
                else:
                    pending[k] = pending.get(k, 0) + 1
        wm = state.getCurrentWatermarkMs()
        ticks, counts = [], []
        while first_ms + next_k * period_ms <= wm:
            base += pending.pop(next_k, 0)
            ticks.append(first_ms + next_k * period_ms)
            counts.append(base)
            next_k += 1
        state.update((first_ms, next_k, base, json.dumps(pending)))
        state.setTimeoutTimestamp(first_ms + next_k * period_ms)
        if ticks:
            yield pd.DataFrame({"user_name": [key[0]] * len(ticks), "tick_ms": ticks, "pv": counts})
    return report


def periodic_pv(clicks: DataFrame, period_ms: int = 10_000, *, watermark_delay: str) -> DataFrame:
    """Per user, cumulative page views every ``period_ms`` of event time from its first click.

    One repeating event-time timer per user; each firing emits every tick
    the watermark has passed, so an idle user keeps reporting while other
    traffic moves event time on. State per user holds the first time, the
    next tick and click counts folded by the tick that first includes them,
    so it is bounded by the ticks ahead of the watermark, not by clicks.
    """
    timed = (clicks.select("seq", "user_name", "ts_ms")
             .withColumn("et", F.timestamp_millis("ts_ms"))
             .withWatermark("et", watermark_delay))
    return timed.groupBy("user_name").applyInPandasWithState(
        _periodic(period_ms), PERIODIC_SCHEMA, PERIODIC_STATE, "append",
        GroupStateTimeout.EventTimeTimeout)


def _processing_followups(delay_ms: int):
    def run(key: tuple, batches: Iterator[pd.DataFrame],
            state: GroupState) -> Iterator[pd.DataFrame]:
        import json
        user = key[0]
        now = state.getCurrentProcessingTimeMs()
        due = set(json.loads(state.get[0])) if state.exists else set()
        rows = []
        if not state.hasTimedOut:
            for batch in batches:
                for seq in batch["seq"]:
                    rows.append(("arrival", user, now, int(seq)))
            due.add(now + delay_ms)
        for t in sorted(t for t in due if t <= now):
            rows.append(("followup", user, t, None))
            due.discard(t)
        if due:
            state.update((json.dumps(sorted(due)),))
            state.setTimeoutDuration(max(1, min(due) - now))
        else:
            state.remove()
        if rows:
            yield pd.DataFrame(rows, columns=["kind", "user_name", "at_ms", "seq"]).astype(
                {"seq": "Int64"})
    return run


def processing_time_followup(clicks: DataFrame, delay_ms: int = 10_000) -> DataFrame:
    """Arrival rows stamped with the processing clock, and a follow-up ``delay_ms`` later.

    Arrivals of one user in one micro-batch share the batch's clock reading,
    so they share one follow-up. Run it with a processing-time trigger: a
    processing-time timeout keeps an ``availableNow`` run from ending.
    """
    return clicks.select("seq", "user_name").groupBy("user_name").applyInPandasWithState(
        _processing_followups(delay_ms), FOLLOWUP_SCHEMA, "due string", "append",
        GroupStateTimeout.ProcessingTimeTimeout)
