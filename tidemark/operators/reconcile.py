"""Payment reconciliation as a per-order state machine over both feeds.

This is the live-stream form of reconciliation: app and provider records
of one order are taken in event-time order (app first on equal times). A
record whose counterpart is waiting matches it at once; otherwise it waits
(an app record for ``app_wait_ms``, a provider record for
``provider_wait_ms``) and a repeated record of the same side overwrites the
waiting one. Every waiting record registers a timer; a timer fires before
any later event of the order and reports whatever is still waiting on
either side (``provider_missing`` for an app record, ``app_missing`` for a
provider record). Timers are not cancelled by a match, so a timer set by an
earlier record can report a later, overwriting record before its own wait
ends.

Each order is an independent group of a handful of records, so there is no
skew: order ids are nearly unique. The batch form sorts each partition by
order and time and runs the state machine in one pass per partition. The same core drives the streaming form with keyed state
and event-time timers (:mod:`tidemark.streaming.joins`).
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESULT_SCHEMA = ("order_id string, outcome string, app_ts_ms long, provider_ts_ms long, "
                 "provider_status string, at_ms long")
RESULT_COLUMNS = ["order_id", "outcome", "app_ts_ms", "provider_ts_ms", "provider_status", "at_ms"]


class OrderState:
    """Waiting records and pending timers of one order."""

    def __init__(self, app=None, provider=None, timers=None):
        self.app = app              # app ts_ms or None
        self.provider = provider    # (ts_ms, status) or None
        self.timers = sorted(timers or [])

    def to_json(self) -> str:
        return json.dumps([self.app, self.provider, self.timers])

    @classmethod
    def from_json(cls, text: str) -> "OrderState":
        app, provider, timers = json.loads(text)
        return cls(app, tuple(provider) if provider else None, timers)

    def fire(self, until: int, out: list, order_id: str, inclusive: bool = False) -> None:
        """Fire timers earlier than ``until`` (or equal, with ``inclusive``)."""
        while self.timers and (self.timers[0] < until or (inclusive and self.timers[0] == until)):
            t = self.timers.pop(0)
            if self.app is not None:
                out.append((order_id, "provider_missing", self.app, None, None, t))
            if self.provider is not None:
                out.append((order_id, "app_missing", None, self.provider[0], self.provider[1], t))
            self.app, self.provider = None, None

    def on_event(self, side: str, ts: int, status, out: list, order_id: str,
                 app_wait_ms: int, provider_wait_ms: int) -> None:
        self.fire(ts, out, order_id)
        if side == "app":
            if self.provider is not None:
                out.append((order_id, "matched", ts, self.provider[0], self.provider[1], ts))
                self.provider = None
            else:
                self.app = ts
                self.timers.append(ts + app_wait_ms)
        else:
            if self.app is not None:
                out.append((order_id, "matched", self.app, ts, status, ts))
                self.app = None
            else:
                self.provider = (ts, status)
                self.timers.append(ts + provider_wait_ms)
        self.timers.sort()


def tagged_events(app: DataFrame, provider: DataFrame) -> DataFrame:
    """Both feeds as one event frame: order_id, side, ts_ms, status."""
    a = app.select("order_id", F.lit("app").alias("side"), "ts_ms",
                   F.lit(None).cast("string").alias("status"))
    p = provider.select("order_id", F.lit("provider").alias("side"), "ts_ms", "status")
    return a.unionByName(p)


def ordered(events: pd.DataFrame) -> pd.DataFrame:
    rank = events["side"].map({"app": 0, "provider": 1})
    return events.assign(_r=rank).sort_values(["ts_ms", "_r"], kind="stable")


def _replay_partition(app_wait_ms: int, provider_wait_ms: int):
    """Run the state machine over a partition sorted by (order_id, ts_ms, side)."""

    def run(batches):
        current, state, out = None, None, []
        for batch in batches:
            for order_id, side, ts, status in zip(batch["order_id"], batch["side"],
                                                  batch["ts_ms"], batch["status"]):
                if order_id != current:
                    if state is not None:
                        # End of the order's input: every pending timer fires.
                        state.fire(2**62, out, current, inclusive=True)
                    current, state = order_id, OrderState()
                state.on_event(side, int(ts), None if pd.isna(status) else status,
                               out, order_id, app_wait_ms, provider_wait_ms)
            if out:
                yield _frame(out)
                out = []
        if state is not None:
            state.fire(2**62, out, current, inclusive=True)
        if out:
            yield _frame(out)

    return run


def _frame(rows: list) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=RESULT_COLUMNS).astype(
        {"app_ts_ms": "Int64", "provider_ts_ms": "Int64", "at_ms": "int64"})


def reconcile_payments_stateful(app: DataFrame, provider: DataFrame, app_wait_ms: int = 5_000,
                                provider_wait_ms: int = 0) -> DataFrame:
    """Replay both feeds through the per-order state machine (batch form).

    Events are hash-partitioned by order id and sorted by (order id, time,
    side) inside each partition; one Arrow-batched pass per partition then
    runs the state machine order by order, so Python is entered once per
    batch of rows, not once per order.
    """
    events = tagged_events(app, provider).withColumn(
        "_side_rank", F.when(F.col("side") == "app", 0).otherwise(1))
    n = app.sparkSession.conf.get("spark.sql.shuffle.partitions")
    return (events.repartition(int(n), "order_id")
            .sortWithinPartitions("order_id", "ts_ms", "_side_rank")
            .select("order_id", "side", "ts_ms", "status")
            .mapInPandas(_replay_partition(app_wait_ms, provider_wait_ms), RESULT_SCHEMA))
