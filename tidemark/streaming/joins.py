"""Stream-stream joins with event time: interval join, history join and the order state machine.

Both sides of an interval join declare a watermark; the join condition bounds
how far apart matching rows can be, so Spark keeps each side's rows in state
only until the other side's watermark makes a match impossible.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _timed(df: DataFrame, delay: str, prefix: str) -> DataFrame:
    return (df.withColumn(f"{prefix}_et", F.timestamp_millis("ts_ms"))
            .withWatermark(f"{prefix}_et", delay))


def interval_join(orders: DataFrame, clicks: DataFrame, lower_ms: int = -5_000,
                  upper_ms: int = 10_000, *, delay: str) -> DataFrame:
    """Orders with the same user's clicks in ``[o.ts + lower, o.ts + upper]`` (inner, append)."""
    o = _timed(orders.where(F.col("user_name").isNotNull()), delay, "o").select(
        "order_id", F.col("user_name").alias("o_user"), F.col("ts_ms").alias("order_ts_ms"), "o_et")
    c = _timed(clicks.where(F.col("user_name").isNotNull()), delay, "c").select(
        F.col("user_name").alias("c_user"), F.col("seq").alias("click_seq"),
        F.col("ts_ms").alias("click_ts_ms"), "url", "c_et")
    cond = ((o["o_user"] == c["c_user"])
            & (c["c_et"] >= o["o_et"] + F.expr(f"INTERVAL {lower_ms} MILLISECONDS"))
            & (c["c_et"] <= o["o_et"] + F.expr(f"INTERVAL {upper_ms} MILLISECONDS")))
    return o.join(c, cond, "inner").select(
        "order_id", F.col("o_user").alias("user_name"), "order_ts_ms", "click_seq",
        "click_ts_ms", "url")


def _reconcile_stream(app_wait_ms: int, provider_wait_ms: int):
    from tidemark.operators.reconcile import OrderState, ordered, RESULT_COLUMNS

    def run(key, batches, state):
        order_id = key[0]
        st = OrderState.from_json(state.get[0]) if state.exists else OrderState()
        out: list = []
        wm = state.getCurrentWatermarkMs()
        if not state.hasTimedOut:
            events = pd.concat(list(batches), ignore_index=True)
            for e in ordered(events).itertuples(index=False):
                st.on_event(e.side, int(e.ts_ms), None if pd.isna(e.status) else e.status,
                            out, order_id, app_wait_ms, provider_wait_ms)
        st.fire(wm, out, order_id, inclusive=True)
        if st.app is None and st.provider is None and not st.timers:
            state.remove()
        else:
            state.update((st.to_json(),))
            if st.timers:
                state.setTimeoutTimestamp(st.timers[0])
        if out:
            yield pd.DataFrame(out, columns=RESULT_COLUMNS).astype(
                {"app_ts_ms": "Int64", "provider_ts_ms": "Int64", "at_ms": "int64"})
    return run


def reconcile_payments_stateful(app: DataFrame, provider: DataFrame, app_wait_ms: int = 5_000,
                                provider_wait_ms: int = 0, *, delay: str) -> DataFrame:
    """The per-order reconciliation state machine on two live feeds.

    State per order holds the waiting records and pending timers; timers
    fire as the watermark passes them. Rows behind the watermark are not
    delivered to the state machine (Spark drops them for event-time timers).
    """
    from pyspark.sql.streaming.state import GroupStateTimeout
    from tidemark.operators.reconcile import RESULT_SCHEMA, tagged_events
    events = (tagged_events(app, provider).withColumn("et", F.timestamp_millis("ts_ms"))
              .withWatermark("et", delay))
    return events.groupBy("order_id").applyInPandasWithState(
        _reconcile_stream(app_wait_ms, provider_wait_ms), RESULT_SCHEMA, "state string",
        "append", GroupStateTimeout.EventTimeTimeout)


def history_join(app: DataFrame, provider: DataFrame) -> DataFrame:
    """Every app record with every provider record of the same order, over all history.

    No time bound applies, so both sides stay in state without expiry, as
    the job requires; state grows with the number of payment records.
    """
    a = app.select("order_id", F.col("ts_ms").alias("app_ts_ms"))
    p = provider.select(F.col("order_id").alias("p_order_id"),
                        F.col("status").alias("provider_status"),
                        F.col("ts_ms").alias("provider_ts_ms"))
    return a.join(p, a["order_id"] == p["p_order_id"], "inner").select(
        "order_id", "app_ts_ms", "provider_status", "provider_ts_ms")
