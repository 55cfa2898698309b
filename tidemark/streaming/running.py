"""Per-user running state on streams: counts, first URL, exact sums.

The batch jobs compute these with a prefix scan over the whole table; a
stream keeps one small state row per user instead (count, count of URLs,
exact timestamp sum, first URL) and emits one output row per input row.
Rows of a user that arrive in one micro-batch are sorted by ``seq`` before
they update the state, so the result does not depend on how rows are split
into batches. State lives in the checkpoint and survives restarts; it grows
with the number of users, never with their clicks.
"""

from __future__ import annotations

from itertools import accumulate
from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

PROFILE_SCHEMA = ("seq long, user_name string, url string, ts_ms long, cnt long, url_cnt long, "
                  "first_url string, avg_ts_ms long, max_ts_ms long, best_seq long, "
                  "best_url string, best_ts_ms long")
STATE_SCHEMA = ("cnt long, url_cnt long, ts_sum string, first_url string, best_seq long, "
                "best_url string, best_ts_ms long")


def _trunc_div(total: int, n: int) -> int:
    q = abs(total) // n
    return q if total >= 0 else -q


def _update_profile(key: tuple, batches: Iterator[pd.DataFrame],
                    state: GroupState) -> Iterator[pd.DataFrame]:
    rows = pd.concat(list(batches), ignore_index=True).sort_values("seq", kind="stable")
    if state.exists:
        cnt, url_cnt, ts_sum, first_url, best_seq, best_url, best_ts = state.get
        ts_sum = int(ts_sum)
        best = (best_ts, -best_seq, best_url)
    else:
        cnt, url_cnt, ts_sum = 0, 0, 0
        first_url = rows["url"].iloc[0]
        first_url = None if pd.isna(first_url) else first_url
        best = None
    n = len(rows)
    counts = [cnt + i for i in range(1, n + 1)]
    url_counts = list(accumulate((0 if pd.isna(u) else 1 for u in rows["url"]), initial=url_cnt))[1:]
    sums = list(accumulate((int(t) for t in rows["ts_ms"]), initial=ts_sum))[1:]
    # The click with the greatest ts_ms so far; the earlier arrival wins ties.
    bests = []
    for seq, url, ts in zip(rows["seq"], rows["url"], rows["ts_ms"]):
        here = (int(ts), -int(seq), None if pd.isna(url) else url)
        if best is None or here[:2] > best[:2]:
            best = here
        bests.append(best)
    out = pd.DataFrame({
        "seq": rows["seq"].astype("int64").values,
        "user_name": [key[0]] * n,
        "url": rows["url"].values,
        "ts_ms": rows["ts_ms"].astype("int64").values,
        "cnt": counts,
        "url_cnt": url_counts,
        "first_url": [first_url] * n,
        "avg_ts_ms": [_trunc_div(s, c) for s, c in zip(sums, counts)],
        "max_ts_ms": [b[0] for b in bests],
        "best_seq": [-b[1] for b in bests],
        "best_url": [b[2] for b in bests],
        "best_ts_ms": [b[0] for b in bests],
    })
    state.update((counts[-1], url_counts[-1], str(sums[-1]), first_url, -best[1], best[2], best[0]))
    yield out


def running_profile(clicks: DataFrame) -> DataFrame:
    """Per click, the user's running count, URL count, first URL and exact mean ts_ms.

    Works on batch and streaming input; on a stream the per-user state is
    kept in the checkpoint.
    """
    return (clicks.select("seq", "user_name", "url", "ts_ms")
            .groupBy("user_name")
            .applyInPandasWithState(_update_profile, PROFILE_SCHEMA, STATE_SCHEMA,
                                    "append", GroupStateTimeout.NoTimeout))


def running_user_profile(profile: DataFrame) -> DataFrame:
    return profile.select("seq", "user_name", "cnt", "first_url", F.col("ts_ms").alias("last_ts_ms"))


def every_nth_average(profile: DataFrame, n: int = 5) -> DataFrame:
    return profile.where(F.col("cnt") % n == 0).select(
        "seq", "user_name", F.col("cnt").alias("n_clicks"), "avg_ts_ms")


def running_user_count(profile: DataFrame) -> DataFrame:
    return profile.select("seq", "user_name", "cnt")


def running_max(profile: DataFrame) -> DataFrame:
    return profile.select("seq", "user_name", F.col("first_url").alias("url"), "max_ts_ms")


def running_max_by(profile: DataFrame) -> DataFrame:
    return profile.select("seq", "user_name", "best_seq", F.col("best_url").alias("url"),
                          F.col("best_ts_ms").alias("ts_ms"))


def count_changelog(profile: DataFrame) -> DataFrame:
    """``+I`` / ``-U`` / ``+U`` rows of the per-user URL count, from the profile stream."""
    named = profile.where(F.col("user_name").isNotNull())
    ops = (F.when(F.col("cnt") == 1, F.array(F.struct(F.lit("+I").alias("op"),
                                                      F.col("url_cnt").alias("cnt"))))
           .when(F.col("url").isNotNull(), F.array(
               F.struct(F.lit("-U").alias("op"), (F.col("url_cnt") - 1).alias("cnt")),
               F.struct(F.lit("+U").alias("op"), F.col("url_cnt").alias("cnt"))))
           .otherwise(F.array().cast("array<struct<op:string,cnt:bigint>>")))
    return (named.select("seq", "user_name", F.explode(ops).alias("c"))
            .select("seq", F.col("c.op").alias("op"), "user_name", F.col("c.cnt").alias("cnt")))


def count_window(profile: DataFrame, size: int = 10, slide: int = 2) -> DataFrame:
    """At every ``slide``-th click of a user, the count of its last ``size`` clicks."""
    return profile.where(F.col("cnt") % slide == 0).select(
        "user_name", F.col("seq").alias("end_seq"), F.col("cnt").alias("row_num"),
        F.least(F.col("cnt"), F.lit(size)).alias("cnt"))


def start_most_active_user(clicks: DataFrame, path: str, checkpoint: str,
                           available_now: bool = False, interval: str = "10 seconds"):
    """The current leader after each micro-batch: most clicks, latest update on ties.

    Per-user counts and last seq are an updating aggregate (one state row per
    user); in complete mode each micro-batch picks the leader from that small
    table and writes it to ``batch=<id>``.
    """
    counts = (clicks.where(F.col("user_name").isNotNull()).groupBy("user_name")
              .agg(F.count(F.lit(1)).alias("cnt"), F.max("seq").alias("seq")))

    def lead(batch: DataFrame, batch_id: int) -> None:
        (batch.orderBy(F.desc("cnt"), F.desc("seq")).limit(1)
         .select("seq", F.col("user_name").alias("leader"), F.col("cnt").alias("leader_cnt"))
         .write.mode("overwrite").parquet(f"{path}/batch={batch_id}"))

    writer = (counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(lead))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


MOVING_SCHEMA = "seq long, user_name string, ts_ms long, avg_ts_ms long"
MOVING_STATE = "pending string, recent string"


def _moving(preceding: int):
    def run(key: tuple, batches: Iterator[pd.DataFrame],
            state: GroupState) -> Iterator[pd.DataFrame]:
        import json
        pending, recent = ([], []) if not state.exists else (
            [tuple(p) for p in json.loads(state.get[0])], json.loads(state.get[1]))
        if not state.hasTimedOut:
            for batch in batches:
                pending += [(int(t), int(s)) for t, s in zip(batch["ts_ms"], batch["seq"])]
        pending.sort()
        wm = state.getCurrentWatermarkMs()
        out = []
        while pending and pending[0][0] <= wm:
            ts, seq = pending.pop(0)
            recent = (recent + [ts])[-(preceding + 1):]
            out.append((seq, key[0], ts, _trunc_div(sum(recent), len(recent))))
        state.update((json.dumps(pending), json.dumps(recent)))
        if pending:
            state.setTimeoutTimestamp(pending[0][0])
        if out:
            yield pd.DataFrame(out, columns=["seq", "user_name", "ts_ms", "avg_ts_ms"])
    return run


def moving_avg_rows(clicks: DataFrame, preceding: int = 3, *, delay: str) -> DataFrame:
    """Per user in event-time order, the integer mean ts_ms of each click and up to
    ``preceding`` clicks before it.

    Clicks wait in state until the watermark passes them, so they are taken
    in (ts_ms, seq) order; state keeps the waiting clicks and the last
    ``preceding + 1`` timestamps per user.
    """
    timed = (clicks.select("seq", "user_name", "ts_ms")
             .withColumn("et", F.timestamp_millis("ts_ms")).withWatermark("et", delay))
    return timed.groupBy("user_name").applyInPandasWithState(
        _moving(preceding), MOVING_SCHEMA, MOVING_STATE, "append",
        GroupStateTimeout.EventTimeTimeout)
