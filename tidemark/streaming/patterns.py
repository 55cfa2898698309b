"""Behaviour patterns on a live action stream with rules that change.

The previous action of each user is kept in state (one row per user); each
micro-batch turns its actions into (previous, current) pairs in seq order.
The rule table is re-read at every micro-batch, counted and broadcast, so
rules added while the job runs apply from their ``valid_from_ms`` on.
"""

from __future__ import annotations

from typing import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidemark.operators.joins import rule_intervals

PAIR_SCHEMA = "seq long, prev_seq long, user_id string, _a string, _b string, ts_ms long"


def _pairs(key: tuple, batches: Iterator[pd.DataFrame],
           state: GroupState) -> Iterator[pd.DataFrame]:
    rows = pd.concat(list(batches), ignore_index=True).sort_values("seq", kind="stable")
    prev_seq, prev_action = state.get if state.exists else (None, None)
    seqs = rows["seq"].tolist()
    actions = [None if pd.isna(a) else a for a in rows["action"]]
    prev_seqs = [prev_seq] + seqs[:-1]
    prev_actions = [prev_action] + actions[:-1]
    state.update((seqs[-1], actions[-1]))
    out = pd.DataFrame({"seq": seqs, "prev_seq": prev_seqs, "user_id": [key[0]] * len(seqs),
                        "_a": prev_actions, "_b": actions, "ts_ms": rows["ts_ms"].tolist()})
    yield out[out["prev_seq"].notna()]


def action_pairs(actions: DataFrame) -> DataFrame:
    """(previous, current) action pairs per user in seq order; state holds the last action."""
    return (actions.where(F.col("user_id").isNotNull()).select("seq", "user_id", "action", "ts_ms")
            .groupBy("user_id")
            .applyInPandasWithState(_pairs, PAIR_SCHEMA, "seq long, action string", "append",
                                    GroupStateTimeout.NoTimeout))


def match_rules(pairs: DataFrame, rules: DataFrame) -> DataFrame:
    r = rule_intervals(rules)
    cond = ((pairs["_a"] == r["action1"]) & (pairs["_b"] == r["action2"])
            & (pairs["ts_ms"] >= r["valid_from_ms"])
            & (r["valid_to_ms"].isNull() | (pairs["ts_ms"] < r["valid_to_ms"])))
    return pairs.join(r, cond, "inner").select(
        "seq", "prev_seq", "user_id", "rule_id", "action1", "action2")


def start_pattern_match(actions: DataFrame, read_rules: Callable[[], DataFrame], path: str,
                        checkpoint: str, available_now: bool = False, interval: str = "10 seconds"):
    """Write matches per micro-batch, joining against the rules as they are now."""

    def store(batch: DataFrame, batch_id: int) -> None:
        match_rules(batch, read_rules()).write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    writer = (action_pairs(actions).writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(store))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
