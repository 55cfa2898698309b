"""The per-order reconciliation state machine, batch and stream."""

from __future__ import annotations

from tests.streams import read_slices, run_to_end, scratch
from tidemark.operators.reconcile import reconcile_payments_stateful
from tidemark.streaming import joins as sjoins

APP = "order_id string, user_name string, origin string, ts_ms long"
PROV = "order_id string, origin string, status string, ts_ms long"

APP_ROWS = [("o1", "u", "app", 700), ("o2", "u", "app", 1500), ("o3", "u", "app", 2600),
            # o4: a retry overwrites the waiting record; o5: provider before app.
            ("o4", "u", "app", 10000), ("o4", "u", "app", 12000), ("o5", "u", "app", 20000),
            # o6: matched, then a retry whose wait is cut short by the first timer.
            ("o6", "u", "app", 30000), ("o6", "u", "app", 33000)]
PROV_ROWS = [("o1", "x", "success", 5600), ("o3", "x", "SUCCESS", 2600),
             ("o4", "x", "success", 16000), ("o5", "x", "pending", 19000),
             ("o6", "x", "success", 31000), ("o7", "x", "success", 40000)]

EXPECTED = sorted([
    ("o1", "matched", 700, 5600, 5600),
    ("o2", "provider_missing", 1500, None, 6500),
    ("o3", "matched", 2600, 2600, 2600),
    # The first record's timer (15000) reports the retry before the provider comes.
    ("o4", "provider_missing", 12000, None, 15000),
    ("o4", "app_missing", None, 16000, 16000),
    ("o5", "app_missing", None, 19000, 19000),
    ("o5", "provider_missing", 20000, None, 25000),
    ("o6", "matched", 30000, 31000, 31000),
    ("o6", "provider_missing", 33000, None, 35000),
    ("o7", "app_missing", None, 40000, 40000),
], key=str)


def _key(r):
    return (r["order_id"], r["outcome"], r["app_ts_ms"], r["provider_ts_ms"], r["at_ms"])


def test_batch_state_machine(spark):
    app = spark.createDataFrame(APP_ROWS, APP)
    prov = spark.createDataFrame(PROV_ROWS, PROV)
    got = sorted((_key(r) for r in reconcile_payments_stateful(app, prov).collect()), key=str)
    assert got == EXPECTED



def test_stream_state_machine_equals_batch(spark):
    a_src, p_src, out = scratch(), scratch(), scratch()
    # Both feeds advance together: micro-batch i holds each side's rows of time slot i
    # (possibly none), and a last slot far ahead moves event time past every timer.
    end = 10**12
    app_rows = APP_ROWS + [("zz", "u", "app", end)]
    prov_rows = PROV_ROWS + [("zz", "x", "success", end)]
    slots = sorted({r[3] for r in app_rows} | {r[3] for r in prov_rows})
    for i, t in enumerate(slots):
        spark.createDataFrame([r for r in app_rows if r[3] == t], APP).coalesce(1).write.parquet(
            f"{a_src}/slice-{i:05d}")
        spark.createDataFrame([r for r in prov_rows if r[3] == t], PROV).coalesce(1).write.parquet(
            f"{p_src}/slice-{i:05d}")
    result = sjoins.reconcile_payments_stateful(read_slices(spark, a_src, APP),
                                                read_slices(spark, p_src, PROV), delay="0 seconds")
    q = (result.writeStream.format("parquet").option("path", f"{out}/d")
         .option("checkpointLocation", f"{out}/c").trigger(availableNow=True).start())
    run_to_end(q)
    got = sorted((_key(r) for r in spark.read.parquet(f"{out}/d").collect()
                  if r["order_id"] != "zz"), key=str)

