"""Payment reconciliation on streams equals the batch job, in any order of arrival."""

from __future__ import annotations

import random

import pytest

from tests.streams import read_slices, run_to_end, scratch
from tidemark.operators.joins import reconcile_payments as batch
from tidemark.streaming.payments import STATE_STORE_KEY, reconcile_payments

APP = "order_id string, ts_ms long"
PROVIDER = "order_id string, status string, ts_ms long"
END = 10_000_000


@pytest.fixture(autouse=True)
def _state_store(spark):
    yield
    spark.conf.unset(STATE_STORE_KEY)


def _slices(spark, rows, schema, path, first=0):
    for i, part in enumerate(rows, first):
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(f"{path}/slice-{i:05d}")


def _run(spark, app, provider, out, delay):
    found = reconcile_payments(read_slices(spark, app, APP), read_slices(spark, provider, PROVIDER), delay=delay)
    run_to_end(found.writeStream.format("parquet").option("path", f"{out}/d")
               .option("checkpointLocation", f"{out}/c").trigger(availableNow=True).start())
    return {tuple(r) for r in spark.read.parquet(f"{out}/d").collect() if r.order_id != "end"}


def test_a_later_arrival_with_a_smaller_time_counts(spark):
    app, provider, out = scratch(), scratch(), scratch()
    _slices(spark, [[("a", 40), ("b", 9000)], [("a", 20), ("b", 9500)]], APP, app)
    _slices(spark, [[("a", "success", 5030)], [("b", "success", 14_000), ("b", "pending", 13_000)]], PROVIDER, provider)
    assert _run(spark, app, provider, out, "1 minute") == set()
    _slices(spark, [[("end", END)]], APP, app, 2)          # goes on after a stop
    _slices(spark, [[("end", None, END)]], PROVIDER, provider, 2)
    assert _run(spark, app, provider, out, "1 minute") == {
        ("a", "provider_missing", 20, None), ("a", "app_missing", None, 5030), ("b", "matched", 9000, 13_000)}


def test_equals_the_batch_job(spark):
    rng = random.Random(8)
    apps = [(f"o{rng.randrange(60)}", 1000 * rng.randrange(100)) for _ in range(90)]
    providers = [(order, "success", ts + rng.choice([-1, 0, 1, 4999, 5000, 5001, 60_000]))
                 for order, ts in apps if rng.random() < 0.8] + [("only", None, 7)]
    app, provider, out = scratch(), scratch(), scratch()
    _slices(spark, [apps[:30], apps[30:60], apps[60:], [("end", END)]], APP, app)
    _slices(spark, [providers[:20], providers[20:], [("end", None, END)]], PROVIDER, provider)
    want = batch(spark.createDataFrame(apps, APP), spark.createDataFrame(providers, PROVIDER))
    assert _run(spark, app, provider, out, "1 hour") == {tuple(r) for r in want.collect()}
