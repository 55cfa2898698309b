"""Joins stay right, and spread, when one user has most rows of a window."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidemark.operators import joins
from tidemark.operators.prefix import ROWS_PER_CHUNK_CONF
from tidemark.operators.skew import spread_heavy_keys


@pytest.fixture(scope="module")
def feeds(spark):
    rng = random.Random(2)
    user = lambda: "hot" if rng.random() < 0.8 else rng.choice([None, "a", "b", "c"])
    orders = [(f"o{i // 2}", user(), 1_000_000 + rng.randrange(20_000)) for i in range(120)]
    clicks = [(i, user(), 1_000_000 + rng.randrange(20_000), f"./{i}") for i in range(900)]
    return (spark.createDataFrame(orders, "order_id string, user_name string, ts_ms long"),
            spark.createDataFrame(clicks, "seq long, user_name string, ts_ms long, url string"), orders, clicks)


@pytest.fixture(params=[20, 100, None])
def limit(spark, request):
    if request.param:
        spark.conf.set(ROWS_PER_CHUNK_CONF, str(request.param))
    yield
    spark.conf.unset(ROWS_PER_CHUNK_CONF)


def test_window_join(feeds, limit):
    orders, clicks, o, c = feeds
    got = Counter(tuple(r) for r in joins.window_join(orders, clicks, 5_000).collect())
    assert got == Counter((u, t - t % 5000, i, t, s, ct) for i, u, t in o for s, cu, ct, _ in c
                          if u is not None and u == cu and t // 5000 == ct // 5000)


def test_interval_join(feeds, limit):
    orders, clicks, o, c = feeds
    got = Counter(tuple(r) for r in joins.interval_join(orders, clicks).collect())
    assert got == Counter((i, u, t, s, ct, url) for i, u, t in o for s, cu, ct, url in c
                          if u is not None and u == cu and t - 5000 <= ct <= t + 10_000)


def test_heavy_keys_are_cut_to_size(spark):
    left = spark.range(500).select(F.lit("hot").alias("k"), F.col("id").alias("a"))
    right = spark.range(5000).select(F.lit("hot").alias("k"), F.col("id").alias("b"))
    left, right, keys = spread_heavy_keys(left, right, ["k"], "a", "b", rows_per_part=200)
    for side, parts, size in ((left, 75, 250), (right, 75, 280)):
        sizes = [r["count"] for r in side.groupBy(*keys).count().collect()]
        assert len(sizes) == parts and max(sizes) < size
    assert left.join(right, keys).count() == 500 * 5000
