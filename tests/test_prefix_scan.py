"""The chunked prefix scan equals a plain ordered window, also for hot keys.

At test sizes no key is hot with the default chunk size, so these tests
shrink ``rows_per_chunk`` to force the split-and-combine path.
"""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark.operators.prefix import (ROWS_PER_CHUNK_CONF, assign_chunks, count_of, max_of, min_of,
                                       prefix_scan, range_of, sum_of)
from tidemark.operators.running import moving_avg_rows
from tidemark.operators.windows import session_user_count


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(7)
    rows = []
    for seq in range(1, 2001):
        r = rng.random()
        # One hot key with about a third of the rows, a null key, and a tail.
        key = "hot" if r < 0.35 else (None if r < 0.40 else f"k{rng.randrange(40)}")
        val = None if rng.random() < 0.05 else rng.randrange(-50, 1000)
        rows.append((seq * 3, key, val))
    return spark.createDataFrame(rows, "seq long, k string, v long")


def _expected(df, inclusive, keys):
    end = Window.currentRow if inclusive else -1
    w = (Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))).orderBy("seq")
    w = w.rowsBetween(Window.unboundedPreceding, end)
    return df.select("seq", F.count(F.lit(1)).over(w).alias("n"), F.sum("v").over(w).alias("s"),
                     F.max("v").over(w).alias("mx"),
                     F.min(F.struct("seq", "v")).over(w).alias("first"))


@pytest.mark.parametrize("inclusive", [True, False])
@pytest.mark.parametrize("keys", [["k"], []])
@pytest.mark.parametrize("rows_per_chunk", [50, 1 << 20])
def test_prefix_scan_matches_window(skewed, inclusive, keys, rows_per_chunk):
    got = prefix_scan(skewed, keys, ["seq"],
                      {"n": count_of("*"), "s": sum_of("v"), "mx": max_of("v"),
                       "first": min_of(F.struct("seq", "v"))},
                      inclusive=inclusive, rows_per_chunk=rows_per_chunk)
    want = _expected(skewed, inclusive, keys)
    g = {r["seq"]: (r["n"], r["s"], r["mx"], r["first"])
         for r in got.collect()}
    e = {r["seq"]: (r["n"], r["s"], r["mx"], r["first"]) for r in want.collect()}
    assert g == e


def test_hot_key_is_split_into_chunks(skewed):
    base, _, n_chunks = assign_chunks(skewed, ["k"], "seq", rows_per_chunk=50)
    stats = {r["k"]: (r["n"], r["c"]) for r in base.groupBy("k").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("_chunk").alias("c")).collect()}
    assert n_chunks == 40
    assert stats["hot"][1] > 10
    # Keys above the chunk size are split (the null key too); the rest stay whole.
    assert all((c > 1) == (n > 50) for n, c in stats.values())


def test_empty_input(spark):
    df = spark.createDataFrame([], "seq long, k string, v long")
    out = prefix_scan(df, ["k"], ["seq"], {"n": count_of("*")})
    assert out.count() == 0


def test_ranges_stay_even_with_wrong_times(spark):
    """A click at time 0 and one in the year 9999 don't squeeze all others into one range."""
    base = 1_715_000_000_000
    rows = [(i, "hot", base + i * 7 % 90_000) for i in range(20_000)] + [(-1, "hot", 0), (-2, "hot", 253_402_300_000_000)]
    df = spark.createDataFrame(rows, "seq long, user_name string, ts_ms long")
    cut, _, ranges = assign_chunks(df, ["user_name"], "ts_ms", rows_per_chunk=1000)
    sizes = [r["count"] for r in cut.groupBy("_chunk").count().collect()]
    assert ranges == len(sizes) == 21
    assert max(sizes) < 1300


@pytest.mark.parametrize("n", [1, 2, 3, 7, 8, 100])
def test_range_of_counts_boundaries(spark, n):
    bounds = tuple(range(0, 10 * n, 10))
    df = spark.range(-5, 10 * n + 5).select("id", range_of(F.col("id"), bounds).alias("r"))
    assert all(r["r"] == sum(b <= r["id"] for b in bounds) for r in df.collect())


@pytest.mark.parametrize("rows_per_chunk", [2, 5, 40])
def test_frames_and_sessions_cross_ranges(spark, rows_per_chunk):
    """Ranges smaller than a frame or a session, ties and a null user included."""
    rng = random.Random(rows_per_chunk)
    rows = [(i, rng.choice(["a", "a", "a", None, "b"]), rng.randrange(60) * 900) for i in range(300)]
    clicks = spark.createDataFrame(rows, "seq long, user_name string, ts_ms long")
    spark.conf.set(ROWS_PER_CHUNK_CONF, str(rows_per_chunk))
    try:
        means = {r["seq"]: r["avg_ts_ms"] for r in moving_avg_rows(clicks).collect()}
        sessions = Counter(tuple(r) for r in session_user_count(clicks, 1000).collect())
    finally:
        spark.conf.unset(ROWS_PER_CHUNK_CONF)
    want = Counter()
    for user in ("a", "b", None):
        own = sorted((ts, seq) for seq, name, ts in rows if name == user)
        for k, (_, seq) in enumerate(own):
            frame = [ts for ts, _ in own[max(0, k - 3):k + 1]]
            assert means[seq] == sum(frame) // len(frame)
        times = [ts for ts, _ in own]
        cuts = [0] + [k for k in range(1, len(times)) if times[k] - times[k - 1] > 1000] + [len(times)]
        want.update((user, times[a], times[b - 1] + 1000, b - a) for a, b in zip(cuts, cuts[1:]))
    assert sessions == want
