"""Streams with versioned tables equal the batch jobs, after stops, repeats and late clicks."""

from __future__ import annotations

import glob
import os
import random
import shutil
from collections import Counter

import pytest

from tests.streams import read_slices, run_to_end, scratch
from tidemark.operators import running, windows
from tidemark.operators.prefix import ROWS_PER_CHUNK_CONF
from tidemark.streaming import tables

SCHEMA = "seq long, user_name string, url string, ts_ms long"


def _clicks(n: int) -> list[tuple]:
    rng = random.Random(6)
    return [(seq, "hot" if rng.random() < 0.6 else rng.choice([None, "a", "b", "c", f"u{seq}"]),
             rng.choice([None, "./x", f"./{seq}"]), 1_000_000 + seq * 300 - rng.choice([0, 0, 0, 40_000]))
            for seq in range(n)]


def _replay(spark, start, slices: int = 5) -> tuple[str, list[tuple]]:
    """Run a stream over slices of clicks, stopped halfway after a batch that was not noted as done."""
    src, out, rows = scratch(), scratch(), _clicks(400)
    size = len(rows) // slices

    def feed(numbers: range) -> None:
        for k in numbers:
            spark.createDataFrame(rows[k * size:(k + 1) * size], SCHEMA).coalesce(1).write.parquet(f"{src}/slice-{k:05d}")
        run_to_end(start(read_slices(spark, src, SCHEMA), out, f"{out}/checkpoint"))

    feed(range(slices // 2))
    shutil.move(f"{out}/checkpoint/commits/{slices // 2 - 1}", f"{out}/lost-commit")
    for checksum in glob.glob(f"{out}/checkpoint/commits/.*.crc"):
        shutil.move(checksum, f"{out}/{os.path.basename(checksum)}.lost")
    feed(range(slices // 2, slices))
    return out, rows


@pytest.mark.parametrize("rows_per_chunk", [15, None])
def test_user_profiles(spark, monkeypatch, rows_per_chunk):
    monkeypatch.setattr(tables.VersionedTable, "__init__", _every(tables.VersionedTable.__init__, 3))
    if rows_per_chunk:
        spark.conf.set(ROWS_PER_CHUNK_CONF, str(rows_per_chunk))
    try:
        out, rows = _replay(spark, lambda s, o, c: tables.start_user_profiles(s, o, c, available_now=True))
    finally:
        spark.conf.unset(ROWS_PER_CHUNK_CONF)
    got = spark.read.parquet(f"{out}/profiles").drop("batch")
    want = running.running_user_profile(spark.createDataFrame(rows, SCHEMA))
    assert got.columns == want.columns
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))


def test_late_clicks_correct_window_visitors(spark, monkeypatch):
    monkeypatch.setattr(tables.VersionedTable, "__init__", _every(tables.VersionedTable.__init__, 3))
    out, rows = _replay(spark, lambda s, o, c: tables.start_window_visitors(s, o, c, available_now=True))
    want = windows.window_uv(spark.createDataFrame(rows, SCHEMA))
    assert Counter(map(tuple, tables.window_visitors(spark, out).collect())) == Counter(map(tuple, want.collect()))
    assert spark.read.parquet(f"{out}/late").count() == 0


def test_clicks_beyond_memory_are_kept_as_late(spark):
    out, rows = _replay(spark, lambda s, o, c: tables.start_window_visitors(s, o, c, keep_ms=20_000, available_now=True))
    late = {r.seq for r in spark.read.parquet(f"{out}/late").collect()}
    assert late and late < {r[0] for r in rows if r[3] < 1_000_000 + r[0] * 300}
    want = windows.window_uv(spark.createDataFrame([r for r in rows if r[0] not in late], SCHEMA))
    assert Counter(map(tuple, tables.window_visitors(spark, out).collect())) == Counter(map(tuple, want.collect()))


def _every(init, n: int):
    """Full versions every ``n`` batches, so that few batches see some."""
    return lambda self, *args: init(self, *args, n)
