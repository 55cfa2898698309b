"""Writers: CSV round trip, text parts, store hash, index bulk requests, batched delivery."""

from __future__ import annotations

import glob
import json
import os
import time
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.streams import read_slices, run_to_end, scratch, write_slices
from tidemark.sinks import files, stores

CLICK_SCHEMA = "seq long, user_name string, url string, ts_ms long"


class RecordingClient:
    """A stand-in store/index client made up for the tests: it appends every
    call as a JSON line to a file of its own under ``path``."""

    def __init__(self, path: str) -> None:
        os.makedirs(path, exist_ok=True)
        self.fh = open(os.path.join(path, uuid.uuid4().hex), "w", encoding="utf-8")

    def _log(self, *call):
        self.fh.write(json.dumps([time.time_ns(), *call]) + "\n")

    def hset(self, name, key, value):
        self._log("hset", name, key, value)

    def hdel(self, name, key):
        self._log("hdel", name, key)

    def bulk(self, index, docs):
        self._log("bulk", index, docs)

    def close(self):
        self.fh.close()


def calls(path):
    """All recorded calls in the order they were made."""
    out = []
    for name in glob.glob(os.path.join(path, "*")):
        with open(name, encoding="utf-8") as fh:
            out += [json.loads(line) for line in fh]
    return [c[1:] for c in sorted(out, key=lambda c: c[0])]


def clicks(spark):
    # Made-up clicks: a null URL, an empty URL, a non-BMP character and a comma.
    return spark.createDataFrame(
        [(1, "ann", "./a", 1000), (2, "bob", None, 2000), (3, "ann", "", 3000),
         (4, None, "./x", 4000), (5, "cé😀", "./q?a,b", 5000), (6, "bob", "./b", 6000),
         (7, "bob", None, 7000)], CLICK_SCHEMA)


def test_csv_table_round_trip(spark):
    out = f"{scratch()}/t"
    df = clicks(spark).select("url", "user_name")
    files.write_csv_table(df, out, "url string, user_name string")
    back = files.read_csv_table(spark, out, "url string, user_name string")
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, df.collect()))


def test_text_parts_roll_by_records(spark):
    out = f"{scratch()}/t"
    lines = files.rendered_clicks(clicks(spark).repartition(1))
    files.write_text_parts(lines, out, max_records_per_file=3)
    assert len(glob.glob(f"{out}/part-*")) == 3
    assert Counter(r[0] for r in files.read_text_parts(spark, out).collect()) == \
        Counter(r[0] for r in lines.collect())


def test_store_hash_holds_last_arrived_url(spark):
    path = scratch()
    latest = stores.latest_url_per_user(clicks(spark))
    stores.write_hash(latest, lambda: RecordingClient(path), "clicks", group_size=2)
    state = {}
    for op in calls(path):
        if op[0] == "hset":
            state[op[2]] = op[3]
        else:
            state.pop(op[2], None)
    # bob's last click has no URL, which removes his field.
    assert state == {"ann": "", "cé😀": "./q?a,b"}


def test_index_bulk_requests(spark):
    path = scratch()
    docs = stores.click_documents(clicks(spark))
    stores.index_documents(docs.repartition(1), lambda: RecordingClient(path), "clicks", bulk_size=4)
    requests = [c for c in calls(path) if c[0] == "bulk"]
    assert [len(r[2]) for r in requests] == [4, 2]
    sent = {d[0]: json.loads(d[1]) for r in requests for d in r[2]}
    assert sent == {"1": {"ann": "./a"}, "2": {"bob": None}, "3": {"ann": ""},
                    "5": {"cé😀": "./q?a,b"}, "6": {"bob": "./b"}, "7": {"bob": None}}


def test_batched_delivery_groups_and_restart(spark, data_root):
    src, out = scratch(), scratch()
    table = spark.read.parquet(f"{data_root}/sf0.001/click_events.parquet").select(
        "seq", "user_name", "url", "ts_ms")
    first = table.where(F.col("seq") < table.agg(F.expr("percentile_approx(seq, 0.5)")).first()[0])
    write_slices(first, src, "seq", 2)
    target = stores.FolderTarget(f"file://{out}/target")

    def run():
        q = stores.stream_in_groups(read_slices(spark, src, table.schema), lambda: target,
                                    f"{out}/ckpt", 10, available_now=True)
        run_to_end(q)

    run()
    write_slices(table.subtract(first), src, "seq", 2, start=2)
    run()
    raw = spark.read.json(f"{out}/target")
    sizes = [r["count"] for r in raw.groupBy("group_id").count().collect()]
    assert max(sizes) <= 10
    got = stores.read_folder_target(spark, f"{out}/target", stores_schema())
    assert got.count() == table.count()
    assert Counter(map(tuple, got.select(*table.columns).collect())) == \
        Counter(map(tuple, table.collect()))


def stores_schema():
    return "seq bigint, user_name string, url string, ts_ms bigint"


def test_failed_delivery_leaves_no_readable_file(spark):
    out = scratch()
    target = stores.FolderTarget(f"file://{out}").open()
    target.send([{"seq": 1, "user_name": "a", "url": None, "ts_ms": 5}])
    with pytest.raises(TypeError):
        target.send([{"seq": object()}])
    target.close()
    again = stores.FolderTarget(f"file://{out}").open()
    again.send([{"seq": 1, "user_name": "a", "url": None, "ts_ms": 5}])
    again.close()
    rows = stores.read_folder_target(spark, f"file://{out}", stores_schema()).collect()
    assert [tuple(r) for r in rows] == [(1, "a", None, 5)]
