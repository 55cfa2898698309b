"""Rolling text files: none above the limit, no line lost or repeated, on made-up lines."""

from __future__ import annotations

import glob
import os
import shutil
from collections import Counter

import pyarrow as pa
import pytest

from tests.streams import read_slices, run_to_end, scratch
from tidemark.sinks import files
from tidemark.sinks.rolling import _Writer


def _lines(first: int, n: int) -> list[str]:
    return [f"line {k} " + "é😀x"[k % 3] * (k % 150) for k in range(first, first + n)] + [""]


def _sizes(path: str) -> list[int]:
    return [os.path.getsize(f) for f in glob.glob(f"{path}/batch=*/*")]


def test_stream_rolls_by_bytes_and_resumes(spark):
    src, out = scratch(), scratch()
    want: Counter = Counter()

    def feed(slice_: int) -> None:
        lines = _lines(slice_ * 1000, 700)
        want.update(lines)
        spark.createDataFrame([(x,) for x in lines], "line string").repartition(2).write.parquet(f"{src}/slice-{slice_:05d}")

    def run() -> None:
        run_to_end(files.stream_text_parts(read_slices(spark, src, "line string"), f"{out}/text", f"{out}/c",
                                           max_bytes=4096, available_now=True))
        assert Counter(r.line for r in files.read_text_parts(spark, f"{out}/text").collect()) == want

    feed(0)
    feed(1)
    run()
    # The stream stops after a batch's files became visible but before it was noted as done.
    last = max(glob.glob(f"{out}/c/commits/[0-9]*"), key=lambda f: int(os.path.basename(f)))
    shutil.move(last, f"{out}/lost-commit")
    for checksum in glob.glob(f"{out}/c/commits/.*.crc"):
        shutil.move(checksum, f"{out}/{os.path.basename(checksum)}.lost")
    run()
    feed(2)
    run()
    sizes = _sizes(f"{out}/text")
    assert max(sizes) <= 4096 and sum(sizes) / len(sizes) > 2000
    assert not glob.glob(f"{out}/text/_staging/*")


@pytest.mark.parametrize("limit", [1, 20, 10_000])
def test_long_lines_get_files_of_their_own(limit):
    out = scratch()
    writer = _Writer(f"file://{out}", limit, 60)
    lines = ["a", "b" * 50, None, "c" * 19, "d"]
    batches = [pa.record_batch({"line": lines}), pa.record_batch({"line": pa.array([], pa.string())})]
    writer.commit([writer.write(iter(batches)), None], 0)
    read = [open(f, encoding="utf-8").read() for f in sorted(glob.glob(f"{out}/batch=0/*"))]
    assert "".join(read) == "".join(f"{x or ''}\n" for x in lines)
    assert all(len(t) <= limit or t.count("\n") == 1 for t in read)
    writer.commit([writer.write(iter(batches))], 0)  # the same batch again
    assert len(glob.glob(f"{out}/batch=*/*")) == len(read) and not glob.glob(f"{out}/_staging/*")
