"""A streaming sink of UTF-8 text part files with a size limit in bytes.

Tasks write to a staging folder and start a new file when the next line would
exceed the limit. When all tasks of a micro-batch are done, its files become
visible at once, by renaming their folder to ``batch=<id>``. A batch that runs
again after a crash finds its folder there and adds nothing, so no line is
lost or repeated. The file system must rename folders atomically.
"""

from __future__ import annotations

import posixpath
import time
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceStreamArrowWriter, WriterCommitMessage
from pyspark.sql.types import StructType

DEFAULT_MAX_BYTES = 1 << 30
DEFAULT_MAX_AGE_S = 15 * 60
_STAGING = "_staging"


@dataclass
class _Staged(WriterCommitMessage):
    """Files that one task has finished."""

    names: list[str]


class _Writer(DataSourceStreamArrowWriter):
    def __init__(self, uri: str, max_bytes: int, max_age_s: float) -> None:
        self.uri, self.max_bytes, self.max_age_s = uri, max_bytes, max_age_s

    def _target(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(self.uri)

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _Staged:
        files, root = self._target()
        names, out, size, opened = [], None, 0, 0.0
        try:
            for batch in iterator:
                lines = batch.column(0).fill_null("")
                ends = np.cumsum(pc.binary_length(lines.cast(pa.binary())).to_numpy(zero_copy_only=False) + 1)
                start = 0
                while start < len(lines):
                    before = ends[start - 1] if start else 0
                    stop = int(np.searchsorted(ends, before + self.max_bytes - size, "right"))
                    if out and (stop <= start or time.monotonic() - opened > self.max_age_s):
                        out.close()
                        out, size = None, 0
                        continue
                    if not out:
                        names.append(uuid.uuid4().hex)
                        files.create_dir(f"{root}/{_STAGING}")
                        out, opened = files.open_output_stream(f"{root}/{_STAGING}/{names[-1]}"), time.monotonic()
                    stop = max(stop, start + 1)  # a line above the limit gets a file of its own
                    out.write(("\n".join(lines[start:stop].to_pylist()) + "\n").encode())
                    size += int(ends[stop - 1] - before)
                    start = stop
        finally:
            if out:
                out.close()
        return _Staged(names)

    def commit(self, messages: list[_Staged | None], batchId: int) -> None:
        files, root = self._target()
        names = [name for m in messages if m for name in m.names]
        done = f"{root}/batch={batchId}"
        if files.get_file_info(done).type != fs.FileType.NotFound:
            self.abort(messages, batchId)
        elif names:
            folder = f"{root}/{_STAGING}/{uuid.uuid4().hex}"
            files.create_dir(folder)
            for k, name in enumerate(names):
                files.move(f"{root}/{_STAGING}/{name}", posixpath.join(folder, f"part-{k:05d}.txt"))
            files.move(folder, done)

    def abort(self, messages: list[_Staged | None], batchId: int) -> None:
        files, root = self._target()
        for message in messages:
            for name in message.names if message else ():
                files.delete_file(f"{root}/{_STAGING}/{name}")


class RollingText(DataSource):
    """Data source ``rolling_text``: options ``path``, ``maxBytes`` and ``maxAgeSeconds``."""

    @classmethod
    def name(cls) -> str:
        return "rolling_text"

    def streamWriter(self, schema: StructType, overwrite: bool) -> _Writer:
        path = self.options["path"].removeprefix("file:") if "://" not in self.options["path"] else self.options["path"]
        return _Writer(path if "://" in path else f"file://{path}",
                       int(self.options.get("maxBytes", DEFAULT_MAX_BYTES)),
                       float(self.options.get("maxAgeSeconds", DEFAULT_MAX_AGE_S)))
