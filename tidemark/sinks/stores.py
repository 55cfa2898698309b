"""Key-value store, search index, relational table and batched delivery.

``foreachPartition`` opens one client per task, sends the task's rows in
bounded groups and closes the client in ``finally``. Rows carry their
``seq`` as id, so a replayed task or micro-batch overwrites rather than
duplicates in stores that key by id.
"""

from __future__ import annotations

import json
import uuid
from itertools import islice
from typing import Callable, Iterable, Iterator

from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _groups(rows: Iterable, size: int) -> Iterator[list]:
    it = iter(rows)
    while True:
        group = list(islice(it, size))
        if not group:
            return
        yield group


# --- key-value store -------------------------------------------------------

def latest_url_per_user(clicks: DataFrame) -> DataFrame:
    """Per non-null user, the URL of its last-arrived click (greatest seq).

    An aggregate with map-side combine: a hot user is reduced per task
    before the shuffle.
    """
    return (clicks.where(F.col("user_name").isNotNull())
            .groupBy("user_name").agg(F.max_by("url", "seq").alias("url")))


def write_hash(latest: DataFrame, client_factory: Callable, hash_name: str = "clicks",
               group_size: int = 500) -> None:
    """Set field ``user_name`` to ``url`` in store hash ``hash_name``; null removes it.

    ``client_factory()`` returns an object with ``hset(name, key, value)``,
    ``hdel(name, key)`` and ``close()`` (a Redis client fits).
    """

    def per_task(rows):
        client = client_factory()
        try:
            for group in _groups(rows, group_size):
                for r in group:
                    if r["url"] is None:
                        client.hdel(hash_name, r["user_name"])
                    else:
                        client.hset(hash_name, r["user_name"], r["url"])
        finally:
            client.close()

    latest.select("user_name", "url").foreachPartition(per_task)


# --- search index ----------------------------------------------------------

def click_documents(clicks: DataFrame) -> DataFrame:
    """One document per named click: id ``seq`` as text, body ``{user_name: url}``."""
    return (clicks.where(F.col("user_name").isNotNull())
            .select(F.col("seq").cast("string").alias("doc_id"),
                    F.to_json(F.create_map(F.col("user_name"), F.col("url"))).alias("body")))


def index_documents(docs: DataFrame, client_factory: Callable, index: str = "clicks",
                    bulk_size: int = 500) -> None:
    """Send documents in bulk requests; ``client.bulk(index, [(id, body), ...])``."""

    def per_task(rows):
        client = client_factory()
        try:
            for group in _groups(rows, bulk_size):
                client.bulk(index, [(r["doc_id"], r["body"]) for r in group])
        finally:
            client.close()

    docs.select("doc_id", "body").foreachPartition(per_task)


# --- relational table ------------------------------------------------------

def append_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
                batch_size: int = 1_000) -> None:
    """Append rows to a database table in insert batches; nothing is updated."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    df.write.jdbc(url, table, mode="append", properties=props)


# --- batched delivery ------------------------------------------------------

class FolderTarget:
    """A delivery target that keeps received groups as JSON lines in a shared folder.

    ``path`` is an absolute path or a URI (``file://``, ``hdfs://``, ``s3://``).
    Each task, and each retry of it, writes a file of its own. The file has a
    hidden name until :meth:`close` moves it into place, so readers see whole
    files only; a task that fails while it sends leaves nothing to read, and
    its rows come again with the retry. Readers drop repeats by ``seq``.
    """

    def __init__(self, path: str) -> None:
        self.path = path
        self._file = None

    def open(self) -> "FolderTarget":
        self._fs, self._folder = fs.FileSystem.from_uri(self.path)
        self._fs.create_dir(self._folder, recursive=True)
        self._name = f"{uuid.uuid4().hex}.json"
        self._file = self._fs.open_output_stream(f"{self._folder}/_{self._name}")
        self._whole = True
        return self

    def send(self, rows: list[dict]) -> None:
        group = uuid.uuid4().hex
        self._whole = False
        self._file.write("".join(json.dumps({**r, "group_id": group}, ensure_ascii=False) + "\n"
                                 for r in rows).encode())
        self._whole = True

    def close(self) -> None:
        if self._file is not None:
            self._file.close()
            self._file = None
            if self._whole:
                self._fs.move(f"{self._folder}/_{self._name}", f"{self._folder}/{self._name}")


def deliver_in_groups(df: DataFrame, target_factory: Callable, threshold: int = 10) -> None:
    """Send the rows of ``df`` to the target in groups of at most ``threshold``.

    Each task flushes its last partial group before finishing, so no row
    waits for more rows to arrive.
    """
    cols = df.columns
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        # A batch read from few files arrives in few partitions; spread the
        # delivery over all cores.
        df = df.repartition(cores)

    def per_task(rows):
        target = target_factory().open()
        try:
            for group in _groups(rows, threshold):
                target.send([{c: r[c] for c in cols} for r in group])
        finally:
            target.close()

    df.foreachPartition(per_task)


def stream_in_groups(stream: DataFrame, target_factory: Callable, checkpoint: str,
                     threshold: int = 10, available_now: bool = False,
                     interval: str = "10 seconds"):
    """Deliver a stream in groups of at most ``threshold`` rows per micro-batch.

    Undelivered rows stay in the source offsets recorded in ``checkpoint``:
    a batch that did not finish is replayed after a restart, so delivery is
    at least once and rows carry ``seq`` for the target to drop repeats.
    """
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, _id: deliver_in_groups(batch, target_factory, threshold)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def read_folder_target(spark, path: str, schema: str) -> DataFrame:
    """Rows a :class:`FolderTarget` received, one per distinct ``seq``.

    A line that cannot be read fails the query instead of losing its row.
    """
    got = spark.read.schema(schema).option("mode", "FAILFAST").json(path)
    return got.dropDuplicates(["seq"])


def start_hash_export(stream: DataFrame, client_factory: Callable, checkpoint: str,
                      hash_name: str = "clicks", available_now: bool = False,
                      interval: str = "10 seconds"):
    """Keep the store hash up to date from a click stream.

    Each micro-batch writes every user's last-arrived URL of that batch;
    later batches overwrite earlier values, so the hash ends with each
    user's last-arrived URL. A replayed batch writes the same values again.
    """
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, _id: write_hash(latest_url_per_user(batch),
                                                          client_factory, hash_name)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def start_index_export(stream: DataFrame, client_factory: Callable, checkpoint: str,
                       index: str = "clicks", available_now: bool = False,
                       interval: str = "10 seconds"):
    """Index the documents of a click stream in bulk requests, keyed by seq."""
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, _id: index_documents(click_documents(batch),
                                                               client_factory, index)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
