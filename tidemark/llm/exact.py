"""Exact deduplication by Grace hashing.

Records are dealt to buckets by the hash of their content. A bucket whose
distinct content doesn't fit the table of one task is split by another hash,
and its parts again, until all fit; other buckets stay as they are. A task
takes its buckets one after the other, each through an open-addressing table
(a ``dict``) that compares complete content. Copies that meet in a reading task
are merged there, so a text of any number of copies reaches its bucket as a
few rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKET_BYTES = 48 << 20
_GROUPS = "digest binary, content binary, keep_id long, group_size long"


def _contents(column: pa.Array) -> Iterator[bytes]:
    """Normalised content: UTF-8 with A-Z in lower case; null is empty."""
    return ((value.as_py() or b"").lower() for value in column.cast(pa.binary()))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [(hashlib.sha256(c).digest(), len(c)) for c in _contents(batch["text"])]
        yield pa.record_batch({"doc_id": batch["doc_id"],
                               "digest": pa.array([d for d, _ in found], pa.binary()),
                               "n_bytes": pa.array([n for _, n in found], pa.int64())})


def _emit(table: dict[bytes, list[int]], with_content: bool) -> Iterator[pa.RecordBatch]:
    items = list(table.items())
    for i in range(0, len(items), 1000):
        part = items[i:i + 1000]
        yield pa.record_batch({
            "digest": pa.array([hashlib.sha256(c).digest() for c, _ in part], pa.binary()),
            "content": pa.array([c if with_content else None for c, _ in part], pa.binary()),
            "keep_id": pa.array([v[0] for _, v in part], pa.int64()),
            "group_size": pa.array([v[1] for _, v in part], pa.int64())})


def _merge(table: dict[bytes, list[int]], content: bytes, keep_id: int, size: int) -> int:
    """Add one record to the table; returns the bytes by which it grew."""
    group = table.get(content)
    if group is None:
        table[content] = [keep_id, size]
        return len(content) + 200
    group[0] = max(group[0], keep_id)
    group[1] += size
    return 0


def _combine(limit: int):
    """Merge copies inside a reading task, in a table emptied whenever it is full."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table: dict[bytes, list[int]] = {}
        used = 0
        for batch in batches:
            for doc_id, content in zip(batch["doc_id"].to_pylist(), _contents(batch["text"])):
                used += _merge(table, content, doc_id, 1)
                if used > limit:
                    yield from _emit(table, True)
                    table, used = {}, 0
        yield from _emit(table, True)
    return run


def _dedupe_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge equal contents; rows of a bucket are neighbours."""
    table: dict[bytes, list[int]] = {}
    last = None
    for batch in batches:
        for bucket, content, keep_id, size in zip(batch["bucket"].to_pylist(), batch["content"],
                                                  batch["keep_id"].to_pylist(), batch["group_size"].to_pylist()):
            if bucket != last:
                yield from _emit(table, False)
                table, last = {}, bucket
            _merge(table, content.as_py(), keep_id, size)
    yield from _emit(table, False)


def _with_bucket(rows: DataFrame, first: int, splits: list[DataFrame], bucket_bytes: int) -> DataFrame:
    """Add ``bucket`` to rows with ``digest`` and ``n_bytes``.

    Each table of ``splits`` says into how many parts some buckets of the
    level before are cut. Content above half a bucket gets one of its own.
    """
    hashed = F.pmod(F.xxhash64("digest"), F.lit(first)).cast("string")
    rows = rows.withColumn("bucket", F.when(F.col("n_bytes") > bucket_bytes // 2, F.hex("digest")).otherwise(hashed))
    for level, split in enumerate(splits):
        part = F.concat_ws(".", "bucket", F.pmod(F.xxhash64("digest", F.lit(level)), F.col("parts")))
        # At most one row for each ``bucket_bytes`` of distinct content.
        rows = (rows.join(F.broadcast(split), "bucket", "left")
                .withColumn("bucket", F.when(F.col("parts").isNull(), F.col("bucket")).otherwise(part)).drop("parts"))
    return rows


def plan_buckets(digests: DataFrame, bucket_bytes: int) -> tuple[int, list[DataFrame]]:
    """The number of first buckets, and for each further level which buckets are split."""
    contents = digests.groupBy("digest").agg(F.first("n_bytes").alias("n_bytes")).checkpoint()
    total = contents.agg(F.sum("n_bytes")).first()[0] or 0
    first, splits = 2 * total // bucket_bytes + 1, []
    while True:
        held = _with_bucket(contents, first, splits, bucket_bytes).groupBy("bucket").agg(
            F.sum("n_bytes").alias("held"), F.count(F.lit(1)).alias("n"))
        over = held.where((F.col("held") > bucket_bytes) & (F.col("n") > 1)).select(
            "bucket", F.ceil(2 * F.col("held") / bucket_bytes).cast("long").alias("parts")).checkpoint()
        if over.isEmpty():
            return first, splits
        splits.append(over)


def exact_groups(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Group equal texts: ``doc_id, keep_id, group_size, kept, text_sha256``.

    One row per row of ``docs`` (``doc_id, text``). Texts are equal when
    identical after lower-casing A-Z; null counts as empty. The largest
    doc_id of a group stays. Rows that repeat a doc_id and its text all count
    and are all marked kept if theirs is the largest. Other columns are
    ignored; an empty table gives an empty result.
    """
    slim = docs.select("doc_id", "text")
    digests = slim.mapInArrow(_digests, "doc_id long, digest binary, n_bytes long").checkpoint()
    first, splits = plan_buckets(digests, bucket_bytes)
    merged = slim.mapInArrow(_combine(bucket_bytes), _GROUPS).withColumn("n_bytes", F.octet_length("content"))
    groups = (_with_bucket(merged, first, splits, bucket_bytes)
              .repartition("bucket").sortWithinPartitions("bucket")
              .mapInArrow(_dedupe_buckets, _GROUPS).drop("content"))
    return (digests.join(groups, "digest")
            .select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def drop_exact_copies(docs: DataFrame, **options) -> DataFrame:
    """``docs`` without the rows whose text another row with a larger doc_id has."""
    dropped = exact_groups(docs, **options).where("NOT kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
