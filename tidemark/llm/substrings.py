"""Removal of passages that an earlier document already has.

Works level by level with windows of consecutive words. Windows of half the
length come first; only where such a window occurs in several documents are
those of full length around it looked at. Of all short windows inside a full
one, the one with the smallest hash speaks for it: equal passages choose
equally, and a fraction of the short windows covers every full one.

At both levels, a task first settles what it can among its own documents and
sends one question for each distinct window it holds. A passage that a third
of all documents share therefore costs a few rows per task. Whole texts that a
smaller doc_id has as well are found first and ask nothing: all their windows
are repeats.

Short windows only choose where to look. Full ones count as equal if two
hashes of their words agree, of 64 and 32 bits, as the first alone would match
different windows by chance in a very large corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text import Powers, mix, utf8_slices, window_hashes, word_hashes

_HELD = 1 << 20
_FULL_BASE = 0xD6E8FEB86659FD93
_SECOND_BASE = 0xA0761D6478BD642F
#: A window at ``start`` and the ``more`` that follow it, of one document. A settled
#: row is an answer already; of the others, those with both hashes equal are compared.
#: The columns that are often 0 stand side by side, which makes the shuffled rows compress well.
_FACTS = "hash long, doc_id long, second long, start int, more int, settled boolean"


class _Windows:
    """All full windows of a slice of documents, with the short one that speaks for each."""

    def __init__(self, texts: list[bytes], length: int, powers: Powers) -> None:
        self.words, counts = word_hashes(texts, powers)
        self.length = length
        self.doc = np.repeat(np.arange(len(texts)), counts)
        self.first = np.cumsum(counts) - counts
        half = (length + 1) // 2
        short = window_hashes(self.words, half)
        n = max(0, len(self.words) - length + 1)
        self.speaker = short[:n].copy()
        for k in range(1, length - half + 1):
            np.minimum(self.speaker, short[k:k + n], out=self.speaker)
        self.inside = self.doc[:n] == self.doc[length - 1:] if n else np.zeros(0, dtype=bool)


def _facts(hashes: np.ndarray, second: np.ndarray, docs: np.ndarray, starts: np.ndarray, more: np.ndarray,
           settled: bool) -> Iterator[pa.RecordBatch]:
    for i in range(0, len(hashes), 1 << 16):
        part = slice(i, i + (1 << 16))
        yield pa.record_batch({
            "hash": pa.array(hashes[part].view(np.int64)), "doc_id": pa.array(docs[part]),
            "second": pa.array(second[part].view(np.int64)),
            "start": pa.array(starts[part].astype(np.int32)), "more": pa.array(more[part].astype(np.int32)),
            "settled": pa.array(np.full(len(hashes[part]), settled))})


def _groups(hashes: np.ndarray, second: np.ndarray,
            docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Order by both hashes and document; per ordered row whether it begins a group, and its
    group's smallest and largest document."""
    order = np.lexsort((docs, second, hashes))
    hashes, second, docs = hashes[order], second[order], docs[order]
    new = np.r_[True, (hashes[1:] != hashes[:-1]) | (second[1:] != second[:-1])][:len(hashes)]
    first = np.flatnonzero(new)
    sizes = np.diff(np.r_[first, len(hashes)])
    return order, new, np.repeat(docs[first], sizes), np.repeat(docs[first + sizes - 1], sizes)


def _spans(docs: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join neighbouring windows of a document: document, start and number that follow."""
    order = np.lexsort((starts, docs))
    docs, starts = docs[order], starts[order]
    new = np.r_[True, (docs[1:] != docs[:-1]) | (starts[1:] > starts[:-1] + 1)]
    first = np.flatnonzero(new) if len(docs) else np.zeros(0, dtype=int)
    last = np.r_[first[1:], len(docs)] - 1
    return docs[first], starts[first], starts[last] - starts[first]


def _held_back(parts: Iterator[tuple[np.ndarray, ...]]) -> Iterator[tuple[np.ndarray, ...]]:
    """Columns gathered up to a bounded number of rows."""
    held: list[tuple[np.ndarray, ...]] = []
    for part in parts:
        held.append(part)
        if sum(len(p[0]) for p in held) > _HELD:
            yield tuple(np.concatenate(c) for c in zip(*held))
            held = []
    if held:
        yield tuple(np.concatenate(c) for c in zip(*held))


def _ask_short(length: int):
    """Short windows that speak for full ones: which occur in several documents?"""
    def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        powers = Powers()
        for batch in batches:
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            for start, stop, texts in utf8_slices(batch["text"]):
                windows = _Windows(texts, length, powers)
                speaker, doc = windows.speaker[windows.inside], windows.doc[:len(windows.speaker)][windows.inside]
                new = np.r_[True, (speaker[1:] != speaker[:-1]) | (doc[1:] != doc[:-1])][:len(doc)]
                yield speaker[new], ids[start:stop][doc[new]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, docs in _held_back(slices(batches)):
            none = np.zeros(len(hashes), dtype=np.int64)
            order, first, least, most = _groups(hashes, none, docs)
            hashes, docs = hashes[order], docs[order]
            shared = least != most
            for rows, settled in ((shared, True), (first, False)):
                yield from _facts(hashes[rows], none[rows], docs[rows], none[rows], none[rows], settled)
    return run


def _ask_full(length: int):
    """Full windows around shared short ones: which has a smaller document, too?"""
    def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        powers = Powers()
        for batch in batches:
            batch = batch.filter(batch["shared"].is_valid())
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            for start, stop, texts in utf8_slices(batch["text"]):
                windows = _Windows(texts, length, powers)
                shared = batch["shared"].slice(start, stop - start)
                owner = np.repeat(np.arange(stop - start), np.diff(shared.offsets.to_numpy()))
                n = len(windows.speaker)
                of_doc = mix(np.arange(stop - start).astype(np.uint64))
                known = shared.flatten().to_numpy().view(np.uint64) ^ of_doc[owner]
                asked = windows.inside & np.isin(windows.speaker ^ of_doc[windows.doc[:n]], known)
                at = np.flatnonzero(asked)
                doc = windows.doc[at]
                full, second = [window_hashes(windows.words, length, base)[at] if n else windows.speaker
                                for base in (_FULL_BASE, _SECOND_BASE)]
                yield full, second >> np.uint64(32), ids[start:stop][doc], at - windows.first[doc]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, second, docs, starts in _held_back(slices(batches)):
            order, _, least, _ = _groups(hashes, second, docs)
            hashes, second, docs, starts = hashes[order], second[order], docs[order], starts[order]
            later = docs != least
            found, start, more = _spans(docs[later], starts[later])
            none = np.zeros(len(hashes), dtype=np.int64)
            yield from _facts(none[:len(found)], none[:len(found)], found, start, more, True)
            yield from _facts(hashes[~later], second[~later], docs[~later], starts[~later], none[~later], False)
    return run


def _settle(keep_first: bool):
    """Answer the questions of all tasks: rows come sorted by hash and document.

    Passes on settled rows and those whose hash several documents have, without
    the smallest document's own unless ``keep_first``.
    """
    def answer(rows: pa.Table) -> pa.RecordBatch:
        order, _, least, most = _groups(*(rows[c].to_numpy() for c in ("hash", "second", "doc_id")))
        asked = (least != most) if keep_first else (rows["doc_id"].to_numpy()[order] != least)
        rows = rows.take(pa.array(order[asked]))
        return rows.combine_chunks().to_batches()[0] if rows.num_rows else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []  # rows of the last hash
        last = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            settled = table["settled"].to_numpy()
            if settled.any():
                yield from table.filter(table["settled"]).combine_chunks().to_batches()
                table = table.filter(pa.array(~settled))
            if not table.num_rows:
                continue
            hashes = table["hash"].to_numpy()
            if held and hashes[-1] == last:
                held.append(table)
                continue
            last = hashes[-1]
            cut = int(np.searchsorted(hashes, last))
            if (found := answer(pa.concat_tables([*held, table.slice(0, cut)]))) is not None:
                yield found
            held = [table.slice(cut)]
        if held and (found := answer(pa.concat_tables(held))) is not None:
            yield found
    return run


def _settled(asked: DataFrame, keep_first: bool) -> DataFrame:
    place = F.when(F.col("settled"), F.xxhash64("doc_id")).otherwise(F.col("hash"))
    return (asked.repartition(place).sortWithinPartitions("hash", "doc_id")
            .mapInArrow(_settle(keep_first), _FACTS))


def _without(length: int):
    def kept(text: bytes, copy: bool, spans: list[int] | None) -> tuple[str, int, int]:
        words = text.split()
        total = len(words)
        if copy:
            words = words if total < length else []
        elif spans:
            gone = np.zeros(total + 1, dtype=np.int64)
            starts = np.array(spans, dtype=np.int64)
            # Another row of the same doc_id may be longer than this one.
            np.add.at(gone, np.minimum(starts >> 32, total), 1)
            np.add.at(gone, np.minimum((starts >> 32) + (starts & 0xFFFFFFFF) + length, total), -1)
            words = [words[i] for i in np.flatnonzero(np.cumsum(gone[:-1]) == 0)]
        return b" ".join(words).decode(), total, total - len(words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop, texts in utf8_slices(batch["text"], 4 << 20):
                spans = batch["spans"].slice(start, stop - start).to_pylist()
                copies = batch["copy"].slice(start, stop - start).to_pylist()
                done = [kept(*row) for row in zip(texts, copies, spans)]
                yield pa.record_batch({
                    "doc_id": batch["doc_id"].slice(start, stop - start),
                    "text": pa.array([d[0] for d in done], pa.string()),
                    "n_words": pa.array([d[1] for d in done], pa.int64()),
                    "n_removed": pa.array([d[2] for d in done], pa.int64())})
    return run


def remove_repeated_passages(docs: DataFrame, length: int = 13) -> DataFrame:
    """``doc_id, text, n_words, n_removed``: texts without what smaller doc_ids have.

    Removes each word inside a run of ``length`` words that also starts in a
    document with a smaller doc_id, as the texts stand before any removal.
    ``text`` holds the other words, joined by single spaces. One row per row
    of ``docs`` (``doc_id, text``); null counts as empty, texts shorter than a
    run stay whole, and rows that share a doc_id don't count as repeats of each
    other but lose the words found in either. An empty table gives an empty
    result.
    """
    slim = docs.select("doc_id", "text")
    first = (slim.groupBy(F.md5(F.col("text").cast("binary"))).agg(F.min("doc_id").alias("doc_id"))
             .select("doc_id").distinct().withColumn("first", F.lit(True)))
    # All joins with the texts are outer ones, so that Spark deals the texts out only once.
    marked = slim.join(first, "doc_id", "left")
    copy = F.col("first").isNull() & F.col("doc_id").isNotNull()
    distinct = marked.select("doc_id", F.when(~copy, F.col("text")).alias("text"))
    shared = (_settled(distinct.mapInArrow(_ask_short(length), _FACTS), keep_first=True)
              .groupBy("doc_id").agg(F.collect_set("hash").alias("shared")))
    asked = slim.join(shared, "doc_id", "left").mapInArrow(_ask_full(length), _FACTS)
    repeated = _settled(asked, keep_first=False)
    spans = repeated.groupBy("doc_id").agg(F.collect_list(
        F.shiftleft(F.col("start").cast("long"), 32) + F.col("more")).alias("spans"))
    return marked.withColumn("copy", copy).drop("first").join(spans, "doc_id", "left").mapInArrow(
        _without(length), "doc_id long, text string, n_words long, n_removed long")
