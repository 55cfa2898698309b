"""Near-duplicate detection by SimHash fingerprints.

Fingerprints are indexed by position and value of their bytes. Two that differ
in at most ``max_bits`` bits share at least ``8 - max_bits`` bytes in place, so
one half of the fingerprint holds at least half of these, rounded up. The index
is keyed by all byte groups of that size within a half, which makes its lists
short and misses no pair. In each list, the shared bytes of every pair are
tallied; pairs that reach the guaranteed number are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.cells import compare_in_cells, smallest_linked
from tidemark.llm.components import connected_components

_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | bytes | None, shingle_words: int = 3) -> int:
    """SimHash of a text: unsigned 64 bits, 0 for a text without words."""
    raw = text.encode() if isinstance(text, str) else text or b""
    words = raw.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.r_[0, ends[:-1] + 1]
    n = max(1, len(words) - shingle_words + 1)
    spans = list(zip(starts[:n].tolist(), ends[-n:].tolist()))
    votes = np.zeros(64, dtype=np.int64)
    hash_of = xxhash.xxh64_intdigest
    for i in range(0, n, _HASHES_AT_ONCE):
        part = spans[i:i + _HASHES_AT_ONCE]
        hashes = np.fromiter((hash_of(joined[a:b], 42) for a, b in part), np.uint64, len(part))
        votes += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(
            axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id, bits``: the fingerprint of every text as a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].cast(pa.binary())
            bits = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in texts),
                               np.uint64, len(texts))
            yield pa.record_batch({"doc_id": batch["doc_id"], "bits": pa.array(bits.view(np.int64))})
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, bits long")


def _byte_groups(max_bits: int) -> list[tuple[int, ...]]:
    size = (8 - max_bits + 1) // 2
    return [g for half in (range(4), range(4, 8)) for g in combinations(half, size)]


def _compare(max_bits: int):
    shared = 8 - max_bits

    def run(rows: pa.Table, n: int) -> pa.RecordBatch | None:
        bits = rows["bits"].to_numpy().view(np.uint64)
        ids = rows["rep"].to_numpy()
        within = n == len(bits)
        left, right = [], []
        for i in range(0, n, 256):
            others = bits[i:] if within else bits[n:]
            differ = bits[i:min(i + 256, n), None] ^ others[None, :]
            tally = sum(((differ >> np.uint64(8 * k)) & np.uint64(255)) == 0 for k in range(8))
            a, b = np.nonzero((tally >= shared) & (np.bitwise_count(differ) <= max_bits))
            left.append(a + i)
            right.append(b + (i if within else n))
        label = smallest_linked(ids, np.concatenate(left), np.concatenate(right))
        linked = label != ids
        if not linked.any():
            return None
        return pa.record_batch({"a": pa.array(ids[linked]), "b": pa.array(label[linked])})
    return run


def simhash_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3,
                   block_rows: int = 2048) -> DataFrame:
    """Group near copies: ``doc_id, fingerprint, component_id``.

    One row per row of ``docs`` (``doc_id, text``). Texts link when their
    fingerprints differ in at most ``max_bits`` (up to 6) bits;
    ``component_id`` is the smallest doc_id reachable over links. Null, empty
    and blank texts have fingerprint 0 and link like any other; texts shorter
    than a shingle are one shingle. An empty table gives an empty result.
    """
    marked = fingerprints(docs, shingle_words).checkpoint()
    classes = marked.groupBy("bits").agg(F.min("doc_id").alias("rep")).checkpoint()
    keys = []
    for number, group in enumerate(_byte_groups(max_bits)):
        mask = sum(255 << 8 * k for k in group)
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.xxhash64(F.lit(number), F.col("bits").bitwiseAND(F.lit(signed))))
    index = classes.select("bits", "rep", F.explode(F.array(*keys)).alias("cell"))
    links = compare_in_cells(index, "rep", block_rows, _compare(max_bits), "a long, b long")
    components = connected_components(links)
    members = (classes.join(components, F.col("rep") == F.col("id"), "left")
               .select("bits", F.coalesce("component_id", "rep").alias("component_id")))
    return (marked.join(members, "bits")
            .select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"),
                    "component_id"))


def drop_near_copies(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one document, that of the smallest doc_id, of each group of near copies."""
    dropped = simhash_groups(docs, **options).where("doc_id <> component_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
