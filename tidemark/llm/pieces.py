"""SentencePiece encoding and decoding with byte-pair models.

Texts fall into units, a run of blanks with the word after it, since no piece
reaches from a word into the blank behind it. For the distinct units of many
texts at once, all substrings up to the longest piece are joined to the piece
table. The matches of a unit form its lattice, which is folded in the order
that the model was trained with: the best-scored match of two neighbouring
parts is merged first, the leftmost on a tie. Characters without a piece become
their UTF-8 bytes.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from tidemark.llm.text import Powers, mix, utf8_slices

BLANK = "▁"
MODEL_FILE = "piece_bpe_32k.model"
_UNIT = re.compile(f"{BLANK}+[^{BLANK}]*")
_LONG_UNIT = 64
_KNOWN_UNITS = 400_000
_FILTER_BITS = np.uint64(1 << 20)
_NEVER = np.int64(1) << 30


@dataclass(frozen=True)
class PieceTable:
    """Pieces of a byte-pair model by id, as needed to encode and decode."""

    pieces: list[str]
    scores: np.ndarray
    normal: np.ndarray
    byte_ids: np.ndarray

    @staticmethod
    def load(path: str | None = None) -> PieceTable:
        """Read a model file; by default the one in the folder ``TOKENIZER_DIR`` names."""
        import sentencepiece

        path = path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        byte_ids = np.array([i for i in ids if model.is_byte(i)], dtype=np.int32)
        normal = np.array([not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i)) for i in ids])
        return PieceTable([model.id_to_piece(i) for i in ids], np.array([model.get_score(i) for i in ids]),
                          normal, byte_ids)


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)


def _gather(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The parts of ``flat`` given by start and length, one after the other."""
    before = np.cumsum(lengths) - lengths
    return flat[np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))]


class _Lattice:
    """Joins substrings to the piece table and folds the matches of each unit."""

    def __init__(self, table: PieceTable) -> None:
        self.byte_ids = table.byte_ids
        ids = np.flatnonzero(table.normal)
        lengths = np.array([len(table.pieces[i]) for i in ids])
        self.longest = int(lengths.max())
        self._powers = Powers()
        ends = np.cumsum(lengths)
        hashes = self._hashes(_codes("".join(table.pieces[i] for i in ids)))(ends - lengths, lengths)
        order = np.argsort(hashes)
        self._hash, self._id = hashes[order], ids[order].astype(np.int32)
        self._maybe = np.zeros(int(_FILTER_BITS), dtype=bool)
        self._maybe[self._hash % _FILTER_BITS] = True
        # Rank 0 merges first; pieces of equal score share a rank.
        self._rank = np.unique(-table.scores, return_inverse=True)[1].astype(np.int64)

    def _hashes(self, codes: np.ndarray):
        up, down = self._powers.take(len(codes) + 1)
        sums = np.r_[np.uint64(0), np.cumsum(mix(codes.astype(np.uint64) + np.uint64(1)) * up[:-1],
                                             dtype=np.uint64)]
        return lambda start, length: mix((sums[start + length] - sums[start]) * down[start]
                                         + length.astype(np.uint64))

    def edges(self, codes: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Piece id of every substring by start and length less one; -1 where there is none."""
        found = np.full((len(codes), self.longest), -1, dtype=np.int32)
        hash_of, start = self._hashes(codes), np.arange(len(codes))
        for length in range(1, self.longest + 1):
            start = start[start + length <= end[start]]
            hashes = hash_of(start, np.full(len(start), length))
            maybe = self._maybe[hashes % _FILTER_BITS]
            begin, hashes = start[maybe], hashes[maybe]
            at = np.minimum(np.searchsorted(self._hash, hashes), len(self._hash) - 1)
            match = self._hash[at] == hashes
            found[begin[match], length - 1] = self._id[at[match]]
        return found

    def _merge_rank(self, edges: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        length = stop - start
        ids = edges[start, np.minimum(length, self.longest) - 1]
        return np.where((length <= self.longest) & (ids >= 0), self._rank[ids], _NEVER)

    def fold(self, edges: np.ndarray, unit: np.ndarray) -> np.ndarray:
        """Starts of the parts that are left when no two neighbours in a unit can merge."""
        start, done = np.arange(len(unit)), []
        stop = start + 1
        while len(start):
            after = np.r_[stop[1:], 0]
            last = np.r_[unit[start[1:]] != unit[start[:-1]], True]
            rank = np.full(len(start), _NEVER)
            rank[~last] = self._merge_rank(edges, start[~last], after[~last])
            first = np.flatnonzero(np.r_[True, last[:-1]])
            best = np.minimum.reduceat((rank << 32) + np.arange(len(start)), first)
            merges = best < _NEVER << 32
            at = best[merges] & 0xFFFFFFFF
            stop[at] = after[at]
            going = np.repeat(merges, np.diff(np.r_[first, len(start)]))
            done.append(start[~going])
            going[at + 1] = False
            start, stop = start[going], stop[going]
        return np.sort(np.concatenate(done)) if done else start

    def fold_long(self, edges: np.ndarray) -> np.ndarray:
        """``fold`` for one long unit, with a queue in place of rounds."""
        n = len(edges)
        stop, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue: list[tuple[int, int, int, int]] = []

        def offer(left: int) -> None:
            middle = stop[left] if left >= 0 else n
            if middle < n and stop[middle] - left <= self.longest:
                piece = edges[left, stop[middle] - left - 1]
                if piece >= 0:
                    heapq.heappush(queue, (int(self._rank[piece]), left, middle, stop[middle]))

        for left in range(n - 1):
            offer(left)
        while queue:
            _, left, middle, end = heapq.heappop(queue)
            if stop[left] != middle or middle >= n or stop[middle] != end:
                continue
            stop[left], stop[middle] = end, -1
            if end < n:
                before[end] = left
            offer(left)
            offer(before[left])
        return np.array([i for i in range(n) if stop[i] >= 0], dtype=np.int64)

    def encode(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all units in a row, and their number in each unit."""
        codes = _codes("".join(units))
        lengths = np.fromiter(map(len, units), np.int64, len(units))
        ends = np.cumsum(lengths)
        unit = np.repeat(np.arange(len(units)), lengths)
        edges = self.edges(codes, ends[unit])
        short = lengths[unit] <= _LONG_UNIT
        where = np.flatnonzero(short)
        parts = [where[self.fold(edges[where], unit[where])]] if len(where) else []
        for k in np.flatnonzero(lengths > _LONG_UNIT):
            first = ends[k] - lengths[k]
            parts.append(first + self.fold_long(edges[first:ends[k]]))
        start = np.sort(np.concatenate(parts)) if parts else np.zeros(0, dtype=np.int64)
        length = np.diff(np.r_[start, len(codes)])
        ids = edges[start, np.minimum(length, self.longest) - 1]
        missing = np.flatnonzero(ids < 0)
        width = np.ones(len(start), dtype=np.int64)
        raw = [chr(c).encode("utf-8") for c in codes[start[missing]].tolist()]
        width[missing] = [len(r) for r in raw]
        out = np.repeat(ids, width)
        places = np.cumsum(width) - width
        for at, r in zip(places[missing].tolist(), raw):
            out[at:at + len(r)] = self.byte_ids[list(r)]
        return out, np.bincount(unit[start], width, len(units)).astype(np.int64)


class Encoder:
    """Encodes texts, remembering a bounded number of units between calls."""

    def __init__(self, table: PieceTable) -> None:
        self._lattice = _Lattice(table)
        self._forget()

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        self._ids, self._starts, self._counts = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts in a row, and the offsets at which each text starts."""
        units = [_UNIT.findall(BLANK + t.replace(" ", BLANK)) if t else [] for t in texts]
        every = [u for own in units for u in own]
        if len(self._known) > _KNOWN_UNITS:
            self._forget()
        if new := [u for u in dict.fromkeys(every) if u not in self._known]:
            ids, counts = self._lattice.encode(new)
            self._known.update(zip(new, range(len(self._known), len(self._known) + len(new))))
            self._starts = np.r_[self._starts, len(self._ids) + np.cumsum(counts) - counts]
            self._counts = np.r_[self._counts, counts]
            self._ids = np.r_[self._ids, ids]
        at = np.fromiter(map(self._known.__getitem__, every), np.int64, len(every))
        units_before = np.r_[0, np.cumsum([len(own) for own in units])].astype(np.int64)
        ids_before = np.r_[0, np.cumsum(self._counts[at])]
        return _gather(self._ids, self._starts[at], self._counts[at]), ids_before[units_before]


def encode_texts(docs: DataFrame, table: PieceTable) -> DataFrame:
    """``docs`` with ``piece_ids`` added, the ids of the whole text; a column of that name is replaced.

    Null and empty texts have no ids. Rows and other columns stay as they are.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = Encoder(table)
        for batch in batches:
            for start, stop, texts in utf8_slices(batch["text"]):
                ids, offsets = encode([t.decode("utf-8", "replace") for t in texts])
                part = batch.slice(start, stop - start)
                column = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids))
                yield pa.RecordBatch.from_arrays([*part.columns, column], names=[*part.schema.names, "piece_ids"])
    docs = docs.drop("piece_ids")
    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField("piece_ids", ArrayType(IntegerType()))]))


def decode_pieces(encoded: DataFrame, table: PieceTable) -> DataFrame:
    """``encoded`` with ``decoded`` added, the text of ``piece_ids``.

    Null ids count as none and give the empty text; control pieces have no
    text. Bytes that are no UTF-8 decode to the replacement character.
    """
    of_byte = {int(i): bytes([k]) for k, i in enumerate(table.byte_ids)}
    text_of = [of_byte.get(i) or (p.replace(BLANK, " ").encode() if n else b"")
               for i, (p, n) in enumerate(zip(table.pieces, table.normal))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flat = np.frombuffer(b"".join(text_of), dtype=np.uint8)
        lengths = np.array([len(t) for t in text_of])
        starts = np.cumsum(lengths) - lengths
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                texts = []
                for ids in part["piece_ids"]:
                    own = ids.values.to_numpy(zero_copy_only=False) if ids.is_valid else np.zeros(0, np.int32)
                    raw = _gather(flat, starts[own], lengths[own]).tobytes()
                    texts.append(raw[raw[:1] == b" ":].decode("utf-8", "replace"))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())],
                                                 names=[*part.schema.names, "decoded"])
    encoded = encoded.drop("decoded")
    return encoded.mapInArrow(run, StructType([*encoded.schema.fields, StructField("decoded", StringType())]))
