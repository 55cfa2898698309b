"""The prefix trie of all conversations: which openings they share, and what sharing saves.

A node stands for a sequence of turns (role and text) that some conversation
starts with; the root stands for the empty one.

1. Every conversation becomes one key, the digests of its turns in order.
   Sorted by key, the conversations below a node are neighbours.
2. The conversations are range-partitioned by key and sorted, which gives
   shards of even size even if most conversations are copies of each other.
3. The first key of each shard is a splitter. The trie of the splitters is the
   skeleton: only its nodes can have conversations in several shards. It is
   broadcast as one number per splitter, the turns it shares with the key
   before it, since a trie of sorted keys is given by these depths.
4. Every shard finishes all its other nodes in one pass. For skeleton nodes it
   yields partial aggregates, which are reduced by node.

Nothing holds more than the turns of a conversation, one branch of the trie
with a bounded number of finished children, and blocks of ids.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text import WORD_PATTERN
from tidemark.session import shared_dir

_WIDTH = 20                # bytes of a turn in a key: 16 of its digest, 4 for its words
_ROWS = 10_000             # rows of a batch

_NODE = ("node binary, parent binary, shard int, block int, conv_id long, depth long, "
         "parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
         "ends binary")
_SCHEMA = pa.schema([("node", pa.binary()), ("parent", pa.binary()), ("shard", pa.int32()),
                     ("block", pa.int32()), *[(name, pa.int64()) for name in (
                         "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                         "saved_tokens")], ("ends", pa.binary())])


def conversation_keys(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id, key``: one row per conversation, its turns in order as one binary value."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256)
    words = F.lpad(F.hex(F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")), 8, "0")
    slim = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", F.concat(F.left(digest, F.lit(32)), words).alias("code"))
    codes = F.sort_array(F.collect_list(F.struct("turn", "code")))["code"]
    keys = slim.groupBy("conv_id").agg(F.unhex(F.array_join(codes, "")).alias("key"))
    if conversations is not None:
        every = conversations.where(F.col("conv_id").isNotNull()).select("conv_id").distinct()
        keys = every.join(keys, "conv_id", "full")
    return keys.select("conv_id", F.coalesce("key", F.lit(b"")).alias("key"))


def shared_turns(a: bytes, b: bytes) -> int:
    """Number of turns that two keys have in common at their start."""
    low, high = 0, min(len(a), len(b)) // _WIDTH
    while low < high:
        middle = (low + high + 1) // 2
        if a[:middle * _WIDTH] == b[:middle * _WIDTH]:
            low = middle
        else:
            high = middle - 1
    return low


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """First and last key of a shard."""
    first = last = None
    for batch in batches:
        if batch.num_rows:
            first = first or batch.slice(0, 1)
            last = batch.slice(batch.num_rows - 1, 1)
    if first:
        yield pa.RecordBatch.from_arrays([first["shard"], first["key"], last["key"]], ["shard", "first", "last"])


def _splitter_depths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns that the first key of each shard shares with the last one of the shard before; -1 for the first."""
    before = None
    for batch in batches:
        for row in batch.to_pylist():
            depth = -1 if before is None else shared_turns(before, row["first"])
            before = row["last"]
            yield pa.RecordBatch.from_pylist([{"shard": row["shard"], "depth": depth}],
                                             pa.schema([("shard", pa.int32()), ("depth", pa.int32())]))


class _Node:
    """A node on the branch that leads to the current conversation."""

    __slots__ = ("depth", "hash", "words", "begins", "open", "block", "conv_id", "n_convs",
                 "n_children", "n_leaves", "saved", "ends", "held")

    def __init__(self, parent: _Node | None, turn: bytes, begins: bool) -> None:
        self.depth = parent.depth + 1 if parent else 0
        self.hash = parent.hash.copy() if parent else hashlib.sha256()
        self.hash.update(turn)
        self.words = int.from_bytes(turn[16:], "big")
        self.begins = begins           # no shard before has the node
        self.open = not begins         # its aggregates are reduced with others
        self.block = self.n_convs = self.n_children = self.n_leaves = self.saved = 0
        self.conv_id: int | None = None
        self.ends: list[int] = []
        self.held: list[tuple] = []

    def key(self) -> bytes:
        return self.hash.digest()[:16]


def _shard_nodes(batches: Iterator[pa.RecordBatch], depths: dict[int, int], held: int) -> Iterator[tuple]:
    """All nodes of one shard, in one pass over its sorted keys.

    Rows without ``node`` are finished but for the ``parent_conv_id`` of those
    with a ``parent``; the others are parts of nodes.
    """
    branch: list[_Node] = []
    last, shard = b"", -1

    def part(node: _Node, rest: bool) -> tuple:
        """The ids collected so far and, with ``rest``, everything else."""
        ids, node.ends = ",".join(map(str, node.ends)).encode(), []
        node.block += 1
        parent = branch[node.depth - 1].key() if node.depth else None
        counts = ((node.n_convs, node.n_children, node.n_leaves, node.saved) if rest else (0, 0, 0, 0))
        return (node.key(), parent, shard, node.block, node.conv_id, node.depth, None, *counts, ids)

    def close(node: _Node, leaf: bool, after: int) -> Iterator[tuple]:
        """Finish the deepest node of the branch; ``after``: depth shared with the next shard."""
        node.open |= node.depth <= after
        node.n_leaves += leaf and node.depth > after
        node.saved += (node.n_convs - node.begins) * node.words
        parent = branch[node.depth - 1] if node.depth else None
        key, above = (node.key(), None) if node.open else (None, node.conv_id)
        for row in node.held:
            yield (None, key, *row[2:6], above, *row[7:])
        if parent:
            parent.open |= node.open
            parent.n_convs += node.n_convs
            parent.conv_id = node.conv_id if parent.conv_id is None else min(parent.conv_id, node.conv_id)
            parent.n_children += node.begins
            parent.n_leaves += node.n_leaves
            parent.saved += node.saved
        if node.open or not parent:
            yield part(node, True)
            return
        ends = hashlib.sha256(",".join(map(str, node.ends)).encode()).hexdigest().encode()
        parent.held.append((None, None, None, None, node.conv_id, node.depth, None, node.n_convs,
                            node.n_children, node.n_leaves, node.saved, ends))
        if len(parent.held) >= held:  # too many to wait for: they find the parent by its key
            parent.open, key = True, parent.key()
            yield from ((None, key, *row[2:]) for row in parent.held)
            parent.held = []

    for batch in batches:
        for conv_id, key, shard in zip(*(batch[c].to_pylist() for c in ("conv_id", "key", "shard"))):
            if branch:
                shared = shared_turns(last, key) if key != last else len(key) // _WIDTH
                before = -1
            else:
                shared, before = -1, depths[shard]
            depth = len(last) // _WIDTH
            while len(branch) > shared + 1:
                yield from close(branch[-1], branch[-1].depth == depth, -1)
                branch.pop()
            for d in range(len(branch), len(key) // _WIDTH + 1):
                turn = key[(d - 1) * _WIDTH:d * _WIDTH] if d else b""
                branch.append(_Node(branch[-1] if d else None, turn, d > before))
            node, last = branch[-1], key
            node.n_convs += 1
            node.conv_id = conv_id if node.conv_id is None else min(node.conv_id, conv_id)
            node.ends.append(conv_id)
            if len(node.ends) >= held:
                node.open = True
                yield part(node, False)
    after = depths.get(min((s for s in depths if s > shard), default=-1), -1)
    while branch:
        yield from close(branch[-1], branch[-1].depth == len(last) // _WIDTH, after)
        branch.pop()


def _batches(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) >= _ROWS:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), _SCHEMA)], schema=_SCHEMA)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), _SCHEMA)], schema=_SCHEMA)


def _reduced(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Whole nodes from their parts, which arrive in order of node, shard and block."""
    total: list | None = None
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if total and total[0] != row[0]:
                yield (*total[:-2], total[-2].hexdigest().encode())
                total = None
            if total is None:
                total = [*row[:-1], hashlib.sha256(), False]
            else:
                total[4] = min(total[4], row[4])
                for k in range(7, 11):
                    total[k] += row[k]
            if row[-1]:
                total[-2].update(b"," * total[-1] + row[-1])
                total[-1] = True
    if total:
        yield (*total[:-2], total[-2].hexdigest().encode())


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None,
                      held: int = 20_000) -> DataFrame:
    """All nodes of the prefix trie of ``turns`` (``conv_id, turn, role, text``).

    ``conversations`` names further conversations (``conv_id``), such as those
    without turns, which end at the root. A task holds up to ``held`` finished
    children or conversation ids of a node and passes on what is above. Turns are in order of ``turn``, null
    first; turns with equal numbers in the order of their digests. Null role
    and text count as empty, turns without ``conv_id`` don't count, repeated
    rows are turns of their own, and no conversation gives no node.

    Columns, one row per node: ``conv_id`` (smallest member), ``depth``,
    ``parent_conv_id`` (the parent's ``conv_id``; null for the root),
    ``n_convs``, ``n_children``, ``n_leaves`` (in the subtree),
    ``saved_tokens`` (words that need not be processed again if each node of
    the subtree is processed once) and ``ends_sha256`` (SHA-256 of the
    ascending ids of the conversations that end here, joined by commas).
    """
    shared_dir(turns.sparkSession)
    keys = conversation_keys(turns, conversations)
    shards = (keys.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")
              .withColumn("shard", F.spark_partition_id()).checkpoint())
    edges = (shards.mapInArrow(_edges, "shard int, first binary, last binary")
             .repartition(1).sortWithinPartitions("shard"))
    depths = {r["shard"]: r["depth"] for r in edges.mapInArrow(_splitter_depths, "shard int, depth int").collect()}

    nodes = shards.mapInArrow(lambda batches: _batches(_shard_nodes(batches, depths, held)), _NODE).checkpoint()
    skeleton = (nodes.where(F.col("node").isNotNull()).repartition("node")
                .sortWithinPartitions("node", "shard", "block")
                .mapInArrow(lambda batches: _batches(_reduced(batches)), _NODE).checkpoint())
    # At most the turns of one conversation per shard, and one branch per ``held`` others.
    parents = F.broadcast(skeleton.select(F.col("node").alias("parent"), F.col("conv_id").alias("above")))
    return (nodes.where(F.col("node").isNull()).unionByName(skeleton).join(parents, "parent", "left")
            .select("conv_id", "depth", F.coalesce("parent_conv_id", "above").alias("parent_conv_id"),
                    "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.col("ends").cast("string").alias("ends_sha256")))
