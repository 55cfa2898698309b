"""The conversation trie against a plain dictionary of prefixes, on chat turns made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from tidemark.llm import trie

SCHEMA = "conv_id long, turn long, role string, text string, shard string, node string"


def _turns() -> list[tuple]:
    rng = random.Random(5)
    rows = []

    def add(conv_id: int, texts: list[str | None]) -> None:
        rows.extend((conv_id, k or None, None if text is None else f"r{k % 2}", text, "x", "y")
                    for k, text in enumerate(texts))

    for c in range(200):
        add(c, ["same system prompt"] * (c % 3 > 0) + [rng.choice("ab") * 3 for _ in range(rng.randint(1, 5))])
    for c in range(200, 400):  # copies
        add(c, ["same system prompt", "hello there", "a b c"])
    for c in range(400, 500):  # many children of one node
        add(c, ["same system prompt", f"question {c}", "answer"])
    add(500, ["long talk"] + ["turn and turn about"] * 300)
    add(501, ["long talk"] + ["turn and turn about"] * 299)
    add(502, [None, "", " \n"])
    add(503, ["word " * 20_000])
    rng.shuffle(rows)
    return rows


def _expected(rows: list[tuple], more: list[int]) -> set[tuple]:
    talks = defaultdict(list)
    for conv_id in more:
        talks[conv_id] = []
    for conv_id, turn, role, text, *_ in rows:
        talks[conv_id].append((turn or 0, role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id in sorted(talks):
        path = tuple((role, text) for _, role, text in sorted(talks[conv_id]))
        ends[path].append(conv_id)
        for d in range(len(path) + 1):
            members[path[:d]].append(conv_id)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    parents = {path[:-1] for path in members if path}
    for path, convs in members.items():
        if path:
            children[path[:-1]] += 1
        words = len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        for d in range(len(path) + 1):
            leaves[path[:d]] += path not in parents
            saved[path[:d]] += (len(convs) - 1) * words
    return {(convs[0], len(path), members[path[:-1]][0] if path else None, len(convs), children[path],
             leaves[path], saved[path], hashlib.sha256(",".join(map(str, ends[path])).encode()).hexdigest())
            for path, convs in members.items()}


@pytest.mark.parametrize("held,parts", [(20_000, 1), (20_000, 8), (7, 8), (7, 1), (1, 5)])
def test_nodes_equal_plain_python(spark, held, parts):
    rows, more = _turns(), [3, 600, 601]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        turns = spark.createDataFrame(rows + [(None, 1, "r", "no conversation", "x", "y")], SCHEMA)
        found = trie.conversation_trie(turns, spark.createDataFrame([(c,) for c in more], "conv_id long"), held)
        got = [tuple(r) for r in found.collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(got) == len(set(got))
    assert set(got) == _expected(rows, more)


def test_conversations_without_turns_and_no_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert trie.conversation_trie(none).count() == 0
    only = trie.conversation_trie(none, spark.createDataFrame([(5,), (4,), (4,)], "conv_id long"))
    assert [tuple(r) for r in only.collect()] == [
        (4, 0, None, 2, 0, 1, 0, hashlib.sha256(b"4,5").hexdigest())]


def test_repeated_rows_are_turns_of_their_own(spark):
    rows = [(1, 0, "r", "a b"), (1, 0, "r", "a b"), (2, 0, "r", "a b")]
    found = trie.conversation_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert sorted((r.depth, r.n_convs, r.saved_tokens) for r in found.collect()) == [(0, 2, 2), (1, 2, 2), (2, 1, 0)]
