"""Quality rules against plain Python, on texts made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from tidemark.llm import quality

SCHEMA = "doc_id long, text string, lang string, classes string, chars string"
COMMON = "the of and to in"


def _texts() -> list[tuple[str | None, str | None]]:
    rng = random.Random(3)
    other = [f"{a}{b}" for a in ("sun", "moon", "tide", "stone", "harbour") for b in "abcdefghij"]

    def prose(n: int) -> str:
        return " ".join(rng.choice(COMMON.split()) if rng.random() < 0.4 else rng.choice(other)
                        for _ in range(n))

    texts = [(prose(rng.randint(60, 400)), "en") for _ in range(120)]
    first = texts[0][0]
    return texts + [
        (first, "en"), (first, "en"), (first, None), (first, "xx"), (f"{first}\n{first}\n\n \n{first}", "en"),
        (" ".join(f"{w}$$$" for w in prose(200).split()), "en"),
        (prose(200).upper(), "en"), (" | ".join(rng.choice(other) for _ in range(100)), "en"),
        ("Of " * 300, "en"), (None, "en"), (None, None), ("", "en"), (" \n\t\r\n ", None), ("one", "en"),
        ("a b c", "en"), ("a b c d", "en"), ("a a a a", "en"), ("ä ß 𝒳𝒴 é x\x0bq", "en"),
        ("x" * 50_000, "en"), (prose(30_000), "en")]


def _expected(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    phrases = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(phrases)
    repeated = {i + k for i, p in enumerate(phrases) if often[p] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated), failed)


@pytest.fixture(scope="module")
def judged(spark):
    rows = [(i, text, lang, "x", "y") for i, (text, lang) in enumerate(_texts())]
    found = quality.judge_quality(spark.createDataFrame(rows, SCHEMA).repartition(3), {"en": COMMON})
    return {r.doc_id: r for r in found.collect()}


def test_counts_equal_plain_python(judged):
    texts = _texts()
    assert len(judged) == len(texts)
    for doc_id, row in judged.items():
        got = (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed)
        assert got == _expected(texts[doc_id][0]), texts[doc_id][0]


def test_divergence_separates_junk_from_prose(judged):
    assert all(judged[i].kept for i in range(120))
    symbols, capitals, menu, filler = (judged[i] for i in range(125, 129))
    assert not any(r.kept for r in (symbols, capitals, menu, filler))
    assert symbols.char_distance > quality.MOST_CHAR_DISTANCE
    assert menu.word_distance > quality.MOST_WORD_DISTANCE


def test_unknown_languages_are_compared_by_characters(judged):
    own, none, other = judged[0], judged[122], judged[123]
    assert none.word_distance is None and other.word_distance is None
    assert none.char_distance == other.char_distance == pytest.approx(own.char_distance)
    assert none.kept and other.kept


def test_word_distance_equals_plain_python(judged):
    texts, common = _texts(), COMMON.split()

    def counts(text: str) -> list[int]:
        often = Counter(re.findall(r"[^\x20\x09-\x0D]+", text))
        return [often[w] for w in common] + [sum(often.values()) - sum(often[w] for w in common)]

    total = [sum(c) for c in zip(*[counts(t or "") for t, lang in texts if lang == "en"])]
    p, q = ([c / sum(x) for c in x] for x in (counts(texts[5][0]), total))
    gain = lambda a, b: a * math.log2(2 * a / (a + b)) if a else 0.0
    want = math.sqrt(sum(gain(a, b) + gain(b, a) for a, b in zip(p, q)) / 2)
    assert judged[5].word_distance == pytest.approx(want)


def test_empty_table(spark):
    assert quality.judge_quality(spark.createDataFrame([], SCHEMA)).count() == 0
