"""Every stage of the corpus pipeline against results worked out here, on made-up documents."""

from __future__ import annotations

import os
import random
import re

import pytest
import xxhash

import corpus_pipeline
from tidemark.llm import pieces, simhash

WORD = rb"[^\x20\x09-\x0D]+"
INSULTS = ["grubblefink", "zwockelhorn", "blixtrumpy"]  # made-up words
COLUMNS = ["doc_id", "text", "source", "_id", "bucket", "toxicity"]


def fingerprint(text: str | None) -> int:
    words = re.findall(WORD, (text or "").encode().lower())
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), seed=42)
              for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _rows() -> list[tuple]:
    rng = random.Random(11)
    plain = lambda n: [f"w{rng.randrange(400)}" for _ in range(n)]
    texts: list[str | None] = []
    for i in range(900):
        words = plain(rng.randint(40, 90))
        for _ in range(4 if i % 5 == 0 else 0):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        texts.append(" ".join(words))
    long = plain(3000)
    texts += [texts[1].upper(), texts[2], texts[2]]
    texts += [" ".join(long), " ".join([*long[:-1], "changed"]), " ".join(["other", *long[1:]])]
    texts += [None, "", " \n ", "short"]
    return [(i, t, ["a", "b", None][i % 3], -i, "x", 2.0) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """The input and what each stage returns for the stage before it."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = _rows()
    spark.createDataFrame(rows, "doc_id long, text string, source string, _id long, bucket string, toxicity double"
                          ).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(r[0], int(r[0] < 900 and r[0] % 5 == 0)) for r in rows], "doc_id long, toxic int"
                          ).write.parquet(f"{folder}/labels.parquet")
    docs, found = spark.read.parquet(f"{folder}/documents.parquet"), {"input": [tuple(r) for r in rows]}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        assert docs.columns[:len(COLUMNS)] == COLUMNS
        found[name] = [tuple(r) for r in docs.collect()]
    found["run"] = [tuple(r) for r in corpus_pipeline.run(spark, folder).collect()]
    return found


def test_toxic_documents_go_and_others_stay(stages):
    kept = {r[0] for r in stages["toxicity"]}
    toxic = {r[0] for r in stages["input"] if r[0] < 900 and r[0] % 5 == 0}
    clean = {r[0] for r in stages["input"]} - toxic
    assert len(kept & toxic) <= 0.03 * len(toxic) and len(clean - kept) <= 0.01 * len(clean)
    assert set(range(906, 910)) <= kept
    assert set(stages["toxicity"]) <= set(stages["input"])


def test_the_last_of_equal_texts_stays(stages):
    last = {(r[1] or "").encode().lower(): r for r in sorted(stages["toxicity"], key=lambda r: r[0])}
    assert sorted(stages["exact_copies"], key=lambda r: r[0]) == sorted(last.values(), key=lambda r: r[0])


def test_the_first_of_near_copies_stays(stages):
    bits = {r[0]: fingerprint(r[1]) for r in stages["exact_copies"]}
    group = {i: i for i in bits}
    changed = True
    while changed:
        best = {i: min(group[j] for j in bits if (bits[i] ^ bits[j]).bit_count() <= 3) for i in bits}
        changed, group = best != group, best
    kept = {r[0] for r in stages["near_copies"]}
    assert kept == {i for i in group if group[i] == i}
    assert len(kept & {903, 904, 905}) == 1


def test_sources_are_mixed_to_their_targets(stages):
    size = lambda r: len(re.findall(WORD, (r[1] or "").encode()))
    before, after = stages["near_copies"], stages["source_mix"]
    total = {s: sum(size(r) for r in before if r[2] == s) for s in ("a", "b", None)}
    # Weights 3, 1 and 2 share one and a half times all words; the first source may be read only twice.
    budget, first = 1.5 * sum(total.values()), 2 * total["a"]
    want = {"a": min(first, budget / 2)}
    rest = budget - want["a"]
    want |= {"b": rest / 3, None: 2 * rest / 3}
    for source, words in want.items():
        assert words <= 2 * total[source]
        longest = max(size(r) for r in before if r[2] == source)
        assert abs(sum(size(r) for r in after if r[2] == source) - words) <= longest
    assert set(after) <= set(before)


def test_texts_are_encoded_as_the_model_does(stages):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))
    assert len(stages["pieces"]) == len(stages["source_mix"])
    for row in stages["pieces"]:
        assert list(row[-1]) == model.encode(row[1] or "")


def test_a_run_applies_all_stages(stages):
    assert sorted(map(repr, stages["run"])) == sorted(map(repr, stages["pieces"]))


def test_fingerprints(spark):
    texts = [r[1] for r in _rows()[::40]] + [None, "", "\n", "one", "One TWO", "É a É a É a", "x" * 50_000]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in simhash.simhash_groups(frame).collect():
        assert row.fingerprint == f"{fingerprint(texts[row.doc_id]):016x}"
