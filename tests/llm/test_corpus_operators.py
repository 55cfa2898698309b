"""Corpus operators against brute force, on small rows made up for the tests.

Every table has null, empty and very long texts, repeated rows, ties and an
extra column whose name clashes with one that the operators use inside.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import random
import re

import numpy as np
import pytest

from tidemark.llm import embeddings, exact, html, mixing, pieces, pii, simhash, substrings, toxicity, warc

SCHEMA = "doc_id long, text string, source string, cell string"


def _texts() -> list[str | None]:
    rng = random.Random(7)
    words = ["sun", "moon", "Star", "sea", "tree", "wind", "ä", "night"] + [f"w{i}" for i in range(60)]
    make = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared = make(30)
    texts = [make(rng.randint(1, 60)) for _ in range(60)]
    texts += [f"{make(5)} {shared}\n{make(5)}" for _ in range(6)] + [texts[0].upper(), texts[0], texts[1]]
    return texts + [None, "", " \n\t ", "one", "x" * 50_000, make(5000), texts[5] + " extra"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", "x") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _lower(text: str | None) -> bytes:
    return (text or "").encode().lower()


def test_exact_groups(docs, empty):
    texts = _texts()
    for row in exact.exact_groups(docs, bucket_bytes=20_000).collect():
        same = [i for i, t in enumerate(texts) if _lower(t) == _lower(texts[row.doc_id])]
        assert (row.keep_id, row.group_size, row.kept) == (same[-1], len(same), same[-1] == row.doc_id)
        assert row.text_sha256 == hashlib.sha256(_lower(texts[row.doc_id])).hexdigest()
    assert exact.exact_groups(empty).count() == 0
    assert exact.drop_exact_copies(docs).count() == len({_lower(t) for t in texts})


def _components(ids, linked):
    label = {i: i for i in ids}
    for _ in ids:
        label = {i: min(label[j] for j in ids if linked(i, j)) for i in ids}
    return label


def test_simhash_groups(docs, empty):
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id)
           for r in simhash.simhash_groups(docs, block_rows=8).collect()}
    assert {i: f for i, (f, _) in got.items()} == {i: simhash.fingerprint(t) for i, t in enumerate(_texts())}
    want = _components(list(got), lambda i, j: (got[i][0] ^ got[j][0]).bit_count() <= 3)
    assert {i: c for i, (_, c) in got.items()} == want
    assert simhash.simhash_groups(empty).count() == 0


def _without_repeats() -> dict[int, tuple[str, int, int]]:
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in _texts()]
    first: dict[tuple, int] = {}
    want = {}
    for i, own in enumerate(words):
        gone = set()
        for k in range(len(own) - 12):
            if first.setdefault(tuple(own[k:k + 13]), i) < i:
                gone.update(range(k, k + 13))
        want[i] = (" ".join(w for k, w in enumerate(own) if k not in gone), len(own), len(gone))
    return want


def _left(docs) -> dict[int, tuple[str, int, int]]:
    return {r.doc_id: (r.text, r.n_words, r.n_removed) for r in substrings.remove_repeated_passages(docs).collect()}


def test_repeated_passages(docs, empty):
    assert _left(docs) == _without_repeats()
    assert substrings.remove_repeated_passages(empty).count() == 0


def test_repeated_passages_despite_equal_hashes(spark, docs, monkeypatch):
    # With a base of 0, a window's hash is that of its last word.
    monkeypatch.setattr(substrings, "_FULL_BASE", 0)
    assert _left(docs) == _without_repeats()
    monkeypatch.setattr(substrings, "_SECOND_BASE", 0)
    assert _left(docs) != _without_repeats()


def test_passage_in_very_many_documents(spark):
    # Small batches, so that the rows of the common windows come in many.
    shared = " ".join(f"s{k}" for k in range(20))
    rows = [(i, f"a{i} {shared} b{i}") for i in range(3000)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "16")
    try:
        left = _left(spark.createDataFrame(rows, "doc_id long, text string").repartition(64))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert left == {i: (t if i == 0 else f"a{i} b{i}", 22, 20 * (i > 0)) for i, t in rows}


def test_whole_copies_ask_no_questions(spark, monkeypatch):
    def none_asked(length):
        def run(batches):
            for batch in batches:
                assert batch["shared"].null_count == len(batch)
                yield from ()
        return run

    monkeypatch.setattr(substrings, "_ask_full", none_asked)
    long, short = " ".join(f"w{k}" for k in range(40)), "too short for a run"
    rows = [(i, long if i % 2 else short) for i in range(60)]
    left = _left(spark.createDataFrame(rows, "doc_id long, text string").repartition(5))
    assert left == {i: ("", 40, 40) if i % 2 and i > 1 else (t, len(t.split()), 0) for i, t in rows}


def test_rows_of_one_document_lose_the_words_found_in_either(spark):
    words = [f"w{k}" for k in range(40)]
    rows = [(1, " ".join(words)), (2, "new " + " ".join(words)), (2, "another short text")]
    got = substrings.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text, r.n_removed) for r in got) == [
        (1, " ".join(words), 0), (2, "another", 2), (2, "new", 40)]


def test_source_mix(docs, empty):
    rows = mixing.mix_sources(docs, rows_per_chunk=5).collect()
    assert len(rows) == len(_texts()) and all(0 <= r.taken <= 2 * r.size for r in rows)
    source = {i: None if i % 7 == 0 else f"s{i % 3}" for i in range(len(rows))}
    total = sum(r.size for r in rows)
    targets = {source[r.doc_id]: r.target for r in rows}
    assert abs(sum(targets.values()) - 1.5 * total) < 1e-6 * total
    for name, target in targets.items():
        assert abs(sum(r.taken for r in rows if source[r.doc_id] == name) - target) <= 1
    assert sorted(rows) == sorted(mixing.mix_sources(docs.repartition(7), rows_per_chunk=5).collect())
    assert mixing.mix_sources(empty).count() == 0 and mixing.mixed_documents(empty).count() == 0
    assert mixing.mixed_documents(docs).columns == docs.columns


def test_near_vectors(spark):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((40, 16))
    near = [base[0] + 0.02 * rng.standard_normal(16) for _ in range(30)]
    vectors = [v.tolist() for v in [*base, *near]]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [float("inf")] + [1.0] * 15, [1.0]]
    frame = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<double>")
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    close = unit @ unit.T >= 0.95
    got = {r.vec_id: r for r in embeddings.near_vectors(frame, block_rows=8).collect()}
    assert len(got) == len(vectors) + len(odd)
    want = _components(range(len(vectors)), lambda i, j: close[i, j])
    for i in range(len(vectors)):
        assert (got[i].n_links, got[i].component_id) == (close[i].sum() - 1, want[i])
    assert all(got[i].n_links == 0 and got[i].kept for i in range(len(vectors), len(got)))
    assert embeddings.near_vectors(frame.limit(0)).count() == 0


def test_personal_data(spark):
    # Addresses, numbers and accounts are made up for this test.
    text = ("é mail a.b@c.example.org, a@b; host 10.0.0.255 or 10.0.0.256; card 4111 1111 1111 1111, "
            "not 4111111111111112; call +1 (555) 010-9999 4111111111111111; iban GB82 WEST 1234 5698 7654 32.")
    rows = [(1, text), (2, None), (3, ""), (4, "7" * 30_000), (5, "a" * 30_000)]
    got = {r.doc_id: r for r in pii.span_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    one = got[1]
    assert (one.n_email, one.n_ip, one.n_card, one.n_phone) == (1, 1, 1, 0)
    found = [(k, text[int(a):int(b)]) for k, a, b in (s.split(":") for s in one.spans.split(","))]
    assert found == [("email", "a.b@c.example.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"),
                     ("card", "4111111111111111"), ("phone", "+1 (555) 010-9999"),
                     ("iban", "GB82 WEST 1234 5698 7654 32")]
    assert all(got[i].spans == "" and got[i].base_sha256 == hashlib.sha256(b"").hexdigest() for i in (2, 3, 4, 5))


def test_personal_data_before_capitals_and_digits(spark):
    # Numbers and accounts are made up for this test or taken from public examples.
    card = "4111 1111 1111 1111"
    cases = [("iban", "GB82WEST12345698765432", "The bank"), ("iban", "DE89 3704 0044 0532 0130 00", "BIC COBADEFFXXX"),
             ("iban", "NO93 8601 1117 947", "2024 A"), ("iban", "FR14 2004 1010 0505 0001 3M02 606", "7 X")]
    cases += [("phone", number, card) for number in (
        "+44 20 7946 0958", "+44 (0)20 7946 0958", "+1 555-010-9999", "+15550109999", "+33 1 23 45 67 89",
        "+49 30 123456", "+354 555 1234", "+1 (555) 010-9999")]
    rows = [(i, f"é {span} {after}") for i, (_, span, after) in enumerate(cases)]
    for row in pii.span_report(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        kind, span, after = cases[row.doc_id]
        text = rows[row.doc_id][1]
        found = [(k, text[int(a):int(b)]) for k, a, b in (s.split(":") for s in row.spans.split(","))]
        assert (kind, span) in found
        assert after != card or found == [("card", card), (kind, span)]


@pytest.mark.parametrize("number", ["020 7946 0958", "(555) 010-9999", "555-010-9999", "030/1234567", "01 23 45 67 89"])
def test_context_decides_on_national_phone_numbers(spark, number):
    # The numbers are made up for this test.
    texts = [f"é Tel: {number}.", f"é order {number}.", f"the hotel has {number} rows", f"call 12{number}",
             f"phone {'x' * 60} {number}", f"fax +44 20 7946 0958, {number}"]
    rows = pii.span_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    found = {r.doc_id: [texts[r.doc_id][int(s.split(":")[1]):int(s.split(":")[2])] for s in r.spans.split(",") if s]
             for r in rows}
    assert found == {0: [number], 1: [], 2: [], 3: [], 4: [], 5: ["+44 20 7946 0958", number]}
    assert all(r.n_phone == (r.doc_id == 5) for r in rows)


def test_base_spans_equal_plain_matching(spark):
    # Texts are put together from made-up pieces of addresses and numbers.
    def luhn(digits: str) -> bool:
        return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0
    digits = lambda m: re.sub("[^0-9]", "", m)
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15)]
    rng = random.Random(2)
    parts = ["a.b", "@", "@c-d.org", ".", "..", "10.0.0.1", "256", "007", "4111 1111 1111 1111", "4111111111111111", "-", " ",
             "+", "+1 (555) 010-9999", "(", ")", "é😀", "\n", "5", "0", "tel ", "%", "+44", "1234-5678"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 14))) for _ in range(3000)]
    for row in pii.span_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect():
        want = [(k, m.start(), m.end()) for k, pattern, valid in kinds
                for m in re.finditer(pattern, texts[row.doc_id]) if valid(m[0])]
        spans = [f"{k}:{a}:{b}" for k, a, b in want]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest(), texts[row.doc_id]
        assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == tuple(sum(w[0] == k[0] for w in want) for k in kinds)
        assert set(spans) <= set(row.spans.split(",")) | {""}


def test_main_text():
    page = ("<html><head><title>t</title></head><body><nav>menu</nav><div class='side-bar ad'>buy<div>now</div></div>"
            "<header>site</header><article><header><h1>A &amp; B</h1><p>by</p></header><p>one<br>two\n three<p>"
            "<b>four</b><script>x</script><section class=comments>me</section></article><footer>f</footer>")
    assert html.main_text(page) == "A & B\n\none two three\n\nfour"
    assert html.main_text("<p>plain <p class=has-sidebar>text") == "plain\n\ntext"
    assert html.main_text(None) == html.main_text("") == html.main_text("<nav>x") == ""


@pytest.mark.parametrize("page, text", [
    ("<p class='ad'>Buy<p>One</p><p>Two</p>", "One\n\nTwo"),
    ("<div><p class=ad>Buy</div>One", "One"),
    ("<ul><li class=ad>Buy<ul><li>now</ul><li>One<li>Two</ul>Three", "One\n\nTwo\n\nThree"),
    ("<ul><li class=ad>Buy</ul><p>One", "One"),
    ("<table><tr><td class=ad>Buy<td>One<tr class=ad><td>Buy<tr><td>Two</table>", "One\n\nTwo"),
    ("<dl><dt class=ad>Buy<dd>One</dl>", "One"),
    ("<p>One <svg/>two <math />three</p><svg><path/><title/></svg><p>Four", "One two three\n\nFour"),
    ("<p>One <a class=ad>Buy <div>now</div></a>two", "One two"),
    ('<div class="ad"/>Buy</div>One', "One"),
    ("<head><title>t</title><p>One", "One"),
])
def test_main_text_after_elements_without_end_tag(page, text):
    assert html.main_text(page) == text


def test_archive_round_trip(spark, tmp_path):
    long = "ä<p>\r\n\r\nWARC/1.1\r\n\nWARC/1.1\r\n" * 3000
    rows = [(1, "http://a\r\nX: y", "same"), (2, None, "same"), (3, "u", None), (4, "u", ""), (5, "u", long), (6, "u", "\r\n\r\n")]
    warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{tmp_path}/w",
                       segment_chars=10_000)
    got = {r.record_id: r for r in warc.read_archive(spark, f"{tmp_path}/w").collect()}
    assert len(got) == len(rows)
    for page_id, _, text in rows:
        raw, row = (text or "").encode(), got[f"<urn:page:{page_id}>"]
        assert row.digest == "sha1:" + base64.b32encode(hashlib.sha1(raw).digest()).decode()
        assert row.payload_bytes == len(raw)
        assert bytes(row.payload) == (b"" if row.type == "revisit" else raw)
    assert {k: r.refers_to for k, r in got.items() if r.type == "revisit"} == {
        "<urn:page:1>": "<urn:page:2>", "<urn:page:3>": "<urn:page:4>"}


def test_archive_with_repeated_pages(spark, tmp_path):
    rows = [(1, "u", "same"), (1, "u", "same"), (1, "u", "other"), (2, "u", "same"), (2, "u", "same")]
    warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{tmp_path}/w")
    got = [(r.record_id, r.type, r.refers_to) for r in warc.read_archive(spark, f"{tmp_path}/w").collect()]
    one, two = "<urn:page:1>", "<urn:page:2>"
    assert sorted(got, key=str) == sorted([(one, "revisit", two)] * 2 + [(one, "response", None)]
                                          + [(two, "response", None)] * 2, key=str)


def test_archive_of_an_older_version(spark, tmp_path):
    # A small archive made up for this test, with a plain HTTP message and a description of the crawl.
    def record(kind: str, name: str, block: bytes) -> bytes:
        head = f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:{name}>\r\nContent-Length: {len(block)}\r\n\r\n"
        return head.encode() + block + b"\r\n\r\n"
    page = b"HTTP/1.1 200 OK\r\nContent-Length: 3\r\n\r\n\xff\x00a"
    whole = record("warcinfo", "info", b"software: x\r\n") + record("response", "a", page) + record("response", "b", page)
    (tmp_path / "old.warc").write_bytes(whole)
    (tmp_path / "old.warc.gz").write_bytes(gzip.compress(whole))
    got = warc.read_archive(spark, f"{tmp_path}/old.warc*", version="1.0").collect()
    assert sorted((r.record_id, bytes(r.payload)) for r in got) == [
        (f"<urn:{name}>", b"\xff\x00a") for name in ("a", "a", "b", "b")]


def test_pieces_match_the_model(docs, empty):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)
    model, table = sentencepiece.SentencePieceProcessor(model_file=path), pieces.PieceTable.load(path)
    both = pieces.decode_pieces(pieces.encode_texts(docs, table), table)
    for row in both.collect():
        assert row.piece_ids == model.encode(row.text or "")
        assert row.decoded == (row.text or "")
    assert pieces.encode_texts(empty, table).count() == 0


def test_toxicity_on_unseen_texts(spark):
    # The insults are made-up words.
    rng = random.Random(3)
    syllables = ["an", "re", "to", "li", "ma", "so", "ke", "ni", "fu", "da"]
    word = lambda: "".join(rng.choice(syllables) for _ in range(rng.randint(1, 4)))

    def text(toxic: bool) -> str:
        words = [word() for _ in range(rng.randint(40, 200))]
        for _ in range(4 if toxic else 0):
            words.insert(rng.randrange(len(words)), rng.choice(["grubblefink", "zwockelhorn", "blixtrumpy"]))
        return " ".join(words)
    rows = [(i, text(i % 5 == 0), int(i % 5 == 0)) for i in range(1500)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(frame.drop("toxic"), frame.select("doc_id", "toxic"))
    kept = toxicity.score_toxicity(frame.where(toxicity.held_out(frame.doc_id)), model).collect()
    right = [(r.toxicity >= toxicity.LEAST_TOXIC) == bool(r.toxic) for r in kept]
    assert sum(right) > 0.95 * len(right)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "x" * 100_000)], "doc_id long, text string")
    assert all(0 <= r.toxicity <= 1 for r in toxicity.score_toxicity(odd, model).collect())
    unlabelled = toxicity.fit_toxicity(odd, frame.select("doc_id", "toxic").limit(0))
    assert toxicity.score_toxicity(odd, unlabelled).where("toxicity < 0.01").count() == 3


def test_toxicity_of_abuse_in_common_words(spark):
    # The abuse is made up for this test; each of its words is as frequent in the other texts.
    rng = random.Random(5)
    abuse = ["go away no one here wants you", "you are not worth the air you take",
             "people like you should not be here", "no one would miss you at all"]
    common = [f"w{i}" for i in range(200)] + sorted({w for a in abuse for w in a.split()}) * 3

    def text(toxic: bool) -> str:
        words = [rng.choice(common) for _ in range(rng.randint(40, 200))]
        for _ in range(3 if toxic else 0):
            words.insert(rng.randrange(len(words)), rng.choice(abuse))
        return " ".join(words)
    rows = [(i, text(i % 5 == 0), int(i % 5 == 0)) for i in range(2000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(frame.drop("toxic"), frame.select("doc_id", "toxic"))
    kept = toxicity.score_toxicity(frame.where(toxicity.held_out(frame.doc_id)), model).collect()
    right = [(r.toxicity >= toxicity.LEAST_TOXIC) == bool(r.toxic) for r in kept]
    assert sum(right) > 0.9 * len(right)


def test_toxicity_is_calibrated_on_whole_texts(spark, monkeypatch):
    # The insults are made-up words; in texts for calibration they stand behind the characters that are sampled.
    rng = random.Random(9)
    monkeypatch.setattr(toxicity, "SAMPLE_CHARS", 400)
    insults = ["grubblefink", "zwockelhorn", "blixtrumpy"]
    plain = lambda n: [f"w{rng.randrange(300)}" for _ in range(n)]
    chosen = spark.range(1500).selectExpr("id", "pmod(xxhash64(id), 3) = 0 AS late").collect()
    rows = [(r.id, " ".join(plain(150) + insults * (r.id % 5 == 0) + plain(20)) if r.late
             else " ".join(insults * (r.id % 5 == 0) + plain(170)), int(r.id % 5 == 0)) for r in chosen]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(frame.drop("toxic"), frame.select("doc_id", "toxic"))
    kept = toxicity.score_toxicity(frame.where(toxicity.held_out(frame.doc_id)), model).collect()
    assert all((r.toxicity >= toxicity.LEAST_TOXIC) == bool(r.toxic) for r in kept)
