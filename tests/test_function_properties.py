"""Column functions against plain-Python versions of the same rules.

The strings are generated for the tests from an alphabet with separators,
white space, control characters, accents and a character outside the Basic
Multilingual Plane.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tidemark.functions import java_split, jvm_string_hash, render_millis, trim_control, utf16_length
from tidemark.sources.click_log import click_csv_table, parse_click_lines

ALPHABET = ["a", "B", " ", " ", "?", ",", "\t", "\r", "é", "😀", "1", "-", "+", "x"]


def _strings(n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    out = ["", " ", "?", "??", "a?", "?a", " a", "a ", "😀", "\t1\t"]
    while len(out) < n:
        out.append("".join(rng.choice(ALPHABET) for _ in range(rng.randrange(0, 12))))
    return out


def java_split_ref(s: str, sep: str) -> list[str]:
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def jvm_hash_ref(s: str) -> int:
    data = s.encode("utf-16-be")
    h = 0
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i:i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= 1 << 31 else h


def java_trim_ref(s: str) -> str:
    start, end = 0, len(s)
    while start < end and ord(s[start]) <= 32:
        start += 1
    while end > start and ord(s[end - 1]) <= 32:
        end -= 1
    return s[start:end]


@pytest.fixture(scope="module")
def strings(spark):
    values = _strings(400, 11)
    return values, spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")


def test_split_length_hash_trim(strings):
    values, df = strings
    rows = df.select("i", java_split("s", " ").alias("sp"), java_split("s", "?").alias("sq"),
                     utf16_length("s").alias("n"), jvm_string_hash("s").alias("h"),
                     trim_control("s").alias("t")).collect()
    for r in rows:
        s = values[r["i"]]
        assert r["sp"] == java_split_ref(s, " "), s
        assert r["sq"] == java_split_ref(s, "?"), s
        assert r["n"] == len(s.encode("utf-16-le")) // 2, s
        assert r["h"] == jvm_hash_ref(s), s
        assert r["t"] == java_trim_ref(s), s


def test_render_millis_matches_python(spark):
    rng = random.Random(5)
    values = [0, 1, 10, 100, 999, 1000, -1, -1001, 1714975201535] + [
        rng.randrange(-10**12, 4 * 10**12) for _ in range(300)]
    df = spark.createDataFrame([(v,) for v in values], "t long")
    got = [r[0] for r in df.select(render_millis("t")).collect()]
    epoch = dt.datetime(1970, 1, 1)
    for v, text in zip(values, got):
        stamp = epoch + dt.timedelta(milliseconds=v)
        frac = f"{stamp.microsecond // 1000:03d}".rstrip("0") or "0"
        assert text == stamp.strftime("%Y-%m-%d %H:%M:%S") + "." + frac, v


def parse_ref(line: str):
    fields = java_split_ref(line, ",") if line else [""]
    if len(fields) < 3:
        return None
    t = java_trim_ref(fields[2])
    body = t[1:] if t[:1] in ("+", "-") else t
    if not body or not all("0" <= c <= "9" for c in body):
        return None
    v = int(t)
    if not -(1 << 63) <= v < (1 << 63):
        return None
    return java_trim_ref(fields[0]), java_trim_ref(fields[1]), v


def test_click_line_parsing_matches_python(spark):
    rng = random.Random(3)
    pieces = ["ann", " bob ", "", "./x", "./q?a", " 12", "+7", "-3", "1a", "\t9\r", "99999999999999999999",
              "9223372036854775807", "-9223372036854775808", "9223372036854775808", "😀", ","]
    lines = ["", " ", "a,b", "a,b,", "a,b,1,", ",,1"]
    while len(lines) < 400:
        lines.append(",".join(rng.choice(pieces) for _ in range(rng.randrange(1, 6))))
    df = spark.createDataFrame([(i, v, "f") for i, v in enumerate(lines)], "i int, line string, file_name string")
    parsed = {r["i"]: r for r in parse_click_lines(df).collect()}
    for i, line in enumerate(lines):
        want = parse_ref(line)
        r = parsed[i]
        if want is None:
            assert not r["parsed"], line
        else:
            assert r["parsed"] and (r["user_name"], r["url"], r["ts_ms"]) == want, line
    table = click_csv_table(df).count()
    assert table == sum(1 for v in lines if java_trim_ref(v) != "")


def test_sql_functions_match_python(spark, strings):
    from tidemark.functions.strings import register_jvm_string_hash
    from tidemark.operators.udfs import register_split_url
    values, df = strings
    register_jvm_string_hash(spark, "jvm_string_hash")
    register_split_url(spark, "split_url")
    df.createOrReplaceTempView("generated_strings")
    hashes = {r["i"]: r["h"] for r in spark.sql(
        "SELECT i, jvm_string_hash(s) AS h FROM generated_strings").collect()}
    assert all(hashes[i] == jvm_hash_ref(s) for i, s in enumerate(values))
    pieces = {}
    for r in spark.sql("SELECT g.i, p.pos, p.word, p.length FROM generated_strings g, "
                       "LATERAL split_url(g.s) p").collect():
        pieces.setdefault(r["i"], []).append((r["pos"], r["word"], r["length"]))
    for i, s in enumerate(values):
        want = [(k, w, len(w.encode("utf-16-le")) // 2) for k, w in enumerate(java_split_ref(s, "?"))]
        assert sorted(pieces.get(i, [])) == want, s


def test_render_is_utc_in_any_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(1714975201535,), (0,), (-1,)], "t long")
        got = [r[0] for r in df.select(render_millis("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == ["2024-05-06 06:00:01.535", "1970-01-01 00:00:00.0", "1969-12-31 23:59:59.999"]
