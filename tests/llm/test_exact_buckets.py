"""Buckets of exact deduplication are split where they are too large, and only there."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidemark.llm import exact
from tidemark.session import shared_dir


def _buckets(spark, sizes: list[int], limit: int) -> dict[str, int]:
    shared_dir(spark)
    digests = spark.createDataFrame(list(enumerate(sizes)), "id long, n_bytes long").select(
        F.unhex(F.sha2(F.col("id").cast("string"), 256)).alias("digest"), "n_bytes")
    first, splits = exact.plan_buckets(digests, limit)
    dealt = exact._with_bucket(digests, first, splits, limit).groupBy("bucket").agg(F.sum("n_bytes").alias("held"))
    return {r.bucket: r.held for r in dealt.collect()}


def test_one_large_text_adds_a_bucket_not_thousands(spark):
    small = _buckets(spark, [100] * 32_000, 100_000)
    large = _buckets(spark, [100] * 32_000 + [150_000], 100_000)
    assert len(small) <= len(large) <= len(small) + 8 < 90
    assert sum(held > 100_000 for held in large.values()) == 1


def test_uneven_buckets_are_split_until_they_fit(spark):
    found = _buckets(spark, [4_000] * 60 + [10] * 3_000, 9_000)
    assert max(found.values()) <= 9_000 and sum(found.values()) == 270_000
    assert any("." in bucket for bucket in found)


def test_groups_do_not_depend_on_bucket_size(spark):
    texts = [f"text {k % 70} " * (k % 70) for k in range(300)] + [None, "", "LONG " * 9_000, "long " * 9_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    want = {tuple(r) for r in exact.exact_groups(docs).collect()}
    assert len(want) == len(texts)
    assert {tuple(r) for r in exact.exact_groups(docs, bucket_bytes=2_000).collect()} == want
