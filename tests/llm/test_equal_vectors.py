"""Large groups of equal vectors are linked without comparing their members pair by pair."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from tidemark.llm.embeddings import near_vectors


def test_many_equal_vectors(spark):
    n = 100_000
    angle = F.when(F.col("id") < n, 0.0).when(F.col("id") < n + 5, 0.2).otherwise(1.5)
    vectors = spark.range(n + 8).select(F.col("id").alias("vec_id"), F.array(
        F.cos(angle), F.sin(angle), F.lit(0.0)).alias("embedding"))
    start = time.monotonic()
    got = near_vectors(vectors).groupBy("n_links", "component_id").agg(F.count("*"), F.sum(F.col("kept").cast("int")))
    assert {tuple(r) for r in got.collect()} == {(n + 4, 0, n + 5, 1), (2, n + 5, 3, 1)}
    assert time.monotonic() - start < 60
