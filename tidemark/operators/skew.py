"""Equi-joins whose busiest keys are spread over many tasks.

A key with more than ``rows_per_part`` rows on one side is heavy. Its rows on
that side are dealt to fragments of about that size, and the other side's rows
of the key are copied to each of them. With heavy rows on both sides the
fragments form a grid. Every pair of rows still meets exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.prefix import rows_per_chunk_of


def _fragments(df: DataFrame, keys: list[str], limit: int, name: str) -> DataFrame:
    """The heavy keys of ``df`` and their number of fragments; at most ``rows / limit`` rows."""
    counts = df.groupBy(*keys).count().where(F.col("count") > limit)
    return counts.select(*keys, F.ceil(F.col("count") / limit).cast("int").alias(name))


def spread_heavy_keys(left: DataFrame, right: DataFrame, keys: list[str], left_id: str, right_id: str,
                      rows_per_part: int | None = None) -> tuple[DataFrame, DataFrame, list[str]]:
    """Both sides of an inner join on ``keys``, with more columns to join on.

    ``left_id`` and ``right_id`` are columns whose values differ within a key.
    ``rows_per_part`` defaults to the chunk size of the session (see
    :mod:`tidemark.operators.prefix`). Tables with no more rows than that
    can't have a heavy key and come back as they are.
    """
    limit = rows_per_chunk_of(left, rows_per_part)
    if left.count() <= limit and right.count() <= limit:
        return left, right, keys
    heavy = F.broadcast(_fragments(left, keys, limit, "_left_parts")
                        .join(_fragments(right, keys, limit, "_right_parts"), keys, "full"))

    def dealt(df: DataFrame, row_id: str, own: str, other: str) -> DataFrame:
        parts, copies = (F.coalesce(f"{side}_parts", F.lit(1)) for side in (own, other))
        return (df.join(heavy, keys, "left")
                .withColumn(own, F.pmod(F.xxhash64(row_id), parts).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), copies - 1)))
                .drop("_left_parts", "_right_parts"))

    return (dealt(left, left_id, "_left", "_right"), dealt(right, right_id, "_right", "_left"),
            [*keys, "_left", "_right"])
