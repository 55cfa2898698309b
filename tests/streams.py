"""Replay a table as a stream: write it as consecutive files, read one per batch."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def scratch() -> str:
    return tempfile.mkdtemp(prefix="tidemark-test-")


def write_slices(df: DataFrame, path: str, order_col: str, slices: int, start: int = 0) -> None:
    """Write rows as ``slices`` single files of consecutive ``order_col`` ranges, in order."""
    lo, hi = df.agg(F.min(order_col), F.max(order_col)).first()
    width = (hi - lo) // slices + 1
    for i in range(slices):
        part = df.where((F.col(order_col) >= lo + i * width) & (F.col(order_col) < lo + (i + 1) * width))
        part.coalesce(1).write.parquet(f"{path}/slice-{start + i:05d}")


def read_slices(spark, path: str, schema) -> DataFrame:
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(path))


def run_to_end(writer_query) -> None:
    writer_query.awaitTermination(300)
    writer_query.stop()
