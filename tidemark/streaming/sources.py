"""Streaming readers for the click tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` of ``data_dir`` as a stream of its Parquet files.

    The path is given as a one-alternative glob, which the file stream
    source accepts whether the table is a folder of files or a single file.
    """
    path = f"{data_dir.rstrip('/')}/{{{name}.parquet}}"
    schema = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet").schema
    return stream_parquet(spark, path, max_files_per_trigger, schema)


def stream_parquet(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                   schema=None) -> DataFrame:
    """New Parquet files under ``path`` as a stream (schema taken from the files if not given)."""
    if schema is None:
        schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def with_event_time(clicks: DataFrame, delay: str) -> DataFrame:
    """Add ``et`` (the timestamp of ``ts_ms``) as event time behind a ``delay`` watermark."""
    return clicks.withColumn("et", F.timestamp_millis(F.col("ts_ms"))).withWatermark("et", delay)


def run_until_done(query) -> None:
    """Wait for a bounded (``availableNow``) stream to finish, however long it takes.

    Failures of the query are raised.
    """
    query.awaitTermination()
