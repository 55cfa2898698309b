"""Streaming ingest of click log files and text for word counts.

Each micro-batch writes its outputs into folders named after the batch id
(``batch=<id>``) with overwrite, so a batch replayed after a failure
replaces its earlier attempt: together with the source offsets in the
checkpoint, every line lands exactly once in the click table or in the
rejects, however often the job stops and resumes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.strings import java_split
from tidemark.sources.click_log import parse_click_lines, split_parsed
from tidemark.streaming.lateness import fold_clicks


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def start_click_log_ingest(lines: DataFrame, clicks_path: str, rejects_path: str, checkpoint: str,
                           available_now: bool = False, interval: str = "1 minute"):
    """Parse a stream of log lines (``line``, ``file_name``) into clicks and rejects."""
    parsed = parse_click_lines(lines)

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            clicks, rejects = split_parsed(batch, ["file_name"])
            clicks.write.mode("overwrite").parquet(f"{clicks_path}/batch={batch_id}")
            rejects.write.mode("overwrite").parquet(f"{rejects_path}/batch={batch_id}")
        finally:
            batch.unpersist()

    writer = parsed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(store)
    return _trigger(writer, available_now, interval).start()


def start_log_url_view_count(lines: DataFrame, counts_path: str, late_path: str, rejects_path: str,
                             checkpoint: str, *, delay_ms: int, size_ms: int = 10_000,
                             available_now: bool = False, interval: str = "1 minute"):
    """URL counts per window from log lines; late clicks and bad lines have tables of their own.

    Each window is counted once, when the watermark passes its end. A click
    that comes later is written to ``late_path``, so every line is in exactly
    one of the three outputs. :func:`tidemark.streaming.lateness.open_counts` gives
    the windows still open at the end of a bounded input.
    """
    parsed = parse_click_lines(lines)

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            clicks, rejects = split_parsed(batch, [])
            rejects.write.mode("overwrite").parquet(f"{rejects_path}/batch={batch_id}")
            numbered = clicks.withColumn("seq", F.monotonically_increasing_id())
            counts, late = fold_clicks(numbered, batch_id, checkpoint, size_ms, delay_ms, 0)
            (counts.drop("late_seq").write.mode("overwrite")
             .parquet(f"{counts_path}/batch={batch_id}"))
            (late.select("user_name", "url", "ts_ms", "window_end_ms", "watermark_ms")
             .write.mode("overwrite").parquet(f"{late_path}/batch={batch_id}"))
        finally:
            batch.unpersist()

    writer = parsed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(store)
    return _trigger(writer, available_now, interval).start()


def start_word_count(lines: DataFrame, path: str, checkpoint: str, available_now: bool = False,
                     interval: str = "1 minute"):
    """Running count per word of a text stream, kept in checkpointed state.

    Each micro-batch writes the words whose count changed with their new
    count (update mode); :func:`latest_word_counts` reads the current totals.
    """
    words = lines.select(F.explode(java_split("line", " ")).alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            f"{path}/batch={batch_id}")

    writer = (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(store))
    return _trigger(writer, available_now, interval).start()


def latest_word_counts(spark: SparkSession, path: str) -> DataFrame:
    """Current count per word: the count written by the latest batch that changed it."""
    return (spark.read.parquet(path).groupBy("word")
            .agg(F.max_by("cnt", "batch_id").alias("cnt")))
