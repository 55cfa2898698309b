"""URL counts per window on streams, with every click accounted for.

Spark's built-in windowed aggregates leave out rows behind the watermark
without reporting them. Here each micro-batch is folded into a table of the
windows that can still change:

* the watermark is the greatest event time of earlier batches minus the delay;
* a click is ``on_time`` before its window's end, ``late`` within the allowed
  lateness after it and ``too_late`` beyond;
* a window's first count is published when the watermark passes its end, and
  each late click then publishes a corrected count;
* too-late clicks go to a table of their own.

The table is written once per batch, under ``windows/batch=<id>`` in the
checkpoint folder, and holds one row per URL and open window: no clicks. Batch
``n`` reads only what batch ``n - 1`` wrote and overwrites its own folders, so
a batch replayed after a failure gives the same rows again. Folders of older
batches are not read any more and may be expired.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.lateness import late_corrections
from tidemark.operators.windows import tumble_start

WINDOW = ["url", "window_start_ms", "window_end_ms"]
_WINDOWS_SCHEMA = ("url string, window_start_ms bigint, window_end_ms bigint, cnt bigint, "
                   "max_ts_ms bigint, published boolean")


def fold_clicks(batch: DataFrame, batch_id: int, checkpoint: str, size_ms: int, delay_ms: int,
                lateness_ms: int) -> tuple[DataFrame, DataFrame]:
    """Fold one micro-batch (``seq, user_name, url, ts_ms``) into the open windows.

    Returns the counts published by this batch (``late_seq`` is null for a
    window's first count) and its too-late clicks. ``batch`` is read several
    times and should be persisted.
    """
    spark = batch.sparkSession
    folder = f"{checkpoint}/windows"
    before = (spark.read.schema(_WINDOWS_SCHEMA).parquet(f"{folder}/batch={batch_id - 1}") if batch_id
              else spark.createDataFrame([], _WINDOWS_SCHEMA))
    earlier_max = before.agg(F.max("max_ts_ms")).first()[0]
    batch_max = batch.agg(F.max("ts_ms")).first()[0]
    seen = [t for t in (earlier_max, batch_max) if t is not None]
    end = F.col("window_end_ms")

    def reached(max_ts, bound):
        """Whether the watermark after ``max_ts`` has come to ``bound``."""
        return F.lit(False) if max_ts is None else bound <= F.lit(max_ts - delay_ms)

    clicks = (batch.withColumn("window_start_ms", tumble_start("ts_ms", size_ms))
              .withColumn("window_end_ms", F.col("window_start_ms") + F.lit(size_ms))
              .withColumn("watermark_ms", F.lit(None if earlier_max is None else earlier_max - delay_ms)
                          .cast("bigint")))
    closed, expired = reached(earlier_max, end), reached(earlier_max, end + F.lit(lateness_ms))
    still_open = before.where(~expired)
    added = (clicks.where(~expired).groupBy(*WINDOW)
             .agg(F.count(F.lit(1)).alias("cnt"), F.max("ts_ms").alias("max_ts_ms")))
    (still_open.select(*WINDOW, "cnt", "max_ts_ms").unionByName(added)
     .groupBy(*WINDOW).agg(F.sum("cnt").alias("cnt"), F.max("max_ts_ms").alias("max_ts_ms"))
     .withColumn("published", reached(max(seen, default=None), end))
     .write.mode("overwrite").parquet(f"{folder}/batch={batch_id}"))

    after = spark.read.schema(_WINDOWS_SCHEMA).parquet(f"{folder}/batch={batch_id}")
    first = after.where(F.col("published") & ~closed).select(
        *WINDOW, F.lit(None).cast("bigint").alias("late_seq"), "cnt")
    corrected = late_corrections(still_open, clicks.where(closed & ~expired))
    return first.unionByName(corrected), clicks.where(expired)


def open_counts(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Counts of the windows that no batch has published yet, for the end of a bounded input."""
    table = spark.read.schema(f"{_WINDOWS_SCHEMA}, batch bigint").parquet(f"{checkpoint}/windows")
    last = table.agg(F.max("batch")).first()[0]
    return table.where((F.col("batch") == last) & ~F.col("published")).select(
        *WINDOW, F.lit(None).cast("bigint").alias("late_seq"), "cnt")


def _start(clicks: DataFrame, checkpoint: str, write_batch, available_now: bool):
    def persisted(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_batch(batch, batch_id)
        finally:
            batch.unpersist()

    writer = (clicks.select("seq", "user_name", "url", "ts_ms").writeStream
              .option("checkpointLocation", checkpoint).foreachBatch(persisted))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_late_data_url_count(clicks: DataFrame, counts_path: str, late_path: str,
                              checkpoint: str, size_ms: int = 10_000, delay_ms: int = 2_000,
                              lateness_ms: int = 60_000, available_now: bool = False):
    """Write published counts to ``counts_path`` and too-late clicks to ``late_path``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        updates, too_late = fold_clicks(batch, batch_id, checkpoint, size_ms, delay_ms, lateness_ms)
        updates.write.mode("overwrite").parquet(f"{counts_path}/batch={batch_id}")
        (too_late.select("seq", "user_name", "url", "ts_ms", "window_end_ms", "watermark_ms")
         .write.mode("overwrite").parquet(f"{late_path}/batch={batch_id}"))

    return _start(clicks, checkpoint, write_batch, available_now)


def count_updates(spark: SparkSession, counts_path: str, checkpoint: str) -> DataFrame:
    """Every published count; windows still open at the end of input publish theirs now."""
    return (spark.read.parquet(counts_path).select(*WINDOW, "late_seq", "cnt")
            .unionByName(open_counts(spark, checkpoint)))


def final_counts(spark: SparkSession, counts_path: str, checkpoint: str) -> DataFrame:
    """The latest count per (URL, window)."""
    return (count_updates(spark, counts_path, checkpoint).groupBy(*WINDOW)
            .agg(F.max("cnt").alias("cnt")))


def start_timer_window_count(clicks: DataFrame, path: str, checkpoint: str, size_ms: int = 10_000,
                             delay_ms: int = 0, available_now: bool = False):
    """URL counts emitted once at window end, after which the window is forgotten.

    The timely clicks of a window are fragment 0; a click that arrives after
    its window closed starts from zero, as a fragment of its own (its seq).
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        timely, late = fold_clicks(batch, batch_id, checkpoint, size_ms, delay_ms, 0)
        fragments = _as_fragment(timely).unionByName(late.select(
            *WINDOW, F.col("seq").alias("fragment"), F.lit(1).cast("bigint").alias("cnt")))
        fragments.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return _start(clicks, checkpoint, write_batch, available_now)


def _as_fragment(timely: DataFrame) -> DataFrame:
    return timely.select(*WINDOW, F.lit(0).cast("bigint").alias("fragment"), "cnt")


def final_fragments(spark: SparkSession, path: str, checkpoint: str) -> DataFrame:
    """All emitted fragments; windows still open at the end of input emit theirs now."""
    return (spark.read.parquet(path).select(*WINDOW, "fragment", "cnt")
            .unionByName(_as_fragment(open_counts(spark, checkpoint))))
