"""Overall top-N users on a stream.

The per-user counts are an updating aggregate kept in state (one row per
user). In complete mode every micro-batch sees the whole count table, and
the top ``n`` are ranked and written in ``foreachBatch``; the ranking reads
only the small count table, never the clicks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.ranking import rank_user_counts


def start_top_users(clicks: DataFrame, path: str, checkpoint: str, n: int = 2,
                    available_now: bool = False, interval: str = "10 seconds"):
    """Write the current top ``n`` users after every micro-batch (``batch=<id>`` folders)."""
    counts = clicks.groupBy("user_name").agg(F.count("url").alias("cnt"))

    def rank(batch: DataFrame, batch_id: int) -> None:
        rank_user_counts(batch, n).write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    writer = (counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(rank))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
