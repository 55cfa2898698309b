"""Jobs that keep their state in versioned tables instead of Spark's state store.

Each micro-batch is a plain batch job: it reads the table as the batches
before it left it, and writes its changes as a version of its own. So a busy
user's rows are split over tasks like in any batch job, state can be read and
corrected at any time, and a batch that runs again overwrites its own output
with the same rows. Batches must be numbered from 0, as a new checkpoint does.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.prefix import min_of, prefix_scan, sum_of
from tidemark.operators.windows import tumble_start


@dataclass(frozen=True)
class VersionedTable:
    """Rows by key; a batch writes those that it changes, every ``full_every``-th all of them."""

    spark: SparkSession
    path: str
    keys: list[str]
    schema: str
    full_every: int = 20

    def before(self, batch_id: int) -> DataFrame:
        """The table before batch ``batch_id``."""
        if batch_id == 0:
            return self.spark.createDataFrame([], self.schema)
        first = (batch_id - 1) // self.full_every * self.full_every
        versions = [f"{self.path}/version={v}" for v in range(first, batch_id)]
        rows = (self.spark.read.schema(f"{self.schema}, version int").option("basePath", self.path)
                .parquet(*versions))
        values = [c for c in rows.columns if c not in (*self.keys, "version")]
        latest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(F.lit(0).alias("_"), *values), "version").alias("_v"))
        return latest.select(*self.keys, *[F.col(f"_v.{v}").alias(v) for v in values])

    def write(self, batch_id: int, changed: DataFrame, keep: Column | None = None) -> None:
        """Write the rows that batch ``batch_id`` changes; ``keep`` says which old rows a full version takes over."""
        columns = changed.columns
        if batch_id and batch_id % self.full_every == 0:
            old = self.before(batch_id).where(F.lit(True) if keep is None else keep)
            old, new = old.withColumn("_new", F.lit(0)), changed.withColumn("_new", F.lit(1))
            values = [c for c in columns if c not in self.keys]
            changed = (new.unionByName(old).groupBy(*self.keys)
                       .agg(F.max_by(F.struct(F.lit(0).alias("_"), *values), "_new").alias("_v"))
                       .select(*self.keys, *[F.col(f"_v.{v}").alias(v) for v in values]))
        changed.select(columns).write.mode("overwrite").parquet(f"{self.path}/version={batch_id}")


def _start(stream: DataFrame, checkpoint: str, run, available_now: bool) -> StreamingQuery:
    def once(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            run(batch, batch_id)
        finally:
            batch.unpersist()

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(once)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_user_profiles(clicks: DataFrame, path: str, checkpoint: str, *,
                        available_now: bool = False) -> StreamingQuery:
    """Per click, its user's clicks so far, first URL and this click's time, in ``path/profiles``.

    A user's totals so far take part in the batch's prefix scan as a row in the
    place of the first click, so they reach all later ones without a join.
    """
    schema = "user_name string, seq long, url string, n long"
    totals = VersionedTable(clicks.sparkSession, f"{path}/totals", ["user_name"], schema)

    def run(batch: DataFrame, batch_id: int) -> None:
        users = batch.select(F.col("user_name").alias("_user")).distinct()
        known = (totals.before(batch_id).join(users, F.col("user_name").eqNullSafe(F.col("_user")), "left_semi")
                 .select("user_name", "seq", "url", "n", F.lit(None).cast("long").alias("ts_ms")))
        rows = known.unionByName(batch.select("user_name", "seq", "url", F.lit(1).cast("long").alias("n"), "ts_ms"))
        first = F.struct("seq", "url")
        out = prefix_scan(rows, ["user_name"], ["seq"], {"cnt": sum_of("n"), "_first": min_of(first)})
        (out.where(F.col("ts_ms").isNotNull())
         .select("seq", "user_name", "cnt", F.col("_first.url").alias("first_url"), F.col("ts_ms").alias("last_ts_ms"))
         .write.mode("overwrite").parquet(f"{path}/profiles/batch={batch_id}"))
        totals.write(batch_id, rows.groupBy("user_name").agg(F.min(first).alias("f"), F.sum("n").alias("n"))
                     .select("user_name", "f.seq", "f.url", "n"))

    return _start(clicks, checkpoint, run, available_now)


def start_window_visitors(clicks: DataFrame, path: str, checkpoint: str, size_ms: int = 10_000,
                          keep_ms: int = 3_600_000, *, available_now: bool = False) -> StreamingQuery:
    """Distinct visitors per tumbling window, corrected by every late click.

    ``path/counts`` gets a row for each window that a batch changes; the latest
    one holds (:func:`window_visitors`). The visitors of a window are
    remembered until it is ``keep_ms`` behind the newest one. Clicks that come
    even later are kept in ``path/late``.
    """
    spark = clicks.sparkSession
    visits = VersionedTable(spark, f"{path}/visits", ["window_start_ms", "user_name"],
                            "window_start_ms long, user_name string")
    counts = VersionedTable(spark, f"{path}/counts", ["window_start_ms"], "window_start_ms long, uv long")

    def run(batch: DataFrame, batch_id: int) -> None:
        start, old = F.col("window_start_ms"), counts.before(batch_id)
        newest = old.agg(F.max("window_start_ms")).first()[0]
        oldest = -(1 << 62) if newest is None else newest - keep_ms
        placed = batch.withColumn("window_start_ms", tumble_start("ts_ms", size_ms))
        placed.where(start < oldest).drop("window_start_ms").write.mode("overwrite").parquet(f"{path}/late/batch={batch_id}")
        pairs = placed.where(start >= oldest).select("window_start_ms", "user_name").distinct()
        new = pairs.join(visits.before(batch_id), ["window_start_ms", "user_name"], "left_anti")
        more = new.groupBy("window_start_ms").agg(F.count("user_name").alias("_more"))
        visits.write(batch_id, new.where(F.col("user_name").isNotNull()), start >= oldest)
        counts.write(batch_id, more.join(old, "window_start_ms", "left").select(
            "window_start_ms", (F.coalesce("uv", F.lit(0)) + F.col("_more")).alias("uv")))

    return _start(clicks, checkpoint, run, available_now)


def window_visitors(spark: SparkSession, path: str, size_ms: int = 10_000) -> DataFrame:
    """The latest counts of :func:`start_window_visitors`: window bounds and ``uv``."""
    rows = spark.read.parquet(f"{path}/counts")
    return (rows.groupBy("window_start_ms").agg(F.max_by("uv", "version").alias("uv"))
            .select("window_start_ms", (F.col("window_start_ms") + size_ms).alias("window_end_ms"), "uv"))
