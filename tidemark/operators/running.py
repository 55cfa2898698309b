"""Running per-user aggregates in arrival order (seq) or event-time order.

All of them are built on :func:`tidemark.operators.prefix.prefix_scan`, so a
hot user is split into chunks instead of running in one task, and a
whole-table prefix (such as the overall leader) is distributed the same way.
Batch forms give one row per input row: the full trace a stream would emit
record by record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidemark.functions.numeric import EXACT, exact_int_mean
from tidemark.operators.prefix import (assign_chunks, count_of, equal_ranges, max_of, min_of, prefix_scan,
                                       sum_of)


def running_user_count(clicks: DataFrame) -> DataFrame:
    """Per click, the user's number of clicks so far (null user is a key)."""
    out = prefix_scan(clicks.select("seq", "user_name"), ["user_name"], ["seq"],
                      {"cnt": count_of("*")})
    return out.select("seq", "user_name", F.col("cnt").cast("bigint"))


def running_max(clicks: DataFrame) -> DataFrame:
    """Per click, the greatest ts_ms so far, with the URL of the user's first click."""
    out = prefix_scan(clicks.select("seq", "user_name", "url", "ts_ms"), ["user_name"], ["seq"],
                      {"_first": min_of(F.struct("seq", "url")), "max_ts_ms": max_of("ts_ms")})
    return out.select("seq", "user_name", F.col("_first.url").alias("url"), "max_ts_ms")


def running_max_by(clicks: DataFrame) -> DataFrame:
    """Per click, the user's click so far with the greatest ts_ms (earliest seq on ties)."""
    best = F.struct(F.col("ts_ms"), (-F.col("seq")).alias("neg_seq"), F.col("url"))
    out = prefix_scan(clicks.select("seq", "user_name", "url", "ts_ms"), ["user_name"], ["seq"],
                      {"_best": max_of(best)})
    return out.select("seq", "user_name", (-F.col("_best.neg_seq")).alias("best_seq"),
                      F.col("_best.url").alias("url"), F.col("_best.ts_ms").alias("ts_ms"))


def running_user_profile(clicks: DataFrame) -> DataFrame:
    """Per click: clicks so far, the first URL by seq and this click's ts_ms."""
    out = prefix_scan(clicks.select("seq", "user_name", "url", "ts_ms"), ["user_name"], ["seq"],
                      {"cnt": count_of("*"), "_first": min_of(F.struct("seq", "url"))})
    return out.select("seq", "user_name", F.col("cnt").cast("bigint"),
                      F.col("_first.url").alias("first_url"), F.col("ts_ms").alias("last_ts_ms"))


def count_changelog(clicks: DataFrame) -> DataFrame:
    """Change feed of the per-user non-null URL count, in seq order.

    A user's first row inserts (``+I``) its count; a later row with a URL
    retracts the old count (``-U``) and adds the new one (``+U``); a later
    row without URL changes nothing. Rows without user are skipped.
    """
    named = clicks.select("seq", "user_name", "url").where(F.col("user_name").isNotNull())
    out = prefix_scan(named, ["user_name"], ["seq"],
                      {"n_rows": count_of("*"), "cnt": count_of("url")})
    cnt = F.col("cnt").cast("bigint")
    changes = (F.when(F.col("n_rows") == 1,
                      F.array(F.struct(F.lit("+I").alias("op"), cnt.alias("cnt"))))
               .when(F.col("url").isNotNull(),
                     F.array(F.struct(F.lit("-U").alias("op"), (cnt - 1).alias("cnt")),
                             F.struct(F.lit("+U").alias("op"), cnt.alias("cnt"))))
               .otherwise(F.array().cast("array<struct<op:string,cnt:bigint>>")))
    return (out.select("seq", "user_name", F.explode(changes).alias("c"))
            .select("seq", F.col("c.op").alias("op"), "user_name", F.col("c.cnt").alias("cnt")))


def most_active_user(clicks: DataFrame) -> DataFrame:
    """After each named click, the user with most clicks so far.

    Each click is an update (user, count so far); the leader is the update
    with the highest count, the latest one on ties. Both steps are prefix
    scans: per user for the counts, over the whole table for the leader.
    """
    named = clicks.select("seq", "user_name").where(F.col("user_name").isNotNull())
    bounds = equal_ranges(named, "seq")
    counted = prefix_scan(named, ["user_name"], ["seq"], {"cnt": count_of("*")}, bounds=bounds)
    lead = prefix_scan(counted, [], ["seq"],
                       {"_lead": max_of(F.struct(F.col("cnt").cast("bigint").alias("cnt"),
                                                 "seq", "user_name"))}, bounds=bounds)
    return lead.select("seq", F.col("_lead.user_name").alias("leader"),
                       F.col("_lead.cnt").alias("leader_cnt"))


def moving_avg_rows(clicks: DataFrame, preceding: int = 3) -> DataFrame:
    """Per user in (ts_ms, seq) order, the integer mean ts_ms of this and up to
    ``preceding`` earlier clicks.

    Clicks of hot users are cut into ranges of time. Inside a range a plain row
    frame gives the mean. Only the first ``preceding`` clicks of a range look
    beyond it: they get theirs from the border clicks, the first and last
    ``preceding`` of every range, among which their predecessors are complete.
    """
    cut, keys, ranges = assign_chunks(clicks.select("seq", "user_name", "ts_ms"), ["user_name"], "ts_ms")
    inside = Window.partitionBy(*keys, "_chunk").orderBy("ts_ms", "seq")

    def framed(df: DataFrame, w: WindowSpec) -> DataFrame:
        frame = w.rowsBetween(-preceding, Window.currentRow)
        return df.withColumn("avg_ts_ms", exact_int_mean(F.sum(F.col("ts_ms").cast(EXACT)).over(frame),
                                                         F.count(F.lit(1)).over(frame)))

    whole = framed(cut, inside)
    if ranges > 1:
        placed = (whole.withColumn("_first", F.col("_hot") & (F.row_number().over(inside) <= preceding))
                  .withColumn("_last", F.col("_hot") & F.lead("seq", preceding).over(inside).isNull()))
        border = placed.where(F.col("_first") | F.col("_last"))
        across = Window.partitionBy(*keys).orderBy("ts_ms", "seq")
        whole = placed.where(~F.col("_first")).unionByName(framed(border, across).where("_first"))
    return whole.select("seq", "user_name", "ts_ms", "avg_ts_ms")


def every_nth_average(clicks: DataFrame, n: int = 5) -> DataFrame:
    """At every ``n``-th click of a user, the integer mean ts_ms of all its clicks so far."""
    out = prefix_scan(clicks.select("seq", "user_name", "ts_ms"), ["user_name"], ["seq"],
                      {"n_clicks": count_of("*"), "_s": sum_of(F.col("ts_ms").cast(EXACT))})
    return (out.where(F.col("n_clicks") % n == 0)
            .select("seq", "user_name", F.col("n_clicks").cast("bigint"),
                    exact_int_mean(F.col("_s"), F.col("n_clicks")).alias("avg_ts_ms")))


def block_average(clicks: DataFrame, n: int = 5) -> DataFrame:
    """Per user, the integer mean ts_ms of each separate block of ``n`` clicks by seq.

    Clicks are numbered with a skew-safe prefix count; the blocks are then
    plain groups of ``n`` rows. A last block with fewer clicks gives no row.
    """
    numbered = prefix_scan(clicks.select("seq", "user_name", "ts_ms"), ["user_name"], ["seq"],
                           {"_pos": count_of("*")})
    block = F.floor((F.col("_pos") - 1) / n).cast("bigint") + 1
    return (numbered.groupBy("user_name", block.alias("block"))
            .agg(F.max("seq").alias("seq"), F.count(F.lit(1)).alias("_n"),
                 F.sum(F.col("ts_ms").cast(EXACT)).alias("_s"))
            .where(F.col("_n") == n)
            .select("seq", "user_name", "block", exact_int_mean(F.col("_s"), F.col("_n"))
                    .alias("avg_ts_ms")))


def weighted_average(clicks: DataFrame, weight=None) -> DataFrame:
    """Per user, ``sum(ts_ms * w) div sum(w)`` exactly; null when weights sum to 0.

    ``weight`` is a column (default: 1 for every row). Both sums are plain
    aggregates with map-side combine.
    """
    w = F.lit(1) if weight is None else weight
    return (clicks.select("user_name", "ts_ms", w.alias("_w"))
            .groupBy("user_name")
            .agg(F.sum(F.col("ts_ms").cast(EXACT) * F.col("_w").cast(EXACT)).alias("_s"),
                 F.sum(F.col("_w").cast(EXACT)).alias("_sw"))
            .select("user_name", exact_int_mean(F.col("_s"), F.col("_sw")).alias("avg_ts_ms")))


def user_click_count(clicks: DataFrame) -> DataFrame:
    """Per user: count of non-null URLs and count of all rows."""
    return clicks.groupBy("user_name").agg(F.count("url").alias("cnt"),
                                           F.count(F.lit(1)).alias("cnt_all"))
