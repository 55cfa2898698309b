"""Timer-driven outputs in batch form: follow-ups, periodic reports, expiry.

Streams fire timers as the watermark (event time) or the wall clock
(processing time) passes them; the batch forms compute the same rows from
recorded times, which also makes them the specification for the stateful
streaming jobs in :mod:`tidemark.streaming`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def followups(clicks: DataFrame, at_col, delay_ms: int = 10_000) -> DataFrame:
    """One ``arrival`` row per click and one ``followup`` per distinct (user, time + delay).

    Timers are keyed by user and time, so repeated clicks at the same time
    register one timer and give one follow-up.
    """
    base = clicks.select("seq", "user_name", at_col.alias("at_ms"))
    arrivals = base.select(F.lit("arrival").alias("kind"), "user_name", "at_ms", "seq")
    follow = (base.select("user_name", (F.col("at_ms") + F.lit(delay_ms)).alias("at_ms"))
              .distinct()
              .select(F.lit("followup").alias("kind"), "user_name", "at_ms",
                      F.lit(None).cast("bigint").alias("seq")))
    return arrivals.unionByName(follow)


def event_time_followup(clicks: DataFrame, delay_ms: int = 10_000) -> DataFrame:
    """Follow-ups ``delay_ms`` of event time after each click."""
    return followups(clicks, F.col("ts_ms"), delay_ms)


def processing_time_followup(clicks: DataFrame, delay_ms: int = 10_000) -> DataFrame:
    """Follow-ups ``delay_ms`` of wall-clock time after each click arrived."""
    return followups(clicks, F.unix_millis(F.col("arrived_at")), delay_ms)


def periodic_pv(clicks: DataFrame, period_ms: int = 10_000, horizon_ms: int | None = None) -> DataFrame:
    """Per user, cumulative page views at every ``period_ms`` since its first click.

    Ticks are ``f + k * period`` (k >= 1) up to the horizon (default: the
    greatest ts_ms), where ``f`` is the ts_ms of the user's first click by seq.

    Each click learns its user's ``f`` in a join and is counted at the first
    tick k that includes it; a running sum over those few rows per user gives
    the count at each k where it changes. Each such row then expands, without
    any further shuffle, into the ticks until the next change. The large
    output (users x ticks) is generated in place; the clicks are shuffled once
    for the join, where Spark can split a hot user, and after it a hot user
    brings at most one row per tick.

    Users whose first clicks lie a whole number of periods apart have the same
    tick times. They are put side by side, so that files of the output, which
    is far larger than the input, compress well.
    """
    base = clicks.select("user_name", "seq", "ts_ms")
    if horizon_ms is None:
        horizon_ms = base.agg(F.max("ts_ms")).first()[0]
    if horizon_ms is None:
        return clicks.sparkSession.createDataFrame([], "user_name string, tick_ms bigint, pv bigint")
    first = base.groupBy(F.col("user_name").alias("_user")).agg(F.min_by("ts_ms", "seq").alias("_f"))
    # One row per user on the right side, so its hash table stays small beside the
    # clicks, which then need no sort; joined on the null-safe user key.
    per_tick = (base.join(first.hint("shuffle_hash"), F.col("user_name").eqNullSafe(F.col("_user")))
                .withColumn("_k", F.greatest(F.lit(1).cast("bigint"), F.ceil(
                    (F.col("ts_ms") - F.col("_f")) / F.lit(period_ms)).cast("bigint")))
                .groupBy("user_name", "_f", "_k").agg(F.count(F.lit(1)).alias("_n"))
                .withColumn("_phase", F.pmod(F.col("_f"), F.lit(period_ms)))
                .repartitionByRange("_phase", "user_name"))
    w = Window.partitionBy("_phase", "user_name").orderBy("_k")
    last_k = F.floor((F.lit(horizon_ms) - F.col("_f")) / F.lit(period_ms)).cast("bigint")
    segments = (per_tick
                .withColumn("_pv", F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, 0)))
                .withColumn("_next", F.lead("_k").over(w))
                .withColumn("_last", F.least(F.coalesce(F.col("_next") - 1, last_k), last_k))
                .where(F.col("_k") <= F.col("_last")))
    ticks = segments.select("user_name", "_f", "_pv", F.explode(
        F.sequence(F.col("_k"), F.col("_last"))).alias("_tick"))
    return ticks.select("user_name",
                        (F.col("_f") + F.col("_tick") * F.lit(period_ms)).alias("tick_ms"),
                        F.col("_pv").cast("bigint").alias("pv"))


def expiring_last_event(clicks: DataFrame, ttl: dt.timedelta = dt.timedelta(hours=1),
                        as_of: dt.datetime | None = None) -> DataFrame:
    """Users seen within ``ttl`` before ``as_of``, with their last event.

    The last event is the user's row with the greatest seq among rows that
    arrived by ``as_of`` (default: the latest arrival; a given ``as_of`` must
    carry its time zone); every event renews the entry, and entries whose
    last event is older than the ttl are gone.
    """
    base = clicks.select("user_name", "seq", "url", "ts_ms", "arrived_at").where(
        F.col("user_name").isNotNull())
    # Times are compared as epoch microseconds, exact and free of time zones.
    arrived_us = F.unix_micros("arrived_at")
    if as_of is None:
        # Rows without a user aren't kept, but they too show how late it is.
        as_of_us = clicks.agg(F.max(arrived_us)).first()[0]
        if as_of_us is None:
            return base
    else:
        as_of_us = int(as_of.timestamp() * 1_000_000)
    ttl_us = int(ttl.total_seconds() * 1_000_000)
    upto = base.where(arrived_us <= F.lit(as_of_us))
    last = upto.groupBy("user_name").agg(
        F.max_by(F.struct("seq", "url", "ts_ms", "arrived_at"), "seq").alias("e"))
    return (last.where(F.unix_micros("e.arrived_at") > F.lit(as_of_us - ttl_us))
            .select("user_name", "e.seq", "e.url", "e.ts_ms", "e.arrived_at"))
