"""Mixing of sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order. A document's
virtual finish time is the number of its source's words up to and including
it, divided by the source's target. Sorted by that time over all sources, the
documents interleave in proportion to the targets, and the total budget is
spent at time 1. A source reaches time 1 exactly when its words reach its
target, so each source is cut there by itself, which takes the same words as a
cut of the sorted order without sorting all documents. A document that the cut
falls into is taken in part. A source with a target above its size is read again from
the start, at most ``repeats`` times.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.text import WORD_PATTERN

ROWS_PER_CHUNK = 1000


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float,
                   repeats: int) -> DataFrame:
    """Words to take from each source: ``source, source_size, target``.

    Sources in code point order, null last, get the weights in turn. Together
    they share ``share`` times all words. No target exceeds ``repeats`` times
    its source's size; what a full source leaves goes to the others by weight.
    ``sizes`` has one row per source, so its windows see few rows.
    """
    every = Window.partitionBy(F.lit(0))
    turn = F.row_number().over(every.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (turn % len(weights) + 1).cast("int"))
    # Served at one common level, source i gets min(weight * level, limit). With the
    # sources sorted by the level at which they fill up, each prefix taken as full
    # gives a lower bound of the level that spends the budget; the largest is exact.
    limited = (sizes.withColumn("weight", weight)
               .withColumn("limit", F.col("source_size") * float(repeats))
               .withColumn("budget", F.sum("source_size").over(every) * float(share))
               .withColumn("fills_at", F.col("limit") / F.col("weight")))
    before = (every.orderBy("fills_at", F.col("source").asc_nulls_last())
              .rowsBetween(Window.unboundedPreceding, -1))
    spent = F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = F.max(F.col("bound")).over(every)
    full = F.sum("limit").over(every) <= F.col("budget")
    return (limited.withColumn("bound", (F.col("budget") - spent) / open_weight)
            .withColumn("target", F.when(full, F.col("limit"))
                        .otherwise(F.least(F.col("limit"), F.col("weight") * level)))
            .select("source", "source_size", "target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
                repeats: int = 2, rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """What the mix takes of every document.

    Returns one row per row of ``docs`` (``doc_id, text, source``): ``doc_id,
    size, source_size, target, taken, finish``. ``taken`` counts words,
    repeats included; ``finish`` is the virtual time at which the document's
    first copy is complete (above 1: cut off or cut short). Null and empty
    texts have size 0 and are never taken; a null source is a source. The
    shuffle depends on doc_id alone, so reruns agree. An empty table gives an
    empty result.
    """
    rows = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    rows = rows.withColumn("order", F.xxhash64("doc_id", F.lit("mix"))).checkpoint()
    chunks = max(1, rows.count() // rows_per_chunk)
    rows = rows.withColumn("chunk", F.pmod("order", F.lit(chunks)))

    # Running sums in two steps, so that a source of any size spreads over many tasks.
    by_source = Window.partitionBy("source").orderBy("chunk")
    totals = rows.groupBy("source", "chunk").agg(F.sum("size").alias("chunk_size"))
    offsets = totals.withColumn(
        "offset", F.sum("chunk_size").over(by_source) - F.col("chunk_size")).drop("chunk_size")
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")),
                             weights, share, repeats)
    plan = (offsets.alias("o").join(targets.alias("t"), F.expr("o.source <=> t.source"))
            .select("o.source", "o.chunk", "o.offset", "t.source_size", "t.target"))
    in_chunk = (Window.partitionBy("source", "chunk").orderBy("order", "doc_id", "size")
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    queued = (rows.withColumn("in_chunk", F.sum("size").over(in_chunk)).alias("r")
              .join(plan.alias("p"), F.expr("r.source <=> p.source AND r.chunk = p.chunk"))
              .select("r.doc_id", "r.size", "p.source_size", "p.target",
                      (F.col("offset") + F.col("in_chunk")).alias("end")))
    start = F.col("end") - F.col("size")
    taken = sum((F.least(F.col("size"), F.greatest(
        F.lit(0), F.floor("target") - start - F.col("source_size") * k)) for k in range(repeats)),
        F.lit(0))
    return queued.select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"),
                         F.when(F.col("size") > 0, F.col("end") / F.col("target")).alias("finish"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus in training order: whole documents, once per time taken.

    A copy stays if at least half of it lies before the cut. The columns are
    those of ``docs``; doc_id must be unique.
    """
    repeats = options.get("repeats", 2)
    mix = mix_sources(docs, **options).where("taken > 0")
    copies = F.round(F.col("taken") / F.col("size")).cast("int")
    turns = (mix.withColumn("_turn", F.explode(F.sequence(F.lit(1), F.lit(repeats))))
             .where(F.col("_turn") <= copies)
             .select(F.col("doc_id").alias("_id"),
                     (F.col("finish") + (F.col("_turn") - 1) * F.col("source_size") / F.col("target"))
                     .alias("_finish")))
    order = ["turns._finish", "turns._id"]
    return (docs.alias("docs").join(turns.alias("turns"), F.col("docs.doc_id") == F.col("turns._id"))
            .repartitionByRange(*order).sortWithinPartitions(*order).select("docs.*"))
