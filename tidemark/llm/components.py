"""Connected components of a link table, as rounds of joins.

Alternates two steps until nothing changes: every node tells its larger
neighbours the smallest id it knows, then passes the smallest of its smaller
neighbours on to the others. Each component shrinks to a star around its
smallest id in a number of rounds that grows with the logarithm of its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _with_least(links: DataFrame) -> DataFrame:
    """``node, other, least``: links with the smallest neighbour of their node."""
    least = links.groupBy("node").agg(F.min("other").alias("least"))
    return links.join(least, "node")


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component_id`` for every id in ``links`` (columns ``a``, ``b``).

    ``component_id`` is the smallest id reachable. Direction, repeats and
    links of an id to itself don't matter; an empty table gives no rows.
    """
    links = (links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
             .where("node <> other").distinct().checkpoint())
    state = None
    while True:
        both = links.union(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = (_with_least(both).where("other > node")
                 .select(F.col("other").alias("node"), F.least("node", "least").alias("other"))
                 .distinct())
        small = _with_least(large)
        links = (small.select(F.explode(F.array(F.struct("node", F.col("least").alias("other")),
                                                F.struct(F.col("other").alias("node"),
                                                         F.col("least").alias("other")))).alias("l"))
                 .select("l.*").where("node <> other").distinct().checkpoint())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    stars = links.select(F.col("node").alias("id"), F.col("other").alias("component_id"))
    return stars.union(stars.select("component_id", "component_id").distinct())
