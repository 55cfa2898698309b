"""User-defined functions and hooks for callers' own logic.

Concrete functions are native expressions registered under SQL names, so SQL
users get them without a Python round trip:

* ``jvm_string_hash(s)`` -- a SQL scalar function (inlined by Catalyst);
* ``split_url(u)``       -- a SQL table function for ``LATERAL`` joins.

Hooks for caller code use Arrow-batched Python (grouped aggregate pandas
UDF, ``mapInPandas``); they are the slow path and are not used by the
native jobs.
"""

from __future__ import annotations

from typing import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.strings import java_split, register_jvm_string_hash, utf16_length


def user_hash(spark: SparkSession, clicks: DataFrame, name: str = "jvm_string_hash") -> DataFrame:
    """Add ``user_hash``, the JVM string hash of user_name, via the SQL function."""
    register_jvm_string_hash(spark, name)
    return clicks.select("seq", "user_name",
                         F.call_function(name, F.col("user_name")).alias("user_hash"))


SPLIT_URL_SQL_BODY = (
    "SELECT pos, word, CAST(octet_length(encode(word, 'UTF-16BE')) DIV 2 AS INT) AS length "
    "FROM (SELECT posexplode(CASE WHEN u = '' THEN array('') "
    "WHEN regexp_replace(u, '[?]+\\\\z', '') = '' THEN CAST(array() AS ARRAY<STRING>) "
    "ELSE split(regexp_replace(u, '[?]+\\\\z', ''), '[?]', -1) END) AS (pos, word))"
)


def register_split_url(spark: SparkSession, name: str = "split_url") -> str:
    """Register ``name(u STRING)`` as a SQL table function of (pos, word, length)."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(u STRING) "
              f"RETURNS TABLE (pos INT, word STRING, length INT) RETURN {SPLIT_URL_SQL_BODY}")
    return name


def split_url(clicks: DataFrame) -> DataFrame:
    """Each non-null URL split at '?' into (pos, word, UTF-16 length) rows.

    The DataFrame form of the ``split_url`` table function: a ``posexplode``
    generator inside the scan stage.
    """
    pieces = clicks.where(F.col("url").isNotNull()).select(
        "seq", "user_name", F.posexplode(java_split("url", "?")).alias("pos", "word"))
    return pieces.select("seq", F.col("pos").cast("int"), "user_name", "word",
                         utf16_length("word").alias("length"))


def register_weighted_average(spark: SparkSession, name: str = "weighted_avg") -> str:
    """Register ``name(value BIGINT, weight BIGINT) -> BIGINT`` as a SQL aggregate.

    A grouped-aggregate pandas UDF: each group is handed to Python whole, so
    it suits bounded groups. For the per-user job use
    :func:`tidemark.operators.running.weighted_average`, whose native sums
    are combined before the shuffle.
    """
    from pyspark.sql.functions import pandas_udf

    @pandas_udf("bigint")
    def weighted_avg(values: pd.Series, weights: pd.Series) -> int | None:
        total = sum(int(v) * int(w) for v, w in zip(values, weights)
                    if pd.notna(v) and pd.notna(w))
        wsum = sum(int(w) for v, w in zip(values, weights) if pd.notna(v) and pd.notna(w))
        if wsum == 0:
            return None
        q = abs(total) // abs(wsum)
        return q if (total >= 0) == (wsum > 0) else -q

    spark.udf.register(name, weighted_avg)
    return name


class UrlLengthMeter:
    """Example per-task resource: measures URL lengths in UTF-16 units."""

    def __init__(self) -> None:
        self.open = True

    def measure(self, urls: pd.Series) -> pd.Series:
        return urls.map(lambda u: None if u is None else len(u.encode("utf-16-le")) // 2,
                        na_action="ignore").astype("Int32")

    def close(self) -> None:
        self.open = False


def partition_enrich(clicks: DataFrame,
                     resource_factory: Callable[[], UrlLengthMeter] = UrlLengthMeter) -> DataFrame:
    """Add ``url_length`` using a resource opened once per task and closed once.

    ``resource_factory`` is called at the start of each task (partition); the
    resource's ``close`` runs after the last batch, also when the task fails.
    Batches arrive through Arrow.
    """

    def per_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resource = resource_factory()
        try:
            for batch in batches:
                yield pd.DataFrame({"seq": batch["seq"], "url": batch["url"],
                                    "url_length": resource.measure(batch["url"])})
        finally:
            resource.close()

    return clicks.select("seq", "url").mapInPandas(
        per_task, "seq bigint, url string, url_length int")
