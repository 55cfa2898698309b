"""Output layout jobs: even spreading and rule-based placement of clicks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import layout
from tidemark.sources.tables import click_events


def rebalance_rows(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """Clicks spread over ``n`` partitions of equal size (within one row)."""
    clicks = click_events(spark, data_dir).select("seq", "user_name", "url", "ts_ms")
    return layout.rebalance_rows(clicks, n)


def partition_by_rule(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """Clicks placed in partition ``ts_ms mod 2`` of ``n``."""
    return layout.partition_by_rule(click_events(spark, data_dir), n)


PARTITION_BY_RULE_SQL = """
SELECT seq, ts_ms, CAST(((ts_ms % 2) + 2) % 2 AS INTEGER) AS part FROM click_events
"""
