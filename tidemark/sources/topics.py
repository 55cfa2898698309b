"""Message topics (Kafka) as sources and sinks of click lines.

Message values are UTF-8 click lines. The reader subscribes under a named
consumer group, starts at the latest offsets and keeps its offsets in the
stream checkpoint, so a restarted query resumes where it stopped. The Kafka
connector package must be on the classpath of the session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.render import render_event
from tidemark.sources.click_log import parse_click_lines, split_parsed


def read_topic(spark: SparkSession, servers: str, topic: str, group_id: str,
               starting_offsets: str = "latest") -> DataFrame:
    """Stream of message values of ``topic`` as column ``value`` (text, untouched)."""
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic)
           .option("kafka.group.id", group_id)
           .option("startingOffsets", starting_offsets)
           .load())
    return message_values(raw)


def message_values(raw: DataFrame) -> DataFrame:
    """Kafka records to their values as UTF-8 text."""
    return raw.select(F.col("value").cast("string").alias("value"))


def render_click_messages(values: DataFrame) -> DataFrame:
    """Click lines to rendered ``Event{...}`` messages; unparsable lines give none."""
    parsed = parse_click_lines(values.select(F.col("value").alias("line")))
    clicks, _ = split_parsed(parsed, [])
    return clicks.select(render_event("user_name", "url", "ts_ms").alias("value"))


def publish(df: DataFrame, servers: str, topic: str, checkpoint: str):
    """Start a stream that publishes ``value`` to ``topic`` with no key."""
    return (df.select("value").writeStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("topic", topic)
            .option("checkpointLocation", checkpoint)
            .start())


def click_etl(spark: SparkSession, servers: str, source_topic: str, target_topic: str,
              group_id: str, checkpoint: str):
    """Topic to topic: parse click lines, render them and publish without key."""
    values = read_topic(spark, servers, source_topic, group_id)
    return publish(render_click_messages(values), servers, target_topic, checkpoint)
