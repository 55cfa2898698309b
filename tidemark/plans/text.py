"""Jobs over text: word counts, click log ingest, CSV click table, topic
values, and the union of log and feed clicks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import transforms, wordcount
from tidemark.operators.windows import url_view_count
from tidemark.session import run_dir
from tidemark.sources import click_log as cl
from tidemark.sources import topics
from tidemark.sources.tables import click_events, click_log, text_lines

# DuckDB form of the JVM split on single spaces (trailing empty words dropped).
_WORDS = """
WITH l AS (
  SELECT line_id, CASE WHEN line = '' THEN ['']
                       WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(line, ' '), ' ') END AS ws
  FROM text_lines),
o AS (SELECT line_id, unnest(ws) AS word, unnest(range(len(ws))) AS pos FROM l)
"""


def batch_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final count per exact word of the text lines, written as a table and read back."""
    out = run_dir(spark, "batch_word_count")
    wordcount.batch_word_count(text_lines(spark, data_dir)).write.parquet(out)
    return spark.read.parquet(out)


BATCH_WORD_COUNT_SQL = _WORDS + "SELECT word, COUNT(*) AS cnt FROM o GROUP BY word"


def streaming_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word occurrence in line order, the word's running count."""
    return wordcount.running_word_count(text_lines(spark, data_dir))


STREAMING_WORD_COUNT_SQL = _WORDS + """
SELECT line_id, CAST(pos AS INTEGER) AS pos, word,
  COUNT(*) OVER (PARTITION BY word ORDER BY line_id, pos
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cnt
FROM o
"""

# DuckDB form of the click log parse: fields trimmed of code points <= 32.
_PARSED = r"""
WITH s AS (SELECT line, file_name, string_split(line, ',') AS f FROM click_log),
t AS (SELECT line, file_name,
        regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS u,
        regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS r,
        regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t3
      FROM s),
p AS (SELECT line, file_name, u AS user_name, r AS url,
        CASE WHEN regexp_full_match(t3, '[+-]?[0-9]+') THEN TRY_CAST(t3 AS BIGINT) END AS ts_ms
      FROM t)
"""


def click_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse click log lines, store clicks and quarantined lines, return the stored clicks."""
    parsed = cl.parse_click_lines(click_log(spark, data_dir))
    clicks, rejects = cl.split_parsed(parsed, ["file_name"])
    out = run_dir(spark, "click_log_ingest")
    clicks.write.parquet(f"{out}/clicks")
    rejects.write.parquet(f"{out}/rejects")
    return spark.read.parquet(f"{out}/clicks")


CLICK_LOG_INGEST_SQL = _PARSED + """
SELECT user_name, url, ts_ms, file_name FROM p WHERE ts_ms IS NOT NULL
"""


def csv_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click log lines exposed as the declared click table, registered as ``clicks_csv``."""
    cl.click_csv_table(click_log(spark, data_dir)).createOrReplaceTempView("clicks_csv")
    return spark.table("clicks_csv")


CSV_TABLE_SCAN_SQL = r"""
WITH s AS (SELECT string_split(line, ',') AS f FROM click_log
           WHERE regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> ''),
t AS (SELECT NULLIF(regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS user_name,
             NULLIF(regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS url,
             regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t3 FROM s)
SELECT user_name, url,
  CASE WHEN regexp_full_match(t3, '[+-]?[0-9]+') THEN TRY_CAST(t3 AS BIGINT) END AS ts_ms
FROM t
"""


def log_url_view_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """URL view counts per 10-second window from raw click log lines.

    The counts and the lines that do not parse are written to two tables;
    the stored counts are returned.
    """
    parsed = cl.parse_click_lines(click_log(spark, data_dir))
    clicks, rejects = cl.split_parsed(parsed, [])
    out = run_dir(spark, "log_url_view_count")
    rejects.write.parquet(f"{out}/rejects")
    url_view_count(clicks, 10_000).write.parquet(f"{out}/counts")
    return spark.read.parquet(f"{out}/counts")


LOG_URL_VIEW_COUNT_SQL = _PARSED + """
SELECT url, ts_ms - (((ts_ms % 10000) + 10000) % 10000) AS window_start_ms,
       ts_ms - (((ts_ms % 10000) + 10000) % 10000) + 10000 AS window_end_ms, COUNT(*) AS cnt
FROM p WHERE ts_ms IS NOT NULL GROUP BY ALL
"""


def kafka_click_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click log lines as the string values of topic messages."""
    return click_log(spark, data_dir).select(F.col("line").alias("value"))


KAFKA_CLICK_SCAN_SQL = "SELECT line AS value FROM click_log"


def kafka_click_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click log lines parsed and rendered as the messages published to the target topic."""
    values = click_log(spark, data_dir).select(F.col("line").alias("value"))
    return topics.render_click_messages(values)


KAFKA_CLICK_ETL_SQL = _PARSED + """
SELECT ('Event{user=''' || user_name || ''', url=''' || url || ''', timestamp='
 || strftime(make_timestamp(ts_ms * 1000), '%Y-%m-%d %H:%M:%S') || '.'
 || COALESCE(NULLIF(rtrim(lpad(CAST(((ts_ms % 1000) + 1000) % 1000 AS VARCHAR), 3, '0'), '0'), ''), '0')
 || '}') AS value
FROM p WHERE ts_ms IS NOT NULL
"""


def union_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed log clicks and feed clicks in one frame, duplicates kept.

    The merged watermark of the two inputs is given by
    :func:`tidemark.operators.transforms.merged_watermark`.
    """
    parsed = cl.parse_click_lines(click_log(spark, data_dir))
    log_clicks, _ = cl.split_parsed(parsed, [])
    return transforms.union_clicks(log_clicks, click_events(spark, data_dir))


UNION_STREAMS_SQL = _PARSED + """
SELECT user_name, url, ts_ms, 'log' AS source FROM p WHERE ts_ms IS NOT NULL
UNION ALL SELECT user_name, url, ts_ms, 'events' FROM click_events
"""


def union_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far event time has advanced in the log, in the feed and in their union."""
    log_clicks, _ = cl.split_parsed(cl.parse_click_lines(click_log(spark, data_dir)), [])
    return transforms.merged_watermark(log_clicks, click_events(spark, data_dir), 2_000, 5_000)


UNION_WATERMARK_SQL = _PARSED + """
SELECT l AS log_wm, e AS events_wm,
       CASE WHEN l IS NOT NULL AND e IS NOT NULL THEN least(l, e) END AS watermark_ms
FROM (SELECT (SELECT MAX(ts_ms) FROM p) - 2001 AS l, (SELECT MAX(ts_ms) FROM click_events) - 5001 AS e)
"""


def clean_click_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The click table that reports read: log and feed merged, copies removed.

    Lines that do not parse are written to a rejects table beside it.
    """
    parsed = cl.parse_click_lines(click_log(spark, data_dir))
    log_clicks, rejects = cl.split_parsed(parsed, ["file_name"])
    out = run_dir(spark, "clean_click_table")
    rejects.write.parquet(f"{out}/rejects")
    transforms.merge_click_copies(log_clicks, click_events(spark, data_dir)).write.parquet(
        f"{out}/clicks")
    return spark.read.parquet(f"{out}/clicks")


CLEAN_CLICK_TABLE_SQL = _PARSED + """
SELECT user_name, url, ts_ms, SUM(l)::BIGINT AS log_copies, SUM(e)::BIGINT AS feed_copies
FROM (SELECT user_name, url, ts_ms, 1 AS l, 0 AS e FROM p WHERE ts_ms IS NOT NULL
      UNION ALL SELECT user_name, url, ts_ms, 0, 1 FROM click_events)
GROUP BY user_name, url, ts_ms
"""
