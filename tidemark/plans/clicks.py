"""Row-level jobs over the click feed: projections, filters, fan-outs,
routing, SQL views, per-user counts, user-defined functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import running, transforms, udfs
from tidemark.sources.tables import click_events, user_actions
from tidemark.session import run_dir


def project_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every click mapped to its user name."""
    return transforms.project_user(click_events(spark, data_dir))


PROJECT_USER_SQL = "SELECT seq, user_name FROM click_events"


def filter_user(spark: SparkSession, data_dir: str, user: str = "kiosk-lobby-3") -> DataFrame:
    """The clicks of one named user (exact, case-sensitive match)."""
    return transforms.filter_user(click_events(spark, data_dir), user)


FILTER_USER_SQL = ("SELECT seq, user_name, url, ts_ms FROM click_events "
                   "WHERE user_name = 'kiosk-lobby-3'")


def flatten_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three text rows per click: user, URL and timestamp."""
    return transforms.flatten_fields(click_events(spark, data_dir))


FLATTEN_FIELDS_SQL = """
SELECT seq, 0 AS pos, user_name AS value FROM click_events
UNION ALL SELECT seq, 1, url FROM click_events
UNION ALL SELECT seq, 2, CAST(ts_ms AS VARCHAR) FROM click_events
"""


def conditional_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """URL only for the kiosk account, all fields for the demo account, nothing otherwise."""
    return transforms.conditional_flatten(click_events(spark, data_dir))


CONDITIONAL_FLATTEN_SQL = """
SELECT seq, 0 AS pos, url AS value FROM click_events WHERE user_name = 'kiosk-lobby-3'
UNION ALL SELECT seq, 0, user_name FROM click_events WHERE user_name = 'demo_account'
UNION ALL SELECT seq, 1, url FROM click_events WHERE user_name = 'demo_account'
UNION ALL SELECT seq, 2, CAST(ts_ms AS VARCHAR) FROM click_events WHERE user_name = 'demo_account'
"""

# DuckDB rendering of Event{user='U', url='X', timestamp=T} (UTC, trimmed millis).
_RENDER = """('Event{user=''' || COALESCE(user_name, 'null') || ''', url=''' || COALESCE(url, 'null')
 || ''', timestamp=' || strftime(make_timestamp(ts_ms * 1000), '%Y-%m-%d %H:%M:%S') || '.'
 || COALESCE(NULLIF(rtrim(lpad(CAST(((ts_ms % 1000) + 1000) % 1000 AS VARCHAR), 3, '0'), '0'), ''), '0')
 || '}')"""


def process_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every click rendered as text, plus a sentence for one user and two name rows for another."""
    return transforms.process_fan_out(click_events(spark, data_dir))


PROCESS_FAN_OUT_SQL = f"""
SELECT seq, 0 AS pos, user_name || ' clicks ' || COALESCE(url, 'null') AS value
FROM click_events WHERE user_name = 'kiosk-lobby-3'
UNION ALL SELECT seq, 1, {_RENDER} FROM click_events WHERE user_name = 'kiosk-lobby-3'
UNION ALL SELECT seq, 0, user_name FROM click_events WHERE user_name = 'demo_account'
UNION ALL SELECT seq, 1, user_name FROM click_events WHERE user_name = 'demo_account'
UNION ALL SELECT seq, 2, {_RENDER} FROM click_events WHERE user_name = 'demo_account'
UNION ALL SELECT seq, 0, {_RENDER} FROM click_events
WHERE user_name IS NULL OR user_name NOT IN ('kiosk-lobby-3', 'demo_account')
"""


def split_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each click routed to 'a', 'b' or 'rest'; each route is also written as its own folder."""
    routed = transforms.split_routes(click_events(spark, data_dir))
    out = run_dir(spark, "split_routes")
    transforms.write_routes(routed, out)
    return spark.read.parquet(out).select("seq", "user_name", "url", "ts_ms", "route")


SPLIT_ROUTES_SQL = """
SELECT seq, user_name, url, ts_ms,
       CASE WHEN user_name = 'kiosk-lobby-3' THEN 'a'
            WHEN user_name = 'demo_account' THEN 'b' ELSE 'rest' END AS route
FROM click_events
"""


def table_select_where(spark: SparkSession, data_dir: str, user: str = "demo_account") -> DataFrame:
    """Projection and equality filter over the click table."""
    return transforms.table_select_where(click_events(spark, data_dir), user)


TABLE_SELECT_WHERE_SQL = "SELECT user_name, url FROM click_events WHERE user_name = 'demo_account'"


def sql_over_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clicks registered as a view and projected with SQL text."""
    return transforms.sql_over_view(spark, click_events(spark, data_dir), "clicks")


SQL_OVER_VIEW_SQL = "SELECT user_name, url, ts_ms FROM click_events"


def co_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks and user actions merged into one text stream."""
    return transforms.co_map(click_events(spark, data_dir), user_actions(spark, data_dir))


CO_MAP_SQL = """
SELECT 'click' AS source, seq, 'click: ' || coalesce(url, 'null') AS value FROM click_events
UNION ALL SELECT 'action', seq, 'action: ' || coalesce(action, 'null') FROM user_actions
"""


def user_click_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: non-null URL count and all-row count."""
    return running.user_click_count(click_events(spark, data_dir))


USER_CLICK_COUNT_SQL = """
SELECT user_name, COUNT(url) AS cnt, COUNT(*) AS cnt_all FROM click_events GROUP BY user_name
"""


def weighted_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, the integer weighted mean ts_ms with weight 1.

    The same aggregate is registered for SQL as ``weighted_avg(value, weight)``.
    """
    udfs.register_weighted_average(spark, "weighted_avg")
    return running.weighted_average(click_events(spark, data_dir))


WEIGHTED_AVERAGE_SQL = """
SELECT user_name, CAST(SUM(ts_ms * 1) // SUM(1) AS BIGINT) AS avg_ts_ms
FROM click_events GROUP BY user_name
"""


def user_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each click with the JVM string hash of its user, via the SQL function."""
    return udfs.user_hash(spark, click_events(spark, data_dir))


# UTF-16 code units from code points, then h = 31 * h + unit mod 2^32, read signed.
USER_HASH_SQL = """
WITH u AS (
  SELECT seq, user_name,
    flatten(list_transform(range(length(user_name)), lambda i:
      CASE WHEN unicode(substr(user_name, i + 1, 1)) < 65536
           THEN [unicode(substr(user_name, i + 1, 1))]
           ELSE [55296 + ((unicode(substr(user_name, i + 1, 1)) - 65536) // 1024),
                 56320 + ((unicode(substr(user_name, i + 1, 1)) - 65536) % 1024)] END)) AS units
  FROM click_events),
h AS (
  SELECT seq, user_name,
    CASE WHEN user_name IS NULL THEN NULL
         ELSE list_reduce(list_prepend(0::BIGINT, list_transform(units, lambda x: x::BIGINT)),
                          lambda acc, x: (acc * 31 + x) % 4294967296) END AS h
  FROM u)
SELECT seq, user_name,
  CAST(CASE WHEN h >= 2147483648 THEN h - 4294967296 ELSE h END AS INTEGER) AS user_hash
FROM h
"""


def split_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """URLs split at '?' through the ``split_url`` SQL table function in a lateral join."""
    udfs.register_split_url(spark, "split_url")
    click_events(spark, data_dir).createOrReplaceTempView("clicks_for_split")
    return spark.sql(
        "SELECT c.seq, s.pos, c.user_name, s.word, s.length "
        "FROM clicks_for_split c, LATERAL split_url(c.url) s WHERE c.url IS NOT NULL")


SPLIT_URL_SQL = """
WITH p AS (
  SELECT seq, user_name,
    CASE WHEN url = '' THEN ['']
         WHEN rtrim(url, '?') = '' THEN []::VARCHAR[]
         ELSE string_split(rtrim(url, '?'), '?') END AS parts
  FROM click_events WHERE url IS NOT NULL),
e AS (SELECT seq, user_name, unnest(parts) AS word, unnest(range(len(parts))) AS pos FROM p)
SELECT seq, CAST(pos AS INTEGER) AS pos, user_name, word,
  CAST(length(word) + len(list_filter(string_split(word, ''), lambda c: unicode(c) >= 65536)) AS INTEGER)
    AS length
FROM e
"""


def partition_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """URL length in UTF-16 units, computed with a per-task resource."""
    return udfs.partition_enrich(click_events(spark, data_dir))


PARTITION_ENRICH_SQL = """
SELECT seq, url,
  CAST(length(url) + len(list_filter(string_split(url, ''), lambda c: unicode(c) >= 65536)) AS INTEGER)
    AS url_length
FROM click_events
"""


def event_time_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """The click table with a whole-second event-time column and a 1-second watermark."""
    from tidemark.operators.eventtime import with_event_time_seconds
    return with_event_time_seconds(click_events(spark, data_dir))


EVENT_TIME_COLUMN_SQL = """
SELECT seq, user_name, url, make_timestamp((ts_ms // 1000) * 1000000) AS et FROM click_events
"""
