"""Raw click log lines (``user, url, ts_ms``) to typed clicks.

Two readings of the same lines:

* :func:`parse_click_lines` -- the ingest rule. A line parses when it has at
  least three comma-separated fields and the third, trimmed of characters
  with code point <= 32, is an optional sign and ASCII digits that fit a
  signed 64-bit integer. Later fields are ignored. Other lines are rejects.
* :func:`click_csv_table` -- the table rule with the declared schema
  ``user_name string, url string, ts_ms bigint``: every non-blank line is a
  row, missing or blank fields are null and an invalid time is null.

Both are native expressions (split, regex trim, ``try_cast``), so they run
inside the scan stage on batch and streaming input alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.strings import trim_control

CLICK_SCHEMA = "user_name string, url string, ts_ms bigint"
_INTEGER = "\\A[+-]?[0-9]+\\z"


def _field(parts: Column, i: int) -> Column:
    """Field ``i`` (0-based) trimmed, or null when the line has fewer fields."""
    return trim_control(F.get(parts, i))


def parse_click_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``user_name``, ``url``, ``ts_ms`` and ``parsed`` (true when the line parses).

    All input columns are kept; route rows with :func:`split_parsed`.
    """
    parts = F.split(F.col(line_col), ",", -1)
    ts_text = _field(parts, 2)
    with_text = lines.select("*", _field(parts, 0).alias("user_name"),
                             _field(parts, 1).alias("url"), ts_text.alias("_ts_text"))
    ts = F.when(F.col("_ts_text").rlike(_INTEGER), F.expr("try_cast(_ts_text AS BIGINT)"))
    return (with_text.withColumn("ts_ms", ts)
            .withColumn("parsed", F.col("ts_ms").isNotNull())
            .drop("_ts_text"))


def split_parsed(parsed: DataFrame, keep: list[str]) -> tuple[DataFrame, DataFrame]:
    """(clicks, rejects): parsed rows as typed clicks plus ``keep``; other rows unchanged."""
    clicks = parsed.where(F.col("parsed")).select("user_name", "url", "ts_ms", *keep)
    rejects = parsed.where(~F.col("parsed")).drop("user_name", "url", "ts_ms", "parsed")
    return clicks, rejects


def click_csv_table(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines as the declared click table; blank lines are skipped.

    Fields are trimmed; a missing or blank field is null, and a time that is
    not a whole number in the 64-bit range is null while the row is kept.
    """
    parts = F.split(F.col(line_col), ",", -1)

    def blank_to_null(c: Column) -> Column:
        return F.when(c != "", c)

    rows = lines.where(trim_control(F.col(line_col)) != "")
    out = rows.select(blank_to_null(_field(parts, 0)).alias("user_name"),
                      blank_to_null(_field(parts, 1)).alias("url"),
                      _field(parts, 2).alias("_ts_text"))
    return out.select("user_name", "url", F.when(
        F.col("_ts_text").rlike(_INTEGER), F.expr("try_cast(_ts_text AS BIGINT)")).alias("ts_ms"))


def read_click_csv(spark: SparkSession, path: str, table_name: str | None = None,
                   streaming: bool = False) -> DataFrame:
    """Comma-separated click files under ``path`` as a table of ``CLICK_SCHEMA``.

    The schema is declared, never inferred. The files are read as text so
    the trimming and null rules of :func:`click_csv_table` apply exactly;
    with ``streaming`` new files are picked up as they arrive. When
    ``table_name`` is given the result is registered as a temporary view.
    """
    from tidemark.sources.text import read_text
    table = click_csv_table(read_text(spark, path, streaming=streaming))
    if table_name:
        table.createOrReplaceTempView(table_name)
    return table
