"""File sinks: comma-separated tables and rolling UTF-8 text part files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.render import render_event
from tidemark.sinks.rolling import DEFAULT_MAX_BYTES, RollingText

# A part file of a batch table holds at most this many lines.
DEFAULT_MAX_RECORDS_PER_FILE = 1_000_000

# Marker for null fields in CSV tables, distinct from the empty string.
NULL_MARK = "\\N"

# Quotes are escaped by doubling, so backslashes are left to _escaped; white space counts.
_CSV = {"header": "false", "nullValue": NULL_MARK, "escape": '"',
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _escaped(df: DataFrame) -> DataFrame:
    """Text columns with backslashes and line ends written as ``\\\\``, ``\\n`` and ``\\r``."""
    def escape(c):
        for raw, written in (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r")):
            c = F.replace(c, F.lit(raw), F.lit(written))
        return c
    return df.select(*[escape(F.col(n)).alias(n) if t == "string" else F.col(n) for n, t in df.dtypes])


def _unescaped(df: DataFrame) -> DataFrame:
    """The reverse of :func:`_escaped`."""
    def line_ends(part):
        return F.replace(F.replace(part, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r"))

    def unescape(c):
        return F.array_join(F.transform(F.split(c, r"\\\\", -1), line_ends), "\\")
    return df.select(*[unescape(F.col(n)).alias(n) if t == "string" else F.col(n) for n, t in df.dtypes])


def write_csv_table(df: DataFrame, path: str, schema: str) -> None:
    """Write ``df`` as headerless comma-separated files with the declared ``schema``.

    Columns are cast to the schema first, so the files match the table
    declaration. Null is written as ``\\N`` and the empty string as ``""``, so
    both read back unchanged with :func:`read_csv_table`.
    """
    cols = [c.strip().split(" ", 1) for c in schema.split(",")]
    out = df.select(*[F.col(name).cast(dtype).alias(name) for name, dtype in cols])
    _escaped(out).write.mode("errorifexists").options(**_CSV).csv(path)


def read_csv_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a table written by :func:`write_csv_table` with its declared schema."""
    return _unescaped(spark.read.schema(schema).options(**_CSV).csv(path))


def rendered_clicks(clicks: DataFrame) -> DataFrame:
    """Clicks rendered as ``Event{...}`` text lines in column ``line``."""
    return clicks.select(render_event("user_name", "url", "ts_ms").alias("line"))


def write_text_parts(lines: DataFrame, path: str,
                     max_records_per_file: int = DEFAULT_MAX_RECORDS_PER_FILE) -> None:
    """Write ``line`` as UTF-8 text part files, rolling every ``max_records_per_file`` lines."""
    (lines.select("line").write.mode("errorifexists")
     .option("maxRecordsPerFile", max_records_per_file).text(path))


def stream_text_parts(lines: DataFrame, path: str, checkpoint: str,
                      roll_interval: str = "5 minutes", max_bytes: int = DEFAULT_MAX_BYTES,
                      available_now: bool = False):
    """Continuously write ``line`` as text part files of at most ``max_bytes`` bytes.

    Each trigger (every ``roll_interval``) finishes its files, so no file
    stays open longer than the interval. Readers see only finished files, and a
    restart neither loses nor repeats lines (see :mod:`tidemark.sinks.rolling`).
    """
    lines.sparkSession.dataSource.register(RollingText)
    writer = (lines.select("line").writeStream.format("rolling_text")
              .option("path", path).option("checkpointLocation", checkpoint).option("maxBytes", max_bytes))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=roll_interval))
    return writer.start()


def read_text_parts(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the finished part files under ``path``."""
    return (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
            .withColumnRenamed("value", "line"))


def stream_csv_table(df: DataFrame, path: str, checkpoint: str, schema: str,
                     available_now: bool = False):
    """Append a stream to a declared CSV table (same encoding as :func:`write_csv_table`)."""
    cols = [c.strip().split(" ", 1) for c in schema.split(",")]
    out = df.select(*[F.col(name).cast(dtype).alias(name) for name, dtype in cols])
    writer = (_escaped(out).writeStream.format("csv").option("path", path)
              .option("checkpointLocation", checkpoint).options(**_CSV))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
