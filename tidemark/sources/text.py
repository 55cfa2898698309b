"""Text files as one row per line, batch or streaming.

Lines are split on ``\\n`` only, so a trailing carriage return stays part of
the line. Files laid out in ``name=value`` folders keep that value as a
column (e.g. ``file_name``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_text(spark: SparkSession, path: str, streaming: bool = False,
              schema: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read every line of the text files under ``path`` as column ``line``.

    Pass ``schema`` when the folder has partition columns, for example
    ``"value string, file_name string"``: stream sources do not discover them,
    and a batch read would take folder names like ``007`` for numbers.
    """
    if streaming:
        reader = spark.readStream.option("lineSep", "\n")
        if schema:
            reader = reader.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        df = reader.text(path)
    else:
        reader = spark.read.option("lineSep", "\n")
        df = (reader.schema(schema) if schema else reader).text(path)
    return df.withColumnRenamed("value", "line")


def write_lines_by_file(lines: DataFrame, path: str, file_col: str = "file_name") -> None:
    """Write lines as text files, one folder per value of ``file_col``."""
    lines.select("line", file_col).write.partitionBy(file_col).option("lineSep", "\n").text(path)


def text_scan(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Lines with the file they came from, for a folder written by :func:`write_lines_by_file`."""
    df = read_text(spark, path, streaming=streaming, schema="value string, file_name string")
    return df.select("line", "file_name")
