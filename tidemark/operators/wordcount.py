"""Word counts over lines of text, split on single spaces as the JVM does."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.strings import java_split
from tidemark.operators.prefix import count_of, prefix_scan


def words(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row per word occurrence with its 0-based position in the line."""
    return lines.select("*", F.posexplode(java_split(line_col, " ")).alias("pos", "word"))


def batch_word_count(lines: DataFrame) -> DataFrame:
    """Final count per exact word (partial counts are combined before the shuffle)."""
    return (lines.select(F.explode(java_split("line", " ")).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("cnt")))


def running_word_count(lines: DataFrame) -> DataFrame:
    """Per word occurrence in (line_id, pos) order, the word's count so far.

    A very frequent word is split into line ranges by the prefix scan, so it
    does not run in one task.
    """
    occ = words(lines.select("line_id", "line")).select("line_id", "pos", "word")
    out = prefix_scan(occ, ["word"], ["line_id", "pos"], {"cnt": count_of("*")})
    return out.select("line_id", F.col("pos").cast("int"), "word", F.col("cnt").cast("bigint"))
