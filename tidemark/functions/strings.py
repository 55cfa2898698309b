"""String expressions with JVM (Java) semantics.

Click data is produced by JVM services, so splitting, lengths and hash codes
follow Java's rules rather than Spark's defaults:

* ``String.split`` drops trailing empty strings; Spark's ``split`` keeps them.
* ``String.length`` counts UTF-16 code units; Spark's ``length`` counts code
  points, so a character outside the Basic Multilingual Plane differs.
* ``String.hashCode`` is ``h = 31 * h + unit`` over UTF-16 units, wrapped to
  32 bits; Spark's ``hash`` is Murmur3 and differs.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_TWO_32 = 4294967296
_TWO_31 = 2147483648


def _java_regex_literal(sep: str) -> str:
    """Quote ``sep`` so Java's regex engine reads it literally."""
    return "\\Q" + sep + "\\E"


def java_split(s: Column | str, sep: str) -> Column:
    """Split ``s`` at every literal ``sep`` as Java's ``String.split`` does.

    Empty strings at the end are dropped, empty strings elsewhere are kept;
    an empty input gives one empty string and an input made only of
    separators gives an empty array. Null gives null.
    """
    s = F.col(s) if isinstance(s, str) else s
    quoted = _java_regex_literal(sep)
    # \z is the absolute end; $ would also match before a final line break.
    stripped = F.regexp_replace(s, "(" + quoted + ")+\\z", "")
    return (F.when(s == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, quoted, -1)))


def trim_control(s: Column | str) -> Column:
    """Trim leading and trailing characters with code point 32 or below.

    That is Java's ``String.trim``: spaces, tabs, carriage returns and other
    control characters.
    """
    s = F.col(s) if isinstance(s, str) else s
    return F.regexp_replace(s, "\\A[\\x00-\\x20]+|[\\x00-\\x20]+\\z", "")


def utf16_length(s: Column | str) -> Column:
    """Length in UTF-16 code units (Java ``String.length``); null stays null."""
    s = F.col(s) if isinstance(s, str) else s
    return (F.octet_length(F.encode(s, "UTF-16BE")) / 2).cast("int")


def jvm_string_hash(s: Column | str) -> Column:
    """The JVM ``String.hashCode`` of ``s`` as a signed 32-bit integer.

    Computed from the UTF-16BE bytes: each 4-hex-digit group is one code
    unit, folded with ``h = (31 * h + unit) mod 2^32``; the result is read as
    signed. The empty string gives 0 and null gives null.
    """
    s = F.col(s) if isinstance(s, str) else s
    units = F.transform(
        F.regexp_extract_all(F.hex(F.encode(s, "UTF-16BE")), F.lit("(.{4})"), 1),
        lambda u: F.conv(u, 16, 10).cast("bigint"))
    h = F.aggregate(units, F.lit(0).cast("bigint"),
                    lambda acc, u: F.pmod(acc * 31 + u, F.lit(_TWO_32)))
    return (h - F.lit(_TWO_32) * F.floor(h / _TWO_31)).cast("int")


JVM_STRING_HASH_SQL_BODY = (
    "(SELECT CAST(h - 4294967296 * (h DIV 2147483648) AS INT) FROM ("
    "SELECT aggregate(transform(regexp_extract_all(hex(encode(s, 'UTF-16BE')), "
    "'(.{4})', 1), u -> CAST(conv(u, 16, 10) AS BIGINT)), 0L, "
    "(acc, u) -> pmod(acc * 31 + u, 4294967296L)) AS h))"
)


def register_jvm_string_hash(spark: SparkSession, name: str = "jvm_string_hash") -> str:
    """Register the JVM string hash as a SQL function ``name(s STRING) -> INT``.

    It is a SQL function, so Catalyst inlines its body and the hash stays a
    native, code-generated expression (no Python in the row path).
    """
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS INT "
              f"RETURN {JVM_STRING_HASH_SQL_BODY}")
    return name
