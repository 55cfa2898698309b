"""Exact integer arithmetic for timestamp means.

Epoch-millisecond sums overflow a 64-bit long after a few million rows, so
sums are taken as ``DECIMAL(38,0)`` and divided with SQL ``div``, which
truncates toward zero like JVM integer division and returns a long.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT = "decimal(38,0)"


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def exact_sum(x: Column | str) -> Column:
    """``sum`` of a long column without overflow (an aggregate expression)."""
    return F.sum(_c(x).cast(EXACT))


def exact_int_mean(total: Column | str, count: Column | str) -> Column:
    """``total div count``, truncated toward zero; null when count is 0 or null."""
    return F.call_function("div", _c(total).cast(EXACT),
                           F.nullif(_c(count), F.lit(0)).cast(EXACT))
