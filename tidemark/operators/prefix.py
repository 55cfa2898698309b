"""Skew-safe running (prefix) aggregates in arrival or event-time order.

Many click jobs need "the value so far" per key: running counts, the first
URL, the largest timestamp, the previous action, or the watermark in force
when a row arrived (a prefix over the whole table). The direct plan,
``Window.partitionBy(key).orderBy(seq)``, sends every row of a key to one
task; a hot account holding a third of the feed, or a whole-table prefix,
would then run in a single task.

``prefix_scan`` keeps the result exact and splits the work:

1. A small job counts the rows. Above ``rows_per_chunk`` rows, a quantile
   sketch of the order column gives boundaries between ranges of equal size;
   scans over the same input can share them (:func:`equal_ranges`).
2. Keys with more than ``rows_per_chunk`` rows are "hot". Their number is at
   most ``count / rows_per_chunk`` (a million keys for a trillion rows), so
   their list is broadcast with a proven size bound.
3. Rows of hot keys are cut at these boundaries into "chunks" of about
   ``rows_per_chunk`` rows of the whole table each, however uneven the values
   are; cold keys form one chunk. The running value inside each (key, chunk)
   is a bounded window.
4. Hot chunks are reduced to one summary row each; a window over those
   summaries (at most one row per chunk for a key) gives the total of all
   earlier chunks, which is joined back on (key, chunk) and combined.

Only associative aggregates are offered (count, sum, max, min); maxima and
minima of structs give arg-max style results, such as "the row with the
greatest seq so far" or "the first URL by seq".
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_CHUNK = 1 << 20
# Above this many ranges, each takes more rows instead: the boundaries are part of the plan.
MOST_RANGES = 10_000
# Session setting that overrides the default chunk size for every job.
ROWS_PER_CHUNK_CONF = "tidemark.prefix.rowsPerChunk"


def rows_per_chunk_of(df: DataFrame, rows_per_chunk: int | None) -> int:
    """The chunk size to use: the argument, else the session setting, else the default."""
    if rows_per_chunk:
        return rows_per_chunk
    value = df.sparkSession.conf.get(ROWS_PER_CHUNK_CONF, None)
    return int(value) if value else DEFAULT_ROWS_PER_CHUNK


@dataclass(frozen=True)
class Running:
    """One running aggregate: ``kind`` is count, sum, max or min of ``expr``."""

    kind: str
    expr: Column

    def window_value(self, w) -> Column:
        return _AGG[self.kind](self.expr).over(w)

    def total(self) -> Column:
        return _AGG[self.kind](self.expr)

    def merge_prev(self, col: Column) -> Column:
        """Aggregate that folds earlier chunk totals into one value."""
        return _MERGE[self.kind](col)

    def combine(self, inner: Column, prev: Column) -> Column:
        if self.kind == "count":
            return F.coalesce(inner, F.lit(0)) + F.coalesce(prev, F.lit(0))
        if self.kind == "sum":
            total = F.coalesce(inner, F.lit(0)) + F.coalesce(prev, F.lit(0))
            return F.when(inner.isNotNull() | prev.isNotNull(), total)
        if self.kind == "max":
            return F.greatest(inner, prev)
        return F.least(inner, prev)


_AGG = {"count": F.count, "sum": F.sum, "max": F.max, "min": F.min}
_MERGE = {"count": F.sum, "sum": F.sum, "max": F.max, "min": F.min}


def count_of(expr: Column | str = "*") -> Running:
    """Running number of rows (``"*"``) or of non-null values of ``expr``."""
    if isinstance(expr, str):
        expr = F.lit(1) if expr == "*" else F.col(expr)
    return Running("count", expr)


def sum_of(expr: Column | str) -> Running:
    return Running("sum", F.col(expr) if isinstance(expr, str) else expr)


def max_of(expr: Column | str) -> Running:
    return Running("max", F.col(expr) if isinstance(expr, str) else expr)


def min_of(expr: Column | str) -> Running:
    return Running("min", F.col(expr) if isinstance(expr, str) else expr)


def _key_columns(keys: list[str]) -> tuple[list[Column], list[str]]:
    """Non-null stand-ins for the keys, so null is an ordinary key value.

    Each key becomes (text form with null as '', null flag); plain equality on
    the pair equals null-safe equality on the key, and every partitioning and
    join below uses the same columns, so Spark can reuse one exchange.
    """
    cols, names = [], []
    for i, k in enumerate(keys):
        cols.append(F.coalesce(F.col(k).cast("string"), F.lit("")).alias(f"_pk{i}"))
        cols.append(F.col(k).isNull().alias(f"_pn{i}"))
        names += [f"_pk{i}", f"_pn{i}"]
    return cols, names


def _constants(values: Sequence[float], kind: str) -> Column:
    """An array of constants; one expression, however many there are."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(f"array<{kind}>")


def equal_ranges(df: DataFrame, lead: str, rows_per_chunk: int | None = None) -> tuple[int, ...]:
    """Ascending boundaries that cut ``df`` into ranges of ``lead`` with about equal rows.

    None are needed, and no sketch is made, for up to ``rows_per_chunk``
    rows. A range begins with its boundary. Rows with the same ``lead`` stay
    together.
    """
    ranges = min(MOST_RANGES, -(-df.count() // rows_per_chunk_of(df, rows_per_chunk)))
    if ranges <= 1:
        return ()
    shares = _constants([k / ranges for k in range(1, ranges)], "double")
    cuts = df.agg(F.percentile_approx(lead, shares, 10 * ranges)).first()[0]
    return tuple(sorted(set(cuts or ())))


def range_of(lead: Column, bounds: tuple[int, ...]) -> Column:
    """Number of ``bounds`` at or below ``lead``, by binary search."""
    if not bounds:
        return F.lit(0)
    known = _constants(bounds, "bigint")
    strides = _constants([1 << k for k in reversed(range(len(bounds).bit_length()))], "int")
    return F.aggregate(strides, F.lit(0), lambda found, stride: F.when(
        F.get(known, found + stride - 1) <= lead, found + stride).otherwise(found))


def assign_chunks(df: DataFrame, keys: list[str], lead: str, *,
                  rows_per_chunk: int | None = None, bounds: tuple[int, ...] | None = None,
                  counted: DataFrame | None = None):
    """Add null-safe key stand-ins, a ``_hot`` flag and a ``_chunk`` number.

    Rows of keys with more than ``rows_per_chunk`` rows (all rows when
    ``keys`` is empty) get the number of the range of ``lead`` they fall in;
    other keys get chunk 0. ``bounds`` are the boundaries where they are known,
    from ``df`` itself or from a table that holds its rows (see
    :func:`equal_ranges`). Rows per key are counted in ``counted``, by default
    ``df``: where ``df`` is costly to compute, a table that holds its rows saves
    computing it twice. Returns the frame, the names of the key stand-in
    columns and the number of chunks.
    """
    rows_per_chunk = rows_per_chunk_of(df, rows_per_chunk)
    if bounds is None:
        bounds = equal_ranges(df, lead, rows_per_chunk)
    kcols, knames = _key_columns(keys)
    base = df.select("*", *kcols)
    if not bounds:
        return base.withColumn("_hot", F.lit(False)).withColumn("_chunk", F.lit(0)), knames, 1
    if keys:
        rows = base if counted is None else counted.select(*kcols)
        hot = (rows.groupBy(*knames).count()
               .where(F.col("count") > rows_per_chunk)
               .select(*knames, F.lit(True).alias("_hot")))
        # At most count / rows_per_chunk rows: safe to broadcast.
        base = base.join(F.broadcast(hot), knames, "left")
        base = base.withColumn("_hot", F.coalesce(F.col("_hot"), F.lit(False)))
    else:
        base = base.withColumn("_hot", F.lit(True))
    base = base.withColumn("_chunk", F.when(F.col("_hot"), range_of(F.col(lead), bounds))
                           .otherwise(F.lit(0)))
    return base, knames, len(bounds) + 1


def prefix_scan(df: DataFrame, keys: list[str], order: list[str],
                aggs: dict[str, Running], *, inclusive: bool = True,
                rows_per_chunk: int | None = None, bounds: tuple[int, ...] | None = None,
                counted: DataFrame | None = None) -> DataFrame:
    """Add one column per entry of ``aggs``: its value over the key's rows so far.

    ``order`` lists the order columns; the first must be integral and is
    used to cut chunks, and together they must order rows uniquely within a
    key. With ``inclusive`` the current row counts, otherwise only earlier
    rows do (a count is then 0 and other aggregates null for a key's first
    row). ``keys`` may be empty for a prefix over the whole input. Key
    columns are compared null-safely: null is its own key. ``bounds`` are known
    boundaries of the first order column (see :func:`equal_ranges`), ``counted`` a
    cheaper table with the rows of ``df`` (see :func:`assign_chunks`).
    """
    base, knames, _ = assign_chunks(df, keys, order[0], rows_per_chunk=rows_per_chunk, bounds=bounds,
                                    counted=counted)
    part = knames + ["_chunk"]
    frame_end = Window.currentRow if inclusive else -1
    w_in = (Window.partitionBy(*part).orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, frame_end))
    inner = base.select("*", *[a.window_value(w_in).alias(f"_in_{name}")
                               for name, a in aggs.items()])

    totals = (base.where(F.col("_hot")).groupBy(*part)
              .agg(*[a.total().alias(f"_t_{name}") for name, a in aggs.items()]))
    w_prev = (Window.partitionBy(*knames).orderBy("_chunk")
              .rowsBetween(Window.unboundedPreceding, -1))
    prev = totals.select(*part, *[a.merge_prev(F.col(f"_t_{name}")).over(w_prev)
                                  .alias(f"_pv_{name}") for name, a in aggs.items()])
    joined = inner.join(prev, part, "left")
    out = joined.select(*df.columns, *[
        a.combine(F.col(f"_in_{name}"), F.col(f"_pv_{name}")).alias(name)
        for name, a in aggs.items()])
    return out
