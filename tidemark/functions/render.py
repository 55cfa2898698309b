"""Text rendering of click events.

Events are rendered as ``Event{user='U', url='X', timestamp=T}`` where T is
the event time in UTC as ``yyyy-MM-dd HH:mm:ss`` followed by a dot and the
millisecond fraction with trailing zeros removed, keeping at least one digit
(``.0`` for a whole second, ``.03`` for 30 ms). A null user or URL is written
as ``null`` inside the quotes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def render_millis(ts_ms: Column | str) -> Column:
    """Epoch milliseconds as UTC ``yyyy-MM-dd HH:mm:ss.f`` text.

    Built from the epoch day (a date, which has no time zone) and the
    millisecond of the day, so the text is UTC whatever the session time zone.
    """
    ts_ms = _c(ts_ms)
    day_ms = F.lit(86_400_000)
    days = F.floor(ts_ms / day_ms).cast("int")
    of_day = F.pmod(ts_ms, day_ms)

    def two(x: Column) -> Column:
        return F.lpad(x.cast("string"), 2, "0")

    clock = F.concat_ws(":", two(F.floor(of_day / 3_600_000)),
                        two(F.floor(F.pmod(of_day, F.lit(3_600_000)) / 60_000)),
                        two(F.floor(F.pmod(of_day, F.lit(60_000)) / 1000)))
    date = F.date_add(F.lit("1970-01-01").cast("date"), days).cast("string")
    frac = F.lpad(F.pmod(ts_ms, F.lit(1000)).cast("string"), 3, "0")
    frac = F.regexp_replace(frac, "0+\\z", "")
    frac = F.when(frac == "", F.lit("0")).otherwise(frac)
    return F.when(ts_ms.isNotNull(), F.concat(date, F.lit(" "), clock, F.lit("."), frac))


def render_event(user: Column | str, url: Column | str, ts_ms: Column | str) -> Column:
    """``Event{user='U', url='X', timestamp=T}`` for one click."""
    return F.concat(
        F.lit("Event{user='"), F.coalesce(_c(user), F.lit("null")),
        F.lit("', url='"), F.coalesce(_c(url), F.lit("null")),
        F.lit("', timestamp="), F.coalesce(render_millis(ts_ms), F.lit("null")),
        F.lit("}"))
