"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ["click_events", "click_log", "app_payments", "provider_payments", "user_actions",
          "action_rules", "text_lines"]


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == int(v) else float(v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    return v


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def rows_of(df) -> tuple[list[str], Counter]:
    return df.columns, Counter(tuple(norm(v) for v in r) for r in df.collect())


def sql_rows(con, sql: str) -> tuple[list[str], Counter]:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, Counter(tuple(norm(v) for v in r) for r in res.fetchall())


def assert_same(df, con, sql: str) -> None:
    cols, got = rows_of(df)
    dcols, want = sql_rows(con, sql)
    assert cols == dcols
    missing, extra = want - got, got - want
    assert not missing and not extra, (list(missing.items())[:3], list(extra.items())[:3])
