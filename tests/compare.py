"""Compare a Spark DataFrame with a DuckDB statement as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

from appmetrics.sources.schemas import TABLES

FLOAT_DIGITS = 9


def duckdb_over(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every input table under ``root`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def canon(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, Decimal):
        return int(v) if v == v.to_integral_value() else round(float(v), FLOAT_DIGITS)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, FLOAT_DIGITS)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def canon_rows(rows) -> list[tuple]:
    out = [tuple(canon(v) for v in r) for r in rows]
    out.sort(key=repr)
    return out


def diff(spark_df, con: duckdb.DuckDBPyConnection, sql: str, show: int = 5) -> str | None:
    """None when equal, else a short description of the first differences."""
    rel = con.execute(sql)
    want_cols = [d[0] for d in rel.description]
    want = canon_rows(rel.fetchall())
    if list(spark_df.columns) != want_cols:
        return f"columns differ: spark {spark_df.columns} vs sql {want_cols}"
    got = canon_rows(spark_df.collect())
    if got == want:
        return None
    from collections import Counter

    g, w = Counter(got), Counter(want)
    extra = list((g - w).elements())[:show]
    missing = list((w - g).elements())[:show]
    return f"rows spark={len(got)} sql={len(want)}; only in spark {extra}; only in sql {missing}"
