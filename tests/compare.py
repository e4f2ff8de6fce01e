"""Compare a Spark result with a DuckDB query as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "order_lines",
    "order_landing",
    "customer_master",
    "product_catalog",
    "web_events",
    "lake_files",
    "summary_exports",
]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, places)
    if isinstance(v, int):
        return float(v) if abs(v) < 2**53 else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def assert_same_rows(spark_df, tables_dir: str, sql: str, places: int = 6, ignore: tuple[str, ...] = ()) -> int:
    cols, expected = duckdb_rows(tables_dir, sql)
    keep = [c for c in spark_df.columns if c not in ignore]
    assert [c for c in cols if c not in ignore] == keep, (cols, spark_df.columns)
    got = spark_df.select(*keep).collect()
    idx = [cols.index(c) for c in keep]
    exp = Counter(tuple(_norm(r[i], places) for i in idx) for r in expected)
    act = Counter(tuple(_norm(v, places) for v in r) for r in got)
    missing = exp - act
    extra = act - exp
    assert not missing and not extra, (
        f"{sum(missing.values())} expected rows missing, {sum(extra.values())} unexpected; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}"
    )
    return len(got)
