"""Run reference SQL on DuckDB over the same parquet tables and compare results."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import os

import duckdb

from mise.schemas import TABLES


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df):
    return df.columns, [tuple(norm(x) for x in r) for r in df.collect()]


def same_rows(spark_df, data_dir, sql, ordered=False):
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(data_dir, sql)
    d_rows = [tuple(norm(x) for x in r) for r in d_rows]
    assert [c.lower() for c in s_cols] == [c.lower() for c in d_cols]
    if ordered:
        assert s_rows == d_rows
    else:
        missing = collections.Counter(d_rows) - collections.Counter(s_rows)
        extra = collections.Counter(s_rows) - collections.Counter(d_rows)
        assert not missing and not extra, (list(missing.items())[:3], list(extra.items())[:3])
    return len(s_rows)
