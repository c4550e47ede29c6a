"""Comparing a Spark result with reference SQL run in DuckDB, as multisets."""

from __future__ import annotations

import collections
import datetime

import duckdb

TABLES = ("posts", "word_lists", "feed_lines", "subscriptions")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def _norm(v, digits):
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, float):
        return round(v, digits)
    return v


def multiset(rows, idx, digits=9):
    return collections.Counter(tuple(_norm(r[i], digits) for i in idx) for r in rows)


def assert_same(df, con, sql: str, digits: int = 9):
    """``df`` and ``sql`` return the same multiset of rows over ``df``'s columns."""
    cols = df.columns
    got = multiset(df.collect(), cols, digits)
    rel = con.sql(sql)
    want = multiset(rel.fetchall(), [rel.columns.index(c) for c in cols], digits)
    only_spark = list((got - want).items())[:5]
    only_sql = list((want - got).items())[:5]
    assert got == want, f"only in Spark: {only_spark}; only in SQL: {only_sql}"
