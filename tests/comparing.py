"""Comparing a DataFrame with what DuckDB makes of a SQL statement over the same tables."""

from __future__ import annotations

import collections
import datetime
import os

import duckdb

TABLES = ["page_views", "click_log", "word_lines", "topic_messages", "user_info",
          "user_changes", "purchases", "table_snapshots"]


def duck(sql: str, tables_dir: str) -> list[tuple]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def multiset(rows) -> collections.Counter:
    return collections.Counter(norm(tuple(r)) for r in rows)


def assert_same_rows(df, sql: str, tables_dir: str) -> None:
    got = multiset(df.collect())
    want = multiset(duck(sql, tables_dir))
    assert sum(got.values()) == sum(want.values())
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])
