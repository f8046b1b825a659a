"""Multiset comparison of Spark results with DuckDB results."""

from __future__ import annotations

import collections
import datetime as dt

import duckdb

from harmonia.sources.catalogue import CATALOGUE_TABLES, table_path


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.astimezone(dt.timezone.utc)
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df) -> collections.Counter:
    return collections.Counter(tuple(_norm(x) for x in row) for row in df.collect())


def duckdb_connection(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in CATALOGUE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(tables_dir, name)}')")
    return con


def rows_of_sql(con, sql: str) -> tuple[list[str], collections.Counter]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, collections.Counter(tuple(_norm(x) for x in row) for row in cur.fetchall())


def assert_same(df, con, sql: str):
    cols, expected = rows_of_sql(con, sql)
    assert df.columns == cols, (df.columns, cols)
    got = rows_of_spark(df)
    if got != expected:
        extra = list((got - expected).items())[:5]
        missing = list((expected - got).items())[:5]
        raise AssertionError(f"rows differ: {sum(got.values())} vs {sum(expected.values())}; "
                             f"extra {extra}; missing {missing}")
