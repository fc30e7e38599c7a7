"""Comparing a Spark result with equivalent SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["captures", "search_pages", "detail_pages", "jobs", "skill_files", "search_terms"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def rows_of_sql(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    picked = [names.index(c) for c in columns]
    return sorted((tuple(_norm(r[i]) for i in picked) for r in rel.fetchall()), key=repr)


def assert_same(df, folder: str, sql: str):
    """The DataFrame holds exactly the rows the SQL returns (columns matched by name)."""
    got = rows_of_spark(df)
    want = rows_of_sql(duck(folder), sql, df.columns)
    missing = [r for r in want if r not in set(got)]
    extra = [r for r in got if r not in set(want)]
    assert len(got) == len(want) and not missing and not extra, (
        f"{len(got)} vs {len(want)} rows; missing {missing[:5]}; extra {extra[:5]}")
