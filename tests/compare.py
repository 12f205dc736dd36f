"""Helpers that compare a job's DataFrame with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("category", "actor", "film_category", "film_list", "inventory", "patron", "rental")


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df, places: int = 9) -> list:
    return sorted((tuple(_norm(v, places) for v in r) for r in df.collect()), key=repr)


def rows_of_duck(con, sql: str, places: int = 9) -> list:
    return sorted((tuple(_norm(v, places) for v in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same(df, con, sql: str, places: int = 9) -> None:
    got = rows_of_spark(df, places)
    want = rows_of_duck(con, sql, places)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    got_set, want_set = set(got), set(want)
    extra = [r for r in got if r not in want_set][:5]
    missing = [r for r in want if r not in got_set][:5]
    assert not extra and not missing, f"unexpected {extra}; missing {missing}"
