"""Paths of the test tables, DuckDB views over them, and comparison of their rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

AIRPORT_AND_LOGS = ["terminal", "airline", "lounges", "secondary_flight_details", "flight_details",
                    "customers", "hangars", "staff", "staff_terminal", "change_log", "grant_log",
                    "access_log"]


def data_dir(name: str) -> str:
    """A scale folder (sf0.001, sf0.01, sf0.1) under $TEST_DATA_DIR, or its odd-rows copy."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(path: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in AIRPORT_AND_LOGS:
        file = os.path.join(path, f"{name}.parquet")
        if os.path.exists(file):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def rows_of_duck(con, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in con.sql(sql).fetchall()), key=_key)


def assert_same_rows(df, con, sql: str):
    assert df.columns == con.sql(sql).columns
    got, want = rows_of_spark(df), rows_of_duck(con, sql)
    assert len(got) == len(want), f"row counts differ: {len(got)} != {len(want)}"
    assert got == want
