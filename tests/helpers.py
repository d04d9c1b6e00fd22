"""Comparison helpers: a Spark result against DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os
from datetime import datetime, timezone
from decimal import Decimal

import duckdb

TABLES = (
    "persons_changes",
    "addresses_changes",
    "companies_changes",
    "persons_companies_changes",
    "users_changes",
    "posts_changes",
    "change_messages",
    "register_messages",
    "replication_specs",
)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Order-insensitive multiset equality with a readable failure."""
    a = sorted(actual, key=repr)
    e = sorted(expected, key=repr)
    if a != e:
        ea, ee = set(map(repr, a)), set(map(repr, e))
        only_a = [x for x in a if repr(x) not in ee][:5]
        only_e = [x for x in e if repr(x) not in ea][:5]
        raise AssertionError(
            f"rows differ: {len(a)} vs {len(e)} expected\nonly in result: {only_a}\nonly expected: {only_e}"
        )


def assert_matches_sql(df, con, sql: str) -> None:
    same_rows(spark_rows(df), duck_rows(con, sql))
