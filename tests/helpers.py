"""Comparing Spark results with DuckDB reference results."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import duckdb

from tests.conftest import PROJECT_TABLES


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return ("n", v.normalize() if v == v else v)
    if isinstance(v, float):
        return ("n", Decimal(repr(v)).normalize())
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", Decimal(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v)
    return ("v", v)


def normalize(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=repr)


def spark_rows(df) -> list[tuple]:
    return normalize([tuple(r) for r in df.collect()])


def sql_rows(con, sql: str) -> list[tuple]:
    return normalize(con.execute(sql).fetchall())


def diff(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    from collections import Counter
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"spark-only {only_a}\nsql-only {only_b}"
