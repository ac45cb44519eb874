"""Order-free comparison of query results from Spark and DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

VIEWS = ["game_messages", "players", "offset_commits", "store_items"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in VIEWS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def norm(v, places: int = 6):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return round(float(v), 4)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, places)
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return str(v)


def rows_of(records, columns: list[str] | None = None):
    out = []
    for r in records:
        values = [r[c] for c in columns] if columns else list(r)
        out.append(tuple(norm(v) for v in values))
    return out


def spark_rows(df):
    return rows_of([row.asDict(recursive=True) for row in df.collect()], df.columns)


def duck_rows(con, sql: str, columns: list[str]):
    rel = con.sql(sql)
    names = rel.columns
    return rows_of([dict(zip(names, r)) for r in rel.fetchall()], columns)


def diff(left, right, limit: int = 5) -> str:
    a, b = Counter(left), Counter(right)
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"spark-only {len(list((a - b).elements()))}: {only_a}\nsql-only {len(list((b - a).elements()))}: {only_b}"


def same(left, right) -> bool:
    return Counter(left) == Counter(right)
