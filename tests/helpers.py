"""Comparison helpers: Spark rows and DuckDB rows as plain, order-free values."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("activity", "tags", "cities", "places", "place_events", "api_requests", "api_responses")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, dict):
        if set(v) == {"key", "value"}:
            return ("kv", norm(v["key"]), norm(v["value"]))
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def _map_pairs(v):
    return None if v is None else ("map", tuple(sorted((k, norm(x)) for k, x in v.items())))


def spark_rows(df) -> Counter:
    """Rows as plain values; top-level maps become sorted (key, value) pairs."""
    maps = {i for i, f in enumerate(df.schema.fields) if f.dataType.typeName() == "map"}
    return Counter(
        tuple(_map_pairs(v) if i in maps else norm(v) for i, v in enumerate(r)) for r in df.collect()
    )


def duck_rows(con, sql: str) -> Counter:
    """Rows as plain values; top-level MAP columns become sorted (key, value) pairs."""
    cur = con.execute(sql)
    maps = {i for i, d in enumerate(cur.description) if str(d[1]).upper().startswith("MAP")}
    return Counter(
        tuple(_map_pairs(v) if i in maps else norm(v) for i, v in enumerate(r)) for r in cur.fetchall()
    )


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"spark-only ({sum((a - b).values())}): {only_a}\nsql-only ({sum((b - a).values())}): {only_b}"
