"""Helpers that compare a Spark result with DuckDB reference SQL over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["subscriptions", "viewer_sessions", "view_countries", "payment_methods", "error_causes", "report_periods",
          "catalogue", "subscriptions_before", "stream_log"]


def duckdb_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalise(rows) -> list[tuple]:
    """Rows as sorted tuples of plain values (floats to 6 decimals, booleans as 0/1)."""
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def duckdb_rows(con: duckdb.DuckDBPyConnection, sql: str) -> list[tuple]:
    return normalise(con.execute(sql).fetchall())


def spark_rows(df) -> list[tuple]:
    return normalise(df.collect())


def diff(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    sa, sb = set(a), set(b)
    return (f"{len(a)} vs {len(b)} rows; only spark: {sorted(sa - sb, key=repr)[:limit]}; "
            f"only sql: {sorted(sb - sa, key=repr)[:limit]}")
