"""Comparison of Spark query results with DuckDB reference SQL, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import numpy as np

TABLES = ("game_events", "country_zones", "event_lines", "stat_requests")


def duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
    return con


def _normal(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if isinstance(value, (np.floating,)):
        return _normal(float(value))
    if isinstance(value, (np.integer,)):
        return int(value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, dict):
        return tuple(sorted((k, _normal(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple, np.ndarray)):
        return tuple(_normal(v) for v in value)
    return value


def spark_rows(df) -> Counter:
    return Counter(tuple(_normal(v) for v in row) for row in df.collect())


def duckdb_rows(con: duckdb.DuckDBPyConnection, sql: str) -> Counter:
    result = con.sql(sql)
    rows = result.fetchall()
    return Counter(tuple(_normal(v) for v in row) for row in rows)


def difference(left: Counter, right: Counter, limit: int = 5) -> str:
    only_left = list((left - right).elements())[:limit]
    only_right = list((right - left).elements())[:limit]
    return f"only in Spark ({sum((left - right).values())}): {only_left}\nonly in SQL ({sum((right - left).values())}): {only_right}"
