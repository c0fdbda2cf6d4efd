"""Helpers that compare a Spark result with a DuckDB reference statement."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame, Row

TABLES = [
    "play_messages",
    "history_files",
    "artist_catalog",
    "track_catalog",
    "listener_profiles",
    "report_requests",
    "cached_reports",
]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def normal(value):
    """A hashable, comparable form of one value from Spark or DuckDB."""
    if isinstance(value, Row):
        return normal(value.asDict(recursive=False))
    if isinstance(value, dict):
        return tuple(sorted((k, normal(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(normal(v) for v in value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, decimal.Decimal):
        return int(value) if value == value.to_integral_value() else float(value)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    return value


def spark_rows(df: DataFrame) -> Counter:
    return Counter(tuple(normal(v) for v in row) for row in df.collect())


def duck_rows(con, sql: str) -> Counter:
    return Counter(tuple(normal(v) for v in row) for row in con.execute(sql).fetchall())


def json_column(rows: Counter, index: int) -> Counter:
    """Rows with the JSON text at ``index`` replaced by its parsed form."""
    out: Counter = Counter()
    for row, n in rows.items():
        parsed = normal(json.loads(row[index])) if row[index] is not None else None
        out[row[:index] + (parsed,) + row[index + 1 :]] += n
    return out


def diff(expected: Counter, actual: Counter, limit: int = 5) -> str:
    missing = list((expected - actual).elements())[:limit]
    extra = list((actual - expected).elements())[:limit]
    return f"missing {missing}\nextra {extra}"
