"""Comparison helpers for tests."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ("log_lines", "log_files", "log_messages", "group_offsets")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with a view per table of the data set folder."""
    con = duckdb.connect()
    for table in TABLES:
        path = os.path.join(folder, f"{table}.parquet")
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, bytearray):
        return bytes(value)
    return value


def rows_of(df) -> list[tuple]:
    """Rows of a Spark DataFrame as comparable tuples, sorted."""
    return sorted((tuple(_norm(v) for v in row) for row in df.collect()), key=repr)


def duck_rows(con, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()),
                  key=repr)
