"""Comparing Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as _dt
import os
from collections import Counter

import duckdb

TABLES = (
    "live_clients",
    "live_invoices",
    "archived_clients",
    "archived_invoices",
    "invoice_intake",
    "client_signups",
    "report_requests",
    "customer",
    "orders",
)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        path = os.path.join(folder, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, _dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def rows_of(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(spark_rows, duck_rows, name: str) -> None:
    left, right = rows_of(spark_rows), rows_of(duck_rows)
    if left != right:
        only_spark = list((left - right).elements())[:5]
        only_duck = list((right - left).elements())[:5]
        raise AssertionError(
            f"{name}: {sum(left.values())} Spark rows vs {sum(right.values())} SQL rows; "
            f"only in Spark {only_spark}; only in SQL {only_duck}"
        )
