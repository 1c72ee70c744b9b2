"""Helpers to compare a Spark result with a reference SQL result as multisets."""

from __future__ import annotations

import math
from datetime import date, datetime

import duckdb

VIEW_TABLES = ["shopper_feed", "catalog_feed", "shop_events", "catalog_changes", "rec_log", "lookup_requests",
               "model_registry", "model_run_items", "table_files"]


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in VIEW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    return con


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits) + 0.0
    if hasattr(value, "asDict"):
        return tuple(_norm(v, digits) for v in value.asDict().values())
    if isinstance(value, dict):
        return tuple(_norm(v, digits) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, date):
        return value
    return value


def _key(row):
    return tuple((v is None, str(type(v)), str(v)) for v in row)


def normalized(rows, digits: int = 6) -> list:
    return sorted((tuple(_norm(v, digits) for v in row) for row in rows), key=_key)


def spark_rows(df) -> list:
    return [tuple(r) for r in df.collect()]


def sql_rows(con, sql: str) -> tuple[list[str], list]:
    rel = con.execute(sql)
    columns = [d[0] for d in rel.description]
    return columns, rel.fetchall()


def assert_same(df, con, sql: str, digits: int = 6) -> None:
    columns, expected = sql_rows(con, sql)
    assert df.columns == columns, f"columns {df.columns} != {columns}"
    got = normalized(spark_rows(df), digits)
    want = normalized(expected, digits)
    assert len(got) == len(want), f"{len(got)} rows != {len(want)} expected"
    for i, (g, w) in enumerate(zip(got, want)):
        assert _close(g, w), f"row {i}: {g} != {w}"


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b
