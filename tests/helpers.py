"""Helpers for tests: load the test tables into DuckDB and compare results as multisets."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = (
    "corpus_lines",
    "link_lines",
    "weighted_link_lines",
    "set_lines",
    "documents",
    "benchmark",
    "lineitem",
)


def data_root(scale: str) -> str:
    """Folder of one scale of the test tables, e.g. ``sf0.01``, under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "tolist"):
        return _norm(value.tolist())
    if hasattr(value, "item"):
        return value.item()
    return value


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in df.collect()), key=repr)


def rows_of_sql(con, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()), key=repr)


def assert_same_rows(spark_rows: list[tuple], sql_rows: list[tuple]) -> None:
    assert len(spark_rows) == len(sql_rows), (len(spark_rows), len(sql_rows))
    have = set(spark_rows)
    missing = [r for r in sql_rows if r not in have]
    assert not missing, missing[:5]
    assert spark_rows == sql_rows
