"""Shared test helpers: the table folders, DuckDB over the same Parquet files, and
an order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLE_NAMES = [
    "shop_feed", "products", "order_items", "card_txns", "watched_customers", "lost_cards", "trades", "trips",
    "web_visits", "wiki_feed", "txn_changes", "friend_edges", "documents",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    """``name`` is ``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd`` (small tables with nulls and repeats)."""
    return os.path.join(data_root(), name)


def duck(tables: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(tables, f"{name}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, decimal.Decimal):
        return ("d", format(value.normalize(), "f") if value == value else "nan")
    if isinstance(value, float):
        if math.isnan(value):
            return ("f", "nan")
        return ("f", float(f"{value:.9g}"))
    if isinstance(value, int) and not isinstance(value, bool):
        return ("d", str(value))
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    return value


def _key(row):
    return repr(row)


def spark_rows(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def duck_rows(con, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in con.sql(sql).fetchall()), key=_key)


def assert_same(df, con, sql: str, allow_empty: bool = False) -> None:
    got = spark_rows(df)
    want = duck_rows(con, sql)
    if not allow_empty:
        assert want, "the reference result is empty, so the comparison proves nothing"
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first difference:\n spark  {g}\n duckdb {w}"
