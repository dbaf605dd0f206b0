"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ("order_header", "order_detail", "customer_loyalty", "loyalty_changes", "query_log",
          "menu", "truck", "franchise", "pos_location", "country", "role_city_map",
          "column_tags")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(sql: str, folder: str) -> list[tuple]:
    """Run DuckDB SQL with every table of ``folder`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rows = con.execute(sql).fetchall()
    con.close()
    return rows


def norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, Decimal):
        return value.quantize(Decimal("0.0001"))
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, norm(v)) for k, v in value.items()))
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if hasattr(value, "asDict"):
        return norm(tuple(value))
    return value


def rows_of(df) -> list[tuple]:
    return [norm(tuple(r)) for r in df.collect()]


def same_rows(spark_rows: list[tuple], duck_rows: list[tuple], ordered: bool = False) -> bool:
    a = [norm(tuple(r)) for r in spark_rows]
    b = [norm(tuple(r)) for r in duck_rows]
    if not ordered:
        a, b = sorted(a, key=repr), sorted(b, key=repr)
    return a == b


def assert_same(df, sql: str, folder: str, ordered: bool = False,
                order_key: tuple[int, ...] | None = None) -> None:
    """Same rows as the SQL; with ``ordered``, also the same order of the sort
    key (all columns unless ``order_key`` names the key's positions)."""
    got = rows_of(df)
    want = [norm(tuple(r)) for r in duck(sql, folder)]
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if ordered:
        def key(r):
            return r if order_key is None else tuple(r[i] for i in order_key)
        assert [key(r) for r in got] == [key(r) for r in want], "order differs"
    got, want = sorted(got, key=repr), sorted(want, key=repr)
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, f"row {i}: {g} != {w}"
