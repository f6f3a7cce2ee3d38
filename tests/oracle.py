"""Comparing a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

TABLES = ("staging_ecomm", "staging_ecomm_next", "staging_reviews", "staging_sales", "staging_sales_next")


def data_dir(scale: str) -> str:
    """The folder of one scale of the test tables, under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(folder: str, query: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cursor = con.execute(query)
    names = [d[0] for d in cursor.description]
    return names, cursor.fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value == value else "nan"
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, datetime.datetime):
        return value.isoformat()
    return value


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=repr)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def compare(df, folder: str, query: str) -> str | None:
    """None when the Spark result equals the SQL result as a multiset of rows, else a description."""
    names, expected = duckdb_rows(folder, query)
    if list(df.columns) != names:
        return f"columns differ: spark {df.columns} vs sql {names}"
    got = normalized(spark_rows(df))
    want = normalized(expected)
    if got == want:
        return None
    missing = [r for r in want if r not in set(got)][:3]
    extra = [r for r in got if r not in set(want)][:3]
    return f"{len(got)} rows vs {len(want)}; missing {missing}; unexpected {extra}"
