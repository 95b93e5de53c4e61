"""Comparing a Spark result with DuckDB SQL over the same Parquet extracts."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ["grid_state", "occurrence_type", "maintenance_type", "plant", "substation", "transmission_line",
          "generation_reading", "measurement", "occurrence", "work_order", "asset_status", "line_rating"]


def duck(path: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(path, t + '.parquet')}')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    # Floats are rounded for ordering only; the comparison itself allows a relative tolerance.
    return tuple((x is None, str(type(x)), (round(x, 3) if isinstance(x, float) else x) if x is not None else 0)
                 for x in row)


def rows_of_spark(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_sort_key)


def rows_of_sql(con, sql):
    return sorted((tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()), key=_sort_key)


def columns_of_sql(con, sql):
    return [d[0] for d in con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description]


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def diff(spark_rows, sql_rows, limit=5):
    """A short description of the difference, or None when the row multisets agree (floats within a
    relative tolerance of 1e-9)."""
    if len(spark_rows) == len(sql_rows) and all(
            len(x) == len(y) and all(_same(p, q) for p, q in zip(x, y)) for x, y in zip(spark_rows, sql_rows)):
        return None
    a, b = Counter(spark_rows), Counter(sql_rows)
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"spark {len(spark_rows)} rows, sql {len(sql_rows)} rows; only spark: {only_a}; only sql: {only_b}"
