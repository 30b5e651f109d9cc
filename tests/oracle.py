"""Compare a Spark DataFrame with an SQL statement run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ("prod_chile", "prod_argentina", "prod_peru", "productos", "prod_cambios")


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(sf_path: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(sf_path, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, decimal.Decimal)):
        return round(float(v), 6)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df, columns) -> Counter:
    return Counter(tuple(_norm(r[c]) for c in columns) for r in df.collect())


def sql_rows(con, sql: str, columns) -> Counter:
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return Counter(tuple(_norm(row[i]) for i in idx) for row in rel.fetchall())


def diff(df, con, sql: str, columns=None) -> str:
    """'' when the multisets of rows agree on ``columns`` (default: the DataFrame's)."""
    columns = list(columns or df.columns)
    a = rows_of(df, columns)
    b = sql_rows(con, sql, columns)
    if a == b:
        return ""
    only_a = list((a - b).items())[:5]
    only_b = list((b - a).items())[:5]
    return (
        f"{sum(a.values())} spark rows vs {sum(b.values())} sql rows; "
        f"only spark: {only_a}; only sql: {only_b}"
    )
