"""Comparing Spark results with DuckDB reference SQL, order-insensitively."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("party_deltas", "delta_lines", "party_curated", "party_rejects", "load_markers", "country_codes")


def duck_connection(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    try:
        from decimal import Decimal

        if isinstance(v, Decimal):
            return round(float(v), 9)
    except ImportError:
        pass
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def spark_rows(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()), key=_key)


def diff(df, con, sql):
    """(spark_only, duck_only) multisets of rows; both empty when the results agree."""
    from collections import Counter

    a = Counter(spark_rows(df))
    b = Counter(duck_rows(con, sql, df.columns))
    return list((a - b).elements()), list((b - a).elements())
