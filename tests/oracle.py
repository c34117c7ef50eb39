"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for file in os.listdir(tables_dir):
        name, kind = os.path.splitext(file)
        if kind == ".parquet":
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, file)}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (dt.date,)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def spark_rows(df, columns=None):
    cols = columns or df.columns
    return sorted((tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()), key=_key)


def duck_rows(sql: str, tables_dir: str, columns):
    con = duck(tables_dir)
    res = con.execute(f"SELECT {', '.join(columns)} FROM ({sql})").fetchall()
    return sorted((tuple(_norm(x) for x in r) for r in res), key=_key)


def diff(spark_df, sql, tables_dir, columns=None):
    """Return (missing_in_spark, extra_in_spark) as lists, empty when equal as multisets."""
    cols = columns or spark_df.columns
    a = spark_rows(spark_df, cols)
    b = duck_rows(sql, tables_dir, cols)
    from collections import Counter
    ca, cb = Counter(a), Counter(b)
    return list((cb - ca).elements()), list((ca - cb).elements())
