"""Run reference SQL in DuckDB over the same Parquet tables and compare with Spark results."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb
from pyspark.sql import Row


def duck_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, Row):
        v = v.asDict(recursive=False)
    if isinstance(v, dict):
        return tuple((k, norm(x)) for k, x in sorted(v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        return float(f"{v:.7g}")
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(norm(x) for x in r) for r in df.collect()]


def same_rows(df, sql: str, root: str) -> tuple[bool, str]:
    scols, srows = spark_rows(df)
    dcols, drows = duck_rows(sql, root)
    drows = [tuple(norm(x) for x in r) for r in drows]
    if scols != dcols:
        return False, f"columns differ: {scols} vs {dcols}"
    a, b = sorted(map(repr, srows)), sorted(map(repr, drows))
    if a == b:
        return True, ""
    only_s = sorted(set(a) - set(b))[:5]
    only_d = sorted(set(b) - set(a))[:5]
    return False, f"{len(a)} vs {len(b)} rows; only spark: {only_s}; only oracle: {only_d}"
