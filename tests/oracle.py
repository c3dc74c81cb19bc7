"""Comparing a Spark result with reference SQL run by DuckDB over the same Parquet feeds."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duck_views(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(source_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.12g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v) if abs(v) < 2**53 else v
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def compare(spark_df, con, sql: str, max_show: int = 5) -> list[str]:
    """Problems found (empty when the results agree as multisets of rows)."""
    problems = []
    rel = con.sql(sql)
    if [c.lower() for c in rel.columns] != [c.lower() for c in spark_df.columns]:
        problems.append(f"columns differ: spark={spark_df.columns} sql={rel.columns}")
        return problems
    left = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in rel.fetchall()), key=_key)
    if len(left) != len(right):
        problems.append(f"row counts differ: spark={len(left)} sql={len(right)}")
    only_left = list((Counter(left) - Counter(right)).elements())
    only_right = list((Counter(right) - Counter(left)).elements())
    for r in only_left[:max_show]:
        problems.append(f"only in spark: {r}")
    for r in only_right[:max_show]:
        problems.append(f"only in sql:   {r}")
    return problems
